"""Credit profiles: clusters of partners with similar scores, balances, accounts and inquiries."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.analytics.features import FEATURE_CODES, build_credit_features
from bureaumill.operators.reports import PARTNER
from bureaumill.operators.ties import get_latest_hits
from bureaumill.sources.files import Folder
from bureaumill.sources.scratch import checkpoint

MEASURES = ("score", "n_trades", "total_balance", "n_inquiries_90d")
N_PROFILES = 5
MODEL_FILE = "clusters.json"


@dataclass(frozen=True)
class Clustering:
    """Scaling parameters for the four features, and the cluster centres in standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, borrowers: DataFrame, n_clusters: int = N_PROFILES) -> "Clustering":
        """Standardise the borrower features and fit a k-means model."""
        features = _build_features()
        count, means, stddevs = borrowers.agg(
            F.count("*"),
            F.array(*(F.avg(feature) for feature in features)),
            F.array(*(F.stddev_pop(feature) for feature in features)),
        ).first()
        zeros = [0.0] * len(MEASURES)
        if not count:
            return cls(zeros, zeros, [zeros])
        feature_vector = array_to_vector(
            F.array(*_standardise_features(means, stddevs))
        )
        train_df = borrowers.select(feature_vector.alias("features"))
        # The default block solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=n_clusters, maxIter=100, tol=0.01, seed=0, solver="row").fit(
            train_df
        )
        # Sort centres by score to keep cluster labels roughly stable across fits.
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Clustering":
        """Load a saved clustering model."""
        return cls(**json.loads(Folder(spark, folder).read_text(MODEL_FILE)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        Folder(spark, folder).create_text(
            MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def assign(self, borrowers: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the index of the nearest centre."""
        point = F.col("point")
        distances = F.array(
            *(
                sum((point[axis] - value) ** 2 for axis, value in enumerate(centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position("distances", F.array_min("distances")) - 1
        return (
            borrowers.withColumn(
                "point", F.array(*_standardise_features(self.means, self.deviations))
            )
            .withColumn("distances", distances)
            .select(*borrowers.columns, nearest_index.cast("int").alias("cluster"))
        )


def cluster_credit_profiles(deliveries: DataFrame, model_folder: str) -> DataFrame:
    """Cluster partners whose latest report has a score, and save the model to ``model_folder``."""
    features_df = build_credit_features(
        get_latest_hits(deliveries, FEATURE_CODES), PARTNER
    )
    borrowers = checkpoint(features_df.select(PARTNER, *MEASURES)).filter(
        F.isnotnull("score")
    )
    model = Clustering.fit(borrowers)
    model.save(deliveries.sparkSession, model_folder)
    return model.assign(borrowers)


def _build_features() -> list[Column]:
    """Return the raw score and the other measures, log-scaled so that outliers don't dominate."""
    score, *others = MEASURES
    return [
        F.col(score).cast("double"),
        *(F.log1p(F.greatest(name, F.lit(0))) for name in others),
    ]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_build_features(), means, stddevs)
    ]

"""Shared training, persistence and evaluation for logistic regression models.

*Examples* are rows with the feature columns, a boolean ``label``, and a sample weight ``count``:
the number of identical examples that the row represents.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.sources.files import Folder

_log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
QUALITY_FILE = "quality.json"
# Regularisation strength as an equivalent sample size, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 10
# Round probabilities, since floating-point sums over partitions vary slightly between fits.
_PROBABILITY_DIGITS = 6


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on held-out examples. Undefined metrics are ``None``."""

    n_examples: int
    positive_share: float | None
    mean_probability: float | None
    area_under_roc: float | None

    def report(self, spark: SparkSession, folder: str) -> None:
        """Log the metrics and save them alongside the model."""
        _log.info("quality of the model in %s: %s", folder, self)
        Folder(spark, folder).create_text(
            QUALITY_FILE, json.dumps(asdict(self), indent=2)
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression, represented as an intercept and a weight per feature column.

    This makes scoring a plain column expression and keeps the saved model human-readable.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, feature_cols: Sequence[str]) -> "Classifier":
        """Fit the model on numeric, non-null feature columns.

        If either class is missing, the model predicts the smoothed positive rate for every row.
        """
        label_counts = dict(examples.groupBy("label").sum("count").collect())
        positives = label_counts.get(True, 0)
        negatives = label_counts.get(False, 0)
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        train_df = examples.select(
            F.col("label").cast("double"),
            "count",
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
        )
        reg_param = _PRIOR_EXAMPLES / (positives + negatives)
        model = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4).fit(
            train_df
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a saved model."""
        return cls(**json.loads(Folder(spark, folder).read_text(MODEL_FILE)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        Folder(spark, folder).create_text(
            MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, F.lit(self.intercept))
        scale = 10**_PROBABILITY_DIGITS
        return F.rint(scale / (1 + F.exp(-log_odds))) / scale

    def evaluate(self, examples: DataFrame) -> EvaluationMetrics:
        """Evaluate the model on labelled examples."""
        label = F.col("label").cast("double")
        probability = self.probability().alias("p")
        scored_df = examples.select(label, probability, "count")
        totals_df = scored_df.selectExpr(
            "sum(count)", "sum(count * label)", "sum(count * p)"
        )
        total, positives, expected_positives = totals_df.first()
        if not total:
            return EvaluationMetrics(0, None, None, None)
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p", weightCol="count"
        )
        auc = evaluator.evaluate(scored_df) if 0 < positives < total else None
        return EvaluationMetrics(
            total, positives / total, expected_positives / total, auc
        )


def train_and_evaluate(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str], folder: str
) -> Classifier:
    """Fit on ``train_df``, evaluate on ``test_df``, and save the model and its metrics."""
    model = Classifier.fit(train_df, feature_cols)
    model.save(train_df.sparkSession, folder)
    model.evaluate(test_df).report(train_df.sparkSession, folder)
    return model

"""Score band migration and population stability metrics for bureau scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.months import file_month
from bureaumill.operators.reports import (
    PARTNER,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.operators.segments import with_first_typed
from bureaumill.operators.ties import transform_reports, latest_value

BAND_WIDTH = 50
# Lower bounds of the stability index bands. Out-of-range scores go into the first or last band.
STABILITY_BANDS = range(300, 851, BAND_WIDTH)
# Added to every band's count to avoid log(0) for empty bands.
_SMOOTHING = 0.5


def with_score(reports: DataFrame) -> DataFrame:
    """Add a ``score`` column, dropping reports that have no score."""
    scored_reports = with_first_typed(reports, "BS", "product_score")
    return scored_reports.withColumnRenamed("product_score", "score")


def compute_band_migration(deliveries: DataFrame) -> DataFrame:
    """Aggregate score band transitions between each partner's successive daily scores."""
    daily_scores = (
        transform_reports(filter_with_partner(deliveries), with_score, "score")
        .groupBy(PARTNER, "file_date")
        .agg(latest_value("score").alias("score"))
    )
    partner_window = Window.partitionBy(PARTNER).orderBy("file_date")
    transitions = daily_scores.withColumns(
        {
            "next_score": F.lead("score").over(partner_window),
            "next_date": F.lead("file_date").over(partner_window),
        }
    )
    return (
        transitions.filter(F.isnotnull("next_date"))
        .groupBy(
            _score_band("score").alias("from_band"),
            _score_band("next_score").alias("to_band"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct(PARTNER).alias("n_partners"),
            F.avg(F.col("next_score") - F.col("score")).alias("mean_change"),
            F.avg(F.datediff("next_date", "file_date")).alias("mean_days"),
        )
    )


def compute_population_stability(
    deliveries: DataFrame, baseline_year: int
) -> DataFrame:
    """Compute each month's mean score and population stability index against a baseline year."""
    band = F.least(
        F.greatest(_score_band("score"), F.lit(STABILITY_BANDS[0])),
        F.lit(STABILITY_BANDS[-1]),
    )
    monthly_stats = (
        with_score(filter_valid_reports(deliveries))
        .groupBy(
            file_month(), (F.year("file_date") == baseline_year).alias("in_baseline")
        )
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("score").alias("mean_score"),
            F.array(*(F.count_if(band == lower) for lower in STABILITY_BANDS)).alias(
                "counts"
            ),
        )
    )

    def sum_over_baseline(column_name: str) -> Column:
        baseline_count = F.when(F.col("in_baseline"), F.col(column_name)).otherwise(0)
        return F.sum(baseline_count).over(Window.partitionBy("band"))

    actual = _smoothed_share(F.col("n_in_band"), F.col("n_scored"))
    expected = _smoothed_share(
        sum_over_baseline("n_in_band"), sum_over_baseline("n_scored")
    )
    return (
        monthly_stats.select("*", F.posexplode("counts").alias("band", "n_in_band"))
        .withColumn("drift", (actual - expected) * F.log(actual / expected))
        .groupBy("file_month", "n_scored", "mean_score")
        .agg(F.sum("drift").alias("psi"))
    )


def _score_band(column_name: str) -> Column:
    return F.col(column_name) - F.pmod(column_name, BAND_WIDTH)


def _smoothed_share(count: Column, total: Column) -> Column:
    return (count + _SMOOTHING) / (total + _SMOOTHING * len(STABILITY_BANDS))

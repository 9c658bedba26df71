"""Link analysis of reports that share an identity or an address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.analytics.customers import ADDRESS_FIELDS
from bureaumill.functions.text import matches, strip
from bureaumill.operators.graph import label_connected_components, find_nearest_sources
from bureaumill.operators.joins import join_summary
from bureaumill.operators.reports import PARTNER, header_value, filter_valid_reports
from bureaumill.operators.segments import extract_typed_fields
from bureaumill.sources.scratch import checkpoint

FRAUD_ALERT_FLAG = "Y"
MAX_ALERT_HOPS = 5


def cluster_identities(deliveries: DataFrame) -> DataFrame:
    """Cluster report ids that are transitively linked by identity number or name and birth date."""
    match_keys = F.array_compact(F.array(_identity_number(), _name_birth_date_key()))
    reports = filter_valid_reports(deliveries)
    headers = checkpoint(reports.select("id", PARTNER, match_keys.alias("identities")))
    links = headers.select(
        F.col("id").alias("node"), F.explode("identities").alias("link")
    )

    components = label_connected_components(links).withColumnRenamed("node", "id")
    labeled_reports = headers.join(components, "id", "left").select(
        "id", PARTNER, F.coalesce("component", "id").alias("component")
    )
    cluster_stats = labeled_reports.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct(PARTNER).alias("n_partners"),
    )
    assignments = labeled_reports.select("id", "component").distinct()
    return join_summary(assignments, cluster_stats, ["component"]).drop("component")


def compute_alert_distances(
    deliveries: DataFrame, max_hops: int = MAX_ALERT_HOPS
) -> DataFrame:
    """Find report ids within ``max_hops`` shared-address links of a report with a fraud alert."""
    reports = filter_valid_reports(deliveries)
    node = F.col("id").alias("node")
    addresses = extract_typed_fields(reports, "address", ADDRESS_FIELDS, keep=["id"])
    address_key = _composite_key(*(strip(name) for name in ADDRESS_FIELDS))
    links = checkpoint(
        addresses.select(node, address_key.alias("link")).distinct()
    ).dropna()
    alert_nodes = reports.filter(
        header_value("alert_indicator_flag") == FRAUD_ALERT_FLAG
    ).select(node)
    return find_nearest_sources(links, alert_nodes, max_hops).toDF(
        "id", "hops", "nearest_alert_id"
    )


def _identity_number() -> Column:
    number = header_value("subjects_sin")
    return F.when(matches(number, "(?!0{9})[0-9]{9}"), number)


def _name_birth_date_key() -> Column:
    normalized_names = (
        F.translate(strip(header_value(field)), ascii_lowercase, ascii_uppercase)
        for field in ("last_name", "first_name")
    )
    birth_date = header_value("subjects_birth_age_date")
    return _composite_key(*normalized_names, birth_date.cast("string"))


def _composite_key(*parts: Column) -> Column:
    """Build a collision-free key from length-prefixed parts; null if any part is null or empty."""
    return F.concat(
        *(
            F.concat(
                F.nullif(F.length(part), F.lit(0)).cast("string"), F.lit(":"), part
            )
            for part in parts
        )
    )

"""Partner-level profiles and histories built from successive reports.

The partner key is skewed: the walk-in account can hold a large share of all reports. Every job here
therefore aggregates first and applies window functions only to one row per partner and day.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.analytics.features import get_first_score
from bureaumill.functions.text import is_blank, strip
from bureaumill.layouts.profiles import TYPED
from bureaumill.layouts.tables import SegmentTable
from bureaumill.operators.hits import extract_segment_code, with_hits
from bureaumill.operators.reports import (
    PARTNER,
    header_value,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.operators.segments import (
    typed_array,
    extract_typed_fields,
    with_first_typed,
)
from bureaumill.operators.ties import (
    RANKED_ORDER,
    transform_reports,
    get_latest_per_group,
    latest_value,
    transform_reports_with_hits,
    with_tie_rank,
)
from bureaumill.operators.timeline import join_as_of, with_trailing_count
from bureaumill.operators.verdicts import dispatch_by_table
from bureaumill.sources.scratch import checkpoint

ADDRESS_FIELDS = ("street_number", "street_name_direction_apartment", "postal_code")
CREDIT_SEEKING_DAYS = 30
MAX_REPORT_AGE_DAYS = 90

# Source fields by public record type: opened month, reference number, amount and closed month.
_RECORD_FIELDS = {
    "bankruptcy": ("date_filed", "case_number", "amount_liability", "date_settled"),
    "collection": ("date_reported", "ledger_number", "amount", "date_paid"),
    "legal_item": ("date_filed", "case_number", "amount", "date_satisfied"),
    "garnishment": ("date_reported", "case_number", "amount", "date_satisfied"),
}


def get_latest_profiles(deliveries: DataFrame) -> DataFrame:
    """Return one profile per partner, with attributes taken only from its latest report."""
    reports = transform_reports_with_hits(
        filter_with_partner(deliveries),
        ["CA", "ES", "BS"],
        strip(header_value("last_name")).alias("last_name"),
        strip(header_value("first_name")).alias("first_name"),
        header_value("subjects_birth_age_date").alias("birth_date"),
        "hits",
    )
    latest_reports = get_latest_per_group(
        reports, PARTNER, n_reports=F.count("*"), first_file_date=F.min("file_date")
    ).withColumns(
        {
            "address": F.get(typed_array("CA", "province", "postal_code"), 0),
            "job": F.get(typed_array("ES", "employer", "monthly_salary"), 0),
        }
    )
    return latest_reports.select(
        PARTNER,
        "n_reports",
        "first_file_date",
        "id",
        "file_date",
        "last_name",
        "first_name",
        "birth_date",
        strip("address.province").alias("province"),
        strip("address.postal_code").alias("postal_code"),
        strip("job.employer").alias("employer"),
        "job.monthly_salary",
        get_first_score(),
    )


def build_address_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each partner's current address.

    ``valid_to`` is exclusive, and null for the latest version.
    """
    aliases = ("street_number", "street", "postal_code")
    address = F.struct(
        *(strip(field).alias(name) for field, name in zip(ADDRESS_FIELDS, aliases))
    )

    def with_address(reports: DataFrame) -> DataFrame:
        return with_first_typed(reports, "CA", *ADDRESS_FIELDS)

    daily_addresses = (
        transform_reports(
            filter_with_partner(deliveries), with_address, address.alias("address")
        )
        .groupBy(PARTNER, "file_date")
        .agg(latest_value("address").alias("address"))
    )
    partner_window = Window.partitionBy(PARTNER).orderBy("file_date")
    periods = (
        daily_addresses.withColumn(
            "moved", ~F.lag("address").over(partner_window).eqNullSafe(F.col("address"))
        )
        .withColumn("version", F.count_if("moved").over(partner_window))
        .groupBy(PARTNER, "version", "address")
        .agg(
            F.min("file_date").alias("valid_from"), F.count("*").alias("n_observations")
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(PARTNER).orderBy("version"))
    return periods.select(
        PARTNER,
        "version",
        "address.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "n_observations",
    )


def deduplicate_inquiries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate each partner's inquiries and add a trailing 30-day inquiry count."""
    inquiries = extract_typed_fields(
        filter_valid_reports(filter_with_partner(deliveries)),
        "inquries",
        ["date_inquiry", "member_number"],
        keep=[PARTNER, "id", "file_date"],
    )
    deduplicated = checkpoint(
        inquiries.filter(
            F.isnotnull("date_inquiry") & ~is_blank(F.col("member_number"))
        )
        .groupBy(PARTNER, "date_inquiry", strip("member_number").alias("member_number"))
        .agg(*_first_and_last_seen(), F.count_distinct("id").alias("n_report_ids"))
    )
    return with_trailing_count(
        deduplicated, PARTNER, "date_inquiry", CREDIT_SEEKING_DAYS, "n_in_30_days"
    )


def get_latest_public_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest reported state of each bankruptcy, collection, judgment and garnishment."""
    tables = [TYPED.tables[name] for name in _RECORD_FIELDS]
    with_record_hits = partial(with_hits, codes=TYPED.codes(_RECORD_FIELDS))
    parsed = F.transform(
        "hits", lambda hit: dispatch_by_table(tables, _normalize_public_record, hit)
    )
    records = (
        with_tie_rank(
            transform_reports(
                filter_with_partner(deliveries),
                with_record_hits,
                parsed.alias("records"),
            )
        )
        .select(*RANKED_ORDER, F.posexplode("records").alias("index", "record"))
        .select("*", "record.*")
    )
    latest_state = F.max_by(
        F.struct("amount", "closed_month"), F.struct(*RANKED_ORDER, "index")
    )
    record_key = (PARTNER, "segment_code", "opened_month", "reference_no")
    return (
        records.filter(F.isnotnull("opened_month"))
        .groupBy(*record_key)
        .agg(latest_state.alias("state"), *_first_and_last_seen())
        .select(*record_key, "state.*", "first_seen", "last_seen")
    )


def join_applications_to_reports(
    applications: DataFrame, deliveries: DataFrame, *keep: str
) -> DataFrame:
    """As-of join each application to its partner's latest report and that report's score.

    The lookback is 90 days. ``keep`` lists additional application columns to pass through.
    """
    scored_reports = transform_reports_with_hits(
        filter_with_partner(deliveries), ["BS"], get_first_score()
    )
    daily_reports = get_latest_per_group(
        scored_reports, PARTNER, "file_date", n_reports=F.count("*")
    )
    return join_as_of(
        applications, daily_reports, PARTNER, "applied_on", MAX_REPORT_AGE_DAYS
    ).select(
        "application_id",
        F.col("latest.id").alias("report_id"),
        "latest.file_date",
        F.datediff("applied_on", "latest.file_date").alias("age_days"),
        "latest.score",
        "n_candidates",
        *keep,
    )


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("file_date").alias("first_seen"), F.max("file_date").alias("last_seen")


def _normalize_public_record(table: SegmentTable, hit: Column) -> Column:
    """Map a hit to the common public record schema, or to null if the hit is rejected."""
    opened, reference_no, amount, closed = (
        table.value(name, hit) for name in _RECORD_FIELDS[table.name]
    )
    record = F.struct(
        extract_segment_code(hit).alias("segment_code"),
        F.when(~is_blank(opened), opened).alias("opened_month"),
        strip(reference_no).alias("reference_no"),
        amount.alias("amount"),
        F.when(~is_blank(closed), closed).alias("closed_month"),
    )
    return F.when(table.keeps(hit), record)

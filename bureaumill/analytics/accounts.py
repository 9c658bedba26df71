"""Change detection for credit accounts across a partner's consecutive reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.text import strip
from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.operators.reports import PARTNER, filter_with_partner
from bureaumill.operators.segments import typed_array
from bureaumill.operators.ties import latest_value, transform_reports_with_hits

ACCOUNT_KEY = ("member_number", "account_number")
TRACKED_COLUMNS = ("balance", "past_due", "rate_code")


def get_account_changes(deliveries: DataFrame) -> DataFrame:
    """Return one row per snapshot and account that differs from the partner's previous snapshot.

    A snapshot is the partner's latest report of a day, even if it has no trades. The first snapshot
    is compared with an empty one. Snapshots are diffed as maps within a row, so unchanged accounts
    are never exploded and each window partition holds at most one row per day.
    """
    accounts = _build_account_map(typed_array("TC", *ACCOUNT_KEY, *TRACKED_COLUMNS))
    snapshots = (
        transform_reports_with_hits(
            filter_with_partner(deliveries), ["TC"], accounts.alias("accounts")
        )
        .groupBy(PARTNER, "file_date")
        .agg(latest_value("accounts").alias("accounts"))
    )
    partner_window = Window.partitionBy(PARTNER).orderBy("file_date")
    lag_columns = {
        "previous_date": F.lag("file_date").over(partner_window),
        "before": F.lag("accounts").over(partner_window),
    }
    account_states = F.map_zip_with(
        F.coalesce("before", F.create_map()),
        "accounts",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    changes = F.map_filter(
        account_states, lambda _, state: ~state["old"].eqNullSafe(state["new"])
    )
    change_type = (
        F.when(F.isnull("state.old"), "appeared")
        .when(F.isnull("state.new"), "vanished")
        .otherwise("changed")
    )
    value_columns = (
        F.col(f"state.{version}.{name}").alias(f"{version}_{name}")
        for name in TRACKED_COLUMNS
        for version in ("old", "new")
    )
    return (
        snapshots.withColumns(lag_columns)
        .select("*", F.explode(changes).alias("account", "state"))
        .withColumn("change_type", change_type)
        .select(
            PARTNER,
            "file_date",
            "account.*",
            "change_type",
            "previous_date",
            *value_columns,
        )
    )


def _build_account_map(trades: Column) -> Column:
    """Map each complete account key to the tracked values of its last trade."""

    def to_entry(trade: Column, index: Column) -> Column:
        return F.struct(
            F.struct(*(strip(trade[name]).alias(name) for name in ACCOUNT_KEY)).alias(
                "account"
            ),
            index.alias("index"),
            F.struct(*(trade[name].alias(name) for name in TRACKED_COLUMNS)).alias(
                "values"
            ),
        )

    def deduplicate(entries: Column) -> Column:
        def should_keep(entry: Column, position: Column) -> Column:
            member_number, account_number = (
                entry["account"][name] for name in ACCOUNT_KEY
            )
            is_duplicate = F.get(entries, position + 1)["account"].eqNullSafe(
                entry["account"]
            )
            return (member_number != "") & (account_number != "") & ~is_duplicate

        return F.transform(
            F.filter(entries, should_keep), lambda entry: entry.dropFields("index")
        )

    return F.map_from_entries(
        apply_with_single_eval(deduplicate, F.sort_array(F.transform(trades, to_entry)))
    )

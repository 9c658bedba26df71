"""Referential integrity checks between raw header flag lists and the raw segment tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import HEADER, RAW
from bureaumill.operators.match_flags import split_flag_list
from bureaumill.operators.reports import PARTNER
from bureaumill.plans.summaries import match_flag, read_stored_rows
from bureaumill.sources.warehouse import Warehouse

# Flags that differ only in their code and this many trailing digits share a join key (the stem).
_SUFFIX_DIGITS = 3


def audit_stored_flag_links(warehouse: Warehouse) -> DataFrame:
    """Run :func:`audit_flag_links` on the raw tables in a warehouse."""
    stored_flags = read_stored_rows(
        warehouse, list(warehouse.profile.tables), match_flag
    )
    return audit_flag_links(warehouse.table(HEADER).read(), stored_flags)


def count_matched_flags(warehouse: Warehouse) -> DataFrame:
    """Return the flag list and matched flag count for each stored raw header and listed family."""
    keys = ("id", "file_name", "file_date", PARTNER)
    family_structs = (
        F.struct(
            F.lit(family).alias("family"),
            F.col(f"{family}_nrecords").alias("n_records"),
            F.col(f"{family}_flag").alias("flag_list"),
        )
        for family in warehouse.profile.tables
    )
    flag_lists = (
        warehouse.table(HEADER).read().select(*keys, F.inline(F.array(*family_structs)))
    )
    flag_lists = flag_lists.dropna(subset="n_records")
    flags_by_stem = (
        read_stored_rows(warehouse, list(warehouse.profile.tables), match_flag)
        .groupBy(_flag_stem(F.col("match_flag")).alias("stem"))
        .agg(F.collect_set("match_flag").alias("stored"))
    )
    # Flags in a list are sequential, so nearly all lists have one stem and need a single lookup.
    flags = split_flag_list(F.col("flag_list"))
    has_one_stem = F.size(F.array_distinct(F.transform(flags, _flag_stem))) == 1
    # Empty lists all share the same key and would skew the join.
    is_empty = F.col("flag_list") == ""
    single_stem_counts = (
        flag_lists.filter(~is_empty & has_one_stem)
        .withColumn("stem", _flag_stem(flags[0]))
        .join(flags_by_stem, "stem", "left")
        .select(
            *flag_lists.columns,
            F.array_size(F.array_intersect("stored", flags)).alias("n_found"),
        )
    )
    return (
        single_stem_counts.unionByName(
            _count_matches_per_flag_list(
                flag_lists.filter(~has_one_stem), flags_by_stem
            )
        )
        .unionByName(flag_lists.filter(is_empty), allowMissingColumns=True)
        .fillna({"n_found": 0})
    )


def audit_flag_links(headers: DataFrame, stored_flags: DataFrame) -> DataFrame:
    """Count header flags with and without a matching segment row, per family and month.

    ``stored_flags`` holds the ``match_flag`` values from all raw segment tables. Flags are prefixed
    with their segment code, so they cannot collide across families.
    """
    lists_by_family = F.map_from_arrays(
        F.lit(list(RAW.tables)), F.array(*(f"{family}_flag" for family in RAW.tables))
    )
    header_flags = (
        headers.select(file_month(), F.explode(lists_by_family).alias("family", "list"))
        .filter(F.col("list") != "")
        .select("family", "file_month", split_flag_list(F.col("list")).alias("list"))
        .select(
            "family",
            "file_month",
            F.col("list")[0].alias("first_flag"),
            F.posexplode_outer("list").alias("position", "match_flag"),
        )
    )
    flag_lookup = (
        stored_flags.select("match_flag").distinct().withColumn("found", F.lit(True))
    )
    # A list is keyed by its first flag; headers that were appended twice share that key.
    counts_by_list = (
        header_flags.join(flag_lookup, "match_flag", "left")
        .groupBy("family", "file_month", "first_flag")
        .agg(
            F.count("*").alias("n_flags"),
            F.count("found").alias("n_found"),
            F.count_if(F.col("position") == 0).alias("n_headers"),
        )
    )
    n_all_dangling = F.when(F.col("n_found") == 0, F.col("n_headers")).otherwise(0)
    return counts_by_list.groupBy("family", "file_month").agg(
        F.sum("n_flags").alias("n_flags"),
        F.sum("n_found").alias("n_found"),
        F.sum(F.col("n_flags") - F.col("n_found")).alias("n_dangling"),
        F.sum("n_headers").alias("n_headers"),
        F.sum(n_all_dangling).alias("n_headers_all_dangling"),
    )


def _flag_stem(flag: Column) -> Column:
    """Strip a flag's code and suffix. Few flags share a stem, even for heavily duplicated reports."""
    return F.substring(flag, 3, F.length(flag) - 2 - _SUFFIX_DIGITS)


def _count_matches_per_flag_list(
    flag_lists: DataFrame, flags_by_stem: DataFrame
) -> DataFrame:
    """Add ``n_found`` to flag lists of any length by joining to the stored flags on their stem."""
    flag_lists = flag_lists.withColumn("list_digest", F.sha2("flag_list", 256))
    flag = F.col("flag")
    match_counts = (
        flag_lists.select(
            "list_digest", F.explode(split_flag_list(F.col("flag_list"))).alias("flag")
        )
        .withColumn("stem", _flag_stem(flag))
        .join(flags_by_stem, "stem", "left")
        .groupBy("list_digest")
        .agg(
            F.count_distinct(F.when(F.array_contains("stored", flag), flag)).alias(
                "n_found"
            )
        )
    )
    return flag_lists.join(match_counts, "list_digest", "left").drop("list_digest")

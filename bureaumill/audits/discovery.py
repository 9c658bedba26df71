"""Discover segment codes that have no layout and infer layouts for them.

The header and known segments cover most of a report. The remaining unmatched text is scanned for
lines that start like a segment. Field boundaries are inferred by aligning all segments with the
same code: fields are runs of populated character positions, separated by nearly always blank ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.text import matches, strip
from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.layouts.segments import LINE_WIDTH, SEGMENTS
from bureaumill.operators.hits import extract_segment_code
from bureaumill.operators.joins import join_summary
from bureaumill.operators.markers import MARKER_LENGTH, unmatched_texts
from bureaumill.operators.reports import TEXT, body, filter_valid_reports
from bureaumill.sources.scratch import checkpoint

# These three thresholds only affect ``is_credible``. Every discovered code is reported.
MIN_REPORTS = 3
# Corrupt segments can expose false positives such as the "ST" in a city name, but nearly all of
# those occur inside an address. A real code must therefore occur mostly outside known segments,
# or at least frequently if its segments span whole lines.
MAJORITY_SHARE = 0.5
FREQUENT_SHARE = 0.1
# Some segments are corrupt, so positions populated less often than this do not merge two fields.
# They are still proposed as a field when isolated from all other populated positions.
MAX_NOISE_SHARE = 0.1

# Patterns for inferring a field's type from its stripped values. The first match takes precedence.
VALUE_PATTERNS = {
    "date": "[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "month": "[0-9]{2}/[0-9]{4}",
    "amount": r"\$ *-?[0-9]+ *[KM]?",
    "integer": "[+-]?[0-9]+",
    "phone_number": "[0-9]{3}-[0-9]{4}",
    "member_number": "[0-9]{3}[A-Z]{2}[0-9]+",
    "code": "[A-Z0-9*]{1,2}",
    "text": ".+",
}

_CODE = "[A-Z][A-Z0-9] "
_FIRST_LINE = f"{_CODE}.{{0,{LINE_WIDTH - MARKER_LENGTH - 1}}}"
_CONTINUATION_LINE = rf"(?!\s{_CODE}).{{2,{LINE_WIDTH}}}"
# A known segment is left unmatched if a line feed hides its marker.
_HIDDEN_SEGMENT = "|".join(
    f"{code} .{{0,{segment.width - MARKER_LENGTH}}}"
    for code, segment in SEGMENTS.items()
)
# Matches consecutive segments from the start of an unmatched span. The last character of each
# is not consumed, so it can serve as the delimiter before the next.
_NEXT_SEGMENT = (
    rf"(?s)\G\s++(?:{_HIDDEN_SEGMENT}|({_FIRST_LINE}(?:{_CONTINUATION_LINE})*+))"
)


def propose_layouts(
    deliveries: DataFrame,
    min_reports: int = MIN_REPORTS,
    max_noise_share: float = MAX_NOISE_SHARE,
) -> DataFrame:
    """Return one row per unknown code and inferred field, with supporting statistics.

    ``start_offset`` and ``end_offset`` are slice bounds, as in the known layouts. ``fill_share`` is
    the fraction of segments where the field is non-blank, and ``type_share`` is the fraction of
    those values that have the inferred type. A code with no fields gets one row with these null.

    Rare codes and fields are not filtered out. ``framed_share`` is the fraction of a code's
    segments that span whole lines, and ``unclaimed_share`` is the fraction of reports mentioning
    the code that have it outside all known segments. ``is_credible`` combines these metrics to
    distinguish a new layout from fragments of corrupt segments.
    """
    reports = filter_valid_reports(deliveries)
    segments = checkpoint(find_unknown_segments(reports))
    fields = _infer_field_types(
        _infer_field_boundaries(segments, max_noise_share), segments
    )
    return _compute_code_stats(segments, reports, min_reports).join(
        fields, "segment_code", "left"
    )


def find_unknown_segments(reports: DataFrame) -> DataFrame:
    """Extract text spans outside the header and known segments that start with an unknown code."""
    gaps = unmatched_texts(F.substr(body(), F.lit(HEADER_WIDTH + 1)))
    segment_texts = F.array_remove(
        F.regexp_extract_all("gap", F.lit(_NEXT_SEGMENT), 1), ""
    )
    return (
        reports.select("id", "file_date", F.explode(gaps).alias("gap"))
        .select("id", "file_date", F.explode(segment_texts).alias("segment_text"))
        .withColumn("segment_code", extract_segment_code(F.col("segment_text")))
        .withColumn("is_framed", (F.length("segment_text") + 1) % LINE_WIDTH == 0)
    )


def _compute_code_stats(
    segments: DataFrame, reports: DataFrame, min_reports: int
) -> DataFrame:
    """Compute each code's frequency, line alignment and share of mentions outside known segments."""
    code_stats = segments.groupBy("segment_code").agg(
        F.count("*").alias("n_segments"),
        F.count_distinct("id").alias("n_reports"),
        F.min("file_date").alias("first_seen"),
        F.max("file_date").alias("last_seen"),
        F.avg(F.col("is_framed").cast("int")).alias("framed_share"),
    )
    code_tokens = F.array_distinct(
        F.regexp_extract_all(TEXT, F.lit(r"\s([A-Z][A-Z0-9])(?= )"), 1)
    )
    mentions = reports.select(F.explode(code_tokens).alias("segment_code"))
    mention_counts = mentions.groupBy("segment_code").count()
    unclaimed_share = F.least(F.col("n_segments") / F.col("count"), F.lit(1.0))
    min_share = F.when(
        F.col("framed_share") >= MAJORITY_SHARE, FREQUENT_SHARE
    ).otherwise(MAJORITY_SHARE)
    return code_stats.join(mention_counts, "segment_code", "left").select(
        *code_stats.columns,
        unclaimed_share.alias("unclaimed_share"),
        ((F.col("n_reports") >= min_reports) & (unclaimed_share >= min_share)).alias(
            "is_credible"
        ),
    )


def _infer_field_boundaries(segments: DataFrame, max_noise_share: float) -> DataFrame:
    """Infer field offsets from runs of populated positions, padded up to the next separator."""
    characters = segments.select(
        "segment_code", F.posexplode(F.split("segment_text", ""))
    )
    position_counts = characters.groupBy("segment_code", "pos").agg(
        F.count_if(F.col("col").rlike(r"(?U)\S")).alias("n_used")
    )
    code_window = Window.partitionBy("segment_code")
    fill_share = F.col("n_used") / F.max("n_used").over(code_window)
    run_key = F.col("pos") - F.row_number().over(code_window.orderBy("pos"))
    run_has_common_position = F.max("is_common").over(
        Window.partitionBy("segment_code", "run")
    )
    runs = (
        position_counts.withColumn("is_common", fill_share > max_noise_share)
        .filter((F.col("pos") >= MARKER_LENGTH) & (F.col("n_used") > 0))
        .withColumn("run", run_key)
        .withColumn("is_stray", run_has_common_position & ~F.col("is_common"))
        .filter(~F.col("is_stray"))
        .withColumn("run", run_key)
        .groupBy("segment_code", "run")
        .agg(F.min("pos").alias("start_offset"), F.max("pos").alias("last_used"))
    )
    offset_window = code_window.orderBy("start_offset")
    end_offset = F.coalesce(
        F.lead("start_offset").over(offset_window) - 1, F.col("last_used") + 1
    )
    return runs.select(
        "segment_code",
        F.row_number().over(offset_window).alias("field_number"),
        "start_offset",
        end_offset.alias("end_offset"),
    )


def _infer_field_types(fields: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each field the most frequent type among its values, with an example of that type."""
    start = F.col("start_offset")
    end = F.col("end_offset")
    value = F.col("value")
    value_type = F.coalesce(
        *(
            F.when(matches(value, pattern), name)
            for name, pattern in VALUE_PATTERNS.items()
        )
    )
    type_counts = (
        join_summary(segments, fields, ["segment_code"])
        .withColumn("value", strip(F.substr("segment_text", start + 1, end - start)))
        .groupBy(*fields.columns, value_type.alias("field_type"))
        .agg(F.count("*").alias("n_values"), F.min(value).alias("example"))
    )
    candidate = F.when(
        F.isnotnull("field_type"), F.struct("n_values", "field_type", "example")
    )
    top_type = F.max(candidate)
    n_filled = F.sum(candidate["n_values"])
    return type_counts.groupBy(*fields.columns).agg(
        top_type["field_type"].alias("field_type"),
        (n_filled / F.sum("n_values")).alias("fill_share"),
        (top_type["n_values"] / n_filled).alias("type_share"),
        top_type["example"].alias("example"),
    )

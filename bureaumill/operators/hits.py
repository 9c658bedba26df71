"""Extract marker hits from reports, before validation. None of these operators shuffle.

Searching a report produces the array column ``hits``, which other operators transform in place or
explode into rows. Its elements are the hit texts. For *located* hits they are structs that also
hold the offset, which requires a second search.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.layouts.header import COUNT_WIDTH, COUNTER_SLOTS
from bureaumill.layouts.segments import ALL_CODES, SEGMENTS, Segment
from bureaumill.operators import markers
from bureaumill.operators.reports import TEXT, body

REPORT_KEYS = ("id", "file_date")


def extract_segment_code(hit_text: Column) -> Column:
    """Return the two-character segment code at the start of a hit's text."""
    return hit_text.substr(1, 2)


def code_array(codes: Sequence[str] = ALL_CODES) -> Column:
    """Return the codes as a constant array column."""
    return F.split(F.lit(",".join(codes)), ",")


def code_position(code: Column, codes: Sequence[str]) -> Column:
    """Return the 1-based index of ``code`` in ``codes``, or 0 if it isn't found."""
    return F.find_in_set(code, F.lit(",".join(codes)))


def segment_property(
    code: Column,
    property_name: str,
    codes: Sequence[str] = ALL_CODES,
    segments: Mapping[str, Segment] = SEGMENTS,
) -> Column:
    """Look up ``family``, ``description`` or ``width`` for one of the codes."""
    values = [getattr(segments[segment_code], property_name) for segment_code in codes]
    if len(set(values)) == 1:
        return F.lit(values[0])
    return F.element_at(F.lit(values), code_position(code, codes))


def report_hits(
    codes: Sequence[str], segments: Mapping[str, Segment] = SEGMENTS
) -> Column:
    """Return a ``hits`` array of a report's hit texts for ``codes``, ordered by position."""
    return markers.hit_texts(body(), codes, segments).alias("hits")


def with_hits(
    reports: DataFrame, codes: Sequence[str], segments: Mapping[str, Segment] = SEGMENTS
) -> DataFrame:
    """Add the :func:`report_hits` column. A prefilter may drop reports that have no hits."""
    candidates = reports.filter(markers.may_have_hit(F.col(TEXT), codes))
    return candidates.select("*", report_hits(codes, segments))


def explode_hit_array(
    df: DataFrame, codes: Sequence[str], keep: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Explode ``hits`` into rows of ``keep``, segment_code, order_in_segment and segment_text."""
    if len(codes) > 1:
        df = _explode_by_code(df, keep, lambda hit: hit)
    hits = _explode_by_hit(df, keep).withColumnRenamed("hit", "segment_text")
    return hits.select(*keep, *_hit_key_columns(F.col("segment_text")), "segment_text")


def explode_hits(
    reports: DataFrame,
    codes: Sequence[str] = ALL_CODES,
    keep: Sequence[str] = REPORT_KEYS,
) -> DataFrame:
    """Search reports for ``codes`` and return one row per hit, as in :func:`explode_hit_array`."""
    return explode_hit_array(with_hits(reports, codes), codes, keep)


def with_located_hits(reports: DataFrame) -> DataFrame:
    """Add ``hits`` for all codes as (hit_offset, segment_text) structs, ordered by position."""
    offsets = apply_with_single_eval(
        markers.hit_offsets, markers.hit_strides(body(), ALL_CODES)
    )
    texts = markers.hit_texts(body(), ALL_CODES)
    return reports.withColumn(
        "hits", F.arrays_zip(offsets.alias("hit_offset"), texts.alias("segment_text"))
    )


def explode_located_hits(df: DataFrame, keep: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Explode located hits like :func:`explode_hit_array`, with one column per struct field."""
    hits = _explode_by_hit(
        _explode_by_code(df, keep, lambda hit: hit["segment_text"]), keep
    )
    return hits.select(*keep, *_hit_key_columns(F.col("hit.segment_text")), "hit.*")


def hit_counts(codes: Sequence[str] = ALL_CODES, hits: Column | None = None) -> Column:
    """Return an array of hit counts per code, from ``hits`` if given, else from the report body."""
    if hits is None:
        matches = markers.hit_markers(body(), codes)
    else:
        matches = F.transform(hits, lambda hit: hit.substr(1, markers.MARKER_LENGTH))

    def count_per_code(marker_text: Column) -> Column:
        """Count each code by removing it, which shortens ``marker_text`` by two bytes per hit."""

        def count_code(code: Column) -> Column:
            n_bytes = F.octet_length(marker_text) - F.octet_length(
                F.replace(marker_text, code)
            )
            return F.when(
                marker_text.contains(code), F.shiftright(n_bytes, 1)
            ).otherwise(0)

        return F.transform(code_array(codes), count_code)

    return apply_with_single_eval(count_per_code, F.concat_ws("", matches)).alias(
        "hit_counts"
    )


def declared_count(counter: Column, code: Column) -> Column:
    """Extract a code's declared segment count, as text, from the header's ``segment_counter``."""
    start = (code_position(code, COUNTER_SLOTS) - 1) * COUNT_WIDTH
    return F.substring(counter, start + 1, COUNT_WIDTH)


def explode_hit_counts(df: DataFrame) -> DataFrame:
    """Explode the ``hit_counts`` of all codes into (segment_code, n_hits) rows, dropping zeros."""
    keep = [name for name in df.columns if name != "hit_counts"]
    counts = df.select(*keep, F.posexplode_outer("hit_counts").alias("index", "n_hits"))
    return counts.filter(F.col("n_hits") > 0).select(
        *keep,
        code_array()[F.col("index")].alias("segment_code"),
        F.col("n_hits").cast("bigint"),
    )


def _explode_by_code(
    df: DataFrame, keep: Sequence[str], get_text: Callable[[Column], Column]
) -> DataFrame:
    """Split each report's ``hits`` by code, so that a hit's index gives its order_in_segment."""
    codes = F.array_distinct(
        F.transform("hits", lambda hit: extract_segment_code(get_text(hit)))
    )
    groups = F.transform(
        codes, lambda code: F.filter("hits", lambda hit: get_text(hit).startswith(code))
    )
    return df.select(*keep, F.explode(groups).alias("hits"))


def _explode_by_hit(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Wrap in concat: for a bare column, Spark infers a size filter that re-runs the text search.
    hits = F.concat(F.col("hits"))
    return df.select(*keep, F.posexplode(hits).alias("index", "hit"))


def _hit_key_columns(hit_text: Column) -> tuple[Column, Column]:
    return (
        extract_segment_code(hit_text).alias("segment_code"),
        (F.col("index") + 1).cast("bigint").alias("order_in_segment"),
    )

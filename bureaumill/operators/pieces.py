"""Split texts that contain multiple concatenated reports into individual reports.

This prevents segments from another request from being stored under the wrong report id.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.arrays import running_sum
from bureaumill.functions.text import slice_text, strip
from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.layouts.header import BODY_START, HEADER_FIELDS
from bureaumill.layouts.profiles import PIECE_FIELDS
from bureaumill.operators.reports import TEXT, body, filter_valid_reports

OWN = "own"
FOREIGN = "foreign"
NO_HEADER = "no_header"

_FIELDS = {field.name: field for field in HEADER_FIELDS}
# The two record codes distinguish a real header from an incidental match of the start marker.
_HEADER_MARKS = {
    0: f"{BODY_START} ",
    _FIELDS["record_code_ss"].start: "SS",
    _FIELDS["record_code_so"].start: "SO",
}
_HEADER_START = "(?s)" + "".join(
    f"(?=.{{{offset}}}{marker})" for offset, marker in _HEADER_MARKS.items()
)


def split_into_pieces(deliveries: DataFrame) -> DataFrame:
    """Return one delivery row per header in each report body, with the text up to the next header.

    A piece is ``own`` if its customer reference matches that of the report's first piece, and
    ``foreign`` otherwise. Text before the first header is dropped. A body with no header becomes a
    single piece with status ``no_header``. No shuffle is required.
    """
    pieces = F.inline(apply_with_single_eval(_split_text, body()))
    pieces_df = filter_valid_reports(deliveries).select(
        *deliveries.drop(TEXT).columns, pieces
    )
    return pieces_df.select(
        *deliveries.columns, *(field.name for field in PIECE_FIELDS)
    )


def find_unmatched_pieces(deliveries: DataFrame) -> DataFrame:
    """Return pieces whose status is not ``own``, splitting only texts that could contain one."""
    return split_into_pieces(
        deliveries.filter(~apply_with_single_eval(_has_single_header, body()))
    ).filter(~is_own_piece())


def is_own_piece() -> Column:
    """Return whether a piece belongs to the report it was delivered in."""
    return F.col("status") == OWN


def _split_text(text: Column) -> Column:
    single_piece = F.array(_make_piece(text, F.lit(1), F.lit(0), F.lit(OWN)))
    # Prepend a space so the split always produces a leading part before the first header.
    parts = F.split(F.concat(F.lit(" "), text), _HEADER_START)
    return F.when(_has_single_header(text), single_piece).otherwise(
        apply_with_single_eval(_classify_pieces, parts)
    )


def _has_single_header(text: Column) -> Column:
    """Return whether a body starts with its only possible header and so needs no regex split."""
    marker_checks = (
        slice_text(text, offset, offset + len(marker)) == marker
        for offset, marker in _HEADER_MARKS.items()
    )
    remainder = F.substr(text.cast("binary"), F.lit(2)).cast("string")
    return reduce(operator.and_, marker_checks) & ~remainder.contains(_HEADER_MARKS[0])


def _extract_reference_no(piece: Column) -> Column:
    field = _FIELDS["customer_reference_no"]
    return strip(slice_text(piece, field.start, field.end))


def _make_piece(
    text: Column, piece_no: Column, start_offset: Column, status: Column
) -> Column:
    return F.struct(
        text.alias(TEXT),
        piece_no.cast("bigint").alias("piece_no"),
        start_offset.cast("bigint").alias("start_offset"),
        _extract_reference_no(text).alias("reference_no"),
        status.alias("status"),
    )


def _classify_pieces(parts: Column) -> Column:
    def classify_piece(previous_end: Column, index: Column) -> Column:
        text = parts[index + 1]
        status = F.when(
            _extract_reference_no(text) == _extract_reference_no(parts[1]), OWN
        ).otherwise(FOREIGN)
        return _make_piece(text, index + 1, previous_end - 1, status)

    end_offsets = running_sum(F.transform(parts, lambda part: F.length(part)))
    headerless_piece = _make_piece(
        F.substr(parts[0], F.lit(2)), F.lit(1), F.lit(0), F.lit(NO_HEADER)
    )
    pieces = F.transform(F.slice(end_offsets, 1, F.size(parts) - 1), classify_piece)
    return F.when(F.size(parts) > 1, pieces).otherwise(F.array(headerless_piece))

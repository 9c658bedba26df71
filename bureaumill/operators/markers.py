"""Find segment markers in a report body.

A marker is a two-character code followed by a space; most codes also need a leading space. Each
code is matched independently, left to right and without overlap, so ``" CA CA "`` has one hit (the
two markers share a space) while ``" CA FA "`` has two.

One regular expression reproduces all those separate searches in a single pass over the text, which
is several times faster than one pass per code.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bureaumill.functions.arrays import running_sum
from bureaumill.layouts.segments import SEGMENTS, Segment

MARKER_LENGTH = 3
# A plain substring search is about ten times faster than the regex, but needs one pass per code.
_MAX_CODES_TO_PRECHECK = 6


def may_have_hit(text: Column, codes: Sequence[str]) -> Column:
    """Return a cheap prefilter for texts with a hit of any given code, with no false negatives."""
    if len(codes) > _MAX_CODES_TO_PRECHECK:
        return F.lit(True)
    return reduce(operator.or_, (text.contains(f"{code} ") for code in codes))


def hit_markers(body: Column, codes: Sequence[str]) -> Column:
    """Extract the code and trailing space of each hit, ordered by position."""
    return F.regexp_extract_all(body, F.lit(_marker_pattern(codes)), 0)


def hit_texts(
    body: Column, codes: Sequence[str], segments: Mapping[str, Segment] = SEGMENTS
) -> Column:
    """Extract each hit's text from its code to the end of its last field, ordered by position.

    A lookahead captures the text without consuming it, so overlapping hits are still found.
    """
    marker = _marker_pattern(codes, segments)
    lookahead = _segment_lookahead_pattern(codes, segments)
    pattern = f"{marker}(?<={lookahead}.{{{MARKER_LENGTH}}})"
    return F.regexp_extract_all(body, F.lit(pattern), 2)


def hidden_texts(body: Column) -> Column:
    """Extract segment texts whose code needs a leading space but follows other whitespace."""
    anchored = [code for code, segment in SEGMENTS.items() if segment.anchored]
    return F.regexp_extract_all(
        body, F.lit(rf"(?sU)[^\S ]{_segment_lookahead_pattern(anchored)}"), 1
    )


def unmatched_texts(text: Column) -> Column:
    """Return the substrings that remain after removing known segments from left to right."""
    suffixes = (
        f"(?<={code} ).{{0,{segment.width - MARKER_LENGTH}}}+"
        for code, segment in SEGMENTS.items()
    )
    return F.split(text, f"{_marker_pattern(list(SEGMENTS))}(?:{'|'.join(suffixes)})")


def hit_strides(body: Column, codes: Sequence[str]) -> Column:
    """Return the successive distances between the body's start, each hit, and the body's end."""
    between_markers = F.split(body, _marker_pattern(codes))
    return F.transform(
        between_markers,
        lambda text, index: F.length(text)
        + F.when(index > 0, MARKER_LENGTH).otherwise(0),
    )


def hit_offsets(strides: Column) -> Column:
    """Compute each hit's start offset from the result of :func:`hit_strides`."""
    return F.slice(running_sum(strides), 1, F.size(strides) - 1)


def _segment_lookahead_pattern(
    codes: Sequence[str], segments: Mapping[str, Segment] = SEGMENTS
) -> str:
    """Build a lookahead that captures the segment starting at the current position."""
    patterns = (
        f"{code} .{{0,{segments[code].width - MARKER_LENGTH}}}+" for code in codes
    )
    return f"(?=({'|'.join(patterns)}))"


def _marker_pattern(
    codes: Sequence[str], segments: Mapping[str, Segment] = SEGMENTS
) -> str:
    """Build a regex for each hit's code and trailing space. It has one internal capture group."""
    never_match = "(?!)"
    unanchored = (
        "|".join(code for code in codes if not segments[code].anchored) or never_match
    )
    anchored = (
        "|".join(code for code in codes if segments[code].anchored) or never_match
    )

    # The pattern starts with the cheapest check, since that runs at every position.
    first_chars, second_chars = (
        "".join(sorted(set(letters))) for letters in zip(*codes)
    )
    candidate = codes[0] if len(codes) == 1 else f"[{first_chars}][{second_chars}]"
    # Reject a match if the previous hit (ending at \G) has the same code and consumed the
    # leading space.
    no_overlap = r"(?<!(?=\1 \G).{6})"
    return f"(?s){candidate} (?:(?<=(?:{unanchored}) )|(?<= ({anchored}) ){no_overlap})"

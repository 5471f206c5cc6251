"""Find and replace text spans using built-in Spark functions.

A span is a struct of ``start``, ``rank``, ``end`` and ``kind``. Positions are zero-based code point
offsets, and the end is exclusive. Spans sort by their start, then by the rank of their detector.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from dishlake.functions.arrays import joined_range, prefix_scan
from dishlake.functions.evaluation import let


class Detector(NamedTuple):
    """A Java regex ``pattern`` and an ``accepts`` predicate that validates each match.

    The pattern must never match the empty string. Matches are leftmost and non-overlapping. A match
    that fails validation is dropped, and its text is not searched again. ``literal`` is a prefilter:
    every match must contain it, and texts without it are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: lit(True)
    literal: str = ""

    def matched_texts(self, text: Column) -> Column:
        """Return the text of every match, before validation."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return when(text.contains(self.literal), matches).otherwise(array())


def span(start: Column, rank: Column, end: Column, kind: Column) -> Column:
    fields = {"start": start, "rank": rank, "end": end, "kind": kind}
    return struct(*(value.alias(name) for name, value in fields.items()))


def find_matches(text: Column, detector: Detector) -> Column:
    """Return the valid matches as an array of ``start``, ``end`` and ``value`` structs."""

    def locate_matches(matches: Column) -> Column:
        def build_valid_matches(ends: Column) -> Column:
            def build_match(value: Column, i: Column) -> Column:
                end = get(ends, i + 1)
                start = end - length(value)
                return struct(
                    start.alias("start"), end.alias("end"), value.alias("value")
                )

            return F.filter(
                transform(matches, build_match),
                lambda match: detector.accepts(match.value),
            )

        # Spark does not expose match offsets, so derive them from the gap and match lengths.
        segment_lengths = zip_with(
            split(text, detector.pattern),
            matches,
            lambda gap, value: length(gap) + coalesce(length(value), lit(0)),
        )
        has_valid_match = exists(matches, detector.accepts)
        valid_matches = let(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_valid_matches
        )
        return when(has_valid_match, valid_matches).otherwise(array())

    return let(detector.matched_texts(text), locate_matches)


def find_spans(
    text: Column,
    detectors: Sequence[Detector],
    conditions: Sequence[Column] | None = None,
) -> Column:
    """Return the sorted spans of all detectors, or of those whose ``conditions`` entry is true."""

    def detect_spans(rank: int, detector: Detector) -> Column:
        kind = lit(detector.kind)
        spans = transform(
            find_matches(text, detector),
            lambda match: span(match.start, lit(rank), match.end, kind),
        )
        return when(conditions[rank], spans).otherwise(array()) if conditions else spans

    return sort_array(
        concat(*(detect_spans(*ranked) for ranked in enumerate(detectors)))
    )


def placeholder(kind: Column, original: Column) -> Column:
    return concat(lit("["), upper(kind), lit("]"))


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column, Column], Column] = placeholder,
) -> Column:
    """Replace each of the sorted spans in the text with ``replacement(kind, original)``.

    Spans may overlap. A span fully covered by earlier spans gets no replacement of its own.
    """

    def rebuild_text(sorted_spans: Column, chars: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, i: Column) -> Column:
            new_text = replacement(
                current_span.kind,
                joined_range(chars, current_span.start, current_span.end),
            )
            prefix = joined_range(chars, get(max_ends, i), current_span.start)
            return when(current_span.end > get(max_ends, i), concat(prefix, new_text))

        suffix = joined_range(chars, element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans.end, lambda a, b: greatest(a, b))
        rebuilt = let(
            split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, chars, ends)
            ),
        )
        return when(size(sorted_spans) > 0, rebuilt).otherwise(text)

    return let(spans, apply_replacements)

"""Text spans as arrays of structs with ``start`` and ``end``, using built-in Spark expressions.

Offsets are zero-based and the end is exclusive. None of these functions shuffle, and their cost is
roughly linear in the text length and the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

# Number of context characters on each side of a match.
CONTEXT_LENGTH = 40


def let(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``; Spark otherwise recomputes it inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def running_sums(values: Column) -> Column:
    """Compute the prefix sums of an integer array, doubling the offset at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def get_steps(array: Column) -> Column:
        return F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))

    return let(values, lambda array: F.aggregate(get_steps(array), array, scan_step))


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must never match the empty string.

    Each match has ``start`` and ``end`` offsets in code points, and the matched ``value``.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(running_sums(strides), build_match)

    def locate_if_any(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any)


def with_context(text: Column, spans: Column) -> Column:
    """Add ``before`` and ``after`` context to each span. The context may overlap other spans."""
    size = F.lit(CONTEXT_LENGTH)

    def add_context(span: Column, blocks: Column) -> Column:
        def get_substring(start: Column, length: Column) -> Column:
            index = (start / size).cast("int")
            block_pair = F.concat_ws("", F.get(blocks, index), F.get(blocks, index + 1))
            return F.substr(block_pair, start % size + 1, length)

        before_length = F.least(span["start"], size)
        before = get_substring(span["start"] - before_length, before_length)
        after = get_substring(span["end"], size)
        return span.withField("before", before).withField("after", after)

    def add_context_if_any(bound_spans: Column) -> Column:
        # Split into blocks, since a substring of the full text would rescan it for every span.
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CONTEXT_LENGTH}}}"), 0)
        enriched_spans = let(
            blocks,
            lambda b: F.transform(bound_spans, lambda span: add_context(span, b)),
        )
        return F.when(F.size(bound_spans) > 0, enriched_spans).otherwise(F.array())

    return let(spans, add_context_if_any)


def merge_spans(spans: ColumnOrName) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them sorted by start."""

    def merge_boundaries(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda s, e: F.struct(s.alias("start"), e.alias("end")),
        )

    def sort_and_merge(bound_spans: Column) -> Column:
        starts = F.sort_array(bound_spans["start"])
        ends = F.sort_array(bound_spans["end"])
        return let(starts, lambda s: let(ends, lambda e: merge_boundaries(s, e)))

    return let(spans, sort_and_merge)


def redact_spans(
    text: ColumnOrName, spans: ColumnOrName, mask: str = "[REDACTED]"
) -> Column:
    """Merge ``spans`` and replace each resulting range with ``mask``. Null text stays null."""

    def redact(merged_spans: Column, chars: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.size(chars))
        segments = F.zip_with(starts, ends, lambda s, e: F.slice(chars, s + 1, e - s))
        return F.array_join(
            F.transform(segments, lambda segment: F.array_join(segment, "")), mask
        )

    def redact_if_any(merged_spans: Column) -> Column:
        return F.when(
            F.size(merged_spans) > 0,
            let(F.split(text, ""), lambda chars: redact(merged_spans, chars)),
        )

    return F.coalesce(let(merge_spans(spans), redact_if_any), text)


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans that have a ``kind`` as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")

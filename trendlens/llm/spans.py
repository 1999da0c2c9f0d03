"""Column expressions for text spans, stored as arrays of structs with a ``start`` and an exclusive ``end``.

Offsets are zero-based code point positions. Each expression operates on a single row and runs in near-linear time
in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_FENCE, _FENCE_STAND_IN = "\x00", "\x01"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(start: Column, end: Column, step: int = 1) -> Column:
    """Return a possibly empty array of the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(start < end, sequence(start, end - 1, lit(step))).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an inclusive prefix scan of an array (e.g. running sum or max), doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = indices(lit(0), ceil(log2(size(array) + 1)).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values.cast("array<int>"), scan)


def matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match control characters.

    Each match has a ``start``, an ``end``, a ``value``, and up to ``context_chars`` characters ``before`` and
    ``after`` it. Context is truncated at neighbouring matches.
    """
    delimited_text = regexp_replace(
        replace(text, lit(_FENCE), lit(_FENCE_STAND_IN)), pattern, f"{_FENCE}$0{_FENCE}"
    )

    def build_matches(segments: Column, ends: Column) -> Column:
        return transform(
            indices(lit(1), size(segments), 2),
            lambda i: struct(
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                segments[i].alias("value"),
                right(segments[i - 1], lit(context_chars)).alias("before"),
                left(segments[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    return let(
        split(delimited_text, _FENCE),
        lambda segments: let(
            prefix_scan(transform(segments, length), operator.add),
            lambda ends: build_matches(segments, ends),
        ),
    )


def _with_running_max_end(
    sorted_spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body`` with the sorted spans and the inclusive running maximum of their end offsets."""
    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest), lambda max_ends: body(spans, max_ends)
        ),
    )


def sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans by the columns that ``key`` returns for each span."""
    return sort_array(
        transform(spans, lambda span: struct(struct(*key(span)), span.alias("span")))
    )["span"]


def drop_nested_spans(spans: Column, is_exempt: Callable[[Column], Column]) -> Column:
    """Drop non-exempt spans nested in another span. For equal offsets, keep the exempt spans, or one if none is exempt."""
    return _with_running_max_end(
        sort_spans_by(
            spans, lambda span: [span["start"], -span["end"], ~is_exempt(span)]
        ),
        lambda sorted_spans, max_ends: F.filter(
            sorted_spans,
            lambda span, i: is_exempt(span)
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Other fields come from the earliest span, with ties going to the longest."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    return _with_running_max_end(
        sort_spans_by(spans, lambda span: [span["start"], -span["end"]]), merge_sorted
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Merge spans with :func:`merge_spans`, then replace each one in ``text`` with ``replacement(span)``."""

    def rebuild_text(characters: Column, merged_spans: Column) -> Column:
        def build_segment(i: Column) -> Column:
            start = coalesce(get(merged_spans, i - 1)["end"], lit(0))
            end = coalesce(get(merged_spans, i)["start"], size(characters))
            unchanged_chars = transform(
                indices(start, end), lambda position: characters[position]
            )
            return concat_ws(
                "",
                unchanged_chars,
                when(i < size(merged_spans), replacement(merged_spans[i])),
            )

        return array_join(
            transform(sequence(lit(0), size(merged_spans)), build_segment), ""
        )

    replaced_text = let(
        split(text, ""),
        lambda characters: let(
            merge_spans(spans),
            lambda merged_spans: rebuild_text(characters, merged_spans),
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)


def listing(spans: Column, kinds: Sequence[str]) -> Column:
    """Serialize spans as comma-separated ``kind:start:end`` entries, sorted by start and then by order in ``kinds``."""
    kind_order = F.array(*map(lit, kinds))
    sorted_spans = sort_spans_by(
        spans,
        lambda span: [
            span["start"],
            array_position(kind_order, span["kind"]),
            span["end"],
        ],
    )
    return array_join(
        transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )

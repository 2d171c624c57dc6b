"""Column expressions over the words and spans of a text, with near-linear cost in the text length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Java's UTF-32 decoder strips one leading byte order mark, so prepend one to every slice to preserve its content.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a plain expression into a lambda, where it would be re-evaluated for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running totals or maxima in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as an array of strings."""
    return regexp_extract_all(text, lit(pattern), 0)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return matches as structs of ``value``, ``start`` and ``end`` (zero-based code point offsets, end exclusive)."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(values, prefix_scan(segment_lengths, add), build_span)

    return bind(matches(text, pattern), with_offsets)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text. Spans are structs whose first fields are ``start`` and ``end``.

    ``replacement`` receives a span and the number of its code points not covered by an earlier span. Spans
    with no uncovered code points are skipped.
    """

    def assemble(utf32_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        # Slicing UTF-8 requires a scan from the start, whereas fixed-width UTF-32 allows random access.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            uncovered_length = span["end"] - greatest(span["start"], previous_end)
            return when(
                uncovered_length > 0,
                concat(
                    slice_text(previous_end, span["start"]),
                    replacement(span, uncovered_length),
                ),
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace_all(sorted_spans: Column) -> Column:
        ends = prefix_scan(transform(sorted_spans, lambda span: span["end"]), greatest)
        replaced = bind(
            encode(text, "UTF-32"),
            lambda utf32_bytes: bind(
                ends, lambda max_ends: assemble(utf32_bytes, sorted_spans, max_ends)
            ),
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    return bind(sort_array(spans), replace_all)

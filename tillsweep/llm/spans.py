"""Text spans: structs with a `kind` and code point offsets `start` and `end` (exclusive)."""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract_all,
    size,
    split,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tillsweep.llm.expressions import evaluate_once, make_struct, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value, before) for each leftmost non-overlapping match of a pattern.

    `before` is the text between the previous match and this one. Spark does not report match
    offsets, so they are computed as a running sum of the lengths of the matches and the gaps
    between them. The pattern must not match the empty string.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, add),
            lambda end, i: make_struct(
                start=end - length(values[i]), end=end, value=values[i], before=gaps[i]
            ),
        )

    def add_offsets_if_matched(values: Column) -> Column:
        with_offsets = evaluate_once(
            split(text, pattern), lambda gaps: add_offsets(values, gaps)
        )
        return when(size(values) > 0, with_offsets).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), add_offsets_if_matched
    )


def to_spans(regex_matches: Column, kind: str) -> Column:
    """Convert matches to (start, end, kind) structs, which sort by position."""
    return transform(
        regex_matches,
        lambda m: make_struct(start=m["start"], end=m["end"], kind=lit(kind)),
    )


def with_max_preceding_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add `reach`, the maximum end of all preceding spans.

    The sort is stable. A span is contained in another if its end is at most its `reach`.
    """

    def compare_spans(a: Column, b: Column) -> Column:
        return coalesce(nullif(a["start"] - b["start"], lit(0)), b["end"] - a["end"])

    def add_preceding_end(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            transform(sorted_spans, lambda span: span["end"]), greatest
        )
        preceding_ends = F.slice(concat(array(lit(0)), max_ends), 1, size(sorted_spans))
        return zip_with(
            sorted_spans, preceding_ends, lambda span, end: span.withField("reach", end)
        )

    return evaluate_once(array_sort(spans, compare_spans), add_preceding_end)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Nested spans get no placeholder of their own. Null texts and texts without spans are unchanged.
    """

    # UTF-32 has four bytes per code point, so a substring can be sliced without scanning up to it.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    def replace_spans(outer_spans: Column, utf32: Column) -> Column:
        parts = transform(
            outer_spans,
            lambda s: concat(
                slice_utf32(utf32, s["reach"], s["start"]),
                lit("["),
                upper(s["kind"]),
                lit("]"),
            ),
        )
        suffix = slice_utf32(utf32, element_at(outer_spans, -1)["end"], length(text))
        return concat(array_join(parts, ""), suffix)

    def replace_if_any(outer_spans: Column) -> Column:
        redacted = evaluate_once(
            encode(text, "UTF-32"), lambda utf32: replace_spans(outer_spans, utf32)
        )
        return when(size(outer_spans) > 0, redacted).otherwise(text)

    return evaluate_once(
        F.filter(with_max_preceding_end(spans), lambda s: s["end"] > s["reach"]),
        replace_if_any,
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    items = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(items, ",")

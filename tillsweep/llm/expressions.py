"""Column expressions that process a single text in near-linear time."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def coalesce_empty(name: str) -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the Unicode version."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hash_to_uniform(name: str) -> Column:
    """Hash a column to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(name) / 2.0**64 + 0.5


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array that appears in the query plan as a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    Spark would otherwise re-evaluate an expression referenced in a lambda for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    Each pass doubles the stride (Hillis-Steele), so n elements take log n passes. Appending to an
    accumulator would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return evaluate_once(values, scan)

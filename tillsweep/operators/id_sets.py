"""Set operations on sequential IDs, packed into bitmaps of 64-bit words.

Sequential IDs are dense and stored roughly in order, so packing them before the shuffle leaves
one row per 64 IDs, and all duplicates of an ID collapse into a single bit. Results are exact for
any IDs; sparse ones just compress less.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, lag_struct
from tillsweep.sources.scratch import materialize

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def anti_join_ids(df: DataFrame, known_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose ID is null or absent from `known_df`, using a low-shuffle anti join.

    Rows above the maximum known ID skip the join. For the rest only bitmaps are compared, and full
    rows are joined only to the few IDs found to be missing.
    """
    id_value = col(id_col)
    max_known_id = known_df.agg(F.max(id_col)).first()[0]
    if max_known_id is None:
        return df
    in_range_df = df.where(id_value <= max_known_id)
    missing_bits = col("offered").bitwiseAND(bitwise_not(coalesce("known", lit(0))))
    missing_bitmaps = materialize(
        _build_bitmaps(in_range_df, id_col, "offered")
        .join(_build_bitmaps(known_df, id_col, "known"), "word", "left")
        .select("word", missing_bits.alias("missing"))
        .where(col("missing") != 0)
    )
    unmatched_df = (
        lookup_join(
            in_range_df.withColumn("word", _word_index(id_value)),
            missing_bitmaps,
            "word",
        )
        .where(col("missing").bitwiseAND(_bit_mask(id_value)) != 0)
        .select(*df.columns)
    )
    return df.where(id_value.isNull() | (id_value > max_known_id)).unionByName(
        unmatched_df
    )


def find_id_gaps(df: DataFrame, id_col: str) -> DataFrame:
    """Return (gap_start, gap_end) for each maximal range of missing IDs between existing ones."""
    bits = col("bits")
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    runs = materialize(
        _build_bitmaps(df.where(isnotnull(id_col)), id_col, "bits")
        .select("word", run_starts.alias("starts"), run_ends.alias("ends"))
        .select(
            _decode_bitmap("starts").alias("first"),
            _decode_bitmap("ends").alias("last"),
        )
        .select(inline(arrays_zip("first", "last")))
    )
    return (
        OrderedGroups.of(runs, [], ["first"])
        .measure(before=lag_struct("last"))
        .rows.where(col("first") > col("before.last") + 1)
        .select(
            (col("before.last") + 1).alias("gap_start"),
            (col("first") - 1).alias("gap_end"),
        )
    )


def _word_index(id_value: Column) -> Column:
    return shiftright(id_value, _WORD_SHIFT)


def _bit_mask(id_value: Column) -> Column:
    offset = pmod(id_value, lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def _build_bitmaps(df: DataFrame, id_col: str, alias: str) -> DataFrame:
    id_value = col(id_col)
    return df.groupBy(_word_index(id_value).alias("word")).agg(
        bit_or(_bit_mask(id_value)).alias(alias)
    )


def _decode_bitmap(bitmap_col: str) -> Column:
    """Return the IDs set in `bitmap_col` for the row's `word` index, in ascending order."""
    offsets = sequence(lit(0), lit(_WORD_BITS - 1))
    set_offsets = F.filter(offsets, lambda offset: bit_get(bitmap_col, offset) == 1)
    return transform(
        set_offsets, lambda offset: shiftleft("word", _WORD_SHIFT) + offset
    )

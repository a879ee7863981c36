"""Find all frequent phrases using dynamic itemset counting (Brin et al. 1997).

The corpus is split into shards that are scanned round-robin. Single words are counted from the
start. After each shard, a longer phrase becomes active if both of its subphrases (dropping the
first or the last word) have reached the threshold. Phrases of all lengths are therefore counted in
the same scan, and each stays active until it has been counted once in every shard.

Most candidates are infrequent, so their text is never materialized. Each phrase hashes to a
one-byte counter in a distributed table that grows with the corpus, and a broadcast bitmap of
bounded size tells tasks which counters have reached the threshold. Hash collisions on a counter or
a bit can only overestimate a frequency. Candidates that reach the threshold are recounted exactly,
so collisions add work but never change the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zip_with

from tillsweep.llm.word_blocks import WordBlock, build_word_blocks
from tillsweep.sources.scratch import (
    freeing_shuffles,
    materialize_and_clean_up,
    materialize_with_metrics,
    rolling_table,
)

_PAGE_BITS = 17
_PAGE = 1 << _PAGE_BITS
_COUNTER_MAX = 255
# Size the table so that one increment per corpus word brings the average counter to this fraction
# of the threshold.
_LOAD_FACTOR = 1 / 8
# Counter status flags: the low byte marks a counter that has reached the threshold, and the high
# byte one that had already reached it at this shard's previous scan. A phrase's status is the
# minimum over its subphrases, and the phrase is counted only if that is `_NEW`.
_NEW, _OLD = 0x001, 0x101
_COUNTERS_SCHEMA = "page bigint, counters binary, reached binary"


@dataclass(frozen=True)
class Counting:
    """Settings for finding phrases of up to `longest` words with at least `min_count` occurrences.

    The other settings affect performance only. The bitmap has at most `bitmap_pages` pages of
    16 KB. As it saturates, fewer candidates are pruned, until eventually every phrase is counted.
    """

    min_count: int = 30
    longest: int = 4
    n_shards: int = 3
    block_bytes: int = 6 * 2**20
    bitmap_pages: int = 2048

    def __post_init__(self):
        if min(self.min_count, self.longest, self.n_shards, self.bitmap_pages) < 1:
            raise ValueError("all settings must be positive")


def count_frequent_phrases(
    documents: DataFrame, counting: Counting = Counting()
) -> DataFrame:
    """Return (lang, phrase, count) for every frequent phrase, including single words.

    A phrase's words are joined by single spaces. Every occurrence within a piece of text is
    counted, including overlapping ones and those in duplicate rows. The empty phrase occurs once
    per word, so its count is the language's total word count. Only `lang` and `text` are read; see
    `build_word_blocks`.
    """
    with freeing_shuffles(documents.sparkSession):
        return materialize_and_clean_up(
            lambda: _count_frequent_phrases(documents, counting)
        )


def _count_frequent_phrases(documents: DataFrame, counting: Counting) -> DataFrame:
    encoded = build_word_blocks(documents, counting.n_shards, counting.block_bytes)
    materialized, metrics = materialize_with_metrics(
        encoded, partition_by=["shard"], n_words=F.sum("n_words")
    )
    hashes = zip_with("langs", "words", lambda lang, word: xxhash64(lang, word))
    blocks = materialized.withColumn("hashes", hashes)
    threshold = min(counting.min_count, _COUNTER_MAX)
    n_pages = math.ceil((metrics["n_words"] or 1) / (_LOAD_FACTOR * threshold * _PAGE))
    table = _Table(
        n_pages, min(n_pages, counting.bitmap_pages), threshold, counting.longest
    )

    bitmap = _count_in_cycles(blocks, table, counting.n_shards)
    status_flags = documents.sparkSession.sparkContext.broadcast(
        bitmap.astype(np.uint16)
    )
    counts = table.spell_out(blocks, status_flags).groupBy("lang", "phrase")
    return counts.agg(F.sum("count").alias("count")).where(
        col("count") >= counting.min_count
    )


def _count_in_cycles(blocks: DataFrame, table: "_Table", n_shards: int) -> np.ndarray:
    """Scan the shards round-robin until no phrase is active, and return the final bitmap.

    Each scan counts only the phrases activated since that shard's previous scan, so every phrase is
    counted once per shard. A frequent phrase of n words is fully counted within n cycles.
    """
    sc = blocks.sparkSession.sparkContext
    counters = None
    bitmap = np.zeros(table.bitmap_pages * _PAGE // 8, np.uint8)
    prev_bitmaps = [bitmap] * n_shards
    with rolling_table() as checkpoint:
        for step in range(table.longest * n_shards):
            cycle, shard = divmod(step, n_shards)
            if cycle and np.array_equal(bitmap, prev_bitmaps[shard]):
                break
            status_flags = sc.broadcast(
                bitmap | prev_bitmaps[shard].astype(np.uint16) << 8
            )
            prev_bitmaps[shard] = bitmap
            partial_counts = table.tally(
                blocks.where(col("shard") == shard), status_flags, cycle + 1
            )
            counters = checkpoint(table.add(counters, partial_counts))
            status_flags.destroy()
            bitmap = table.bitmap(counters)
    return bitmap


@dataclass(frozen=True)
class _Table:
    """Layout of the hashed counter table, which is stored and shuffled as one row per page."""

    n_pages: int
    bitmap_pages: int
    threshold: int
    longest: int

    def tally(
        self, blocks: DataFrame, status_flags: Broadcast, min_length: int
    ) -> DataFrame:
        """Count each block's active phrases as (page, tallies), packed four bytes per counter."""

        def count_active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, block in _iter_blocks(batches):
                active_slots = [
                    slots[status == _NEW]
                    for length, _, slots, status, _ in self._walk(
                        row, block, status_flags.value
                    )
                    if length >= min_length
                ]
                slots, counts = np.unique(
                    np.concatenate(active_slots), return_counts=True
                )
                entries = (slots % _PAGE << 8).astype("<u4") | counts.clip(
                    max=_COUNTER_MAX
                ).astype("<u4")
                pages, page_starts = np.unique(slots >> _PAGE_BITS, return_index=True)
                packed = [part.tobytes() for part in np.split(entries, page_starts)[1:]]
                columns = [pages.astype(np.int64), pa.array(packed, pa.binary())]
                yield pa.record_batch(columns, ["page", "tallies"])

        projected = blocks.select("n_words", "codes", "hashes")
        return projected.mapInArrow(count_active, "page bigint, tallies binary")

    def add(self, counters: DataFrame | None, partial_counts: DataFrame) -> DataFrame:
        """Merge partial counts into the counter pages and flag the counters at the threshold."""

        def merge_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(_PAGE)
            for batch in batches:
                entries = np.frombuffer(
                    b"".join(batch["tallies"].drop_null().to_pylist()), "<u4"
                )
                totals += np.bincount(entries >> 8, entries & _COUNTER_MAX, _PAGE)
                for prev_counters in batch["counters"].drop_null().to_pylist():
                    totals += np.frombuffer(prev_counters, np.uint8)
            capped = totals.clip(max=self.threshold).astype(np.uint8)
            bits = np.packbits(capped == self.threshold, bitorder="little")
            columns = [batch["page"][:1], [capped.tobytes()], [bits.tobytes()]]
            yield pa.record_batch(columns, ["page", "counters", "reached"])

        rows = partial_counts.withColumn("counters", lit(None).cast("binary"))
        if counters is not None:
            rows = rows.unionByName(counters.drop("reached"), allowMissingColumns=True)
        return rows.groupBy("page").applyInArrow(merge_page, _COUNTERS_SCHEMA)

    def bitmap(self, counters: DataFrame) -> np.ndarray:
        """Collect the bitmap of counters that have reached the threshold.

        If the table has more pages than the bitmap, the executors first combine them with a
        bitwise OR, grouping by page number modulo `bitmap_pages`.
        """

        def merge_bitmaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(_PAGE // 8, np.uint8)
            for batch in batches:
                for page_bits in batch["reached"].to_pylist():
                    bits |= np.frombuffer(page_bits, np.uint8)
            yield pa.record_batch(
                [batch["page"][:1], [bits.tobytes()]], ["page", "reached"]
            )

        pages = counters.select(
            (col("page") % self.bitmap_pages).alias("page"), "reached"
        )
        if self.n_pages > self.bitmap_pages:
            pages = pages.groupBy("page").applyInArrow(merge_bitmaps, pages.schema)
        bitmap = np.zeros((self.bitmap_pages, _PAGE // 8), np.uint8)
        for page, page_bits in pages.collect():
            bitmap[page] = np.frombuffer(page_bits, np.uint8)
        return bitmap.ravel()

    def spell_out(self, blocks: DataFrame, status_flags: Broadcast) -> DataFrame:
        """Return exact per-block (lang, phrase, count) rows for candidates at the threshold."""

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            names = ["lang", "phrase", "count"]
            for row, block in _iter_blocks(batches):
                langs, words = row["langs"][0].values, row["words"][0].values
                word_counts = pa.table({"lang": langs, "n": np.bincount(block.codes)})
                word_counts = word_counts.group_by("lang", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                empty_phrases = pa.array([""] * len(word_counts))
                yield from pa.table(
                    [word_counts["lang"], empty_phrases, word_counts["n_sum"]], names
                ).to_batches()
                for length, starts, _, _, at_threshold in self._walk(
                    row, block, status_flags.value
                ):
                    starts, word_cols = starts[at_threshold], list(
                        map(str, range(length))
                    )
                    codes = pa.table(
                        [block.codes[starts + i] for i in range(length)], word_cols
                    )
                    counts = codes.group_by(word_cols, use_threads=False).aggregate(
                        [([], "count_all")]
                    )
                    phrase_words = (words.take(counts[name]) for name in word_cols)
                    phrases = pc.binary_join_element_wise(*phrase_words, " ")
                    columns = [langs.take(counts["0"]), phrases, counts["count_all"]]
                    yield from pa.table(columns, names).to_batches()

        return blocks.mapInArrow(
            count_candidates, "lang string, phrase string, count bigint"
        )

    def _walk(
        self, row: pa.RecordBatch, block: WordBlock, status_flags: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the occurrences of all phrases activated so far, one tuple per phrase length.

        Each tuple holds the length, start positions, counter slots, statuses and a mask of the
        occurrences whose own counter has reached the threshold.
        """
        word_hashes = row["hashes"][0].values.to_numpy().view(np.uint64)[block.codes]
        starts = np.arange(len(word_hashes), dtype=np.int32)
        hashes = word_hashes
        status = np.full(len(word_hashes), _NEW, np.uint16)
        for length in range(1, self.longest + 1):
            slots = _remainder(hashes, self.n_pages * _PAGE).view(np.int64)
            bit_indices = _remainder(slots, self.bitmap_pages * _PAGE)
            counter_status = (
                status_flags[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint16)
                & _OLD
            )
            yield length, starts, slots, status, counter_status != 0
            counter_status = (
                np.minimum(counter_status, status) if length > 1 else counter_status
            )
            status = np.minimum(counter_status[:-1], counter_status[1:])
            is_adjacent = (np.diff(starts) == 1) & ~block.ends_piece[starts[:-1]]
            extendable = np.flatnonzero(is_adjacent & (status != 0))
            starts = starts[extendable]
            status = status[extendable]
            hashes = hashes[extendable] * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 29 ^ word_hashes[starts + length]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordBlock]]:
    for batch in batches:
        for row in (batch[i : i + 1] for i in range(len(batch))):
            yield row, WordBlock.unpack(
                row["codes"][0].as_buffer(), row["n_words"][0].as_py()
            )


def _remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` via division by a constant, which is several times faster in NumPy."""
    return values - values // divisor * divisor

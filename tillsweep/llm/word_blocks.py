"""Tokenise texts once into compact dictionary-encoded blocks that can be scanned many times."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillsweep.llm.batches import slice_by_size
from tillsweep.llm.expressions import coalesce_empty

UNDETERMINED_LANG = "und"
# Word delimiters, and delimiters that also end a segment ("piece"). Phrases never span segments.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"

_LETTER, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if b in BREAKS else _BLANK if b in BLANKS else _LETTER for b in range(256)
)
_BLOCK_SCHEMA = (
    "n_words bigint, langs array<string>, words array<string>, codes binary, shard int"
)


@dataclass(frozen=True)
class WordBlock:
    """Each token's index in the block's vocabulary, and whether the token ends a segment."""

    codes: np.ndarray
    ends_piece: np.ndarray

    def pack(self) -> bytes:
        flagged_codes = (2 * self.codes + self.ends_piece).astype("<u4")
        # Split into byte planes, because bytes of equal significance compress best together.
        return pa.compress(
            flagged_codes.view(np.uint8).reshape(-1, 4).T.tobytes(),
            "zstd",
            asbytes=True,
        )

    @classmethod
    def unpack(cls, packed: pa.Buffer, n_words: int) -> Self:
        byte_planes = np.frombuffer(
            pa.decompress(packed, 4 * n_words, "zstd"), np.uint8
        )
        flagged_codes = np.stack(np.split(byte_planes, 4), axis=1).view("<u4").ravel()
        return cls(flagged_codes >> 1, (flagged_codes & 1).astype(bool))


def build_word_blocks(
    documents: DataFrame, n_shards: int, block_bytes: int
) -> DataFrame:
    """Encode whole texts into (n_words, langs, words, codes, shard) blocks, sharded by text hash.

    A block's vocabulary is its distinct pairs of `langs` and `words`, and `codes` is a packed
    `WordBlock`. Only ASCII letters are lower-cased. A null text is treated as empty and a null
    lang as `und`. No shuffle is needed.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(n_shards):
                shard_batch = batch.filter(batch["shard"].to_numpy() == shard)
                for block_slice in slice_by_size(
                    shard_batch["text"], block_bytes, len(shard_batch)
                ):
                    yield from _encode(shard_batch[block_slice], shard)

    return documents.select(
        coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang"),
        coalesce_empty("text").alias("text"),
        pmod(xxhash64("text"), n_shards).alias("shard"),
    ).mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _encode(documents: pa.RecordBatch, shard: int) -> Iterator[pa.RecordBatch]:
    texts = documents["text"].cast(pa.large_binary()).to_pylist()
    joined = b".".join([*texts, b""]).lower()
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    is_letter = byte_classes == _LETTER
    starts, ends = (
        np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T.copy()
    )
    if not len(starts):
        return
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, BLANKS + BREAKS)),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()

    ends_piece = np.zeros(len(starts), bool)
    ends_piece[np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK)) - 1] = (
        True
    )
    langs = documents["lang"].dictionary_encode()
    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    token_lang_ids = np.repeat(
        langs.indices.to_numpy(), np.diff(cumulative_word_counts, prepend=0)
    )
    pair_keys = (
        words.indices.to_numpy().astype(np.int64) * len(langs.dictionary)
        + token_lang_ids
    )
    encoded_pairs = pa.array(pair_keys).dictionary_encode()
    vocab_word_ids, vocab_lang_ids = np.divmod(
        encoded_pairs.dictionary.to_numpy(), len(langs.dictionary)
    )

    def to_list_array(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values.cast(pa.string()))

    yield pa.record_batch(
        {
            "n_words": [len(starts)],
            "langs": to_list_array(langs.dictionary.take(vocab_lang_ids)),
            "words": to_list_array(words.dictionary.take(vocab_word_ids)),
            "codes": [WordBlock(encoded_pairs.indices.to_numpy(), ends_piece).pack()],
            "shard": pa.array([shard], pa.int32()),
        }
    )

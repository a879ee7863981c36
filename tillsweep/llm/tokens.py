"""Tokenize text with a `tokenizers` file, packing the token ids as little-endian uint32."""

import os
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillsweep.llm.batches import slice_by_size

ID_BYTES = 4
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_SLICE_BYTES = 8 * 2**20
_CACHE_BYTES = 16 * 2**20
# Letters below U+2000 except Hangul jamo. No two compose, so each can be normalized independently.
_LETTERS = [
    c for c in map(chr, [*range(0x1100), *range(0x1200, 0x2000)]) if c.isalpha()
]
_PROBE_TEXT = " It's  NOT unbelievable,\tis it?!\r\nÉtés 2024\v(x\u0301 \u0301)\fend. "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition that is serialized with each task, so executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load the tokenizer at `path`, defaulting to the word-level one in TOKENIZER_DIR."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8")
        )

    def ids(self, text: Column) -> Column:
        """Return the token ids of the full text, adding no special tokens. A null text has no ids.

        If the tokenizer folds case and encodes words independently, it runs only on uncached words.
        """

        @arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _get_encode_fn(self.definition)
            for texts in batches:
                for batch_slice in slice_by_size(texts, _SLICE_BYTES, len(texts)):
                    yield encode(texts[batch_slice].fill_null(""))

        return token_ids(text)


@lru_cache(maxsize=1)
def _get_encode_fn(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return the text-to-ids function. Each worker reuses it, and its word cache, across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    cache = _WordTokenCache(tokenizer)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_texts = pa.array([_PROBE_TEXT, *added_tokens])
    can_encode_by_word = cache.encode_words(probe_texts) == cache.encode_whole(
        probe_texts
    )
    return cache.encode_words if can_encode_by_word else cache.encode_whole


class _WordTokenCache:
    """Cache of token ids by word; words are encoded on a cache miss.

    Normalization and pre-tokenization cost several times as much as the merge step. Each letter's
    normalized form is therefore precomputed, and all-letter words go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        normalized_letters = ((c, "".join(self._split(c))) for c in _LETTERS)
        self.spelling = {
            ord(c): s
            for c, s in normalized_letters
            if self._split(f"a{c}a") == [f"a{s}a"]
        }
        self.letters = "".join(map(chr, self.spelling))
        self.marks = "".join(
            c for c in string.punctuation if self._split(f"a{c}") == ["a", c]
        )

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode, texts.to_pylist()), pa.binary())

    def encode_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stems, suffixes = self._stems_and_tails(words.dictionary.cast(pa.string()))
        part_ids = self._ids_of(pa.concat_arrays([stems, suffixes]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _stems_and_tails(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split words into letters and trailing punctuation. Words of any other form stay whole."""
        suffixes = pc.utf8_ltrim(words, self.letters)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, self.marks), "")
        stems = pc.ascii_lower(pc.ascii_rtrim(words, self.marks))
        return pc.if_else(is_splittable, stems, words), pc.if_else(
            is_splittable, suffixes, ""
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half.
        while self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            half = len(self.words) // 2
            self.words, self.ids = self.words[:half], self.ids[:half]
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self._encode_new(dict_encoded.dictionary[num_cached:])]
        )
        self.words, self.ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        only_letters = pc.equal(pc.utf8_ltrim(words, self.letters), "")
        pairs = zip(
            *(values.to_numpy(zero_copy_only=False) for values in (words, only_letters))
        )
        ids = [
            self._merge(word) if word and is_alpha else self._encode(word)
            for word, is_alpha in pairs
        ]
        return pa.array(ids, pa.binary())

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _merge(self, word: str) -> bytes:
        normalized = word if word.isascii() else word.translate(self.spelling)
        return _pack_token_ids([token.id for token in self.merge(normalized)])

    def _encode(self, text: str) -> bytes:
        return _pack_token_ids(
            self.tokenizer.encode(text, add_special_tokens=False).ids
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

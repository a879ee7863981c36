"""SentencePiece encoding and decoding, with a streaming Viterbi search as the encoder.

The search keeps only the positions where a piece could still start, so their number is bounded by
the byte length of the longest piece. Once the best paths to all of them converge, later text cannot
change the shared prefix, so its ids are committed and its backpointers discarded.

A unigram model assigns a cost to each piece. A BPE model assigns a cost to each transition between
pieces: zero if running BPE on their concatenated text yields the same two pieces, and infinite
otherwise. The only zero-cost path is then the BPE encoding of the whole text (Berglund and van der
Merwe 2023).

Each task splits its texts at positions that no piece can span, producing independent segments
("lanes") that are searched in one vectorized pass. A long segment with no split point, such as a
single repeated character, is searched separately.
"""

import math
import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, lit

from tillsweep.llm.batches import slice_by_size

DEFAULT_MODEL = "piece_bpe_32k.model"
_SLICE_BYTES = 1 << 20
_LANE_BYTES, _LONGEST_LANE = 144, 320
_STEPS_PER_COMMIT = 32
# Terminates each text. This byte never occurs in valid UTF-8, so no text piece contains it.
_SEPARATOR = b"\xff"
# A search key packs an integer cost into the high bits and the piece index into the low bits, so a
# single minimum yields both.
_COST_UNIT, _PIECE_BITS = 2.0**-20, 22
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_MEMO_BITS = 22
_MEMO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """The decoded bytes of each token id, and the log-probabilities of the ids used for encoding.

    A BPE model also has `merge_ranks`, where pieces with a lower rank are merged first.
    """

    surfaces: tuple[bytes, ...]
    scores: dict[int, float]
    unknown_id: int
    prefix: bytes
    merge_ranks: dict[str, float] | None = None

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a lossless model, meaning one with byte fallback and no text normalisation.

        Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory. A model whose scores are all
        integers is treated as BPE. User-defined symbols get no precedence over other pieces.
        """
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_proto=path.read_bytes())
        ids = range(model.get_piece_size())
        byte_fallback = {
            i: bytes.fromhex(model.id_to_piece(i)[3:5]) for i in ids if model.is_byte(i)
        }
        probe = "Ａ  ﬁ\tB "
        prefix, matched, suffix = (
            model.normalize(probe).replace("▁", " ").partition(probe)
        )
        if len(byte_fallback) < 256 or not matched or suffix:
            raise ValueError(f"{path} normalises text or lacks byte fallback")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = {
            i: model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        texts = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in scores}
        surfaces = (
            texts.get(i) or byte_fallback.get(i) or model.decode([i]).encode()
            for i in ids
        )
        ranks = None
        if all(score.is_integer() for score in scores.values()):
            ranks = {texts[i].decode(): -score for i, score in scores.items()}
            scores = dict.fromkeys(scores, 0.0)
        # Penalise an out-of-vocabulary character only once, on its leading byte.
        penalty = min(scores.values()) - 10
        scores |= {
            i: 0.0 if byte[0] >> 6 == 2 else penalty
            for i, byte in byte_fallback.items()
        }
        return cls(tuple(surfaces), scores, model.unk_id(), prefix.encode(), ranks)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_tokens, round_trip) without a shuffle.

    `round_trip` is true if the ids decode back to the original text. A null text gives null ids and
    an empty text gives an empty array; both have 0 tokens. Ties between equally likely paths go to
    the longer final piece. Control strings and the whitespace marker ▁ in the input are
    treated as ordinary text. Duplicate rows are kept, and other columns are ignored.
    """

    @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamingViterbi(vocabulary)
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for row_slice in slice_by_size(batch, _SLICE_BYTES, max_rows=len(batch)):
                ids = encoder.encode(batch[row_slice])
                round_trip = pc.equal(decoder.decode(ids), batch[row_slice]).fill_null(
                    True
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    encoded = documents.select("doc_id", encode("text").alias("encoded"))
    n_tokens = coalesce(array_size("encoded.ids"), lit(0)).cast("bigint")
    return encoded.select(
        "doc_id", "encoded.ids", n_tokens.alias("n_tokens"), "encoded.round_trip"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` and return (doc_id, text). A null array gives a null text.

    Control ids produce no text, null or out-of-range ids decode to the model's unknown token, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(vocabulary).decode, batches)

    return encoded.select("doc_id", decode("ids").alias("text"))


class StreamingViterbi:
    """Encoder that finds the lowest-cost segmentation of each text into pieces.

    `peak_pending` records the maximum number of backpointers buffered for any one lane.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.prefix = vocabulary.prefix
        self.peak_pending = 0
        # If two ids have the same bytes, keep the higher-scoring one. Index pieces longest first.
        ids_by_score = sorted(vocabulary.scores, key=vocabulary.scores.get)
        surface_to_id = {vocabulary.surfaces[i]: i for i in ids_by_score}
        surfaces = sorted(surface_to_id, key=len, reverse=True)
        self.ids = np.array([surface_to_id[surface] for surface in surfaces], np.int32)
        self.lengths = np.array([len(surface) for surface in surfaces])
        costs = np.array(
            [round(-vocabulary.scores[i] / _COST_UNIT) for i in self.ids.tolist()]
        )
        self.keys = costs << _PIECE_BITS | np.arange(len(surfaces))
        self.separator = surfaces.index(_SEPARATOR)
        self.matcher = _AhoCorasickMatcher(surfaces)
        self.merges = vocabulary.merge_ranks and _BpeMergeCache(
            surfaces, vocabulary.merge_ranks
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        rows = [
            (self.prefix + text if text else b"") + _SEPARATOR for text in raw_texts
        ]
        data = np.frombuffer(b"".join(rows), np.uint8)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_points = np.flatnonzero(~self.matcher.spanned[byte_pairs]) + 1
        starts = np.append(
            0, split_points[np.diff(split_points // _LANE_BYTES, prepend=0) > 0]
        )
        sizes = np.diff(starts, append=len(data))
        long_lanes, short_lanes = np.split(
            np.argsort(-sizes), [np.count_nonzero(sizes > _LONGEST_LANE)]
        )
        id_at_end = self._search_together(data, starts[short_lanes], sizes[short_lanes])
        for start, end in zip(
            starts[long_lanes], starts[long_lanes] + sizes[long_lanes]
        ):
            self._search_alone(data[start:end].tobytes(), id_at_end[start:end])
        separators = np.cumsum([len(row) for row in rows]) - 1
        id_at_end[separators] = -1
        piece_ends = np.flatnonzero(id_at_end >= 0)
        offsets = np.append(0, np.searchsorted(piece_ends, separators)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, id_at_end[piece_ends], mask=texts.is_null()
        )

    def _search_alone(self, data: bytes, id_at_end: np.ndarray) -> None:
        """Search a single lane, writing each piece's id to `id_at_end` at the piece's last byte."""
        matcher = self.matcher
        lengths = memoryview(self.lengths)
        keys = memoryview(self.keys)
        transitions, longest_match, next_match = map(
            memoryview, (matcher.moves, matcher.longest, matcher.shorter)
        )
        is_barred = (
            lru_cache(1 << 16)(self.merges.is_barred)
            if self.merges
            else lambda _: False
        )
        window = deque([self.separator], maxlen=lengths[0])
        backpointers = []
        state, commit_threshold = 0, _STEPS_PER_COMMIT
        for pos, byte in enumerate(data, 1):
            state = transitions[state, byte]
            piece, best = longest_match[state], math.inf
            while piece >= 0:
                path = window[-lengths[piece]]
                if not is_barred((path & _PIECE_MASK) << _PIECE_BITS | piece):
                    best = min(best, (path & ~_PIECE_MASK) + keys[piece])
                piece = next_match[piece]
            window.append(best)
            backpointers.append(best & _PIECE_MASK)
            if len(backpointers) < commit_threshold and pos < len(data):
                continue

            heads = {len(backpointers)}
            suffix_state = state if pos < len(data) else 0
            while suffix_state:
                heads.add(len(backpointers) - int(matcher.depths[suffix_state]))
                suffix_state = matcher.fallbacks[suffix_state]
            while len(heads) > 1:
                heads.remove(max_head := max(heads))
                heads.add(max_head - lengths[backpointers[max_head - 1]])
            end = converged_at = heads.pop()
            while end:
                id_at_end[pos - len(backpointers) + end - 1] = self.ids[
                    backpointers[end - 1]
                ]
                end -= lengths[backpointers[end - 1]]
            self.peak_pending = max(self.peak_pending, len(backpointers))
            del backpointers[:converged_at]
            # Back off exponentially while paths have not converged, so backtracking stays linear.
            commit_threshold = 2 * len(backpointers) + _STEPS_PER_COMMIT

    def _search_together(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized search over many lanes, which must be sorted longest first.

        Returns the id of the piece ending at each byte, or -1 where no piece ends.
        """
        id_at_end = np.full(len(data), -1, np.int32)
        # Ring buffer holding the cost and last piece of the best path to each recent position.
        window = np.full((self.lengths[0] + 1, len(starts)), self.separator)
        states, committed = np.zeros((2, len(starts)), np.intp)
        backpointers = np.zeros((_STEPS_PER_COMMIT, len(starts)), np.int32)
        base = pos = 0
        while len(starts):
            for pos in range(pos + 1, pos + _STEPS_PER_COMMIT + 1):
                byte = np.where(
                    pos <= sizes, data.take(starts + pos - 1, mode="clip"), 0xFF
                )
                states = self.matcher.moves.take(states << 8 | byte).astype(np.intp)
                window[pos % len(window)] = best = self._best_paths(states, window, pos)
                backpointers[pos - base - 1] = best & _PIECE_MASK

            # A finished lane has only one surviving path.
            states[sizes <= pos] = 0
            converged_at = (
                self._meeting_points(
                    states, np.minimum(sizes, pos) - base, backpointers
                )
                + base
            )
            ends, lanes = converged_at, np.arange(len(starts))
            while (uncommitted := ends > committed[lanes]).any():
                ends = ends[uncommitted]
                lanes = lanes[uncommitted]
                pieces = backpointers[ends - base - 1, lanes]
                id_at_end[starts[lanes] + ends - 1] = self.ids[pieces]
                ends = ends - self.lengths[pieces]

            self.peak_pending = max(self.peak_pending, pos - base)
            n_active = np.count_nonzero(sizes > pos)
            starts, sizes, states, committed = (
                x[:n_active] for x in (starts, sizes, states, converged_at)
            )
            window = window[:, :n_active] - (best[:n_active] & ~_PIECE_MASK)
            new_base = committed.min(initial=pos)
            padding = np.zeros((_STEPS_PER_COMMIT, n_active), np.int32)
            backpointers = np.vstack(
                [backpointers[new_base - base : pos - base, :n_active], padding]
            )
            base = new_base
        return id_at_end

    def _best_paths(
        self, states: np.ndarray, window: np.ndarray, pos: int
    ) -> np.ndarray:
        """Return the search key of each lane's best path ending at `pos`.

        Matching pieces are tried longest first. For BPE, the first valid transition is taken.
        """
        best = np.full(len(states), np.iinfo(np.int64).max)
        row_starts = (pos - np.arange(len(window))) % len(window) * len(states)
        lanes = np.arange(len(states))
        pieces = self.matcher.longest.take(states)
        while len(lanes):
            paths = window.take(row_starts.take(self.lengths.take(pieces)) + lanes)
            keys = (paths & ~_PIECE_MASK) + self.keys.take(pieces)
            next_pieces = self.matcher.shorter.take(pieces)
            if self.merges:
                best[lanes], unresolved = keys, self.merges.are_barred(
                    paths & _PIECE_MASK, pieces
                )
            else:
                best[lanes], unresolved = (
                    np.minimum(best.take(lanes), keys),
                    next_pieces >= 0,
                )
            unresolved = np.flatnonzero(unresolved)
            lanes = lanes.take(unresolved)
            pieces = next_pieces.take(unresolved)
        return best

    def _meeting_points(
        self, states: np.ndarray, ends: np.ndarray, backpointers: np.ndarray
    ) -> np.ndarray:
        """Find where each lane's surviving paths converge, backtracking the furthest path first."""
        survivors = [ends]
        while states.any():
            survivors.append(ends - self.matcher.depths[states])
            states = self.matcher.fallbacks[states]
        heads = np.array(survivors)
        converged_at = ends.copy()
        lanes = np.arange(len(ends))
        while len(lanes):
            converged_at[lanes] = max_head = heads.max(axis=0)
            unconverged = np.flatnonzero(max_head > heads.min(axis=0))
            heads = heads.take(unconverged, axis=1)
            max_head = max_head[unconverged]
            lanes = lanes[unconverged]
            heads -= (heads == max_head) * self.lengths[
                backpointers[max_head - 1, lanes]
            ]
        return converged_at


class _AhoCorasickMatcher:
    """Aho-Corasick automaton whose state is the longest input suffix that is a prefix of a piece.

    `longest` maps each state to the longest piece ending there, and `shorter` maps each piece to
    the next-longest match. `spanned` flags the byte pairs that are adjacent within some piece.
    """

    def __init__(self, surfaces: list[bytes]):
        prefixes = sorted(
            {surface[:n] for surface in surfaces for n in range(len(surface) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([prefix_to_state[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([int.from_bytes(prefix[-1:]) for prefix in prefixes])
        final_states = [prefix_to_state[surface] for surface in surfaces]
        self.depths = np.array([len(prefix) for prefix in prefixes])
        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.fallbacks = np.zeros(len(prefixes), np.intp)
        self.longest = np.full(len(prefixes), -1)
        self.longest[final_states] = range(len(surfaces))
        for depth in range(1, self.depths.max() + 1):
            states = np.flatnonzero(self.depths == depth)
            self.fallbacks[states] = failure_links = self.moves[
                parents[states], last_bytes[states]
            ]
            self.moves[parents[states], last_bytes[states]] = states
            self.moves[states] = self.moves[failure_links]
            exact_matches = self.longest[states]
            self.longest[states] = np.where(
                exact_matches >= 0, exact_matches, self.longest[failure_links]
            )
        self.shorter = self.longest[self.fallbacks[final_states]]
        self.spanned = np.zeros(1 << 16, bool)
        self.spanned[(last_bytes[parents] << 8 | last_bytes)[self.depths > 1]] = True


class _BpeMergeCache:
    """Lazily computed cache of which piece-to-piece transitions are valid under BPE."""

    def __init__(self, surfaces: list[bytes], ranks: dict[str, float]):
        self.surfaces = surfaces
        self.ranks = ranks
        self.histories = {}
        self.memo = np.full(1 << _MEMO_BITS, -1)

    def are_barred(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        pairs = left_pieces << _PIECE_BITS | right_pieces
        slots = (pairs.view(np.uint64) * _MEMO_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self.memo.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            uncached_pairs = pairs[misses].tolist()
            new_entries = {
                pair: pair << 1 | self.is_barred(pair) for pair in set(uncached_pairs)
            }
            self.memo[slots[misses]] = entries[misses] = [
                new_entries[pair] for pair in uncached_pairs
            ]
        return entries & 1 == 1

    def is_barred(self, pair: int) -> bool:
        """Return whether BPE disallows this pair of adjacent pieces.

        Replays both pieces' merges in rank order, stopping if a merge across their boundary would
        be applied first.
        """
        left = self._history(pair >> _PIECE_BITS)
        right = self._history(pair & _PIECE_MASK)
        i = j = 0
        while True:
            (left_rank, left_parts), (right_rank, right_parts) = left[i], right[j]
            boundary_rank = self.ranks.get(left_parts[-1] + right_parts[0], math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return True
            if left_rank == right_rank == math.inf:
                return len(right_parts) > 1
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[float, list[str]]]:
        """Return (rank, parts before merging) for each merge in a piece, then (inf, final parts)."""
        if history := self.histories.setdefault(piece, []):
            return history
        parts = list(self.surfaces[piece].decode(errors="surrogateescape"))
        while True:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            history.append((min_rank := min(ranks, default=math.inf), parts))
            if min_rank == math.inf:
                return history
            index = ranks.index(min_rank)
            parts = [
                *parts[:index],
                parts[index] + parts[index + 1],
                *parts[index + 2 :],
            ]


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.vocabulary.unknown_id,
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        rows = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(flat_ids), mask=ids.is_null()
        )
        prefix = self.vocabulary.prefix
        texts = [
            None if raw is None else raw.removeprefix(prefix).decode(errors="replace")
            for raw in pc.binary_join(rows, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

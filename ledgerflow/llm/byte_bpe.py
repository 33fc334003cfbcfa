"""Byte-level BPE encoding and decoding.

A text is cut into words by the tokenizer's split pattern, and each word's
bytes are merged by rank.  A segment tree over the byte positions keeps the
leftmost pair of lowest rank at its root; a merge changes three leaves, so a
word of n bytes takes O(n log n) steps however long it is.

A null text encodes to no tokens, an empty one too.  Ids outside the
vocabulary cannot be decoded and raise ``KeyError``.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces

#: The split pattern of the byte-level BPE vocabularies with 50,256 ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words that a Python worker remembers within a batch before it starts afresh.
MEMO_WORDS = 300_000

#: Words of up to so many bytes are merged many at a time.
SHORT_BYTES = 64

#: Short words merged in one go; their arrays fit into a processor's cache.
LOCKSTEP_WORDS = 16_384

#: Leaf of a position where no pair starts that the vocabulary can merge.
NO_PAIR = np.iinfo(np.int64).max


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The ranks in a vocabulary file's content: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    width = 1 << (n - 1).bit_length()
    none = len(ranks) * width * 2
    # A leaf holds rank * width + position of the pair that starts there: the minimum is the leftmost lowest rank.
    tree = [none] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get(word[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != none:
        at = tree[1] % width
        gone = after[at]
        end = after[at] = after[gone]
        if end < n:
            before[end] = at
        changed = [(gone, None), (at, word[at:after[end]] if end < n else None)]
        if before[at] >= 0:
            changed.append((before[at], word[before[at]:end]))
        for position, pair in changed:
            rank = ranks.get(pair) if pair is not None else None
            node = width + position
            tree[node] = none if rank is None else rank * width + position
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                low = left if left < right else right
                if tree[node] == low:
                    break
                tree[node] = low
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class WordEncoder:
    """Encodes the words of one vocabulary and remembers those it has met.

    Short words, nearly all of a text, are merged in lockstep: one segment
    tree per word, kept as rows of NumPy arrays.  Longer ones go through
    ``merge_word``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {(ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memo: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Tree leaves of pairs of parts: rank * width + position, or NO_PAIR."""
        keys = (left << 32) + right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[found] * width + position, NO_PAIR)

    def _merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of words of at most ``width`` bytes, a power of two."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        inside = np.arange(width) < lengths[:, None]
        parts = np.full((len(words), width + 1), -1, dtype=np.int64)  # the last column stands for "no part"
        parts[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.minimum(np.tile(np.arange(1, width + 2), (len(words), 1)), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (len(words), 1))
        levels = [self._leaves(parts[:, :width], parts[:, 1:], np.arange(width), width)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        while len(row := np.flatnonzero(levels[-1][:, 0] != NO_PAIR)):
            rank, at = np.divmod(levels[-1][row, 0], width)
            gone = after[row, at]
            end = after[row, gone]
            parts[row, at], parts[row, gone] = rank, -1
            after[row, at], before[row, end] = end, at
            previous = before[row, at]
            levels[0][row, gone] = NO_PAIR
            levels[0][row, at] = self._leaves(rank, parts[row, end], at, width)
            levels[0][row, previous] = np.where(previous < 0, levels[0][row, -1],
                                                self._leaves(parts[row, previous], rank, previous, width))
            for node in (gone, at, np.maximum(previous, 0)):
                for below, above in zip(levels, levels[1:]):
                    node = node >> 1
                    above[row, node] = np.minimum(below[row, 2 * node], below[row, 2 * node + 1])
        live = parts[:, :width] >= 0
        packed, ends = parts[:, :width][live].astype("<i4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            if raw in self.ranks or len(raw) > SHORT_BYTES:
                self.memo[word] = np.array(merge_word(raw, self.ranks), dtype="<i4").tobytes()
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((word, raw))
        for width, group in by_width.items():
            for start in range(0, len(group), LOCKSTEP_WORDS):
                part = group[start:start + LOCKSTEP_WORDS]
                self.memo.update(zip([word for word, _ in part], self._merge_short([raw for _, raw in part], width)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers."""
        words = [self.split(text) for text in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        self._learn(set(chain.from_iterable(words)).difference(self.memo))
        return [b"".join(map(self.memo.__getitem__, line)) for line in words]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder per vocabulary and Python worker."""
    return WordEncoder(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def tokens_by_id(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def packed_ids(texts: pa.Array, vocabulary: bytes) -> Iterator[bytes]:
    """The token ids of each text, packed as little-endian 32-bit integers."""
    encoder = word_encoder(vocabulary)
    for _, piece in pieces(texts):
        yield from encoder.encode(["" if text is None else text for text in piece.to_pylist()])
    encoder.memo.clear()  # a worker that waits for its next task keeps its memory


def joined_tokens(ids: Iterable[int], vocabulary: bytes) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens_by_id(vocabulary).__getitem__, ids))


def encode(text: Column, vocabulary: bytes) -> Column:
    """The token ids of ``text`` as an array; ``vocabulary`` is the content of a rank file."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        packed = list(packed_ids(texts, vocabulary))
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))

    # Spark copies a deterministic function into every expression that uses the ids, and would encode for each.
    return token_ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that the token ids stand for; null ids give null."""
    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        return pa.array([joined_tokens(row.values.to_pylist(), vocabulary) if row.is_valid else None for row in rows], pa.binary())

    return token_bytes(ids)

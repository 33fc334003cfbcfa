"""Counts greedy word pieces in linear time, without building the pieces.

A word is cut from its start, each time at the longest piece that the
vocabulary holds.  The vocabulary is a trie; where a word cannot go on in it,
a node's failure link leads to where the rest of the word stands after the
pieces that end there are taken off, and the node knows how many those are.
Every character is therefore read once.

A piece at the start of a word begins with a space in the vocabulary, one
further on does not.  A word with a byte that no piece holds counts as one
unknown piece.  A null or empty text has no words.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces
from ledgerflow.llm.byte_bpe import read_ranks

#: Words: runs of letters and marks, runs of digits, and single other characters but white space.
WORD_PATTERN = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"

#: Word counts that a Python worker remembers within a batch before it starts afresh.
MEMO_WORDS = 400_000


class PieceCounter:
    """The trie of a vocabulary, numbered from the root 0."""

    def __init__(self, vocabulary: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = True
        #: Where matching goes on after the pieces of a node are popped, -1 for nowhere, and how many those are.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and byte not in self.next[at]:
                    popped, at = popped + self.popped[at], self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][byte], popped
        self.memo: dict[str, int] = {}
        self.words = regex.compile(WORD_PATTERN).findall

    def count_word(self, word: str) -> int:
        node, count = 0, 0
        for byte in b" " + word.encode():
            while byte not in self.next[node]:
                if self.link[node] < 0:
                    return 1
                count, node = count + self.popped[node], self.link[node]
            node = self.next[node][byte]
        while node:
            if self.link[node] < 0:
                return 1
            count, node = count + self.popped[node], self.link[node]
        return count

    def count(self, text: str | None) -> tuple[int, int]:
        """The number of words and of pieces in ``text``."""
        words = self.words(text or "")
        new = set(words).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.memo.clear()
            new = set(words)
        self.memo.update((word, self.count_word(word)) for word in new)
        return len(words), sum(map(self.memo.__getitem__, words))


@lru_cache(maxsize=2)
def piece_counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter(list(read_ranks(vocabulary)))


def count_pieces(text: Column, vocabulary: bytes) -> Column:
    """A struct of ``n_words`` and ``n_pieces``; ``vocabulary`` is the content of a rank file."""
    @F.arrow_udf("struct<n_words:bigint,n_pieces:bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        counter = piece_counter(vocabulary)
        rows = [counter.count(text) for _, piece in pieces(texts) for text in piece.to_pylist()]
        counter.memo.clear()  # a worker that waits for its next task keeps its memory
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in (0, 1)],
                                          ["n_words", "n_pieces"])

    return counts(text)

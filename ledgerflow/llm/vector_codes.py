"""Compresses vectors to short codes.

Vectors become integers and are cut into equal parts.  Every part position has
a codebook of a few entries, and a vector's code is the index of the nearest
entry for each of its parts.  Codebooks are refined in rounds over all vectors:
each entry moves to the mean of the parts nearest to it.

The nearest entry is found by Orchard's search.  For every entry there is a
list of the others by distance.  The search goes through the list of the best
entry so far, jumps to the list of any entry that is nearer, never measures an
entry twice, and stops where the list is further from its entry than twice the
distance to the vector: beyond that nothing can be nearer.

All arithmetic is on integers, so codes don't depend on how the rows are
distributed.  Sums are made in the tasks and added up by Spark; the driver sees
one number for each place in the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component counts as this many steps for each unit, and at most so many units either way.
STEPS, MOST_UNITS = 4096, 8192


def integer_vectors(vectors: DataFrame, vector: str, to: str) -> DataFrame:
    """``vectors`` with the components of ``vector`` in whole steps, rounded
    down, as ``to``.  Rows are left out whose vector is null, empty, or holds a
    null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    most = STEPS * MOST_UNITS

    def steps(x: Column) -> Column:
        return F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * STEPS))).cast("int")

    return vectors.where((F.size(vector) > 0) & finite).withColumn(to, F.transform(vector, steps))


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", differences, differences)


class Codebook:
    """The entries for one part position and, for each, all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = _squares(entries[:, None] - entries[None])
        self.order = np.argsort(between, axis=1, kind="stable")
        self.distances = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each part, the lower one on ties, and the squared distance."""
        best, at = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
        distance = _squares(parts - self.entries[0])
        marked = np.zeros((len(parts), len(self.entries)), dtype=bool)
        marked[:, 0] = True
        searching = np.arange(len(parts))
        while len(searching := searching[at[searching] < len(self.entries)]):
            # Squares: twice the distance is four times its square.
            searching = searching[self.distances[best[searching], at[searching]] <= 4 * distance[searching]]
            entry = self.order[best[searching], at[searching]]
            at[searching] += 1
            fresh = ~marked[searching, entry]
            row, entry = searching[fresh], entry[fresh]
            marked[row, entry] = True
            measured = _squares(parts[row] - self.entries[entry])
            nearer = (measured < distance[row]) | ((measured == distance[row]) & (entry < best[row]))
            row = row[nearer]
            best[row], distance[row], at[row] = entry[nearer], measured[nearer], 0
        return best, distance


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as an array of row, part and place; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), parts * width), dtype=np.int64)
    filled[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled.reshape(len(vectors), parts, width)


def train_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of integer vectors, as an array of part, entry and place.
    They start as the vectors of the smallest keys, fewer if there are fewer
    vectors.  An entry that is nearest to no part stays."""
    first = [row[0] for row in vectors.orderBy(key, vector).select(vector).limit(entries).collect()]
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // parts)
    books = _parts(pa.array(first, pa.list_(pa.int32())), parts, width).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        lists = [Codebook(book) for book in books]
        for batch in batches:
            cut = _parts(batch.column(0), parts, width)
            for part, book in enumerate(lists):
                nearest = book.nearest(cut[:, part])[0]
                counts[part] += np.bincount(nearest, minlength=len(first))
                for entry in np.unique(nearest):
                    totals[part, entry] += cut[nearest == entry, part].sum(axis=0)
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (part, entry, place, totals.ravel(), np.repeat(counts, width))],
                                         ["part", "entry", "place", "total", "n"])

    for _ in range(rounds if first else 0):
        added = vectors.select(vector).mapInArrow(sums, "part bigint, entry bigint, place bigint, total bigint, n bigint")
        moved = books.copy()
        for part, entry, place, total, n in added.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
            if n:
                moved[part, entry, place] = total // n
        books = moved
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """The ``code`` of an integer vector, an entry's index for each part, and
    its ``error``: the sum of the parts' squared distances to their entries."""
    @F.arrow_udf("struct<code:array<int>,error:bigint>")
    def codes(vectors: pa.Array) -> pa.Array:
        cut = _parts(vectors, books.shape[0], books.shape[2])
        found = [Codebook(book).nearest(cut[:, part]) for part, book in enumerate(books)]
        indexes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.int32)
        ends = np.arange(0, indexes.size + 1, books.shape[0], dtype=np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, indexes.ravel()), pa.array(sum(distance for _, distance in found))],
                                          ["code", "error"])

    return codes.asNondeterministic()(vector)  # Spark would repeat a deterministic one for each use

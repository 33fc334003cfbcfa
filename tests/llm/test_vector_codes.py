"""Vector codes on small tables made up for the test, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vector_codes


def _trained(cut, entries, rounds):
    """Codebooks, codes and errors by measuring every distance."""
    books = cut[:entries].transpose(1, 0, 2).copy()

    def distances():
        return ((cut[:, :, None] - books[None]) ** 2).sum(axis=-1)

    for _ in range(rounds):
        codes = distances().argmin(axis=-1)
        for part, entry in np.ndindex(books.shape[:2]):
            nearest = cut[codes[:, part] == entry, part]
            if len(nearest):
                books[part, entry] = nearest.sum(axis=0) // len(nearest)
    return books, distances().argmin(axis=-1), distances().min(axis=-1).sum(axis=1)


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(size=(300, 12)), 2)
    vectors[50:90] = vectors[3]  # repeated vectors, also among the first ones
    vectors[5:7] = vectors[3]
    rows = [(k, row.tolist(), "x") for k, row in enumerate(vectors)]
    odd = [(-9, None, "x"), (-8, [1.0, None], "x"), (-7, [float("nan")] * 12, "x"), (-6, [float("-inf")] * 12, "x"), (-5, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, code string").repartition(5)
    whole = vector_codes.integer_vectors(table, "v", "steps")
    books = vector_codes.train_codebooks(whole, "vec_id", "steps", parts=4, entries=8, rounds=3)
    cut = np.floor(vectors * 4096).astype(np.int64).reshape(300, 4, 3)
    expected_books, codes, errors = _trained(cut, 8, 3)
    assert (books == expected_books).all()
    found = whole.select("vec_id", vector_codes.encode(F.col("steps"), books).alias("c")).collect()
    assert {row.vec_id: (row.c.code, row.c.error) for row in found} == {k: (codes[k].tolist(), int(errors[k])) for k in range(300)}


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_the_nearest_entry_and_the_lower_one_on_ties(seed):
    draw = np.random.default_rng(seed)
    entries, points = draw.integers(-4, 5, (16, 2)), draw.integers(-6, 7, (500, 2))
    best, distance = vector_codes.Codebook(entries).nearest(points)
    measured = ((points[:, None] - entries[None]) ** 2).sum(axis=-1)
    assert (best == measured.argmin(axis=1)).all() and (distance == measured.min(axis=1)).all()


def test_few_short_and_huge_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, [1e300, -1e300])], "vec_id long, v array<double>")
    whole = vector_codes.integer_vectors(rows, "v", "steps")
    books = vector_codes.train_codebooks(whole, "vec_id", "steps", parts=2)
    assert books.shape == (2, 3, 2)
    assert [row[0].error for row in whole.select(vector_codes.encode(F.col("steps"), books)).collect()] == [0, 0, 0]
    none = whole.limit(0)
    assert none.select(vector_codes.encode(F.col("steps"), vector_codes.train_codebooks(none, "vec_id", "steps"))).isEmpty()

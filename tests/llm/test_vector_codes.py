"""Vector codes against k-means that computes all distances."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def coded_plainly(rows):
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    parts = np.array([[math.floor(1024 * x) for x in np.float32(r[1]).tolist()] for r in rows]).reshape(len(rows), 4, -1)
    books = parts[np.argsort([r[0] for r in rows])[:256]].transpose(1, 0, 2).copy()
    for left in range(4, -1, -1):
        squared = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squared.argmin(axis=2)
        for p, e in set(map(tuple, np.argwhere(np.ones(books.shape[:2])))) if left else ():
            mine = parts[codes[:, p] == e, p]
            if len(mine):
                books[p, e] = mine.sum(axis=0) // len(mine)
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, squared.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("n", [700, 40])
def test_codes(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "MOST_BOUNDS", 6)
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((9, 16))
    rows = [(i, (centres[i % 9] + rng.standard_normal(16) * 0.3).tolist(), i % 3 or None) for i in rng.permutation(n).tolist()]
    rows += [(n + i, rows[0][1], 1) for i in range(300)]  # one vector that repeats
    odd = [(9001, None, 1), (9002, [None] * 16, 1), (9003, [math.nan] * 16, 1), (9004, [math.inf] * 16, None), (9005, [], 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).withColumn("codes", F.lit(1)).withColumn("error", F.lit(None))
    coded, books = vector_codes.fit_codes(vectors)
    want, want_books = coded_plainly(rows)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
    assert (books == want_books).all()


def test_bounds_spare_distances_and_stay_right():
    rng = np.random.default_rng(5)
    parts, book = np.floor(rng.standard_normal((3000, 8)) * 500), np.floor(rng.standard_normal((256, 8)) * 500)
    known = vector_codes.closest(parts, book, 12)
    for step in (40, 10, 3):
        new = book + np.floor(rng.standard_normal(book.shape) * step)
        known = vector_codes.updated(parts, new, np.sqrt(((new - book) ** 2).sum(axis=1)), known, 12)
        book = new
        full = vector_codes.closest(parts, book, 12)
        assert (known.code == full.code).all() and (known.error == full.error).all()
        distances = np.sqrt(((parts[:, None] - book[None]) ** 2).sum(axis=2))
        assert (known.lower <= np.take_along_axis(distances, known.near, 1) * (1 + 1e-9)).all()
    assert known.doubtful.mean() < 6


def test_no_vectors_and_short_ones(spark):
    rows = [(1, [0.5, 0.25, 1.0], None), (2, [0.5, 0.25, 1.0], 1), (3, [1.0], 1), (None, [9e9, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, books = vector_codes.fit_codes(table)
    got = {(r.vec_id, bytes(r.codes), r.error) for r in coded.collect()}
    assert got == {(1, bytes(4), 0), (2, bytes(4), 0), (None, bytes([2, 2, 2, 0]), 0)}
    assert vector_codes.fit_codes(table.limit(0))[0].count() == 0

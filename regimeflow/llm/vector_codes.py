"""Compress vectors to one byte for each of four parts, by codebooks fitted in whole numbers.

Components become integers and vectors are cut into parts.  Each part position
has a codebook whose entries are refined by rounds of k-means, so a part is
stored as the number of its nearest entry.

Most parts keep their entry from one round to the next.  Beside each part stand
its closest other entries in order, with a lower bound for the distance to each,
and one outer bound for all entries further away.  Entries move little, so the
bounds, lowered by how far they moved, prove most assignments right without a
distance.  Where they don't, distances are computed in exact integers, to the
doubtful entries alone or, if the outer bound fails too, to all.  As the rounds
calm down fewer entries are doubtful, and fewer bounds are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.scratch import limit_batches, stored
from regimeflow.session import maybe_broadcast

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Steps of a component's integer in one unit.
SCALE = 1024
#: Closest entries with a bound of their own: at first, and at least.
MOST_BOUNDS, LEAST_BOUNDS = 32, 4
#: Share of the parts that the bounds kept for the next round should serve.
SERVED = 0.99
#: By which bounds are widened, relative to a distance, against rounding.
SLACK = 1e-6

_STATE = "vec_id long, label string, vector binary, codes binary, near binary, lower binary, outer binary, doubtful binary, error long"


class Bounds(NamedTuple):
    """What is known of each part, for one part position."""

    code: np.ndarray  # the nearest entry
    near: np.ndarray  # the next closest ones, a row for each part
    lower: np.ndarray  # lower bounds of the distances to them
    outer: np.ndarray  # a lower bound of the distance to any other entry
    doubtful: np.ndarray  # entries that the last round could not rule out
    error: np.ndarray  # squared distance to the nearest entry


def largest_component(width: int) -> int:
    """The integers up to which squared distances of ``width`` components are exact in double precision."""
    return 1 << (50 - width.bit_length()) // 2


def closest(parts: np.ndarray, book: np.ndarray, bounds: int) -> Bounds:
    """Compare every part with every entry."""
    squared = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ book.T) + (book**2).sum(axis=1)
    # Distance and entry in one number: equal distances go to the lower entry.
    ranked = squared.astype(np.int64) << 8 | np.arange(len(book))
    kept = min(bounds, len(book) - 1)
    if kept + 1 < len(book):
        ranked.partition(kept + 1, axis=1)
        outer = np.sqrt(ranked[:, kept + 1] >> 8)
    else:
        outer = np.full(len(parts), np.inf)
    ranked = np.sort(ranked[:, : kept + 1], axis=1)
    code, near = ranked[:, 0] & 255, ranked[:, 1:] & 255
    return Bounds(code, near, np.sqrt(ranked[:, 1:] >> 8), outer, np.full(len(parts), kept), ranked[:, 0] >> 8)


def updated(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, known: Bounds, bounds: int) -> Bounds:
    """Find the nearest entries after each has moved as far as ``moved`` says; keep ``bounds`` bounds at most."""
    lower = known.lower * (1 - SLACK) - moved[known.near]
    outer = known.outer * (1 - SLACK) - moved.max()
    error = ((parts - book[known.code]) ** 2).sum(axis=1).astype(np.int64)
    reach = np.sqrt(error) * (1 + SLACK)
    doubtful = lower <= reach[:, None]
    near, code = known.near.copy(), known.code.copy()
    row, slot = np.nonzero(doubtful)
    squared = ((parts[row] - book[near[row, slot]]) ** 2).sum(axis=1).astype(np.int64)
    lower[row, slot] = np.sqrt(squared)
    # The best of the doubtful entries takes the place of the present one if it is closer, or as close and lower.
    ranked = np.full(near.shape, np.iinfo(np.int64).max)
    ranked[row, slot] = squared << 8 | near[row, slot]
    own = error << 8 | code
    if near.shape[1]:
        every, best = np.arange(len(parts)), ranked.argmin(axis=1)
        change = ranked[every, best] < own
        at = every[change], best[change]
        near[at], lower[at] = code[change], np.sqrt(error[change])
        code[change], error[change] = ranked[at] & 255, ranked[at] >> 8
    order = np.argsort(lower, axis=1, kind="stable")
    near, lower = np.take_along_axis(near, order, 1), np.take_along_axis(lower, order, 1)
    if bounds < near.shape[1]:
        outer = np.minimum(outer, lower[:, bounds])
        near, lower = near[:, :bounds], lower[:, :bounds]
    out = Bounds(code, near, lower, outer, doubtful.sum(axis=1), error)
    lost = np.flatnonzero(known.outer * (1 - SLACK) - moved.max() <= reach)
    if len(lost):
        for column, value in zip(out, closest(parts[lost], book, near.shape[1])):
            column[lost] = value
    return out


def _rows(column: pa.Array, kind: str, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _blobs(values: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in values.astype(kind)], pa.binary())


def _assigned(
    batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, held: int, bounds: int
) -> Iterator[pa.RecordBatch]:
    """Each vector with its nearest entries and the bounds that prove them; ``held`` bounds were kept before."""
    names = [field.split()[0] for field in _STATE.split(", ")]
    for batch in batches:
        if not len(batch):
            continue
        vectors = _rows(batch.column("vector"), "<i4", (PARTS, books.shape[2])).astype(float)
        if moved is None:
            found = [closest(vectors[:, p], books[p], bounds) for p in range(PARTS)]
        else:
            codes = _rows(batch.column("codes"), "u1", (PARTS,)).astype(np.int64)
            near = _rows(batch.column("near"), "u1", (PARTS, held)).astype(np.int64)
            lower = _rows(batch.column("lower"), "<f4", (PARTS, held)).astype(float)
            outer = _rows(batch.column("outer"), "<f4", (PARTS,)).astype(float)
            found = [
                updated(vectors[:, p], books[p], moved[p], Bounds(codes[:, p], near[:, p], lower[:, p], outer[:, p], None, None), bounds)
                for p in range(PARTS)
            ]
        code, near, lower, outer, doubtful, error = (np.stack(c, axis=1) for c in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names[:3]), _blobs(code, "u1"), _blobs(near, "u1"), _blobs(lower, "<f4"),
             _blobs(outer, "<f4"), _blobs(doubtful, "u1"), pa.array(error.sum(axis=1))],
            names,
        )


def _sums(batches: Iterator[pa.RecordBatch], entries: int, width: int) -> Iterator[pa.RecordBatch]:
    """For each entry of each part the number and the sums of its parts, and how many parts had so many doubtful entries."""
    sums = np.zeros((PARTS, entries, width + 1), np.int64)
    doubts = np.zeros(ENTRIES, np.int64)
    for batch in batches:
        vectors = _rows(batch.column("vector"), "<i4", (PARTS, width))
        codes = _rows(batch.column("codes"), "u1", (PARTS,))
        for p in range(PARTS):
            np.add.at(sums[p, :, 1:], codes[:, p], vectors[:, p])
            sums[p, :, 0] += np.bincount(codes[:, p], minlength=entries)
        doubts += np.bincount(_rows(batch.column("doubtful"), "u1", (PARTS,)).ravel(), minlength=ENTRIES)
    flat = np.append(sums, doubts)
    some = np.flatnonzero(flat)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], ["slot", "n"])


def fit_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of each vector, and the codebooks: integers by part, entry and position.

    ``vectors`` has ``vec_id`` (integer), ``embedding`` (numbers) and ``label``;
    other columns are ignored.  Rows whose embedding is null or empty, or holds
    null or non-finite components, are left out, as are those of another length
    than the first.  A component x becomes the integer below 1024 x; integers of
    eight digits and more count as the largest that keeps distances exact.  If the
    length is no multiple of four, zeros fill the last part.

    The first 256 vectors by ``vec_id``, or all if there are fewer, are the first
    entries.  Each round assigns parts to their nearest entries, equally near ones
    to the first, and moves each entry to the mean of its parts, rounded down.
    Repeated rows count each time.  Returns ``vec_id``, ``label``, ``codes`` (a
    byte for each part) and ``error``, the squared distance in integers.
    """
    limit_batches(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(numbers) > 0)
    kept = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("string"), numbers.alias("vector"))
    # At most 256 rows come back.
    first = [r.vector for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    length = len(first[0]) if first else 1
    width = -(-length // PARTS)

    def whole(rows: np.ndarray) -> np.ndarray:
        most = largest_component(width)
        padded = np.zeros((len(rows), PARTS * width))
        padded[:, :length] = np.clip(np.floor(rows * SCALE), -most, most)
        return padded

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), _blobs(whole(rows), "<i4")], ["vec_id", "label", "vector"]
            )

    state = kept.where(F.size("vector") == length).mapInArrow(integers, "vec_id long, label string, vector binary")
    same = np.array([v for v in first if len(v) == length]).reshape(-1, length)
    books = whole(same).reshape(-1, PARTS, width).transpose(1, 0, 2)
    if not len(same):
        return state.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books.astype(int)
    entries = books.shape[1]
    moved, held, bounds = None, 0, min(MOST_BOUNDS, entries - 1)
    for done in range(rounds + 1):

        def assign(batches: Iterator[pa.RecordBatch], now: tuple = (books, moved, held, bounds)) -> Iterator[pa.RecordBatch]:
            return _assigned(batches, *now)

        state = stored(state.mapInArrow(assign, _STATE))
        if done == rounds:
            return state.select("vec_id", "label", "codes", "error"), books.astype(int)
        # One number for each component of each entry comes back.
        told = state.select("vector", "codes", "doubtful").mapInArrow(
            lambda batches: _sums(batches, entries, width), "slot long, n long"
        )
        told = told.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(PARTS * entries * (width + 1) + ENTRIES, np.int64)
        flat[told["slot"]] = told["n"]
        sums, doubts = flat[:-ENTRIES].reshape(PARTS, entries, width + 1), flat[-ENTRIES:]
        uses = sums[..., :1]
        new = np.where(uses > 0, sums[..., 1:] // np.maximum(uses, 1), books).astype(float)
        moved, books, held = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + SLACK), new, bounds
        if done:  # the first round compares all
            needed = int(np.searchsorted(np.cumsum(doubts), SERVED * doubts.sum()))
            bounds = min(bounds, max(LEAST_BOUNDS, needed + 1))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, their errors, and a digest of the codebooks."""
    coded, books = fit_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = maybe_broadcast(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

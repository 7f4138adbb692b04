"""Near-duplicate embeddings by random-hyperplane signs, with exact cosines.

Each of several tables files every vector under the signs of its products with
a few random hyperplanes.  Vectors at a small angle have the same signs in at
least one table, but for about one pair in a million at the threshold itself.
Within a file all cosines are computed, as one matrix product.  A pair that
meets in several tables counts in the first of them, so links are counted
where they are found and no table of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.components import connected_components
from regimeflow.llm.linking import by_task, deal_groups
from regimeflow.llm.scratch import stored

#: Vectors that share a file on average, if all are spread evenly.
FILED = 128
#: Chance that two vectors just as near as asked meet in no table.
MISS = 1e-6
#: Vectors of a file that a task compares at a time.
COMPARED = 2_048
SEED = 20_240_601


def tables_needed(cosine: float, vectors: int) -> tuple[int, int]:
    """Hyperplanes in each table, so that files keep their size, and tables, so that near vectors meet."""
    planes = max(1, math.ceil(math.log2(max(2, vectors / FILED))))
    same_file = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISS) / math.log1p(-same_file)))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """How many others each vector links with, and the groups that links form.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (numbers); other
    columns are ignored.  Vectors link if their cosine, in double precision, is
    at least ``cosine`` (above 0).  Returns one row per row of ``vectors``:
    ``vec_id``, ``n_links`` (other rows linked directly, equal ones included),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept``
    (whether that is the vector itself).

    A vector that is null, empty or zero, or has null or non-finite components,
    links with nothing, nor does a row without ``vec_id``, or vectors of unequal
    length.  Rows that repeat a ``vec_id`` with other components are one vector
    for the component, and their links add up.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"),
        F.xxhash64("embedding").alias("key_a"),
        F.xxhash64(F.lit(SEED), "embedding").alias("key_b"),
    )
    keys = ["key_a", "key_b"]
    # Equal vectors are compared once, as the one with the smallest vec_id.
    first = F.min(F.struct("vec_id", numbers.alias("vector"))).alias("first")
    distinct = rows.where("usable").groupBy(keys).agg(first, F.count("*").alias("copies"))
    distinct = stored(distinct.select(*keys, F.col("first.vec_id").alias("node"), "first.vector", "copies"))
    planes, tables = tables_needed(cosine, distinct.count())
    signed = stored(
        distinct.select("node", "copies", "vector").mapInArrow(
            lambda batches: _signed(batches, planes, tables),
            "node long, copies long, vector array<double>, files array<int>",
        )
    )
    filed = signed.select("node", "copies", "vector", "files", F.posexplode("files").alias("table", "file"))
    filed = filed.withColumn("group", F.xxhash64("table", "file", F.size("vector"))).withColumn("one", F.lit(1))
    found = stored(
        by_task(deal_groups(filed, "group", "node", "one", COMPARED).drop("group", "file", "one")).applyInArrow(
            lambda table: _linked(table, cosine), "node long, links long, root long"
        )
    )
    groups = connected_components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.select(*keys, F.col("node").alias("of"), "copies")
        .join(groups.withColumnRenamed("node", "of"), "of", "left")
        .join(links.withColumnRenamed("node", "of"), "of", "left")
        .withColumn("usable", F.lit(True))
    )
    component = F.coalesce("component", "of", "vec_id")
    return rows.join(known, [*keys, "usable"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _signed(batches: Iterator[pa.RecordBatch], planes: int, tables: int) -> Iterator[pa.RecordBatch]:
    """The file of each vector in each table."""
    bits = (1 << np.arange(planes)).astype(np.int64)
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths):
            some = batch.filter(pa.array(widths == width))
            normals = np.random.default_rng([SEED, width]).standard_normal((width, tables * planes))
            signs = _matrix(some.column("vector"), width) @ normals > 0
            files = (signs.reshape(-1, tables, planes) @ bits).astype(np.int32)
            ends = np.arange(0, files.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*some.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(files.reshape(-1)))],
                ["node", "copies", "vector", "files"],
            )


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """For the vectors of each cell: rows linked that first meet here, and the least node of those connected here."""
    table = table.combine_chunks().sort_by("cell")
    node, copies, cell, block, own, at = (
        table.column(c).to_numpy() for c in ("node", "copies", "cell", "block", "own", "table")
    )
    starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    out = []
    for i, j in zip(starts, np.append(starts[1:], len(cell))):
        if j - i < 2:
            continue
        part = table.slice(i, j - i)
        vectors, files = (part.column(c).combine_chunks() for c in ("vector", "files"))
        x = _matrix(vectors, len(vectors[0]))
        x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if not own[i]:  # two blocks meet: the pairs within each are compared elsewhere
            near &= block[i:j, None] != block[None, i:j]
        some = np.flatnonzero(near.any(axis=1))
        if len(some):
            near = near[np.ix_(some, some)]
            files = _matrix(files, len(files[0]))[some]
            out.append((node[i:j][some], _links(near, files, at[i], copies[i:j][some]), _roots(near, node[i:j][some])))
    columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("node", "links", "root"), columns)})


def _links(near: np.ndarray, files: np.ndarray, table: int, copies: np.ndarray) -> np.ndarray:
    """Rows linked with each vector, without those that it meets in an earlier table."""
    first = near.copy()
    for earlier in range(table):
        first &= files[:, earlier, None] != files[None, :, earlier]
    return first @ copies


def _roots(near: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The least node that each vector is connected with."""
    root = node
    while True:
        least = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            return root
        root = least


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

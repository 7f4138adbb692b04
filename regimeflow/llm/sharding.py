"""Shard documents down a weighted tree of regions, racks and shards.

At each node of the tree a document draws a number for every child from a hash
of its id and the child's name, weighted by the child's size, and goes to the
child with the least.  A child that gains weight only draws documents to
itself, and one that loses weight only gives them away, so a change of weights
moves documents into or out of the subtrees that changed and nowhere else.  A
shard added as a region of its own takes documents from all others, in
proportion, and no document moves between the others.
"""

from __future__ import annotations

import math
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.scratch import stored

LEVELS = ("region", "rack", "shard")
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16
#: Rows of a shard that are numbered in one task.
NUMBERED_ROWS = 50_000


class Shard(NamedTuple):
    """A leaf of the tree: its path, by numbers that are unique at each level, and its weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards numbered from 0, with so many racks in a region and shards in a rack."""
    return [Shard(n // (racks * shards), n // shards, n) for n in range(regions * racks * shards)]


def grown_tree(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a rack and a region of its own."""
    region, rack, shard = (1 + max(numbers) for numbers in zip(*(s[:3] for s in tree)))
    return [*tree, Shard(region, rack, shard, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key draws, which depends on the key and the tree alone."""
    nodes = _children([s for s in sorted(tree) if s.weight > 0], 0)
    for level in LEVELS:
        node = _drawn(key, level, nodes)
        nodes = node["below"] if level != LEVELS[-1] else None
    return node["name"]


def _children(shards: list[Shard], depth: int) -> Column:
    """The nodes that hold the shards at a depth, as an array of names, weights and nodes below."""
    nodes = []
    for name, group in groupby(shards, key=lambda s: s[depth]):
        group = list(group)
        fields = [F.lit(name).alias("name"), F.lit(float(sum(s.weight for s in group))).alias("weight")]
        if depth + 1 < len(LEVELS):
            fields.append(_children(group, depth + 1).alias("below"))
        nodes.append(F.struct(*fields))
    return F.array(*nodes)


def _drawn(key: Column, level: str, nodes: Column) -> Column:
    """Of weighted nodes, the one whose exponential draw for the key is least."""

    def draw(node: Column) -> Column:
        # 52 bits of the hash, as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["name"]), 12) + F.lit(0.5)) / float(1 << 52)
        return F.struct((-F.log(unit) / node["weight"]).alias("draw"), node.alias("node"))

    return F.array_min(F.transform(nodes, draw))["node"]


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """A shard and a slot in it for each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text and
    ``ROW_BYTES``), ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... in each
    shard) and ``grown_shard``, the document's shard after one more of average
    weight is added.  A null text has no bytes and the checksum of an empty one.
    Rows with the same ``doc_id``, or none, share a shard and have slots of their own.

    Slots are numbered in slices of each shard: the slices' counts give each
    slice its first slot, so no task sees a whole shard of a large table.
    """
    text = F.coalesce("text", F.lit(""))
    average = sum(s.weight for s in tree) / len(tree)
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            shard_of(F.col("doc_id"), tree).alias("shard"),
            shard_of(F.col("doc_id"), grown_tree(tree, average)).alias("grown_shard"),
        )
    )
    slices = math.ceil((placed.count() + 1) / len(tree) / NUMBERED_ROWS)
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "slice").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(starts.drop("count"), ["shard", "slice"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table over 40 equal shards, by ``doc_id`` and the number of shards alone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_documents(docs, even_tree(4, 2, 5)).withColumn("law", F.lit("key"))

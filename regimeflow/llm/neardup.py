"""Near-duplicate documents: MinHash signatures met in an inverted index, links confirmed on full shingle sets.

Every document gets one MinHash value for each of ``COORDINATES`` hash
functions, and is posted under each coordinate-value pair.  Two documents as
alike as asked share at least ``matches`` pairs (but for about one pair in a
million), so:

* a document with fewer shared pairs than that has no partner and leaves;
* the others are posted only under a prefix of their pairs, rarest first,
  which is long enough to meet any partner.  Pairs that boilerplate brings
  about are common and come last, so their long posting lists are skipped;
* each posting list is merged once: its documents' shared pairs are counted,
  and those with ``matches`` or more end up in one candidate group.

Within a candidate group the full shingle sets decide.  Equal sets count as
one document throughout, and groups are searched for links that connect them,
not for all pairs, so large groups of copies stay linear.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.components import connected_components
from regimeflow.llm.linking import by_task, deal_groups, spanning_links
from regimeflow.llm.scratch import limit_batches, stored
from regimeflow.llm.words import mix, shingle_sets, split_words, text_slices
from regimeflow.session import maybe_broadcast

COORDINATES = 32
#: Chance that two documents just as alike as asked share too few pairs to meet.
MISS = 1e-6
#: Members of a posting list, and shingles of a candidate group, that a task compares at a time.
POSTINGS, SHINGLES = 8_192, 1_000_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, COORDINATES)


def matches_needed(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Shared coordinates that all but ``miss`` of the pairs with this similarity reach."""
    below = 0.0
    for n in range(coordinates + 1):
        below += math.comb(coordinates, n) * similarity**n * (1 - similarity) ** (coordinates - n)
        if below > miss:
            return max(1, n)
    return coordinates


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Words are runs of non-blank characters with A-Z lower-cased; a document's
    set holds its distinct runs of ``shingle`` words, or all its words as one
    run if they are fewer.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the document itself).

    A null or blank text has an empty set and links with nothing, as does a row
    without ``doc_id``, which is kept with a null component.  Rows that repeat a
    ``doc_id`` are one document for the component, whatever their texts.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _sketch(batches, shingle),
            "doc_id long, n_shingles long, set_a long, set_b long, pairs array<long>",
        )
    )
    alike = ["set_a", "set_b"]
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    # One document, with the smallest doc_id, stands for all that have the same set.
    sets = known.groupBy(alike).agg(F.min(F.struct("doc_id", "n_shingles", "pairs")).alias("s")).select("s.*", *alike)
    sets = stored(sets)
    rough = _candidate_groups(sets, matches_needed(percent / 100))
    links = _confirmed_links(texts, sets, rough, percent, shingle)
    copies = known.join(sets.select(*alike, F.col("doc_id").alias("a")), alike).select("a", F.col("doc_id").alias("b"))
    linked = connected_components(links.union(copies.where("a != b")))
    return (
        sketches.join(linked, sketches.doc_id == linked.node, "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Size, identity and posted coordinate-value pairs of each document's shingle set."""
    for batch in text_slices(batches, "text"):
        items, bounds = shingle_sets(split_words(batch.column("text")), shingle)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        pairs = np.zeros((len(some), COORDINATES), np.uint64)
        same = np.zeros((2, len(sizes)), np.uint64)
        if len(some):
            cuts = bounds[:-1][some]
            for k in range(COORDINATES):
                least = np.minimum.reduceat(items * (_SEEDS[0, k] | np.uint64(1)) + _SEEDS[1, k], cuts)
                pairs[:, k] = mix(least ^ _SEEDS[0, k])
            for k in range(2):
                same[k, some] = np.add.reduceat(mix(items + _SEEDS[1, k]), cuts)
        ends = np.zeros(len(sizes) + 1, np.int32)
        ends[1:] = np.cumsum(sizes > 0) * COORDINATES
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in same),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs.reshape(-1).view(np.int64)))],
            ["doc_id", "n_shingles", "set_a", "set_b", "pairs"],
        )


def _candidate_groups(sets: DataFrame, matches: int) -> DataFrame:
    """``(node, component)`` of documents joined by ``matches`` or more shared pairs."""
    posted = sets.select("doc_id", F.explode("pairs").alias("pair"))
    common = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        posted.join(common, "pair")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("shared"))
        .where(F.size("shared") >= matches)
        .select("doc_id", F.col("shared.pair").alias("items"))
    )
    prefix = F.expr(f"slice(items, 1, size(items) - {matches - 1})")
    lists = stored(shared).select("doc_id", "items", F.explode(prefix).alias("pair"), F.lit(1).alias("one"))
    dealt = deal_groups(lists, "pair", "doc_id", "one", POSTINGS)
    return connected_components(_links(dealt, lambda both, size, sizes: both >= matches))


def _confirmed_links(texts: DataFrame, sets: DataFrame, rough: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links between documents of a candidate group, by their full shingle sets."""
    members = stored(sets.join(rough, sets.doc_id == rough.node).select("doc_id", "component", "n_shingles"))
    dealt = stored(deal_groups(members, "component", "doc_id", "n_shingles", SHINGLES).select("doc_id", "cell", "task"))
    full = texts.join(maybe_broadcast(dealt), "doc_id").mapInArrow(
        lambda batches: _full_sets(batches, shingle), "doc_id long, cell long, task long, items array<long>"
    )
    return _links(full, lambda both, size, sizes: 100 * both >= percent * (size + sizes - both))


def _full_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        items, bounds = shingle_sets(split_words(batch.column("text")), shingle)
        items = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(items.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "cell", "task")), items], ["doc_id", "cell", "task", "items"]
        )


def _links(dealt: DataFrame, linked: Callable[[np.ndarray, int, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect the ``items`` sets of each cell as all its links would."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("cell")
        ids, cells = (table.column(c).to_numpy() for c in ("doc_id", "cell"))
        lists = table.column("items").combine_chunks()
        items, bounds = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        edges = np.append(np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)), len(cells))
        a, b = [], []
        for i, j in zip(edges[:-1], edges[1:]):
            if j - i > 1:
                cuts = bounds[i : j + 1]
                found = spanning_links(ids[i:j], items[cuts[0] : cuts[-1]], cuts - cuts[0], linked)
                a += found[0]
                b += found[1]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return by_task(dealt.select("doc_id", "cell", "task", "items")).applyInArrow(search, "a long, b long")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)

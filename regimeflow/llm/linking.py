"""Comparing the members of groups of any size inside bounded tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeflow.session import GROUP_SPREAD, maybe_broadcast, spread_groups


def deal_groups(members: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Spread groups over tasks so that any two members of a group meet in one.

    A group heavier than ``limit`` is cut into blocks by a hash of the member,
    and every two of its blocks meet in a cell of their own; all other groups
    have one cell.  Adds ``block`` (the member's own), ``own`` (whether
    the cell holds this block alone), ``cell`` (a hash of group and blocks) and
    ``task``, over which light cells are packed together.
    Each member is repeated once for each block of its group, so a group of n
    members costs n * n / limit rows, not n * n.
    """
    sums = members.groupBy(group).agg(F.sum(weight).alias("w"))
    total = sums.agg(F.sum("w")).first()[0] or 0
    heavy = sums.where(F.col("w") > limit).select(group, F.ceil(F.col("w") / limit).cast("int").alias("blocks"))
    dealt = members.join(maybe_broadcast(heavy), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumn("own", F.col("block") == F.col("other"))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    tasks = GROUP_SPREAD * max(members.sparkSession.sparkContext.defaultParallelism, int(total // limit))
    return dealt.withColumn("cell", cell).withColumn("task", F.pmod("cell", F.lit(tasks))).drop("blocks", "other")


def by_task(dealt: DataFrame):
    """The dealt rows, grouped by task."""
    return spread_groups(dealt, "task").groupBy("task")


def spanning_links(
    ids: np.ndarray, items: np.ndarray, bounds: np.ndarray, linked: Callable[[np.ndarray, int, np.ndarray], np.ndarray]
) -> tuple[list[int], list[int]]:
    """Links that join the sets of a group just as all its links would.

    Set i holds the distinct ``items[bounds[i]:bounds[i + 1]]``.  ``linked``
    gets the sizes of a set's intersections with others, its size and theirs.
    A search visits the sets from one to the next: each is compared only with
    those not yet reached, so a group of copies takes one comparison a member.
    """
    n = len(ids)
    sizes = np.diff(bounds)
    codes = np.unique(items, return_inverse=True)[1]
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    rest, held, cuts = np.arange(n), codes, bounds[:-1]
    open_, a, b = [], [], []
    while len(rest):
        if open_:
            x = open_.pop()
        else:
            root = x = rest[0]
            held, rest = held[sizes[x] :], rest[1:]
            cuts = cuts[1:] - sizes[x]
            if not len(rest):
                break
        own = codes[bounds[x] : bounds[x + 1]]
        mark[own] = True
        hit = linked(np.add.reduceat(mark[held], cuts, dtype=np.int64), sizes[x], sizes[rest])
        mark[own] = False
        if hit.any():
            reached = rest[hit]
            open_.extend(reached)
            a.extend([ids[root]] * len(reached))
            b.extend(ids[reached])
            held = held[np.repeat(~hit, sizes[rest])]
            rest = rest[~hit]
            cuts = np.cumsum(sizes[rest]) - sizes[rest]
    return a, b

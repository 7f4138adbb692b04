"""Data-parallel sums: the one primitive the iterative model trainers need.

A trainer keeps its rows partitioned on the executors and, on every
iteration, asks each partition for a fixed-size vector of sufficient
statistics (gradient sums, histogram counts).  Only those vectors travel:
the driver sees a few floats per model, never the rows, so the cost of an
iteration grows with the data only on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Partitions whose partial sums are combined by one reducer before the
# driver sees them (a two-level tree, like MLlib's treeAggregate).
FAN_IN = 32

# Training rows below which another task costs more than it saves.
ROWS_WORTH_A_TASK = 250


def _decode(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, dtype=np.float64)


def partition_sums(data: DataFrame, partial: Callable[[Iterator[pd.DataFrame], object], np.ndarray],
                   state: object, size: int) -> np.ndarray:
    """Sum of ``partial(batches, state)`` over all partitions of ``data``.

    ``partial`` returns a float64 vector of length ``size`` for the rows of
    one partition.  ``state`` (model weights, split tables) is broadcast once
    per call.  With more than ``FAN_IN`` partitions the partial vectors are
    first summed in groups on the executors, so the driver receives at most
    ``FAN_IN`` vectors.
    """
    sc = data.sparkSession.sparkContext
    shared = sc.broadcast(state)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vec = partial(batches, shared.value)
        yield pd.DataFrame({"s": [np.asarray(vec, dtype=np.float64).tobytes()]})

    partials = data.mapInPandas(run, "s binary")
    n_parts = data.rdd.getNumPartitions()
    if n_parts > FAN_IN:
        def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            acc = np.zeros(size)
            for pdf in batches:
                for blob in pdf["s"]:
                    acc += _decode(blob)
            yield pd.DataFrame({"s": [acc.tobytes()]})

        partials = partials.repartition(math.ceil(n_parts / FAN_IN)).mapInPandas(combine, "s binary")
    total = np.zeros(size)
    # Arrow brings vectors of megabytes to the driver much faster than rows do.
    for blob in partials.toArrow()["s"]:
        total += _decode(blob.as_buffer())
    shared.unpersist()
    return total


def training_partitions(n_rows: int, cores: int = 1, rows_per_partition: int = 50_000, cap: int = 4096) -> int:
    """Partitions for a cached training table: a share for each core once that is worth a task, never empty.

    Training makes many models from each row, hundreds of times over, so a few
    thousand rows already keep every core busy.
    """
    spread = min(cores, n_rows // ROWS_WORTH_A_TASK)
    return max(1, spread, min(cap, math.ceil(n_rows / rows_per_partition)))

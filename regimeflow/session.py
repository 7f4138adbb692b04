"""Session-level helpers: checkpointing, size-checked broadcasts, table writes."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a dimension table (word list, fetch plan, model
# parameters) is broadcast.  Above it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000

# Partitions per core for per-group model fits (see spread_groups).
GROUP_SPREAD = 4


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that the cluster names, or a temporary one where Spark runs in a single process."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="regimeflow-")
        context.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Long pipelines (daily table -> features -> regimes -> events -> models)
    would otherwise recompute from raw text after an executor loss or be
    re-planned by every downstream action.  A reliable checkpoint survives
    executor loss.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_groups(df: DataFrame, *keys) -> DataFrame:
    """Hash-partition ``df`` on its group keys into a fixed number of partitions.

    Per-group model fits (one per symbol, order or topic) carry far more work
    than bytes.  Adaptive execution merges small shuffle partitions by size, so
    without this it packs every group of a small input into one task and the
    fits run one after another.  A repartition with an explicit count is kept
    as it is, and the ``groupBy`` that follows reuses it without a second shuffle.
    There are ``GROUP_SPREAD`` partitions per core so that groups that hash to
    the same partition do not hold up the others: free cores take the next task.
    """
    spark = df.sparkSession
    n = max(GROUP_SPREAD * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> None:
    """Write a result table as Parquet (the sink used by every job)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""Regime runs, transitions and spans over keyed 0/1 regime series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regime_runs(df: DataFrame, keys=("topic",), regime: str = "regime", min_duration: int = 1) -> DataFrame:
    """Run ids, run lengths, sustained-panic flags and calm-to-panic transitions.

    run_id starts at 1 and rises whenever the regime differs from the
    previous row's.  The run-length window partitions by (keys, run_id),
    which the keys' hash partitioning already satisfies: no second shuffle.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag(regime, 1).over(w)
    out = df.withColumn("regime_prev", prev.cast("int"))
    changed = F.when(F.col("regime_prev").isNull() | (F.col("regime_prev") != F.col(regime)), 1).otherwise(0)
    out = out.withColumn("run_id", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    out = out.withColumn("run_length", F.count(F.lit(1)).over(Window.partitionBy(*keys, "run_id")))
    return out.withColumns(
        {
            "is_sustained": (F.col(regime) == 1) & (F.col("run_length") >= min_duration),
            "is_transition": F.coalesce((F.col("regime_prev") == 0) & (F.col(regime) == 1), F.lit(False)),
        }
    )


def regime_spans(runs: DataFrame, keys=("topic",), regime: str = "regime") -> DataFrame:
    """One row per run: its regime, first and last date and row count."""
    return runs.groupBy(*keys, "run_id").agg(
        F.first(regime).alias("regime"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )

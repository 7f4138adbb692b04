"""Versioned Parquet tables for upserts from streaming micro-batches.

Each micro-batch writes a complete new version ``v=<batch_id>`` of a table.
A version is written with overwrite, so a batch replayed after a restart
rewrites the same version (idempotent); readers take the newest version
that finished (has ``_SUCCESS``).  No table is ever rewritten in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.session import checkpoint_dir


def state_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder for a job's state and output.

    Uses ``root`` when given, else the checkpoint folder of the session.
    """
    return f"{(root or checkpoint_dir(spark)).rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def partition_dir(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` (replayable: overwritten)."""
    df.write.mode("overwrite").parquet(partition_dir(table, "batch", batch_id))


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """Every finished batch partition of an append-only table."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def overwrite_partitions(df: DataFrame, table: str, partition_by) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Folders are named by a hash of the partition's values, which stay ordinary
    columns: as folder names, empty text would come back as null.
    """
    values = F.to_json(F.struct(*partition_by), {"ignoreNullFields": "false"})
    (df.withColumn("partition_key", F.concat(F.lit("k"), F.md5(values)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition_key").parquet(table))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder of files rather than one file."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def run_keyed_stream(rows: DataFrame, write, root: str) -> None:
    """Run a stream with keyed state until its input is used up, handing each batch to ``write(batch, batch_id)``.

    Keyed state needs a store with column families, which Spark's default has not.
    """
    spark = rows.sparkSession
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)

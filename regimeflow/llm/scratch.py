"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from regimeflow.session import checkpoint_dir

#: Bytes of rows that Spark hands to Python at a time.  By default it counts rows, whatever their texts weigh.
BATCH_BYTES = 2 << 20
#: Folders made by this process, removed by ``release``.
_made: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or a temporary one where Spark runs in a single process."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="regimeflow-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory of the batches that go to Python, unless the session has a bound of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return a scan of the written table.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before.  The table stays until ``release``.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/regimeflow-table-{uuid.uuid4().hex}"
    _made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Remove the tables that ``stored`` wrote in this process.

    Call it once the results that read them have been written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)

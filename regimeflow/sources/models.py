"""Model store: every fit is a new version beside the earlier ones, and the newest complete one is read."""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from regimeflow.session import checkpoint_dir

# Layout of the stored model tables; part of the default folder name, so a
# newer layout never reads models stored under an older one.
MODEL_FORMAT = 5


def default_model_dir(spark: SparkSession, data_dir: str, cutoff: str) -> str:
    """Model folder under the shared checkpoint folder, one per input folder, cut-off and layout."""
    key = hashlib.sha1(f"{data_dir}|{cutoff}|{MODEL_FORMAT}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/regimeflow-models/{key}"


def new_version(path: str) -> str:
    """A folder for a fit of the model at ``path``; later fits sort behind it."""
    return f"{path}/fit-{time.time_ns():020d}"


def latest_version(spark: SparkSession, path: str, table: str = "") -> str | None:
    """The newest version whose ``table`` was written to the end, or None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/fit-*{table}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    done = max((str(status.getPath().getParent()) for status in found or ()), default=None)
    return done and done.removesuffix(table)


def save_model(spark: SparkSession, model, path: str, features, extra: dict | None = None) -> None:
    """Save a forest, then a one-row table holding its feature order; without a model only the table."""
    version = new_version(path)
    if model is not None:
        model.save(f"{version}/model")
    meta = {"features": list(features), **(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(f"{version}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[RandomForestClassificationModel | None, dict]:
    """The newest forest, if its training gave one, with what was saved beside it."""
    version = latest_version(spark, path, "/meta")
    if version is None:
        raise FileNotFoundError(f"no complete model in {path}")
    meta = json.loads(spark.read.parquet(f"{version}/meta").first()["meta"])
    model = None if meta.get("constant") is not None else RandomForestClassificationModel.load(f"{version}/model")
    return model, meta

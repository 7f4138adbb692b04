"""Turn a table of documents into token sequences for training a language model.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that its predecessor kept and the folder of the source tables, and all but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.bpe import encode_documents
from regimeflow.llm.mixing import repeat_by_mix
from regimeflow.llm.neardup import near_duplicates
from regimeflow.llm.scratch import stored
from regimeflow.llm.secrets import redact_secrets
from regimeflow.llm.toxicity import score_toxicity, training_labels
from regimeflow.session import maybe_broadcast


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """The documents whose ``key`` is not among the rejected."""
    rejected = maybe_broadcast(stored(rejected.toDF("rejected_key")))
    return docs.join(rejected, key == F.col("rejected_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, as learnt from the ``labels`` table.

    The text alone decides, so rows without an id, or with one that others have too, are judged like all others.
    """
    text = F.xxhash64("text")
    scores = score_toxicity(docs.select(text.alias("doc_id"), "text"), training_labels(spark, data_dir, docs))
    return _without(docs, scores.where("predicted = 1").select("doc_id").distinct(), text)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its runs of five words.

    Rows are told apart by id and text.  One of several equal rows stays, and
    rows without an id stay only if no other in their group has one.  Blank
    texts are in no group.
    """
    text, row = F.xxhash64("text"), F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(text.alias("doc_id"), "text")).where("n_shingles > 0")
    groups = maybe_broadcast(stored(groups.select(F.col("doc_id").alias("text_key"), "component_id").distinct()))
    rows = stored(docs.select("doc_id", text.alias("text_key"), row.alias("row_key")).join(groups, "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = rows.groupBy("component_id").agg(first).select(F.col("first.row_key").alias("row_key"))
    left = _without(docs, rows.join(kept, "row_key", "left_anti").select("row_key").distinct(), row)
    # Only rows that have equals are brought together.
    equal = rows.join(kept, "row_key").groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key")
    equal = maybe_broadcast(stored(equal.toDF("equal_key")))
    one = left.join(equal, row == F.col("equal_key")).dropDuplicates(["equal_key"]).select(*docs.columns)
    return left.join(equal, row == F.col("equal_key"), "left_anti").union(one)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

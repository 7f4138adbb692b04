"""Daily sentiment that is published once, when the day closes.

An article counts if it was fetched within a few days of its date.  Fetch times
only grow along the stream, so once they are past that time no article can
change the day any more: its statistics are published and leave the state.
Articles that come later are set aside.

Each batch adds its articles to the sums of the open days, which the batch
before has stored, and stores what is still open.  So a batch reads only its own
articles and a few rows per topic, however long the history is.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators.daily import DAILY_STAT_COLUMNS, STAT_FIELDS
from regimeflow.operators.lexicon import lexicon_field_sentiment
from regimeflow.sources.articles import dated_clean_articles
from regimeflow.sources.tables import read_table
from regimeflow.streaming import store
from regimeflow.streaming.daily import LANDED_COLUMNS
from regimeflow.streaming.pages import FILES_PER_TRIGGER, file_stream

#: Days after its date within which an article must be fetched to count.
WAIT_DAYS = 7
#: What is kept of each field of an open day: how values join, and their type.
_KEPT = {"n": (F.sum, "bigint"), "sum": (F.sum, "double"), "min": (F.min, "double"), "max": (F.max, "double"),
         "pos_count": (F.sum, "bigint"), "neg_count": (F.sum, "bigint")}
_STATE = ("topic string, date date, closed boolean, "
          + ", ".join(f"{f}_{name} {kind}" for f in STAT_FIELDS for name, (_, kind) in _KEPT.items()))
_LATE = "row_id bigint, topic string, date date, fetched_at timestamp"


def _of_article(field: str) -> list[Column]:
    """What one article adds to a day."""
    x = F.col(f"{field}_sentiment")
    values = {"n": F.lit(1), "sum": x, "min": x, "max": x, "pos_count": (x > 0).cast("int"), "neg_count": (x < 0).cast("int")}
    return [values[name].cast(kind).alias(f"{field}_{name}") for name, (_, kind) in _KEPT.items()]


def _process(spark: SparkSession, root: str, lexicon: DataFrame, wait: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        articles = dated_clean_articles(batch, keep=["fetched_at"]).where(F.col("date").isNotNull())
        before = None
        opened = spark.createDataFrame([], _STATE)
        if batch_id:
            before = spark.read.parquet(store.partition_dir(f"{root}/clock", "batch", batch_id - 1)).first()[0]
            opened = spark.read.schema(_STATE).parquet(store.partition_dir(f"{root}/days", "batch", batch_id - 1)).where("not closed")
        newest = batch.agg(F.max(F.to_date("fetched_at"))).first()[0]
        today = max((d for d in (before, newest) if d is not None), default=None)
        store.write_batch_partition(spark.createDataFrame([(today,)], "today date"), f"{root}/clock", batch_id)

        # The second case is an article out of the stream's order, whose day is already published.
        late = (F.date_diff(F.to_date("fetched_at"), "date") > wait) | F.coalesce(F.date_add("date", wait) < F.lit(before), F.lit(False))
        store.write_batch_partition(articles.where(late).select("row_id", "topic", "date", "fetched_at"), f"{root}/late", batch_id)
        scored = lexicon_field_sentiment(articles.where(~late), lexicon, ["row_id", "topic", "date"])
        added = scored.select("topic", "date", *(c for f in STAT_FIELDS for c in _of_article(f)))
        sums = opened.drop("closed").unionByName(added).groupBy("topic", "date").agg(
            *(join(f"{f}_{name}").alias(f"{f}_{name}") for f in STAT_FIELDS for name, (join, _) in _KEPT.items())
        )
        closed = F.coalesce(F.date_add("date", wait) < F.lit(today), F.lit(False))
        store.write_batch_partition(sums.withColumn("closed", closed), f"{root}/days", batch_id)

    return run


def stream_days(spark: SparkSession, landed_path: str, lexicon: DataFrame, root: str, wait: int = WAIT_DAYS,
                max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run the stream of landed articles, in order of their fetching, until every file is processed (restartable)."""
    landed = file_stream(spark, landed_path, LANDED_COLUMNS, max_files_per_trigger)
    query = (landed.writeStream.foreachBatch(_process(spark, root, lexicon, wait))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_days(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The published days; if the input has ``ended``, also those still open."""
    days = store.read_batches(spark, f"{root}/days", _STATE + ", batch int")
    if ended:
        days = days.where(F.col("closed") | (F.col("batch") == F.lit(days.agg(F.max("batch")).first()[0])))
    else:
        days = days.where("closed")
    for f in STAT_FIELDS:
        days = days.withColumn(f"{f}_mean", F.col(f"{f}_sum") / F.col(f"{f}_n"))
    summary, headline = STAT_FIELDS
    both = {name: F.col(f"{summary}_{name}") + F.col(f"{headline}_{name}") for name in ("mean", "min", "max", "pos_count", "neg_count")}
    overall = {f"overall_{name}": total if name.endswith("count") else total / 2 for name, total in both.items()}
    return days.withColumns(overall).select("topic", "date", *DAILY_STAT_COLUMNS)


def read_late(spark: SparkSession, root: str) -> DataFrame:
    """The articles that came too late for their day."""
    return store.read_batches(spark, f"{root}/late", _LATE).drop("batch")


def stream_closed_days(spark: SparkSession, data_dir: str, root: str | None = None, wait: int = WAIT_DAYS) -> DataFrame:
    """Daily word-list sentiment per topic from the articles that came in time, all days closed."""
    landed = f"{data_dir.rstrip('/')}/landed_articles.parquet"
    state = store.state_root(spark, f"stream_closed_days/{zlib.crc32(landed.encode())}-{wait}", root)
    stream_days(spark, landed, read_table(spark, data_dir, "lexicon"), state, wait)
    return read_days(spark, state, ended=True)

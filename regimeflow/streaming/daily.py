"""Daily sentiment statistics maintained from streamed articles and tone scores.

Landed articles and score rows arrive as two file streams in any order;
they are unioned into one stream of tagged rows.  Each micro-batch:

1. appends its articles (cleaned, dated) and score rows to two state
   tables (partition ``batch=<id>``),
2. finds the (topic, month) partitions it touches: months of its own
   articles and of stored articles whose scores it brings,
3. recomputes those months from the full state (latest score per field
   wins, articles count each time) and replaces just those partitions.

A late article, or a rescoring of an old one, therefore updates its day;
replaying a batch after a restart rewrites the same partitions.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators.daily import DAILY_STAT_COLUMNS, daily_sentiment_stats
from regimeflow.sources.articles import dated_clean_articles
from regimeflow.sources.scores import article_field_sentiment
from regimeflow.streaming import store
from regimeflow.streaming.pages import FILES_PER_TRIGGER, file_stream

LANDED_COLUMNS = "row_id bigint, topic string, title string, description string, source string, " \
                 "published_at string, url string, fetched_at timestamp"
SCORE_COLUMNS = "score_id bigint, row_id bigint, field string, label string, score double, model string, " \
                "scored_at timestamp"
ART_STATE = "row_id bigint, topic string, date date, batch int"
SCORE_STATE = "row_id bigint, field string, label string, score double, scored_at timestamp, score_id bigint, batch int"


def _tagged(landed: DataFrame, scores: DataFrame) -> DataFrame:
    a = landed.select(
        F.lit("a").alias("kind"), "row_id", "topic", "title", "description", "source", "published_at", "url",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("field", "string"), ("label", "string"), ("score", "double"), ("scored_at", "timestamp"), ("score_id", "bigint"))],
    )
    s = scores.select(
        F.lit("s").alias("kind"), "row_id",
        *[F.lit(None).cast("string").alias(c) for c in ("topic", "title", "description", "source", "published_at", "url")],
        "field", "label", "score", "scored_at", "score_id",
    )
    return a.unionByName(s)


def _process(spark: SparkSession, root: str):
    art_tbl, sc_tbl, out_tbl = f"{root}/articles", f"{root}/scores", f"{root}/daily"

    def run(batch: DataFrame, batch_id: int) -> None:
        arts = dated_clean_articles(batch.where("kind = 'a'")).where(F.col("date").isNotNull())
        store.write_batch_partition(arts.select("row_id", "topic", "date"), art_tbl, batch_id)
        store.write_batch_partition(
            batch.where("kind = 's'").select("row_id", "field", "label", "score", "scored_at", "score_id"),
            sc_tbl, batch_id)
        all_arts = store.read_batches(spark, art_tbl, ART_STATE).drop("batch")
        new_scores = store.read_batches(spark, sc_tbl, SCORE_STATE).where(F.col("batch") == batch_id)
        month = F.date_format("date", "yyyy-MM")
        touched = (all_arts.join(new_scores.select("row_id").distinct(), "row_id", "left_semi")
                   .select("topic", month.alias("month"))
                   .union(store.read_batches(spark, art_tbl, ART_STATE).where(F.col("batch") == batch_id)
                          .select("topic", month.alias("month"))).distinct())
        if not touched.limit(1).count():
            return
        in_scope = all_arts.withColumn("month", month).join(touched, ["topic", "month"], "left_semi")
        scores = store.read_batches(spark, sc_tbl, SCORE_STATE).drop("batch").join(
            in_scope.select("row_id").distinct(), "row_id", "left_semi")
        scored = in_scope.join(article_field_sentiment(scores), "row_id")
        daily = daily_sentiment_stats(scored, ["topic", "month"])
        store.overwrite_partitions(daily.select("topic", "date", *DAILY_STAT_COLUMNS, "month"), out_tbl, ["topic", "month"])

    return run


def stream_daily(spark: SparkSession, landed_path: str, scores_path: str, root: str,
                 max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run the two input streams until every landed file is processed (restartable)."""
    landed = file_stream(spark, landed_path, LANDED_COLUMNS, max_files_per_trigger)
    scores = file_stream(spark, scores_path, SCORE_COLUMNS, max_files_per_trigger)
    q = (_tagged(landed, scores).writeStream.foreachBatch(_process(spark, root))
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    cols = ["topic", "date", *DAILY_STAT_COLUMNS]
    if not store.exists(spark, f"{root}/daily"):
        schema = "topic string, date date, " + ", ".join(
            f"{c} {'bigint' if c.endswith('count') else 'double'}" for c in DAILY_STAT_COLUMNS)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/daily").select(*cols)


def stream_daily_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily sentiment statistics per topic after all streamed articles and scores are in."""
    landed = f"{data_dir.rstrip('/')}/landed_articles.parquet"
    scores = f"{data_dir.rstrip('/')}/model_scores.parquet"
    key = zlib.crc32((landed + scores).encode())
    state = store.state_root(spark, f"stream_daily_sentiment/{key}", root)
    stream_daily(spark, landed, scores, state)
    return read_daily(spark, state)

"""Streamed ingestion of topic news pages, equal to the batch collection job when done.

Pages are read as a file stream in any order and batch size.  Each
micro-batch (``foreachBatch``):

1. quarantines pages that do not parse or carry an error object,
2. appends the valid pages to a page table (partition ``batch=<id>``),
3. recomputes the articles of every (topic, req_date) request chunk the
   batch touched, from all stored pages of those chunks, and replaces just
   those partitions of the article table.

Dedup of refetched pages and the per-chunk article cap therefore see every
page of a chunk, so a late page that sorts earlier revises rows already
written.  Replaying a batch after a restart rewrites the same partitions,
and the stream checkpoint makes a restart resume without loss or duplicates.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.sources.feeds import PAGE_SCHEMA, topic_articles
from regimeflow.sources.tables import read_table
from regimeflow.streaming import store

PAGE_COLUMNS = "page_id bigint, topic string, req_offset int, req_limit int, req_date string, countries string, " \
               "languages string, fetched_at timestamp, body string"
ARTICLE_COLUMNS = ["page_id", "position", "topic", "req_date", "title", "description", "source", "published_at", "url"]


def _process(spark: SparkSession, root: str, plan: DataFrame):
    pages_tbl, bad_tbl, art_tbl = f"{root}/pages", f"{root}/quarantine", f"{root}/articles"

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_p", F.from_json("body", PAGE_SCHEMA))
        ok = F.col("_p").isNotNull() & F.col("_p.error").isNull() & F.col("_p.data").isNotNull()
        store.write_batch_partition(parsed.where(~ok | F.col("_p").isNull()).drop("_p"), bad_tbl, batch_id)
        good = parsed.where(ok).drop("_p")
        store.write_batch_partition(good, pages_tbl, batch_id)
        touched = good.select("topic", "req_date").distinct()
        all_pages = store.read_batches(spark, pages_tbl, PAGE_COLUMNS + ", batch int").drop("batch")
        chunk_pages = all_pages.join(touched, ["topic", "req_date"], "left_semi")
        arts = topic_articles(chunk_pages, plan)
        if touched.limit(1).count():
            store.overwrite_partitions(arts, art_tbl, ["topic", "req_date"])

    return run


# Landed files taken per micro-batch.  Each batch re-reads the state of the
# partitions it touches, so a large landing folder is better read in few
# large batches; results do not depend on where the batches are cut.
FILES_PER_TRIGGER = 1000


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one landed file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if not store.is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_pages(spark: SparkSession, pages_path: str, plan: DataFrame, root: str,
                 max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run the page stream until every landed file is processed (restartable)."""
    src = file_stream(spark, pages_path, PAGE_COLUMNS, max_files_per_trigger)
    q = (src.writeStream.foreachBatch(_process(spark, root, plan))
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def stream_topic_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Article rows of the streamed pages once all landed pages are in (the upserted table)."""
    pages_path = f"{data_dir.rstrip('/')}/news_pages.parquet"
    key = zlib.crc32(pages_path.encode())
    state = store.state_root(spark, f"stream_topic_pages/{key}", root)
    stream_pages(spark, pages_path, read_table(spark, data_dir, "fetch_plan"), state)
    schema = "page_id bigint, position int, title string, description string, source string, " \
             "published_at string, url string, topic string, req_date string"
    if not store.exists(spark, f"{state}/articles"):
        return spark.createDataFrame([], schema).select(*ARTICLE_COLUMNS)
    return spark.read.parquet(f"{state}/articles").select(*ARTICLE_COLUMNS)

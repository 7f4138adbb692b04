"""Incremental refresh of the daily and feature tables as pages, scores and prices land.

The job is rerun whenever new news pages, tone scores or quotes arrive.  Its
state lives in one folder (the shared checkpoint folder by default):

* ``fresh_scored``: word-list sentiment of fresh feed articles, keyed by
  (page_id, position).  Pages never change, so each is scored once; later
  runs score only pages they have not seen.
* ``runs/v=<n>``: committed versions of ``daily`` (per topic and day:
  sentiment statistics and index level), ``features`` (the feature table)
  and ``signatures`` (per topic: a count and two order-free hashes of its
  scored articles and of its index closes).

A run computes every topic's current signature, compares it with the last
committed one, and rebuilds only the topics that differ: a late article, a
rescored field or a close that arrives after its news day all change the
signature of just their topic.  Because all features look backwards, a
rebuilt topic's rows equal those of a full rebuild; the other topics'
rows are carried over unchanged.  The new version is written daily first,
then features, then signatures; a version counts once its signatures are
complete, so a run that stops half-way is redone by the next run and
nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators.lexicon import lexicon_field_sentiment
from regimeflow.plans.daily import daily_from_scored
from regimeflow.plans.features import FEATURE_TABLE_COLUMNS, feature_table_from_daily
from regimeflow.plans.ingest import append_fresh_articles
from regimeflow.session import cut_lineage
from regimeflow.sources.prices import daily_closes
from regimeflow.sources.scores import article_field_sentiment
from regimeflow.sources.tables import read_table
from regimeflow.streaming import store

REFRESH_COLUMNS = ["topic", "date", "overall_mean", "level", "ewm_zscore", "ewm_zscore_flat", "log_level"]
# Hashes are folded below this prime before summing so sums never overflow.
HASH_MOD = 2_147_483_647


def _fresh_sentiment(spark: SparkSession, data_dir: str, fresh: DataFrame, folder: str) -> DataFrame:
    """Sentiment of the fresh rows; pages not yet in the store are scored and appended first."""
    path = f"{folder}/fresh_scored"
    keys = fresh.select("page_id", "position", "title", "description").dropDuplicates(["page_id", "position"])
    if store.exists(spark, path):
        keys = keys.join(spark.read.parquet(path).select("page_id", "position"), ["page_id", "position"], "left_anti")
    new = cut_lineage(lexicon_field_sentiment(keys, read_table(spark, data_dir, "lexicon"), ["page_id", "position"]))
    if new.limit(1).count():
        new.write.mode("append").parquet(path)
    if not store.exists(spark, path):
        return fresh.select("topic", "date", "page_id", "position").limit(0).withColumns(
            {"summary_sentiment": F.lit(None).cast("double"), "headline_sentiment": F.lit(None).cast("double")})
    return fresh.select("topic", "date", "page_id", "position").join(spark.read.parquet(path), ["page_id", "position"])


def scored_articles(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """History articles with tone-model sentiment and fresh articles with word-list sentiment.

    ``aid`` identifies an article across runs (history row or fresh page slot).
    """
    ext = append_fresh_articles(spark, data_dir)
    hist = ext.where(F.col("origin") == "history").select("row_id", "topic", "date").join(
        article_field_sentiment(read_table(spark, data_dir, "model_scores")), "row_id")
    hist = hist.select("topic", "date", F.concat(F.lit("h"), F.col("row_id").cast("string")).alias("aid"),
                       "summary_sentiment", "headline_sentiment")
    fresh = _fresh_sentiment(spark, data_dir, ext.where(F.col("origin") == "fresh"), folder)
    fresh = fresh.select("topic", "date", F.concat_ws(":", F.lit("f"), F.col("page_id").cast("string"),
                                                     F.col("position").cast("string")).alias("aid"),
                         "summary_sentiment", "headline_sentiment")
    return hist.unionByName(fresh)


def _folded(*cols):
    return F.pmod(F.xxhash64(*cols), F.lit(HASH_MOD))


def signatures(articles: DataFrame, plan: DataFrame, closes: DataFrame) -> DataFrame:
    """Per plan topic: count, hash sum and hash xor of its articles, and of its index closes."""
    a = articles.groupBy("topic").agg(
        F.count(F.lit(1)).alias("art_n"),
        F.sum(_folded("date", "aid", "summary_sentiment", "headline_sentiment")).alias("art_sum"),
        F.bit_xor(F.xxhash64("date", "aid", "summary_sentiment", "headline_sentiment")).alias("art_xor"),
    )
    p = closes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("px_n"), F.sum(_folded("date", "close")).alias("px_sum"),
    )
    topics = plan.select("topic", F.col("index_symbol").alias("symbol"))
    return (topics.join(a, "topic", "left").join(p, "symbol", "left")
            .select("topic", "symbol", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                         for c in ("art_n", "art_sum", "art_xor", "px_n", "px_sum")]))


def _newest(spark: SparkSession, folder: str, marker: str) -> int | None:
    """Newest version that holds ``marker``."""
    fs, p, jvm = store._fs(spark, f"{folder}/runs")
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                f"{folder}/runs/{name}/{marker}")):
            done.append(int(name[2:]))
    return max(done, default=None)


def _committed(spark: SparkSession, folder: str) -> int | None:
    """Newest version whose signatures finished writing."""
    return _newest(spark, folder, "signatures/_SUCCESS")


def refresh(spark: SparkSession, data_dir: str, folder: str) -> int:
    """One incremental run; returns the committed version after it (new or unchanged)."""
    plan = read_table(spark, data_dir, "fetch_plan")
    closes = daily_closes(read_table(spark, data_dir, "quotes"))
    articles = cut_lineage(scored_articles(spark, data_dir, folder))
    sig = cut_lineage(signatures(articles, plan, closes))
    last = _committed(spark, folder)
    if last is None:
        changed = sig.select("topic")
    else:
        old = spark.read.parquet(f"{folder}/runs/v={last}/signatures")
        changed = sig.join(old, sig.columns, "left_anti").select("topic")
    changed = cut_lineage(changed)
    if last is not None and changed.limit(1).count() == 0:
        return last
    # A run that broke off leaves its version unfinished; the next run takes a new one.
    begun = _newest(spark, folder, "daily")
    version = 0 if begun is None else begun + 1
    out = f"{folder}/runs/v={version}"
    rebuilt_daily = daily_from_scored(articles.join(changed, "topic", "left_semi"),
                                      plan.join(changed, "topic", "left_semi"), closes)
    rebuilt_daily = cut_lineage(rebuilt_daily)
    rebuilt_feat = feature_table_from_daily(rebuilt_daily).select(*FEATURE_TABLE_COLUMNS)
    daily, feats = rebuilt_daily, rebuilt_feat
    if last is not None:
        prev = f"{folder}/runs/v={last}"
        daily = spark.read.parquet(f"{prev}/daily").join(changed, "topic", "left_anti").unionByName(rebuilt_daily)
        feats = spark.read.parquet(f"{prev}/features").join(changed, "topic", "left_anti").unionByName(rebuilt_feat)
    daily.write.parquet(f"{out}/daily")
    feats.write.parquet(f"{out}/features")
    sig.write.parquet(f"{out}/signatures")
    return version


def refresh_feature_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run one incremental refresh and return the stored feature table (refresh columns)."""
    key = zlib.crc32(data_dir.rstrip("/").encode())
    folder = store.state_root(spark, f"refresh_feature_table/{key}", root)
    version = refresh(spark, data_dir, folder)
    return spark.read.parquet(f"{folder}/runs/v={version}/features").select(*REFRESH_COLUMNS)


def stored_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table of the last committed refresh."""
    return spark.read.parquet(f"{folder}/runs/v={_committed(spark, folder)}/daily")


def full_rebuild(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily and feature tables computed from scratch over the same articles (for comparison)."""
    plan = read_table(spark, data_dir, "fetch_plan")
    closes = daily_closes(read_table(spark, data_dir, "quotes"))
    daily = daily_from_scored(scored_articles(spark, data_dir, folder), plan, closes)
    return daily, feature_table_from_daily(daily).select(*FEATURE_TABLE_COLUMNS)

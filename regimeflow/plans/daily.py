"""Daily tables: articles to per-series daily sentiment statistics and index levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.functions.text import normalize_whitespace
from regimeflow.operators.asof import asof_forward, nearest_around
from regimeflow.operators.daily import DAILY_STAT_COLUMNS, daily_sentiment_stats
from regimeflow.operators.lexicon import lexicon_field_sentiment
from regimeflow.sources.articles import dated_clean_articles
from regimeflow.sources.feeds import COLLECT_COMPANY_NEWS_SQL, company_articles
from regimeflow.sources.prices import LOAD_DAILY_PRICES_SQL, daily_closes
from regimeflow.sources.scores import article_field_sentiment
from regimeflow.sources.tables import read_table

# Prices are matched on the news day or up to this many calendar days later.
TOLERANCE_DAYS = 3

DAILY_COLUMNS = ["topic", "date", *DAILY_STAT_COLUMNS, "level"]

_CLEAN = r"trim(regexp_replace(coalesce({c}, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+', ' ', 'g'))"
_DATE = r"""CASE
  WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(published_at) || ' +00:00', '%Y-%m-%d %z')
  WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(replace(trim(published_at), 'Z', '+00:00'), 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(replace(trim(published_at), 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(trim(published_at), 'T', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z')
END"""

# Articles with model sentiment for both fields, before the price join.
_SCORED_ARTICLES_SQL = f"""
scored_articles AS (
  WITH a AS (
    SELECT row_id, {_CLEAN.format(c='topic')} AS topic,
           CAST(timezone('UTC', {_DATE}) AS DATE) AS date
    FROM landed_articles
    WHERE coalesce(topic, '') <> '' OR coalesce(title, '') <> '' OR coalesce(description, '') <> ''
       OR coalesce(source, '') <> '' OR coalesce(published_at, '') <> '' OR coalesce(url, '') <> ''
  ), r AS (
    SELECT row_id, field, lower(trim(label)) AS lab, score,
           row_number() OVER (PARTITION BY row_id, field ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores
  ), s AS (
    SELECT row_id, field,
           CASE WHEN lab IS NULL OR score IS NULL THEN 0.05 WHEN lab = 'positive' THEN score
                WHEN lab = 'negative' THEN -score ELSE score / 10 END AS v
    FROM r WHERE rn = 1
  )
  SELECT a.topic, a.date, d.v AS sv, t.v AS hv
  FROM a JOIN s d ON d.row_id = a.row_id AND d.field = 'description'
         JOIN s t ON t.row_id = a.row_id AND t.field = 'title'
  WHERE a.date IS NOT NULL
)"""

_STATS_SQL = """
  avg(sv) AS summary_mean, min(sv) AS summary_min, max(sv) AS summary_max,
  count(*) FILTER (WHERE sv > 0) AS summary_pos_count, count(*) FILTER (WHERE sv < 0) AS summary_neg_count,
  avg(hv) AS headline_mean, min(hv) AS headline_min, max(hv) AS headline_max,
  count(*) FILTER (WHERE hv > 0) AS headline_pos_count, count(*) FILTER (WHERE hv < 0) AS headline_neg_count,
  (avg(sv) + avg(hv)) / 2 AS overall_mean, (min(sv) + min(hv)) / 2 AS overall_min,
  (max(sv) + max(hv)) / 2 AS overall_max,
  count(*) FILTER (WHERE sv > 0) + count(*) FILTER (WHERE hv > 0) AS overall_pos_count,
  count(*) FILTER (WHERE sv < 0) + count(*) FILTER (WHERE hv < 0) AS overall_neg_count"""

NEWS_TO_DAILY_SQL = f"""
WITH {_SCORED_ARTICLES_SQL},
daily AS (
  SELECT topic, date, {_STATS_SQL}
  FROM scored_articles GROUP BY topic, date
),
px AS (SELECT DISTINCT symbol, date, close FROM quotes WHERE close IS NOT NULL),
d2 AS (SELECT d.*, p.index_symbol FROM daily d JOIN fetch_plan p USING (topic))
SELECT d2.* EXCLUDE (index_symbol, px_date), close AS level FROM (
  SELECT d2.*, (SELECT min(px.date) FROM px WHERE px.symbol = d2.index_symbol
                AND px.date >= d2.date AND px.date <= d2.date + INTERVAL 3 DAY) AS px_date
  FROM d2
) d2 JOIN px ON px.symbol = d2.index_symbol AND px.date = d2.px_date
"""

DAILY_SENTIMENT_MEANS_SQL = f"""
WITH {_SCORED_ARTICLES_SQL}
SELECT topic, date, avg(sv) AS avg_summary_sentiment, avg(hv) AS avg_headline_sentiment,
       (avg(sv) + avg(hv)) / 2 AS avg_overall_sentiment
FROM scored_articles GROUP BY topic, date
"""

DAILY_DATE_PROFILE_SQL = f"""
WITH a AS (
  SELECT {_CLEAN.format(c='topic')} AS topic, CAST(timezone('UTC', {_DATE}) AS DATE) AS date
  FROM landed_articles
  WHERE coalesce(topic, '') <> '' OR coalesce(title, '') <> '' OR coalesce(description, '') <> ''
     OR coalesce(source, '') <> '' OR coalesce(published_at, '') <> '' OR coalesce(url, '') <> ''
)
SELECT topic, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_null_dates,
       count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date
FROM a GROUP BY topic
"""

SENTIMENT_LEVEL_CORRELATION_SQL = f"""
WITH d AS ({NEWS_TO_DAILY_SQL}),
pairs(col_a, col_b, ia, ib) AS (VALUES
  ('summary_mean', 'headline_mean', 1, 2), ('summary_mean', 'overall_mean', 1, 3),
  ('summary_mean', 'level', 1, 4), ('headline_mean', 'overall_mean', 2, 3),
  ('headline_mean', 'level', 2, 4), ('overall_mean', 'level', 3, 4)),
l AS (
  SELECT topic, p.col_a, p.col_b,
         [summary_mean, headline_mean, overall_mean, level][p.ia] AS a,
         [summary_mean, headline_mean, overall_mean, level][p.ib] AS b
  FROM d, pairs p
)
SELECT topic, col_a, col_b, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(a) = 0 OR var_pop(b) = 0 THEN NULL ELSE corr(a, b) END AS corr
FROM l GROUP BY topic, col_a, col_b
"""


def scored_topic_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, dated articles with model sentiment for both fields.

    Only articles with a date and a score for both title and description take
    part; repeated articles count each time.
    """
    arts = dated_clean_articles(read_table(spark, data_dir, "landed_articles"))
    arts = arts.where(F.col("date").isNotNull()).select("row_id", "topic", "date")
    sent = article_field_sentiment(read_table(spark, data_dir, "model_scores"))
    return arts.join(sent, "row_id")


def daily_from_scored(scored: DataFrame, plan: DataFrame, prices: DataFrame,
                      tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Daily statistics per topic joined to the topic's index close (forward as-of)."""
    idx = plan.select("topic", "index_symbol")
    tagged = scored.join(idx, "topic")
    daily = daily_sentiment_stats(tagged, ["topic", "index_symbol"])
    out = asof_forward(daily, prices, "index_symbol", "date", tolerance_days=tolerance_days)
    return out.select(*DAILY_COLUMNS)


def news_to_daily(spark: SparkSession, data_dir: str, tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Per topic and day with news: sentiment statistics and the topic's index level.

    The level is the close of the topic's index on the first trading day on
    or after the news day, at most ``tolerance_days`` later; days without one
    and topics outside the fetch plan are dropped.  Weekend news days stay.
    """
    scored = scored_topic_articles(spark, data_dir)
    plan = read_table(spark, data_dir, "fetch_plan")
    prices = daily_closes(read_table(spark, data_dir, "quotes"))
    return daily_from_scored(scored, plan, prices, tolerance_days)


def daily_sentiment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summary, headline and overall sentiment per topic and day (no price join)."""
    scored = scored_topic_articles(spark, data_dir)
    out = scored.groupBy("topic", "date").agg(
        F.avg("summary_sentiment").alias("avg_summary_sentiment"),
        F.avg("headline_sentiment").alias("avg_headline_sentiment"),
    )
    return out.withColumn(
        "avg_overall_sentiment", (F.col("avg_summary_sentiment") + F.col("avg_headline_sentiment")) / 2
    )


def company_news_to_daily(spark: SparkSession, data_dir: str, tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Per ticker and day: word-list sentiment statistics of company news and the ticker's close."""
    arts = company_articles(read_table(spark, data_dir, "ticker_payloads")).select(
        "payload_id", "position", "symbol", "date",
        normalize_whitespace("headline").alias("headline"),
        normalize_whitespace("summary").alias("summary"),
    )
    sent = lexicon_field_sentiment(
        arts, read_table(spark, data_dir, "lexicon"), ["payload_id", "position", "symbol", "date"],
        summary_col="summary", headline_col="headline",
    )
    daily = daily_sentiment_stats(sent, ["symbol"])
    prices = daily_closes(read_table(spark, data_dir, "quotes"))
    out = asof_forward(daily, prices, "symbol", "date", tolerance_days=tolerance_days)
    return out.select("symbol", "date", *DAILY_STAT_COLUMNS, "level")


COMPANY_NEWS_REACTION_SQL = f"""
WITH a AS ({COLLECT_COMPANY_NEWS_SQL}), p AS ({LOAD_DAILY_PRICES_SQL})
SELECT a.payload_id, a.position, a.symbol, a.date, n.date AS next_date, n.close AS next_close,
       b.date AS prev_date, b.close AS prev_close,
       CASE WHEN b.close <> 0 THEN n.close / b.close - 1 END AS reaction
FROM a
ASOF JOIN p n ON a.symbol = n.symbol AND a.date <= n.date
ASOF LEFT JOIN p b ON a.symbol = b.symbol AND a.date > b.date
"""


def company_news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company article with the ticker's next close, and the move since the last close before its day.

    The next close may be of the same day or any later one; articles after the
    last close are left out.  ``reaction`` is null without an earlier close or
    if that is 0.
    """
    news = company_articles(read_table(spark, data_dir, "ticker_payloads")).select("payload_id", "position", "symbol", "date")
    paired = nearest_around(news, daily_closes(read_table(spark, data_dir, "quotes")), "symbol")
    reaction = F.try_divide("next_close", "prev_close") - 1
    return paired.where(F.col("next_date").isNotNull()).withColumn("reaction", reaction)


CORRELATION_COLUMNS = ("summary_mean", "headline_mean", "overall_mean", "level")


def guarded_corr(a, b):
    """Pearson correlation that is NULL (not an error) for a constant column."""
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def sentiment_level_correlation(spark: SparkSession, data_dir: str, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Per topic, Pearson correlation of each pair of daily sentiment means and the level."""
    daily = news_to_daily(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for a, b in pairs:
        aggs += [
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n__{a}__{b}"),
            guarded_corr(F.col(a), F.col(b)).alias(f"c__{a}__{b}"),
        ]
    wide = daily.groupBy("topic").agg(*aggs)
    long = wide.select(
        "topic",
        F.explode(
            F.array(*[
                F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                         F.col(f"n__{a}__{b}").alias("n"), F.col(f"c__{a}__{b}").alias("corr"))
                for a, b in pairs
            ])
        ).alias("p"),
    )
    return long.select("topic", "p.col_a", "p.col_b", "p.n", "p.corr")


def daily_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows, rows without a date, distinct days, first and last day."""
    arts = dated_clean_articles(read_table(spark, data_dir, "landed_articles"))
    return arts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("n_null_dates"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

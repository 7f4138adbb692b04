"""Feature table: rolling, exponentially weighted and shock features of the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators import windows as W
from regimeflow.operators.asof import BLOCK_DAYS
from regimeflow.operators.densify import densify_daily as every_day
from regimeflow.plans.daily import DAILY_COLUMNS, NEWS_TO_DAILY_SQL, news_to_daily
from regimeflow.session import cut_lineage
from regimeflow.sources.prices import LOAD_DAILY_PRICES_SQL, daily_closes
from regimeflow.sources.tables import read_table

# Parameters of the original study.
DEAD_BAND = 9.0          # level moves smaller than this are flattened
EWM_SPAN = 30
ZSCORE_ROWS = 30
PREV_ROWS = 30
PCT_PERIODS = 15
DOMINANCE_TRIGGER = -5
CUTOFF = "2024-10-15"

_R = 1 - 2 / (EWM_SPAN + 1)

# All feature columns on every daily row; the exponentially weighted sums run
# over every earlier row by a self-join on position.
_FEATURES_ALL_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY date) - 1 AS pos FROM ({NEWS_TO_DAILY_SQL})),
f1 AS (
  SELECT *,
    lag(overall_mean) OVER w AS mean_sentiment_decay,
    overall_max AS shock_pos, overall_min AS shock_neg,
    summary_pos_count - summary_neg_count AS sentiment_dominance,
    CAST(summary_pos_count - summary_neg_count < -5 AS INTEGER) AS dominance_trigger,
    CASE WHEN lag(level, 15) OVER w <> 0 THEN level / lag(level, 15) OVER w - 1 END AS pct_15,
    CASE WHEN count(level) OVER w30 >= 30 AND stddev_samp(level) OVER w30 > 0
         THEN (level - avg(level) OVER w30) / stddev_samp(level) OVER w30 END AS zscore,
    avg(level) OVER wp AS mean_prev
  FROM d
  WINDOW w AS (PARTITION BY topic ORDER BY date),
         w30 AS (PARTITION BY topic ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY topic ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
f2 AS (SELECT *, CASE WHEN abs(level - mean_prev) >= 9 THEN level ELSE mean_prev END AS level_flat FROM f1),
e AS (
  SELECT a.topic, a.pos,
    sum(pow({_R}, a.pos - b.pos)) AS w1, sum(pow({_R}, 2 * (a.pos - b.pos))) AS w2,
    sum(pow({_R}, a.pos - b.pos) * b.level) AS wx, sum(pow({_R}, a.pos - b.pos) * b.level * b.level) AS wxx,
    sum(pow({_R}, a.pos - b.pos)) FILTER (WHERE b.level_flat IS NOT NULL) AS fw1,
    sum(pow({_R}, 2 * (a.pos - b.pos))) FILTER (WHERE b.level_flat IS NOT NULL) AS fw2,
    sum(pow({_R}, a.pos - b.pos) * b.level_flat) AS fwx,
    sum(pow({_R}, a.pos - b.pos) * b.level_flat * b.level_flat) AS fwxx
  FROM f2 a JOIN f2 b ON a.topic = b.topic AND b.pos <= a.pos
  GROUP BY a.topic, a.pos
),
f3 AS (
  SELECT f2.*, e.wx / e.w1 AS ewm_mean,
    CASE WHEN e.w1 * e.w1 - e.w2 > 0 THEN sqrt(greatest((e.w1 * e.wxx - e.wx * e.wx) / (e.w1 * e.w1 - e.w2), 0)) END AS ewm_std,
    e.fwx / e.fw1 AS ewm_mean_flat,
    CASE WHEN e.fw1 * e.fw1 - e.fw2 > 0 THEN sqrt(greatest((e.fw1 * e.fwxx - e.fwx * e.fwx) / (e.fw1 * e.fw1 - e.fw2), 0)) END AS ewm_std_flat
  FROM f2 JOIN e USING (topic, pos)
)
SELECT * EXCLUDE (pos),
  CASE WHEN ewm_std > 0 THEN (level - ewm_mean) / ewm_std END AS ewm_zscore,
  CASE WHEN ewm_std_flat > 0 THEN (level_flat - ewm_mean_flat) / ewm_std_flat END AS ewm_zscore_flat,
  ln(level) AS log_level
FROM f3
"""

FEATURE_COLUMNS = [
    "mean_sentiment_decay", "shock_pos", "shock_neg", "sentiment_dominance", "dominance_trigger",
    "pct_15", "zscore", "ewm_mean", "ewm_std", "ewm_zscore", "mean_prev", "level_flat",
    "ewm_mean_flat", "ewm_std_flat", "ewm_zscore_flat",
]
FEATURE_TABLE_COLUMNS = [*DAILY_COLUMNS, *FEATURE_COLUMNS, "log_level"]

# Columns the models never see (near duplicates of kept ones).
MODEL_DROPPED = ("summary_max", "summary_pos_count", "headline_max", "overall_max", "shock_pos")


FEATURE_TABLE_SQL = f"""
SELECT * FROM ({_FEATURES_ALL_SQL})
WHERE mean_sentiment_decay IS NOT NULL AND pct_15 IS NOT NULL AND zscore IS NOT NULL
  AND ewm_std IS NOT NULL AND ewm_zscore IS NOT NULL AND mean_prev IS NOT NULL AND level_flat IS NOT NULL
  AND ewm_mean_flat IS NOT NULL AND ewm_std_flat IS NOT NULL AND ewm_zscore_flat IS NOT NULL
"""

SERIES_POSITIONS_SQL = f"""
SELECT topic, date, CAST(row_number() OVER (PARTITION BY topic ORDER BY date) - 1 AS INTEGER) AS pos,
       count(*) OVER (PARTITION BY topic) AS n_rows
FROM ({FEATURE_TABLE_SQL})
"""

TIME_SPLIT_SQL = f"""
SELECT topic, date, CASE WHEN date <= DATE '{CUTOFF}' THEN 'train' ELSE 'test' END AS split
FROM ({FEATURE_TABLE_SQL})
"""


NULL_COUNTS_SQL = "WITH f AS ({}) ".format(_FEATURES_ALL_SQL) + " UNION ALL ".join(
    f"SELECT topic, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows "
    f"FROM f GROUP BY topic"
    for c in [*DAILY_COLUMNS[2:], *FEATURE_COLUMNS, "log_level"]
)


def add_features(daily: DataFrame, keys=("topic",), threshold: float = DEAD_BAND, span: int = EWM_SPAN,
                 z_rows: int = ZSCORE_ROWS, prev_rows: int = PREV_ROWS, pct_periods: int = PCT_PERIODS,
                 trigger: int = DOMINANCE_TRIGGER) -> DataFrame:
    """All feature columns on every daily row (no rows dropped yet)."""
    w = W.series_window(list(keys))
    out = daily.withColumns(
        {
            "mean_sentiment_decay": F.lag("overall_mean", 1).over(w),
            "shock_pos": F.col("overall_max"),
            "shock_neg": F.col("overall_min"),
            "sentiment_dominance": F.col("summary_pos_count") - F.col("summary_neg_count"),
            "pct_15": W.pct_change("level", w, pct_periods),
            "zscore": W.rolling_zscore("level", w, z_rows),
            "mean_prev": W.mean_of_previous("level", w, prev_rows),
        }
    )
    out = out.withColumn("dominance_trigger", (F.col("sentiment_dominance") < trigger).cast("int"))
    out = out.withColumn(
        "level_flat",
        F.when(F.abs(F.col("level") - F.col("mean_prev")) >= threshold, F.col("level")).otherwise(F.col("mean_prev")),
    )
    out = W.ewm_columns(out, list(keys), {"level": "ewm", "level_flat": "ewm_flat"}, span)
    out = out.withColumnsRenamed(
        {"ewm_flat_mean": "ewm_mean_flat", "ewm_flat_std": "ewm_std_flat", "ewm_flat_zscore": "ewm_zscore_flat"}
    )
    return out.withColumn("log_level", F.ln("level"))


def feature_table_from_daily(daily: DataFrame, keys=("topic",), **params) -> DataFrame:
    """Features, then incomplete rows dropped (at least the warm-up), then the log level."""
    kept = add_features(daily, keys, **params).drop("log_level").na.drop()
    return kept.withColumn("log_level", F.ln("level"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: the daily table with its 15 features, complete rows only, and log level."""
    daily = news_to_daily(spark, data_dir)
    return feature_table_from_daily(daily).select(*FEATURE_TABLE_COLUMNS)


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table materialised in the checkpoint folder (lineage cut)."""
    return cut_lineage(feature_table(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and column: nulls of the feature table before incomplete rows are dropped."""
    full = add_features(news_to_daily(spark, data_dir)).select(*FEATURE_TABLE_COLUMNS)
    cols = [c for c in FEATURE_TABLE_COLUMNS if c not in ("topic", "date")]
    wide = full.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    return wide.select(
        "topic",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in cols])).alias("c"),
        "n_rows",
    ).select("topic", "c.column_name", "c.n_null", "n_rows")


def series_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based chronological position of each topic's feature rows, with the row count."""
    ft = feature_table(spark, data_dir).select("topic", "date")
    w = W.series_window(["topic"])
    return ft.select(
        "topic", "date",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.count(F.lit(1)).over(W.Window.partitionBy("topic")).alias("n_rows"),
    )


def time_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """'train' for rows dated on or before the cut-off, else 'test'."""
    ft = feature_table(spark, data_dir).select("topic", "date")
    return ft.withColumn("split", F.when(F.col("date") <= F.lit(cutoff).cast("date"), "train").otherwise("test"))


DENSIFY_DAILY_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
days AS (
  SELECT topic, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM f GROUP BY topic
)
SELECT topic, date, {", ".join(f"last_value(f.{c} IGNORE NULLS) OVER w AS {c}" for c in FEATURE_TABLE_COLUMNS[2:])}
FROM days LEFT JOIN f USING (topic, date)
WINDOW w AS (PARTITION BY topic ORDER BY date ROWS UNBOUNDED PRECEDING)
"""


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with a row for every calendar day; days without news carry the last known values."""
    return every_day(feature_table(spark, data_dir))


PRICE_EWM_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos FROM ({LOAD_DAILY_PRICES_SQL})),
e AS (
  SELECT a.symbol, a.date, a.close, sum(pow({_R}, a.pos - b.pos)) AS w, sum(pow({_R}, 2 * (a.pos - b.pos))) AS w2,
         sum(pow({_R}, a.pos - b.pos) * b.close) / sum(pow({_R}, a.pos - b.pos)) AS ewm_mean,
         sum(pow({_R}, a.pos - b.pos) * (b.close - a.close)) AS wx,
         sum(pow({_R}, a.pos - b.pos) * (b.close - a.close) * (b.close - a.close)) AS wxx
  FROM p a JOIN p b ON a.symbol = b.symbol AND b.pos <= a.pos
  GROUP BY a.symbol, a.date, a.close
),
s AS (SELECT *, CASE WHEN w * w - w2 > 1e-12 THEN sqrt(greatest((w * wxx - wx * wx) / (w * w - w2), 0)) END AS ewm_std FROM e)
SELECT symbol, date, close, ewm_mean, ewm_std, CASE WHEN ewm_std > 0 THEN (close - ewm_mean) / ewm_std END AS ewm_zscore FROM s
"""


def price_ewm(spark: SparkSession, data_dir: str, span: int = EWM_SPAN, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Exponentially weighted mean, std and z-score of every symbol's closes over its whole history.

    A series is worked on in blocks of ``block_days``, so its length is no limit.
    """
    closes = daily_closes(read_table(spark, data_dir, "quotes"))
    return W.ewm_columns(closes, ["symbol"], {"close": "ewm"}, span, block=F.floor(F.unix_date("date") / block_days))

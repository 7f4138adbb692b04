"""Event jobs: transition windows, spike timing and arcs, rise curves and look-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators import events as E
from regimeflow.operators.asof import asof_backward
from regimeflow.plans.features import MODEL_DROPPED
from regimeflow.plans.regimes import regime_table

WINDOW = 60
LOOKBACK = 30


def event_windows(spark: SparkSession, data_dir: str, value: str = "log_level", window: int = WINDOW,
                  pad: bool = False, past_only: bool = False) -> DataFrame:
    """Past, future and future-regime paths around every calm-to-panic transition."""
    return E.event_windows(regime_table(spark, data_dir), value=value, window=window, pad=pad, past_only=past_only)


def mean_event_path(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Mean level and regime at each offset around transitions, per topic."""
    ev = event_windows(spark, data_dir, window=window, pad=True)
    n = window
    cells = ev.select(
        "topic",
        F.explode(
            F.concat(
                F.transform("past", lambda x, i: F.struct((i - n).alias("offset"), x.alias("level"),
                                                          F.lit(None).cast("int").alias("regime"))),
                F.transform("future", lambda x, i: F.struct((i + 1).alias("offset"), x.alias("level"),
                                                            F.lit(None).cast("int").alias("regime"))),
                F.transform("future_regime", lambda x, i: F.struct(i.alias("offset"), F.lit(None).cast("double").alias("level"),
                                                                   x.alias("regime"))),
            )
        ).alias("c"),
    ).select("topic", "c.offset", "c.level", "c.regime")
    out = cells.groupBy("topic", "offset").agg(
        F.avg("level").alias("mean_level"),
        F.avg("regime").alias("mean_regime"),
        F.count("level").alias("n_events"),
    )
    return out.where(F.col("mean_level").isNotNull() | F.col("mean_regime").isNotNull()).select(
        "topic", F.col("offset").cast("int"), "mean_level", "mean_regime", "n_events"
    )


def spike_timing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early (1), late (0) or no (NULL) spike of each transition's future level path."""
    ev = event_windows(spark, data_dir)
    return ev.select("topic", "transition_date", E.spike_timing(ev).alias("early_spike"))


def spike_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trough and peak of each transition's future path, over the whole path."""
    ev = event_windows(spark, data_dir)
    trough, peak = E.free_arc("future")
    return ev.select("topic", "transition_date", trough.alias("trough"), peak.alias("peak"))


def _segments(ev: DataFrame, min_length: int = 1) -> DataFrame:
    trough, peak = E.free_arc("future")
    arcs = ev.select("topic", "transition_date", "future", trough.alias("trough"), peak.alias("peak"))
    arcs = arcs.withColumn("_n", F.col("peak") - F.col("trough") + 1).where(F.col("_n") >= min_length)
    pts = arcs.select(
        "topic", "transition_date", "_n", "future",
        F.explode(F.sequence("trough", "peak")).alias("t"),
    )
    return pts.select(
        "topic", "transition_date", F.col("t").cast("int"), F.get("future", F.col("t")).alias("level"),
        F.when(F.col("_n") > 10, "long").otherwise("sharp").alias("bucket"),
    )


def rising_segments(spark: SparkSession, data_dir: str, min_length: int = 1) -> DataFrame:
    """Points of each transition's rise from trough to peak, bucketed long (> 10) or sharp."""
    return _segments(event_windows(spark, data_dir), min_length)


def rise_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of level on step per bucket, pooled over every rising segment."""
    pts = rising_segments(spark, data_dir).where(F.col("level").isNotNull())
    out = pts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("t").alias("_nt"),
        F.regr_slope("level", "t").alias("_slope"),
        F.regr_intercept("level", "t").alias("_icpt"),
    )
    ok = (F.col("n_points") >= 2) & (F.col("_nt") >= 2)
    return out.select(
        "bucket", F.when(ok, F.col("_slope")).alias("slope"), F.when(ok, F.col("_icpt")).alias("intercept"), "n_points"
    )


def lookback_returns(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    """The one-row returns before each transition with full history."""
    return E.lookback_returns(regime_table(spark, data_dir), lookback=lookback)


def arc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike arc inside the first panic run, with size, rise time and half-life."""
    ev = event_windows(spark, data_dir)
    arcs = E.arc_metrics(E.regime_arc(ev))
    return arcs.select(
        "topic", "transition_date", "trough", "peak", "start_level", "peak_level", "t_up", "t_half",
        "t_half_censored", "delta_peak", "is_spike",
    )


def lookback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and change of four features over 2, 5 and 7 calendar days before each event."""
    reg = regime_table(spark, data_dir)
    ev = E.event_windows(reg)
    return E.lookback_stats(ev, reg).select("topic", "transition_date", *E.lookback_columns())


ASOF_FEATURES = [
    "summary_mean", "summary_min", "summary_neg_count", "headline_mean", "headline_min", "headline_pos_count",
    "headline_neg_count", "overall_mean", "overall_min", "overall_pos_count", "overall_neg_count",
    "mean_sentiment_decay", "shock_neg", "sentiment_dominance", "dominance_trigger", "pct_15", "zscore",
    "ewm_mean", "ewm_std", "ewm_zscore", "mean_prev", "level_flat", "ewm_mean_flat", "ewm_std_flat",
    "ewm_zscore_flat",
]


def asof_features(events: DataFrame, features: DataFrame) -> DataFrame:
    """Latest feature row on or before each event, with one-hot dominance flags."""
    series = features.select("topic", "date", F.col("date").alias("asof_date"), *ASOF_FEATURES)
    j = asof_backward(events.select("topic", "transition_date"), series, ["topic"], "transition_date")
    return j.select(
        "topic", "transition_date", "asof_date", *ASOF_FEATURES,
        (F.col("dominance_trigger") == 0).cast("int").alias("dom_0"),
        (F.col("dominance_trigger") == 1).cast("int").alias("dom_1"),
    )


def asof_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest news and level features on or before each transition, with dominance flags."""
    reg = regime_table(spark, data_dir)
    return asof_features(E.event_windows(reg), reg)


assert not set(MODEL_DROPPED) & set(ASOF_FEATURES)

"""Event operators around calm-to-panic transitions, by row position.

Paths are gathered with row frames of the same per-series window that the
features use, so event extraction adds no shuffle; calendar-day look-backs
are equi-joins on an exploded, bounded day range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values(frame_col: Column) -> Column:
    """Values of a collected struct frame (NULLs kept in place)."""
    return F.transform(frame_col, lambda s: s["v"])


def with_positions(df: DataFrame, keys=("topic",)) -> DataFrame:
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    return df.withColumns(
        {
            "pos": (F.row_number().over(w) - 1).cast("int"),
            "n_rows": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        }
    )


def transitions_flag(regime: str = "regime", keys=("topic",)) -> Column:
    """Regime 1 whose previous row is 0; the first row counts if it is 1."""
    w = Window.partitionBy(*keys).orderBy("date")
    return (F.col(regime) == 1) & (F.lag(regime, 1, 0).over(w) == 0)


def event_windows(series: DataFrame, keys=("topic",), value: str = "log_level", window: int = 60,
                  pad: bool = False, past_only: bool = False) -> DataFrame:
    """Past level path, future level path and future regime path of each transition.

    For a transition at position p: past holds rows p-n..p-1, future rows
    p+1..p+n and future_regime rows p..p+n-1, each of length n; positions
    outside the series give NULL.  By default an event needs p >= n and
    p+n <= N; ``pad`` keeps every transition; ``past_only`` needs p >= n and
    leaves the future paths empty.
    """
    keys = list(keys)
    n = window
    w = Window.partitionBy(*keys).orderBy("date")
    s = with_positions(series, keys).withColumn("_is_tr", transitions_flag("regime", keys))
    cell = F.struct(F.col(value).cast("double").alias("v"))
    rcell = F.struct(F.col("regime").cast("int").alias("v"))
    past = _values(F.collect_list(cell).over(w.rowsBetween(-n, -1)))
    s = s.withColumn("past", F.concat(F.array_repeat(F.lit(None).cast("double"), F.lit(n) - F.size(past)), past))
    if past_only:
        s = s.withColumns(
            {"future": F.array().cast("array<double>"), "future_regime": F.array().cast("array<int>")}
        )
    else:
        fut = _values(F.collect_list(cell).over(w.rowsBetween(1, n)))
        freg = _values(F.collect_list(rcell).over(w.rowsBetween(0, n - 1)))
        s = s.withColumns(
            {
                "future": F.concat(fut, F.array_repeat(F.lit(None).cast("double"), F.lit(n) - F.size(fut))),
                "future_regime": F.concat(freg, F.array_repeat(F.lit(None).cast("int"), F.lit(n) - F.size(freg))),
            }
        )
    ev = s.where("_is_tr")
    if past_only:
        ev = ev.where(F.col("pos") >= n)
    elif not pad:
        ev = ev.where((F.col("pos") >= n) & (F.col("pos") + n <= F.col("n_rows")))
    return ev.select(*keys, F.col("date").alias("transition_date"), "pos", "past", "future", "future_regime")


def lookback_returns(series: DataFrame, keys=("topic",), value: str = "log_level", lookback: int = 30) -> DataFrame:
    """The ``lookback`` one-row returns before each transition (event row excluded).

    Uses rows p-L-1..p-1.  Events with too little history, a NULL value in
    those rows or a zero divisor are left out.
    """
    keys = list(keys)
    L = lookback
    w = Window.partitionBy(*keys).orderBy("date")
    s = series.withColumn("_is_tr", transitions_flag("regime", keys))
    hist = _values(F.collect_list(F.struct(F.col(value).cast("double").alias("v"))).over(w.rowsBetween(-(L + 1), -1)))
    s = s.withColumn("_h", hist).where("_is_tr")
    ok = (
        (F.size("_h") == L + 1)
        & F.forall("_h", lambda x: x.isNotNull())
        & F.forall(F.slice("_h", 1, L), lambda x: x != 0)
    )
    s = s.where(ok)
    rets = F.transform(F.sequence(F.lit(1), F.lit(L)), lambda i: F.get("_h", i) / F.get("_h", i - 1) - 1)
    return s.select(*keys, F.col("date").alias("transition_date"), rets.alias("returns"))


def spike_timing(ev: DataFrame, early_days: int = 25, late_from: int = 36, late_to: int = 60,
                 ratio: float = 1.2) -> Column:
    """1 for an early spike, 0 for a late one, NULL for neither (days 1-based)."""
    day1 = F.get("future", 0)
    early = F.array_max(F.slice("future", 1, early_days))
    late = F.array_max(F.slice("future", late_from, late_to - late_from + 1))
    return (
        F.when(day1.isNull(), F.lit(None))
        .when(early > ratio * day1, F.lit(1))
        .when(late > ratio * day1, F.lit(0))
        .cast("int")
    )


def _argmin_between(v: str, lo: Column, hi_excl: Column) -> Column:
    """First index of the minimum of v[lo .. hi_excl-1] (NULL when empty)."""
    seg = F.slice(F.col(v), lo + 1, hi_excl - lo)
    return F.when(hi_excl > lo, lo + F.array_position(seg, F.array_min(seg)) - 1)


def free_arc(v: str = "future", search_back: int = 15, min_distance: int = 8, skip: int = 5) -> tuple[Column, Column]:
    """(trough, peak) over the whole path: ties to the earliest index."""
    n = F.size(v)
    m0 = F.array_max(v)
    p0 = F.array_position(v, m0) - 1
    tail = F.slice(F.col(v), skip + 2, F.greatest(n - skip - 1, F.lit(0)))
    mt = F.array_max(tail)
    p_alt = (skip + 1) + F.array_position(tail, mt) - 1
    none = m0.isNull() | ((p0 == 0) & mt.isNull())
    peak = F.when(none, F.lit(0)).when(p0 == 0, p_alt).otherwise(p0)
    t1 = _argmin_between(v, F.greatest(F.lit(0), peak - search_back), peak)
    t2 = _argmin_between(v, F.lit(0), peak)
    trough = F.when(none, F.lit(0)).when(peak - t1 < min_distance, t2).otherwise(t1)
    return trough.cast("int"), peak.cast("int")


def regime_arc(df: DataFrame, v: str = "future", r: str = "future_regime", search_back: int = 15,
               min_distance: int = 8) -> DataFrame:
    """(trough, peak) inside the first unbroken panic run of the regime path."""
    n = F.size(v)
    out = df.withColumn("_b", F.array_position(r, 1).cast("int") - 1)
    idx = F.sequence(F.lit(0), F.greatest(F.size(r) - 1, F.lit(0)))
    end = F.array_min(F.filter(idx, lambda i: (i > F.col("_b")) & (F.coalesce(F.get(F.col(r), i), F.lit(-1)) != 1)))
    out = out.withColumn("_e", F.coalesce(end, F.size(r)).cast("int"))
    b, e = F.col("_b"), F.col("_e")
    blk = F.slice(F.col(v), b + 2, F.greatest(e - b - 1, F.lit(0)))
    mb = F.array_max(blk)
    p_in = b + 1 + F.array_position(blk, mb) - 1
    peak = F.when(b < 0, F.lit(0)).when((e - b <= 1) | mb.isNull(), b).otherwise(p_in)
    out = out.withColumn("_peak", peak.cast("int"))
    t1 = _argmin_between(v, F.greatest(b, F.col("_peak") - search_back), F.col("_peak"))
    trough = F.when(b < 0, F.lit(0)).when(t1.isNull() | (F.col("_peak") - t1 < min_distance), b).otherwise(t1)
    return out.withColumn("trough", trough.cast("int")).withColumn("peak", F.col("_peak")).drop("_b", "_e", "_peak")


def arc_metrics(df: DataFrame, v: str = "future", ratio_half: float = 0.5, spike_ratio: float = 0.1) -> DataFrame:
    """Start and peak level, rise time, half-life (with censoring), size and spike flag."""
    start = F.get(F.col(v), F.col("trough"))
    peak_level = F.get(F.col(v), F.col("peak"))
    after = F.slice(F.col(v), F.col("peak") + 2, F.greatest(F.size(v) - F.col("peak") - 1, F.lit(0)))
    k = F.array_position(F.transform(after, lambda x: x < ratio_half * peak_level), True)
    out = df.withColumns(
        {
            "start_level": start,
            "peak_level": peak_level,
            "t_up": (F.col("peak") - F.col("trough")).cast("int"),
            "t_half": F.when(k > 0, k).otherwise(F.size(v) - F.col("peak")).cast("int"),
            "t_half_censored": k == 0,
        }
    )
    out = out.withColumn("delta_peak", F.col("peak_level") - F.col("start_level"))
    return out.withColumn("is_spike", (F.col("delta_peak") > spike_ratio * F.col("start_level")).cast("int"))


LOOKBACK_FEATURES = ("shock_neg", "zscore", "log_level", "sentiment_dominance")
LOOKBACK_DAYS = (2, 5, 7)


def lookback_stats(events: DataFrame, features: DataFrame, keys=("topic",), cols=LOOKBACK_FEATURES,
                   days=LOOKBACK_DAYS, event_date: str = "transition_date") -> DataFrame:
    """Mean, sample std and change of features over the w calendar days up to each event.

    Each event is expanded to its max(days)+1 calendar days and equi-joined
    to the series on (keys, date); one conditional aggregation per event
    gives every window.
    """
    keys = list(keys)
    span = max(days)
    ev = events.select(*keys, event_date).distinct()
    ex = ev.select(*keys, event_date, F.explode(F.sequence(F.lit(0), F.lit(span))).alias("_back"))
    ex = ex.withColumn("date", F.date_sub(event_date, F.col("_back")))
    j = ex.join(features.select(*keys, "date", *cols), [*keys, "date"])
    aggs = []
    for c in cols:
        for wd in days:
            x = F.when(F.col("_back") <= wd, F.col(c).cast("double"))
            dated = F.when(F.col("_back") <= wd, F.when(F.col(c).isNotNull(), F.col("date")))
            first = F.min_by(x, dated)
            last = F.max_by(x, dated)
            cnt = F.count(x)
            aggs += [
                F.avg(x).alias(f"{c}_mean_{wd}d"),
                F.stddev_samp(x).alias(f"{c}_std_{wd}d"),
                F.when((cnt >= 2) & (first != 0), (last - first) / first).alias(f"{c}_pctchg_{wd}d"),
            ]
    stats = j.groupBy(*keys, event_date).agg(*aggs)
    return ev.join(stats, [*keys, event_date], "left")


def lookback_columns(cols=LOOKBACK_FEATURES, days=LOOKBACK_DAYS) -> list[str]:
    return [f"{c}_{s}_{d}d" for c in cols for d in days for s in ("mean", "std", "pctchg")]

"""Worked examples and brute-force checks of the keyed operators on small built rows."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regimeflow.functions.dates import parse_utc_timestamp, utc_date
from regimeflow.functions.sentiment import signed_sentiment
from regimeflow.functions.text import normalize_whitespace
from regimeflow.operators import events as E
from regimeflow.operators import regimes as R
from regimeflow.operators import windows as W
from regimeflow.operators.asof import asof_forward
from regimeflow.operators.daily import daily_sentiment_stats
from regimeflow.sources.articles import clean_landed

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_clean_drops_blank_lines_only(spark):
    rows = [(1, "", "", None, None, None, None), (2, " ", "", "", "", "", ""),
            (3, "a\t b\r\nc  d ", "x", "", "", "", "")]
    df = spark.createDataFrame(rows, "row_id long, topic string, title string, description string, "
                                     "source string, published_at string, url string")
    out = {r.row_id: r for r in clean_landed(df).collect()}
    assert set(out) == {2, 3}
    assert out[2].topic == "" and out[3].topic == "a b c d" and out[3].title == "x"


def test_whitespace_covers_unicode_separators(spark):
    text = "a\u001c\u001fb\u0085c d　e\x0b\x0cf"
    got = spark.createDataFrame([(text,)], "t string").select(normalize_whitespace("t").alias("t")).first().t
    assert got == "a b c d e f"


def test_timestamp_forms(spark):
    cases = {
        "2021-03-04T13:22:10+00:00": dt.datetime(2021, 3, 4, 13, 22, 10),
        "2021-03-04T13:22:10Z": dt.datetime(2021, 3, 4, 13, 22, 10),
        "2021-03-04 23:22:10-05:00": dt.datetime(2021, 3, 5, 4, 22, 10),
        "2021-03-04T01:00:00+05:30": dt.datetime(2021, 3, 3, 19, 30, 0),
        " 2021-03-04 13:22:10 ": dt.datetime(2021, 3, 4, 13, 22, 10),
        "2021-03-04": dt.datetime(2021, 3, 4),
        "": None, "not a date": None, "2021-02-30": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "p string")
    out = df.select("p", F.unix_seconds(parse_utc_timestamp("p")).alias("s"), utc_date(parse_utc_timestamp("p")).alias("d"))
    for r in out.collect():
        exp = cases.get(r.p)
        if exp is None:
            assert r.s is None and r.d is None
        else:
            assert r.s == int(exp.replace(tzinfo=dt.timezone.utc).timestamp())
            assert r.d == exp.date()


def test_signed_sentiment(spark):
    df = spark.createDataFrame([("positive", 0.9), ("Negative ", 0.8), ("NEUTRAL", 0.7), (None, None), ("odd", 0.3)],
                               "label string, score double")
    got = [r.s for r in df.select(signed_sentiment("label", "score").alias("s")).collect()]
    assert np.allclose(got, [0.9, -0.8, 0.07, 0.05, 0.03])


def test_daily_stats_overall_is_average_of_fields(spark):
    df = spark.createDataFrame([("t", D0, 0.9, -0.6), ("t", D0, -0.8, 0.05), ("t", D0, 0.07, 0.8)],
                               "topic string, date date, summary_sentiment double, headline_sentiment double")
    r = daily_sentiment_stats(df, ["topic"]).first()
    assert math.isclose(r.overall_mean, 0.07, abs_tol=1e-12)
    assert math.isclose(r.overall_min, -0.7) and math.isclose(r.overall_max, 0.85)
    assert r.overall_pos_count == 4 and r.overall_neg_count == 2


def test_forward_asof_within_three_days(spark):
    prices = spark.createDataFrame([("X", dt.date(2024, 1, 5), 13.0), ("X", dt.date(2024, 1, 8), 14.0),
                                    ("X", dt.date(2024, 1, 16), 15.0)], "symbol string, date date, close double")
    news = spark.createDataFrame([("X", dt.date(2024, 1, d)) for d in (5, 6, 12, 13, 17)], "sym string, date date")
    got = {r.date.day: r.level for r in asof_forward(news, prices, "sym", "date").collect()}
    assert got == {5: 13.0, 6: 14.0, 13: 15.0}


def _series(spark, values, regimes=None):
    rows = [("t", day(i), float(v), int(regimes[i]) if regimes else 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, date date, x double, regime int")


def test_ewm_matches_pandas(spark):
    vals = [10, 12, 11, 30]
    df = W.ewm_stats(_series(spark, vals), "x", ["topic"], 3, "e").orderBy("date").toPandas()
    assert np.allclose(df.e_mean, [10, 11.333333, 11.142857, 21.2], atol=1e-6)
    assert df.e_std.isna()[0] and np.allclose(df.e_std[1:], [1.414214, 0.845154, 11.939131], atol=1e-6)
    rng = np.random.default_rng(1)
    vals = list(rng.normal(20, 5, 700))
    df = W.ewm_stats(_series(spark, vals), "x", ["topic"], 30, "e").orderBy("date").toPandas()
    s = pd.Series(vals)
    assert np.allclose(df.e_mean, s.ewm(span=30).mean(), rtol=1e-10)
    assert np.allclose(df.e_std[1:], s.ewm(span=30).std()[1:], rtol=1e-9)


def test_ewm_missing_values_age_the_others(spark):
    vals = [None, 10.0, None, 14.0, 9.0]
    rows = [("t", day(i), v, 0) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "topic string, date date, x double, regime int")
    got = W.ewm_stats(df, "x", ["topic"], 4, "e").orderBy("date").toPandas()
    e = pd.Series(vals, dtype=float).ewm(span=4, adjust=True, ignore_na=False)
    assert got.e_mean.isna()[0] and np.allclose(got.e_mean[1:], e.mean()[1:])
    assert got.e_std.isna()[:3].all() and np.allclose(got.e_std[3:], e.std()[3:])


def test_deadband_mean_of_previous(spark):
    df = _series(spark, [10, 12, 20, 17])
    w = W.series_window(["topic"])
    out = df.withColumn("mp", W.mean_of_previous("x", w, 2)).orderBy("date").toPandas()
    assert out.mp.isna()[0] and list(out.mp[1:]) == [10, 11, 16]


def test_runs_and_transitions(spark):
    reg = [1, 1, 0, 1, 0, 0, 1, 1]
    df = _series(spark, range(8), reg)
    out = R.regime_runs(df).orderBy("date").toPandas()
    assert list(out.run_id) == [1, 1, 2, 3, 4, 4, 5, 5]
    assert list(out.index[out.is_transition]) == [3, 6]
    spans = R.regime_spans(R.regime_runs(df)).orderBy("run_id").toPandas()
    assert list(spans.n_rows) == [2, 1, 1, 2, 2]


def test_event_window_and_lookback_examples(spark):
    df = _series(spark, range(10, 18), [0, 0, 0, 1, 1, 0, 0, 0])
    ev = E.event_windows(df, value="x", window=2).toPandas()
    assert len(ev) == 1 and list(ev.past[0]) == [11, 12] and list(ev.future[0]) == [14, 15]
    assert list(ev.future_regime[0]) == [1, 1]
    r2 = E.lookback_returns(df, value="x", lookback=2).toPandas()
    assert np.allclose(list(r2.returns[0]), [0.1, 1 / 11])
    assert E.lookback_returns(df, value="x", lookback=3).count() == 0
    padded = E.event_windows(_series(spark, [5, 6, 7], [1, 0, 0]), value="x", window=2, pad=True).toPandas()
    assert len(padded) == 1 and list(padded.past[0]) == [None, None] or np.isnan(padded.past[0]).all()


def _arcs(spark, paths, regimes=None):
    rows = [(i, [float(v) for v in p], [int(x) for x in (regimes[i] if regimes else [1] * len(p))]) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "id int, future array<double>, future_regime array<int>")


def test_free_arc_examples(spark):
    df = _arcs(spark, [[5, 3, 9, 8], [9, 8, 1, 2, 3, 4, 5, 6], [9, 1, 2]])
    t, p = E.free_arc("future")
    got = [(r.t, r.p) for r in df.select("id", t.alias("t"), p.alias("p")).orderBy("id").collect()]
    assert got == [(1, 2), (2, 7), (0, 0)]


def test_regime_arc_examples(spark):
    paths = [[5, 4, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 5], [5, 3, 9, 8], [9, 4, 7, 20], [1, 2, 3], [1, 2, 3]]
    regs = [[1] * 13, [1] * 4, [1, 1, 1, 0], [1, 0, 0], [0, 0, 0]]
    out = E.arc_metrics(E.regime_arc(_arcs(spark, paths, regs))).orderBy("id").toPandas()
    assert list(zip(out.trough, out.peak)) == [(2, 11), (0, 2), (0, 2), (0, 0), (0, 0)]
    assert out.t_up[0] == 9 and out.t_half[0] == 1 and out.delta_peak[0] == 9
    assert out.t_half[1] == 2 and bool(out.t_half_censored[1]) and out.delta_peak[1] == 4
    assert out.delta_peak[2] == -2 and out.is_spike[2] == 0


def test_spike_timing_label(spark):
    base = [10.0] * 60
    early = list(base); early[24] = 13.0
    late = list(base); late[35] = 13.0
    mid = list(base); mid[29] = 13.0
    df = _arcs(spark, [early, mid, late])
    got = [r.s for r in df.select("id", E.spike_timing(df).alias("s")).orderBy("id").collect()]
    assert got == [1, None, 0]


def test_lookback_stats_calendar_days(spark):
    feats = spark.createDataFrame([("t", day(i), float(v), 0.0, 0.0, 0.0) for i, v in enumerate([2, 4, 6])],
                                  "topic string, date date, shock_neg double, zscore double, log_level double, "
                                  "sentiment_dominance double")
    ev = spark.createDataFrame([("t", day(2))], "topic string, transition_date date")
    r = E.lookback_stats(ev, feats).first()
    assert r.shock_neg_mean_2d == 4 and r.shock_neg_std_2d == 2 and r.shock_neg_pctchg_2d == 2.0


def test_spread_groups_keeps_its_partition_count_and_groups(spark):
    from regimeflow.session import GROUP_SPREAD, spread_groups

    # Three groups of very different sizes, one of them holding most rows.
    rows = [("a", i, float(i)) for i in range(500)] + [("b", 0, 1.0), ("c", 0, 2.0), ("c", 1, None)]
    df = spark.createDataFrame(rows, "k string, i int, x double")
    spread = spread_groups(df, "k")
    want = max(GROUP_SPREAD * spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert spread.rdd.getNumPartitions() == want

    def total(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [pdf["x"].sum()]})

    got = spread.groupBy("k").applyInPandas(total, "k string, n long, s double").collect()
    assert {r["k"]: (r["n"], r["s"]) for r in got} == {"a": (500, float(sum(range(500)))), "b": (1, 1.0), "c": (2, 2.0)}

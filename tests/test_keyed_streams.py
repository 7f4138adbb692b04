"""Streams with state per series give the batch results, however the input is cut and wherever it stops."""

import datetime as dt
import random

import numpy as np
import pandas as pd

from compare import assert_same_rows
from regimeflow.operators.regimes import regime_runs
from regimeflow.plans.regimes import regimes_of
from regimeflow.streaming import regimes, zscores


def land(frame: pd.DataFrame, folder, number: int) -> None:
    folder.mkdir(exist_ok=True)
    frame.to_parquet(folder / f"part-{number:03d}.parquet", index=False, coerce_timestamps="us")


def test_price_scores_in_any_order(spark, tmp_path):
    """Made-up closes: one long series with gaps of years, one of equal closes, one too short, and repeats."""
    rng = random.Random(3)
    start = dt.date(2012, 1, 2)
    days = {"long": sorted(rng.sample([*range(300), *range(900, 1300), 2500, *range(3000, 3040)], 500)), "flat": range(40), "short": range(29)}
    rows = [(s, start + dt.timedelta(d), 5.0 if s == "flat" else round(rng.uniform(10, 70), 2)) for s, own in days.items() for d in own]
    rng.shuffle(rows)
    rows += rows[:50] + [("long", start + dt.timedelta(5000), None)]
    frame = pd.DataFrame(rows, columns=["symbol", "date", "close"])
    for half in (range(3), range(3, 6)):
        for i in half:
            land(frame.iloc[i::6], tmp_path / "quotes", i)
        zscores.stream_zscores(spark, str(tmp_path / "quotes"), str(tmp_path / "state"), max_files_per_trigger=1)
    want = frame.dropna().drop_duplicates().sort_values(["symbol", "date"]).reset_index(drop=True)
    windows = want.groupby("symbol")["close"].rolling(30)
    mean, std, low, high = (x.reset_index(drop=True) for x in (windows.mean(), windows.std(), windows.min(), windows.max()))
    want["zscore"] = ((want["close"] - mean) / std).where(high > low)
    assert want["zscore"].notna().sum() == 471
    assert_same_rows(zscores.read_zscores(spark, str(tmp_path / "state")).toPandas(), want)


def test_regimes_follow_the_rows(spark, tmp_path):
    """Two made-up topics with parameters of their own, one without, and rows with missing values."""
    rng = np.random.default_rng(4)
    frame = pd.DataFrame([(t, dt.date(2021, 1, 1) + dt.timedelta(d)) for d in range(60) for t in ("a", "b", "c")], columns=["topic", "date"])
    frame["ewm_zscore"] = np.where(frame.index // 45 % 2, 2.0, -1.0) + rng.normal(0, 0.4, len(frame))
    frame.loc[[0, 50, 51], "ewm_zscore"] = None
    frame["shock_neg"], frame["dominance_trigger"] = rng.normal(size=len(frame)), rng.integers(0, 2, len(frame)).astype("int32")
    params = spark.createDataFrame(
        [(t, 100, 0.5, [-1.0, x], [[0.1, 0.0], [0.0, 0.2]], [[0.9, 0.1], [0.2, 0.8]]) for t, x in (("a", 2.0), ("b", 1.5))],
        "topic string, n_obs long, sigma double, intercepts array<double>, slopes array<array<double>>, transition array<array<double>>",
    )
    state = str(tmp_path / "state")
    for some in (range(2), range(2, 4)):
        for i in some:
            land(frame.iloc[45 * i : 45 * i + 45], tmp_path / "rows", i)
        regimes.follow_regimes(spark, str(tmp_path / "rows"), params, state, max_files_per_trigger=1)
    got = regimes.read_regimes(spark, state).toPandas()
    batch = regime_runs(regimes_of(spark.createDataFrame(frame), params=params)).select("topic", "date", "regime_prob", "regime", "is_transition")
    assert_same_rows(got, batch.toPandas())
    alerts = spark.read.parquet(f"{state}/alerts").count()
    assert alerts == got["is_transition"].sum() > 0

"""Recurrences in blocks give what one pass over the whole series gives."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regimeflow.operators.windows import ewm_columns
from regimeflow.plans.regimes import filter_states


def _series(seed=3):
    """Made-up series: a long one with gaps, one that begins with missing values, a short one and one without a key."""
    rng = np.random.default_rng(seed)
    rows = []
    for topic, n in (("long", 900), ("late", 60), ("one", 1), (None, 45)):
        x = 1000 + rng.normal(size=n).cumsum()
        x[rng.random(n) < 0.1] = np.nan
        x[: 25 if topic == "late" else 0] = np.nan
        for i in rng.permutation(n):
            date = dt.date(2020, 1, 1) + dt.timedelta(days=int(i))
            rows.append((topic, date, None if np.isnan(x[i]) else float(x[i]), float(rng.normal() * 3)))
    return rows


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(_series(), "topic string, date date, x double, z double").cache()


def _values(df, columns):
    pdf = df.toPandas().sort_values(["topic", "date"], na_position="first")
    return pdf[["topic", "date"]].astype(str).to_numpy().tolist(), np.array(pdf[columns].to_numpy(), dtype=float)


@pytest.mark.parametrize("days", [1, 7, 400])
def test_weighted_statistics_in_blocks(series, days):
    block = F.floor(F.unix_date("date") / days)
    ids, got = _values(ewm_columns(series, ["topic"], {"x": "a", "z": "b"}, 30, block=block), ["a_mean", "a_std", "a_zscore", "b_std"])
    want_ids, want = _values(ewm_columns(series, ["topic"], {"x": "a", "z": "b"}, 30), ["a_mean", "a_std", "a_zscore", "b_std"])
    assert ids == want_ids and len(ids) == 1006
    np.testing.assert_allclose(got, want, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("k", [2, 3])
def test_state_probabilities_in_blocks(spark, series, k):
    transition = [[0.97 if i == j else 0.03 / (k - 1) for j in range(k)] for i in range(k)]
    params = spark.createDataFrame(pd.DataFrame({"topic": ["long", "late", "one"], "sigma": 0.8})).select(
        "topic", "sigma", F.lit(np.linspace(-2, 2, k).tolist()).alias("intercepts"),
        F.array(*[F.array(F.lit(0.1))] * k).alias("slopes"),
        F.array(*[F.array(*map(F.lit, row)) for row in transition]).alias("transition"))
    # A far outlier puts some states out of reach.
    rows = series.withColumn("z", F.when(F.day("date") == 9, 90.0).otherwise(F.col("z"))).withColumn("x", F.col("x") / 1000)
    both = []
    for block in (None, F.floor(F.unix_date("date") / 13)):
        states = filter_states(rows, params, "z", ["x"], block=block)
        both.append(_values(states.select("topic", "date", *(F.col("state_probs")[i].alias(f"p{i}") for i in range(k))),
                            [f"p{i}" for i in range(k)]))
    assert both[0][0] == both[1][0] and len(both[0][0]) > 800
    np.testing.assert_allclose(both[1][1], both[0][1], atol=1e-9)

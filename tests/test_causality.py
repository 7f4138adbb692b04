"""Lag regressions and their F tests."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from regimeflow.models.regression import f_tail, lag_test
from regimeflow.plans.causality import sentiment_causality


@pytest.mark.parametrize("f", [0.01, 1.0, 9.0])
def test_f_tail_equals_its_closed_forms(f):
    assert f_tail(f, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(f)))
    assert f_tail(f, 1, 2) == pytest.approx(1 - math.sqrt(f / (f + 2)))
    for d in (3, 800):
        assert f_tail(f, 2, d) == pytest.approx((1 + 2 * f / d) ** (-d / 2))


def test_lag_test_equals_the_normal_equations():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=60), rng.normal(size=60)
    y[2:] += 0.5 * x[:-2]
    design = np.array([[1, y[t - 1], y[t - 2], x[t - 1], x[t - 2]] for t in range(2, 60)])

    def rss(a):
        coef = np.linalg.solve(a.T @ a, a.T @ y[2:])
        return coef, ((y[2:] - a @ coef) ** 2).sum()

    coef, full = rss(design)
    got = lag_test(y, x, 2)
    assert got["n_obs"] == 58 and got["effect"] == pytest.approx(coef[3] + coef[4])
    assert got["f_stat"] == pytest.approx((rss(design[:, :3])[1] - full) / 2 / (full / 53))
    assert got["p_value"] < 0.01


def test_missing_and_constant_values(spark):
    day = date(2024, 1, 1)
    levels = [10.0, 11.0, 9.0, 0.0, 12.0, 13.0, 11.0, 12.5, 10.5, 11.0]
    rows = [("mixed", day + timedelta(i), 0.1 * (i * i % 7), level) for i, level in enumerate(levels)]
    rows += [("flat", day + timedelta(i), 0.5, level) for i, level in enumerate(levels)] + [("single", day, 0.5, 10.0)]
    found = {(r.topic, r.direction): r
             for r in sentiment_causality(spark.createDataFrame(rows, "topic string, date date, overall_mean double, level double")).collect()}
    assert len(found) == 6
    # The level of 0 leaves two moves missing, and with them the rows that need them as a lag.
    assert found["mixed", "sentiment_to_level"].n_obs == 5 and found["mixed", "sentiment_to_level"].p_value is not None
    assert found["flat", "sentiment_to_level"].p_value is None
    assert found["single", "level_to_sentiment"].n_obs == 0

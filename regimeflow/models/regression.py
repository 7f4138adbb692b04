"""Least-squares tests on one series, in numpy.  Spark distributes the series."""

from __future__ import annotations

import math

import numpy as np


def _beta_fraction(x: float, a: float, b: float, tol: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function, evaluated until it settles."""
    value = ratio = 1.0
    inverse = 0.0
    m = change = 0
    while abs(change - 1.0) > tol:
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        for term in (odd, even):
            inverse = 1.0 / (1.0 + term * inverse)
            ratio = 1.0 + term / ratio
            change = ratio * inverse
            value *= change
    return 1.0 / value


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - incomplete_beta(1 - x, b, a)
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    return math.exp(log_front) * _beta_fraction(x, a, b) / a


def f_tail(f: float, d1: int, d2: int) -> float:
    """Upper tail of the F distribution with d1 and d2 degrees of freedom."""
    return incomplete_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def lag_test(y, x, lags: int = 1) -> dict:
    """Does the past of ``x`` help to forecast ``y`` beyond the past of ``y``?  (Granger's F test)

    Rows with a missing value in either series' lags or in ``y`` are left out.
    The result has n_obs, effect (sum of the coefficients of ``x``), f_stat and
    p_value; these three are None without a degree of freedom, with linearly
    dependent regressors or with a perfect fit.
    """
    n = max(len(y) - lags, 0)
    past = [series[lags - i:][:n] if i < lags else series[:n] for series in (y, x) for i in range(1, lags + 1)]
    rows = np.column_stack([y[lags:], np.ones(n), *past]) if n else np.empty((0, 2 * lags + 2))
    rows = rows[np.isfinite(rows).all(axis=1)]
    result = {"n_obs": len(rows), "effect": None, "f_stat": None, "p_value": None}
    free = len(rows) - 2 * lags - 1
    if free < 1:
        return result
    # Centred and scaled regressors keep the rank test independent of units.
    target, design = rows[:, 0] - rows[:, 0].mean(), rows[:, 2:] - rows[:, 2:].mean(axis=0)
    scale = np.sqrt((design ** 2).sum(axis=0))
    if (scale <= 1e-12 * np.abs(rows[:, 2:]).max(axis=0) * math.sqrt(len(rows))).any():
        return result
    design = design / scale
    if np.linalg.matrix_rank(design, tol=1e-10) < 2 * lags:
        return result

    def fit(columns):
        coef = np.linalg.lstsq(columns, target, rcond=None)[0]
        return coef, float(((target - columns @ coef) ** 2).sum())

    coef, rss = fit(design)
    _, rss_own = fit(design[:, :lags])
    if rss <= 1e-24 * float((rows[:, 0] ** 2).sum()):
        return result
    f_stat = max(rss_own - rss, 0.0) / lags / (rss / free)
    return {**result, "effect": float((coef / scale)[lags:].sum()), "f_stat": f_stat, "p_value": f_tail(f_stat, lags, free)}

"""Model properties: the regime filter equals a direct recursion; EM recovers planted parameters."""

import numpy as np

from regimeflow.models.markov import fit_ms_regression, hamilton_filter, stationary


def _simulate(n=1500, seed=7):
    rng = np.random.default_rng(seed)
    P = np.array([[0.97, 0.03], [0.08, 0.92]])
    s = np.zeros(n, int)
    for t in range(1, n):
        s[t] = rng.choice(2, p=P[s[t - 1]])
    x = rng.normal(size=n)
    coef = np.array([[0.0, 0.5], [3.0, -1.0]])
    y = coef[s, 0] + coef[s, 1] * x + rng.normal(scale=0.5, size=n)
    return y, np.column_stack([np.ones(n), x]), coef, P


def test_filter_is_causal_and_normalised():
    y, X, coef, P = _simulate(300)
    filt, _, _ = hamilton_filter(y, X, coef, 0.5, P)
    assert np.allclose(filt.sum(axis=1), 1)
    y2 = y.copy()
    y2[200:] += 50
    filt2, _, _ = hamilton_filter(y2, X, coef, 0.5, P)
    assert np.allclose(filt[:200], filt2[:200])
    # One step by hand from the stationary start.
    pi = stationary(P)
    pred = P.T @ pi
    f = np.exp(-0.5 * ((y[0] - X[0] @ coef.T) / 0.5) ** 2)
    assert np.allclose(filt[0], pred * f / (pred * f).sum())


def test_em_recovers_planted_parameters():
    y, X, coef, P = _simulate()
    res = fit_ms_regression(y, X, k=2)
    assert np.allclose(res["coef"], coef, atol=0.15)
    assert abs(res["sigma"] - 0.5) < 0.05
    assert np.allclose(res["P"], P, atol=0.04)

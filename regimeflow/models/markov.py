"""Markov-switching regression (Hamilton filter, Kim smoother, EM) in numpy.

y_t = a[s_t] + b[s_t] . x_t + e_t, e_t ~ N(0, sigma^2), s_t a Markov chain
with transition matrix P (P[i, j] from i to j).  The filter starts from the
stationary distribution of P.  These functions run on one series inside a
Spark task; Spark distributes the series.
"""

from __future__ import annotations

import numpy as np

_TINY = 1e-300


def stationary(P: np.ndarray) -> np.ndarray:
    """Stationary distribution of a row-stochastic matrix (uniform if not unique)."""
    k = P.shape[0]
    A = np.vstack([P.T - np.eye(k), np.ones(k)])
    b = np.zeros(k + 1)
    b[-1] = 1.0
    try:
        pi, *_ = np.linalg.lstsq(A, b, rcond=None)
    except np.linalg.LinAlgError:
        return np.full(k, 1.0 / k)
    pi = np.clip(pi, 0.0, None)
    s = pi.sum()
    return pi / s if s > 0 else np.full(k, 1.0 / k)


def log_densities(y, X, coef, sigma):
    """Log of the normal density of y under each state's mean; shape (n, k)."""
    z = (y[:, None] - X @ coef.T) / sigma
    return -0.5 * z * z - np.log(sigma * np.sqrt(2 * np.pi))


def hamilton_filter(y, X, coef, sigma, P, start=None):
    """Filtered state probabilities (n, k), one-step predictions and log-likelihood.

    ``start`` holds the state probabilities before the first row, by default the
    stationary ones.
    Densities are scaled by the largest of each row, so a far outlier still
    tells the states apart.
    """
    n, k = len(y), P.shape[0]
    log_f = log_densities(y, X, coef, sigma)
    top = log_f.max(axis=1)
    f = np.exp(log_f - top[:, None])
    filt = np.empty((n, k))
    pred = np.empty((n, k))
    prob = stationary(P) if start is None else np.asarray(start, float)
    llf = float(top.sum())
    for t in range(n):
        p = P.T @ prob
        pred[t] = p
        joint = p * f[t]
        s = joint.sum()
        if s <= _TINY:
            # The likely state is out of reach: compare the reachable ones by their logs.
            log_joint = np.where(p > 0, np.log(np.maximum(p, _TINY)) + log_f[t] - top[t], -np.inf)
            best = log_joint.max()
            joint = np.exp(log_joint - best)
            s = joint.sum()
            llf += best
        prob = joint / s
        llf += np.log(s)
        filt[t] = prob
    return filt, pred, llf


def kim_smoother(filt, pred, P):
    """Smoothed probabilities and expected transition counts."""
    n, k = filt.shape
    smooth = np.empty_like(filt)
    smooth[-1] = filt[-1]
    trans = np.zeros((k, k))
    for t in range(n - 2, -1, -1):
        ratio = np.where(pred[t + 1] > _TINY, smooth[t + 1] / np.maximum(pred[t + 1], _TINY), 0.0)
        xi = filt[t][:, None] * P * ratio[None, :]
        trans += xi
        smooth[t] = xi.sum(axis=1)
    return smooth, trans


def split_state(fit: dict, state: int) -> dict:
    """Starting values with one state more: ``state`` becomes two, half a sigma above and below it."""
    coef = np.vstack([fit["coef"], fit["coef"][state]])
    coef[state, 0] -= 0.5 * fit["sigma"]
    coef[-1, 0] += 0.5 * fit["sigma"]
    P = np.vstack([fit["P"], fit["P"][state]])
    P = np.column_stack([P, P[:, state] / 2])
    P[:, state] /= 2
    return {"coef": coef, "sigma": fit["sigma"], "P": P}


def fit_ms_regression(y, X, k: int = 2, max_iter: int = 300, tol: float = 1e-8, ridge: float = 1e-8,
                      start: dict | None = None):
    """EM fit.  X includes the intercept column first.  ``start`` takes a coef, sigma and P to begin from.

    Returns a dict with coef (k, p), sigma, P (k, k), llf, iterations and
    converged.  States are ordered by intercept, so the last state is the
    high-level (panic) one.  A singular design is handled by a small ridge.
    """
    y = np.asarray(y, float)
    X = np.asarray(X, float)
    n, p = X.shape
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sd = max(float(np.std(resid)), 1e-6)
    qs = np.quantile(resid, np.linspace(0.25, 0.75, k)) if k > 1 else np.zeros(1)
    coef = np.tile(beta, (k, 1))
    coef[:, 0] += qs
    sigma = sd
    P = np.full((k, k), 0.1 / max(k - 1, 1))
    np.fill_diagonal(P, 0.9)
    if start is not None:
        coef, sigma, P = np.array(start["coef"], float), start["sigma"], start["P"]
    last = -np.inf
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        filt, pred, llf = hamilton_filter(y, X, coef, sigma, P)
        smooth, trans = kim_smoother(filt, pred, P)
        for s in range(k):
            w = smooth[:, s]
            XtW = X.T * w
            A = XtW @ X + ridge * np.eye(p)
            coef[s] = np.linalg.solve(A, XtW @ y)
        mu = X @ coef.T
        sigma = float(np.sqrt(max((smooth * (y[:, None] - mu) ** 2).sum() / n, 1e-12)))
        rows = trans.sum(axis=1, keepdims=True)
        P = np.where(rows > 0, trans / np.maximum(rows, _TINY), P)
        P = np.clip(P, 1e-10, 1.0)
        P = P / P.sum(axis=1, keepdims=True)
        if abs(llf - last) < tol * (1 + abs(llf)):
            converged = True
            break
        last = llf
    order = np.argsort(coef[:, 0], kind="stable")
    coef = coef[order]
    P = P[np.ix_(order, order)]
    _, _, llf = hamilton_filter(y, X, coef, sigma, P)
    return {"coef": coef, "sigma": sigma, "P": P, "llf": float(llf), "iterations": it, "converged": converged}

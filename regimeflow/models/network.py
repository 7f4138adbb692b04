"""Small tanh networks trained data-parallel with full-batch Adam.

Many networks (targets x settings x folds) train together: every Spark pass
over the cached rows returns, for each network, the squared-error sum, the
row count and the gradient sum over its training rows (and the error over
its validation rows when early stopping is on).  The driver adds the L2
term and takes one Adam step per network.  The loss is the one of a
squared-error regressor with an L2 penalty,
``0.5 * mean((f(x) - y)^2) + alpha * ||W||^2 / (2 b)``, so a pass over all
rows gives exactly the full-batch gradient whatever the partitioning.  b is
the row count n, or a network's nominal batch size when it has one: a
mini-batch regressor adds the penalty once per batch, so its objective
weighs the penalty by 1/batch, not 1/n.

Rows carry ``x`` (array of scaled features), ``y`` (array of targets),
``mask`` (array of booleans: is the row in training set s) and optionally
``vmask`` (validation rows for early stopping, same layout).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from regimeflow.models.parallel import partition_sums

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-8
TOL = 1e-4
NO_CHANGE_ROUNDS = 10

# Rows that networks of one shape take at once, few enough to stay in the processor's cache.
BLOCK = 256


@dataclass
class NetSpec:
    """One network to train: its target, training set, sizes and settings."""

    target: int
    trainset: int
    hidden: tuple[int, int]
    alpha: float
    lr: float
    seed: int = 38
    early_stopping: bool = False
    batch: int | None = None
    tag: dict = field(default_factory=dict)


def shapes(n_in: int, hidden) -> list[tuple[int, ...]]:
    h1, h2 = hidden
    return [(n_in, h1), (h1,), (h1, h2), (h2,), (h2, 1), (1,)]


def n_params(n_in: int, hidden) -> int:
    return sum(int(np.prod(s)) for s in shapes(n_in, hidden))


def unpack(flat: np.ndarray, n_in: int, hidden) -> list[np.ndarray]:
    """Weights and biases by layer; ``flat`` holds one network, or one in each row."""
    out, i = [], 0
    for s in shapes(n_in, hidden):
        k = int(np.prod(s))
        out.append(flat[..., i:i + k].reshape(*flat.shape[:-1], *s))
        i += k
    return out


def init_params(n_in: int, hidden, seed: int) -> np.ndarray:
    """Glorot-uniform weights for tanh layers, zero-mean uniform biases."""
    rng = np.random.default_rng(seed)
    parts = []
    sizes = [n_in, *hidden, 1]
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        parts.append(rng.uniform(-bound, bound, (fan_in, fan_out)).ravel())
        parts.append(rng.uniform(-bound, bound, fan_out))
    return np.concatenate(parts)


def forward(flat: np.ndarray, X: np.ndarray, hidden) -> np.ndarray:
    W1, b1, W2, b2, W3, b3 = unpack(flat, X.shape[1], hidden)
    h1 = np.tanh(X @ W1 + b1)
    h2 = np.tanh(h1 @ W2 + b2)
    return (h2 @ W3 + b3)[:, 0]


def _grad_sums(flat: np.ndarray, X: np.ndarray, y: np.ndarray, hidden):
    """Squared-error sum and the summed (unpenalised) gradient over rows.

    ``flat`` and ``y`` hold one network and its targets, or one in each row.
    """
    W1, b1, W2, b2, W3, b3 = unpack(flat, X.shape[1], hidden)
    h1 = np.tanh(X @ W1 + b1[..., None, :])
    h2 = np.tanh(h1 @ W2 + b2[..., None, :])
    d3 = (h2 @ W3 + b3[..., None, :])[..., 0] - y
    sse = (d3 * d3).sum(axis=-1)
    d3 = d3[..., None]
    d2 = d3 * W3.swapaxes(-1, -2) * (1 - h2 * h2)
    d1 = (d2 @ W2.swapaxes(-1, -2)) * (1 - h1 * h1)
    parts = (X.T @ d1, d1.sum(axis=-2), h1.swapaxes(-1, -2) @ d2, d2.sum(axis=-2), h2.swapaxes(-1, -2) @ d3, d3.sum(axis=-2))
    return sse, np.concatenate([g.reshape(*flat.shape[:-1], -1) for g in parts], axis=-1)


def _weight_mask(n_in: int, hidden) -> np.ndarray:
    """1 on weight matrices, 0 on biases: only weights are penalised."""
    return np.concatenate([np.full(int(np.prod(s)), 1.0 if len(s) == 2 else 0.0) for s in shapes(n_in, hidden)])


def _stack_arrays(pdf: pd.DataFrame, col: str, dtype) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=dtype) for v in pdf[col]]) if len(pdf) else np.zeros((0, 0), dtype)


def _make_partial(n_in: int, has_v: bool):
    def partial(batches: Iterator[pd.DataFrame], state) -> np.ndarray:
        specs, params, layout, size = state
        acc = np.zeros(size)
        alike = {}
        for j, (_, trainset, hidden) in enumerate(specs):
            alike.setdefault((trainset, tuple(hidden)), []).append(j)
        stacked = {key: np.stack([params[j] for j in js]) for key, js in alike.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            X = _stack_arrays(pdf, "x", float)
            Y = _stack_arrays(pdf, "y", float)
            M = _stack_arrays(pdf, "mask", bool)
            V = _stack_arrays(pdf, "vmask", bool) if has_v else None
            for (trainset, hidden), js in alike.items():
                rows = M[:, trainset]
                Xs, ys = X[rows], Y[rows].T[[specs[j][0] for j in js]]
                for lo in range(0, len(Xs), BLOCK):
                    sse, g = _grad_sums(stacked[trainset, hidden], Xs[lo:lo + BLOCK], ys[:, lo:lo + BLOCK], hidden)
                    for j, e, gj in zip(js, sse, g):
                        off = layout[j]
                        acc[off] += e
                        acc[off + 4:off + 4 + gj.size] += gj
                for j in js:
                    acc[layout[j] + 1] += len(Xs)
            if V is not None:
                for j, (target, trainset, hidden) in enumerate(specs):
                    off = layout[j]
                    vr = V[:, trainset]
                    if vr.any():
                        e = forward(params[j], X[vr], hidden) - Y[vr, target]
                        acc[off + 2] += float(e @ e)
                        acc[off + 3] += vr.sum()
        return acc
    return partial


def train_networks(data, specs: list[NetSpec], n_in: int, max_iter: int = 300) -> list[np.ndarray]:
    """Fit every network in ``specs`` on the cached rows of ``data``; returns flat weights.

    Each iteration is one pass over the rows for all networks still
    training.  A network stops when its training loss (or, with early
    stopping, its validation loss) has not improved by ``TOL`` for
    ``NO_CHANGE_ROUNDS`` iterations; with early stopping the weights of the
    best validation iteration are kept.
    """
    has_v = "vmask" in data.columns
    params = [init_params(n_in, s.hidden, s.seed) for s in specs]
    m1 = [np.zeros_like(p) for p in params]
    m2 = [np.zeros_like(p) for p in params]
    wmask = [_weight_mask(n_in, s.hidden) for s in specs]
    best = [np.inf] * len(specs)
    best_params = [p.copy() for p in params]
    stall = [0] * len(specs)
    active = [True] * len(specs)
    partial = _make_partial(n_in, has_v)
    for it in range(1, max_iter + 1):
        idx = [j for j in range(len(specs)) if active[j]]
        if not idx:
            break
        layout, off = [], 0
        for j in idx:
            layout.append(off)
            off += 4 + params[j].size
        state = ([(specs[j].target, specs[j].trainset, specs[j].hidden) for j in idx],
                 [params[j] for j in idx], layout, off)
        sums = partition_sums(data, partial, state, off)
        for k, j in enumerate(idx):
            o = layout[k]
            sse, n, vsse, vn = sums[o:o + 4]
            if n == 0:
                active[j] = False
                continue
            p, s = params[j], specs[j]
            b = min(s.batch, n) if s.batch else n
            grad = sums[o + 4:o + 4 + p.size] / n + s.alpha * wmask[j] * p / b
            loss = 0.5 * sse / n + 0.5 * s.alpha * float(((wmask[j] * p) ** 2).sum()) / b
            watch = 0.5 * vsse / vn if (s.early_stopping and vn > 0) else loss
            if watch < best[j] - TOL:
                stall[j] = 0
            else:
                stall[j] += 1
            if watch < best[j]:
                best[j] = watch
                best_params[j] = p.copy()
            if stall[j] > NO_CHANGE_ROUNDS:
                active[j] = False
                continue
            m1[j] = ADAM_BETA1 * m1[j] + (1 - ADAM_BETA1) * grad
            m2[j] = ADAM_BETA2 * m2[j] + (1 - ADAM_BETA2) * grad ** 2
            step = s.lr * np.sqrt(1 - ADAM_BETA2 ** it) / (1 - ADAM_BETA1 ** it)
            params[j] = p - step * m1[j] / (np.sqrt(m2[j]) + ADAM_EPS)
    return [best_params[j] if specs[j].early_stopping else params[j] for j in range(len(specs))]


def predict_batches(batches: Iterator[pd.DataFrame], nets, key_cols, n_in: int) -> Iterator[pd.DataFrame]:
    """Apply stored networks row by row to ``x``: ``nets`` is a list of (name, weights, hidden)."""
    for pdf in batches:
        out = pdf[list(key_cols)].copy()
        X = _stack_arrays(pdf, "x", float) if len(pdf) else np.zeros((0, n_in))
        for name, flat, hidden in nets:
            out[name] = forward(flat, X, hidden) if len(pdf) else np.zeros(0)
        yield out

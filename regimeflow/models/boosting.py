"""Gradient-boosted regression trees under pinball (quantile) loss, trained data-parallel.

Many ensembles (quantiles x settings x folds) grow together.  Each round
grows one tree per ensemble, level by level:

* a histogram pass: every partition bins its rows on shared cut points and
  returns, per ensemble, frontier node, feature and bin, the sum and count
  of the negative pinball gradient (``q`` above the prediction, ``q - 1``
  otherwise); the driver picks each node's split by squared-error gain;
* a leaf pass: residuals are grouped by (ensemble, leaf) in Spark and each
  leaf takes the ``q`` quantile of its residuals (``percentile_approx``);
* an update pass: every row's running predictions move by ``lr`` times its
  leaf value.  The updated table is cached and, every few rounds,
  checkpointed, so lost executors recompute a bounded lineage.

Rows carry ``x`` (array of features), ``y`` (target), ``mask`` (array of
booleans: is the row in training set s) and ``tmask`` (is it a held-out
row of training set s, for staged errors).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeflow.models.parallel import partition_sums
from regimeflow.session import cut_lineage

N_BINS = 32
CHECKPOINT_EVERY = 10
PERCENTILE_ACCURACY = 100_000


@dataclass
class TreeSpec:
    """One ensemble: quantile, training set and settings."""

    q: float
    trainset: int
    depth: int
    lr: float
    n_estimators: int
    min_leaf: int = 1


def cut_points(data: DataFrame, n_feat: int, n_bins: int = N_BINS) -> list[np.ndarray]:
    """Candidate thresholds per feature: distinct approximate quantiles of the rows."""
    probs = [k / n_bins for k in range(1, n_bins)]
    aggs = [F.percentile_approx(F.col("x")[i], probs, PERCENTILE_ACCURACY).alias(f"c{i}") for i in range(n_feat)]
    row = data.agg(*aggs).first()
    return [np.unique(np.asarray([v for v in (row[f"c{i}"] or []) if v is not None], float)) for i in range(n_feat)]


def route(X: np.ndarray, feat: np.ndarray, thr: np.ndarray, depth: int) -> np.ndarray:
    """Node index (heap order) reached by each row; stops at nodes without a split."""
    n = X.shape[0]
    node = np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    for _ in range(depth):
        f = feat[node]
        split = f >= 0
        if not split.any():
            break
        xv = X[rows, np.where(split, f, 0)]
        left = xv <= thr[node]
        node = np.where(split, np.where(left, 2 * node + 1, 2 * node + 2), node)
    return node


def _arrays(pdf: pd.DataFrame, col: str, dtype) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=dtype) for v in pdf[col]])


def _hist_partial(batches: Iterator[pd.DataFrame], state) -> np.ndarray:
    models, level, cuts, layout, size = state
    acc = np.zeros(size)
    n_feat = len(cuts)
    width = max(len(c) for c in cuts) + 1
    first = (1 << level) - 1
    n_nodes = 1 << level
    for pdf in batches:
        if pdf.empty:
            continue
        X = _arrays(pdf, "x", float)
        y = pdf["y"].to_numpy(float)
        M = _arrays(pdf, "mask", bool)
        P = _arrays(pdf, "F", float)
        bins = np.column_stack([np.searchsorted(cuts[f], X[:, f], side="left") for f in range(n_feat)])
        for k, (col, q, trainset, feat, thr, depth) in enumerate(models):
            rows = M[:, trainset]
            node = route(X, feat, thr, level)
            local = node - first
            rows &= (local >= 0) & (local < n_nodes)
            if not rows.any():
                continue
            g = np.where(y[rows] > P[rows, col], q, q - 1.0)
            base = local[rows][:, None] * n_feat + np.arange(n_feat)[None, :]
            idx = (base * width + bins[rows]).ravel()
            span = n_nodes * n_feat * width
            off = layout[k]
            acc[off:off + span] += np.bincount(idx, weights=np.repeat(g, n_feat), minlength=span)
            acc[off + span:off + 2 * span] += np.bincount(idx, minlength=span)
    return acc


def _best_splits(hist: np.ndarray, cuts, level: int, min_leaf: int):
    """Per frontier node: (feature, threshold) of the best squared-error split, or None."""
    n_feat = len(cuts)
    width = max(len(c) for c in cuts) + 1
    n_nodes = 1 << level
    span = n_nodes * n_feat * width
    S = hist[:span].reshape(n_nodes, n_feat, width)
    N = hist[span:2 * span].reshape(n_nodes, n_feat, width)
    out = []
    for nd in range(n_nodes):
        tot_s, tot_n = S[nd, 0].sum(), N[nd, 0].sum()
        best = None
        if tot_n >= 2 * min_leaf:
            base = tot_s ** 2 / tot_n
            best_gain = 1e-12
            for f in range(n_feat):
                k = len(cuts[f])
                if k == 0:
                    continue
                ls = np.cumsum(S[nd, f, :k])
                ln = np.cumsum(N[nd, f, :k])
                rs, rn = tot_s - ls, tot_n - ln
                ok = (ln >= min_leaf) & (rn >= min_leaf)
                if not ok.any():
                    continue
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(ok, ls ** 2 / np.where(ln > 0, ln, 1) + rs ** 2 / np.where(rn > 0, rn, 1) - base,
                                    -np.inf)
                b = int(np.argmax(gain))
                if gain[b] > best_gain:
                    best_gain, best = float(gain[b]), (f, float(cuts[f][b]))
        out.append(best)
    return out


def _leaf_rows(models):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            X = _arrays(pdf, "x", float)
            y = pdf["y"].to_numpy(float)
            M = _arrays(pdf, "mask", bool)
            P = _arrays(pdf, "F", float)
            # One frame for all ensembles: a frame of its own for each costs far more than its rows.
            parts = []
            for col, trainset, feat, thr, depth in models:
                rows = M[:, trainset]
                leaf = route(X[rows], feat, thr, depth)
                parts.append((np.full(len(leaf), col, np.int32), leaf.astype(np.int32), y[rows] - P[rows, col]))
            yield pd.DataFrame(dict(zip(("m", "leaf", "r"), map(np.concatenate, zip(*parts)))))
    return run


def _update(models_vals):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            X = _arrays(pdf, "x", float)
            P = _arrays(pdf, "F", float)
            for col, feat, thr, val, depth, lr in models_vals:
                P[:, col] += lr * val[route(X, feat, thr, depth)]
            out = pdf.copy()
            out["F"] = list(P)
            yield out
    return run


def _abs_err_partial(batches: Iterator[pd.DataFrame], state) -> np.ndarray:
    models, size = state
    acc = np.zeros(size)
    for pdf in batches:
        if pdf.empty:
            continue
        y = pdf["y"].to_numpy(float)
        T = _arrays(pdf, "tmask", bool)
        P = _arrays(pdf, "F", float)
        for k, (col, trainset) in enumerate(models):
            rows = T[:, trainset]
            acc[2 * k] += np.abs(y[rows] - P[rows, col]).sum()
            acc[2 * k + 1] += rows.sum()
    return acc


def initial_quantiles(data: DataFrame, specs: list[TreeSpec], n_sets: int) -> list[float]:
    """Starting prediction of each ensemble: the q quantile of its training targets."""
    qs = sorted({s.q for s in specs})
    long = data.select("y", F.posexplode("mask").alias("s", "in")).where("in")
    rows = long.groupBy("s").agg(F.percentile_approx("y", qs, PERCENTILE_ACCURACY).alias("v")).collect()
    got = {r["s"]: dict(zip(qs, r["v"])) for r in rows}
    return [float(got.get(s.trainset, {}).get(s.q, 0.0) or 0.0) for s in specs]


def train_quantile_trees(data: DataFrame, specs: list[TreeSpec], n_feat: int, n_sets: int,
                         stages=()) -> tuple[list[dict], dict]:
    """Grow every ensemble in ``specs``; returns (models, staged held-out errors).

    Each model is a dict with ``init``, ``lr``, ``depth`` and ``trees``, a list
    of (feature, threshold, value) arrays in heap order.  The staged errors
    map (ensemble index, stage) to (sum of absolute errors, rows) over the
    ensemble's held-out rows after ``stage`` trees.
    """
    cuts = cut_points(data.where(F.exists("mask", lambda v: v)), n_feat)
    init = initial_quantiles(data, specs, n_sets)
    cur = cut_lineage(data.withColumn("F", F.array(*[F.lit(v) for v in init])))
    models = [{"init": init[j], "lr": s.lr, "depth": s.depth, "q": s.q, "trees": []} for j, s in enumerate(specs)]
    staged = {}
    nodes_of = {j: (1 << (s.depth + 1)) - 1 for j, s in enumerate(specs)}
    width = max([len(c) for c in cuts] + [0]) + 1
    schema = cur.schema
    stale = []
    for r in range(1, max(s.n_estimators for s in specs) + 1):
        act = [j for j, s in enumerate(specs) if r <= s.n_estimators]
        feats = {j: np.full(nodes_of[j], -1, dtype=np.int64) for j in act}
        thrs = {j: np.zeros(nodes_of[j]) for j in act}
        for level in range(max(specs[j].depth for j in act)):
            grow = [j for j in act if level < specs[j].depth]
            if not grow or width <= 1:
                break
            span = (1 << level) * n_feat * width
            layout = [k * 2 * span for k in range(len(grow))]
            state = ([(j, specs[j].q, specs[j].trainset, feats[j], thrs[j], level) for j in grow],
                     level, cuts, layout, 2 * span * len(grow))
            hist = partition_sums(cur, _hist_partial, state, 2 * span * len(grow))
            for k, j in enumerate(grow):
                splits = _best_splits(hist[layout[k]:layout[k] + 2 * span], cuts, level, specs[j].min_leaf)
                for nd, sp in enumerate(splits):
                    if sp is not None:
                        node = (1 << level) - 1 + nd
                        feats[j][node], thrs[j][node] = sp
        leaf_models = [(j, specs[j].trainset, feats[j], thrs[j], specs[j].depth) for j in act]
        leaves = cur.mapInPandas(_leaf_rows(leaf_models), "m int, leaf int, r double")
        qs = sorted({specs[j].q for j in act})
        vals = leaves.groupBy("m", "leaf").agg(F.percentile_approx("r", qs, PERCENTILE_ACCURACY).alias("v")).collect()
        leaf_val = {j: np.zeros(nodes_of[j]) for j in act}
        for row in vals:
            j = row["m"]
            leaf_val[j][row["leaf"]] = float(row["v"][qs.index(specs[j].q)]) if row["v"] else 0.0
        for j in act:
            models[j]["trees"].append((feats[j], thrs[j], leaf_val[j]))
        upd = [(j, feats[j], thrs[j], leaf_val[j], specs[j].depth, specs[j].lr) for j in act]
        nxt = cur.mapInPandas(_update(upd), schema)
        nxt = cut_lineage(nxt) if r % CHECKPOINT_EVERY == 0 else nxt.cache()
        # The table of the previous round was read by this round's passes;
        # it can go once the next one exists.
        for old in stale:
            old.unpersist()
        stale = [cur]
        cur = nxt
        if r in stages:
            pairs = [(j, specs[j].trainset) for j in act]
            err = partition_sums(cur, _abs_err_partial, (pairs, 2 * len(pairs)), 2 * len(pairs))
            for k, j in enumerate(act):
                staged[(j, r)] = (float(err[2 * k]), float(err[2 * k + 1]))
    for old in [*stale, cur]:
        old.unpersist()
    return models, staged


def predict_ensemble(model: dict, X: np.ndarray, n_trees: int | None = None) -> np.ndarray:
    """Prediction of a stored ensemble (optionally its first ``n_trees`` trees)."""
    out = np.full(X.shape[0], model["init"], dtype=float)
    for feat, thr, val in model["trees"][:n_trees]:
        out += model["lr"] * np.asarray(val)[route(X, np.asarray(feat), np.asarray(thr), model["depth"])]
    return out

"""Arc forecasting: tuned tanh networks, quantile boosting, scoring, stacking and live forecasts.

All training runs on the arc table (one row per calm-to-panic transition)
with the data-parallel trainers of ``regimeflow.models``: the rows stay
partitioned and cached on the executors, every grid setting and every
walk-forward fold trains in the same passes, and only weights, gradient
sums and split histograms reach the driver.  Fitted models are stored as
small Parquet tables (one row per model, with its ordered feature list and
scaling statistics) and scored with ``mapInPandas``, row by row, so a
prediction never depends on how the rows are partitioned.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimeflow.models import boosting as B
from regimeflow.models import network as N
from regimeflow.models.parallel import partition_sums, training_partitions
from regimeflow.plans import live
from regimeflow.plans import modeling as MD
from regimeflow.plans.features import CUTOFF
from regimeflow.plans.regimes import fit_regime_params, regimes_of
from regimeflow.session import cut_lineage
from regimeflow.sources.models import default_model_dir, latest_version, new_version

NET_TARGETS = ("peak_level", "t_up", "t_half", "delta_peak")
QUANTILES = (0.1, 0.5, 0.9)
# Settings searched by tune_arc_models: hidden sizes, L2 penalty and Adam step
# for the networks; tree count, depth, shrinkage and smallest leaf (events)
# for the quantile trees.
NET_GRID = [{"hidden": h, "alpha": a, "lr": lr}
            for h in ((10, 5), (20, 10)) for a in (0.1, 1.0, 10.0) for lr in (0.01,)]
BOOST_GRID = [{"n_estimators": n, "depth": d, "lr": lr, "min_leaf": 5}
              for d in (2, 3) for lr in (0.05, 0.1) for n in (50, 100)]
BOOST_SPLITS = 5
NET_SEED = 38
NET_MAX_ITER = 300
NETS_AT_ONCE = 1000           # networks that train in the same passes
HALVING = 2                   # one setting in two goes on to the next stage, with twice the iterations
STAGE_MIN_ITER = 30           # with fewer, errors say more about the start than about the setting
# Second-level networks: (hidden sizes, L2 penalty, seed) per stacked target.
STACK_NETS = {"stack_delta_peak": ((25, 29), 0.7, 38), "stack_peak_level": ((13, 21), 0.1, 42)}
STACK_LR = 0.01
STACK_BATCH = 3               # nominal batch: sets the weight of the L2 penalty
STACK_VALIDATION_SHARE = 10   # one row in ten held out for early stopping
NN_COLUMNS = [f"nn_{t}" for t in NET_TARGETS]
GBT_COLUMNS = [f"gbt_delta_peak_q{round(q * 100)}" for q in QUANTILES]


def _qname(q: float) -> str:
    return f"delta_peak_q{round(q * 100)}"


def _cut(cutoff):
    return F.lit(cutoff).cast("date")


def _fold_masks(events: DataFrame, n_splits: int) -> DataFrame:
    """Per event: training and held-out membership arrays over n_splits folds plus the full set."""
    folds = MD.walk_forward(events.select("topic", "transition_date"), n_splits)
    agg = folds.groupBy("topic", "transition_date").agg(
        *[F.max((F.col("fold") == i) & (F.col("role") == "train")).alias(f"_tr{i}") for i in range(n_splits)],
        *[F.max((F.col("fold") == i) & (F.col("role") == "test")).alias(f"_te{i}") for i in range(n_splits)],
    )
    j = events.join(agg, ["topic", "transition_date"], "left")
    mask = F.array(*[F.coalesce(F.col(f"_tr{i}"), F.lit(False)) for i in range(n_splits)], F.lit(True))
    tmask = F.array(*[F.coalesce(F.col(f"_te{i}"), F.lit(False)) for i in range(n_splits)], F.lit(False))
    return j.withColumn("mask", mask).withColumn("tmask", tmask).drop(
        *[f"_tr{i}" for i in range(n_splits)], *[f"_te{i}" for i in range(n_splits)])


def _scaled(df: DataFrame, feats, means, stds) -> DataFrame:
    """``x``: features in list order, missing ones 0, centred and scaled by the stored statistics."""
    have = set(df.columns)
    cols = []
    for f, m, s in zip(feats, means, stds):
        v = F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in have else F.lit(0.0)
        cols.append((v - F.lit(m)) / F.lit(s) if s and s > 0 else v - F.lit(m))
    return df.withColumn("x", F.array(*cols))


def _raw_x(df: DataFrame, feats) -> DataFrame:
    have = set(df.columns)
    return df.withColumn("x", F.array(*[
        F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in have else F.lit(0.0) for f in feats]))


def _stats(df: DataFrame, feats):
    row = df.agg(*[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(feats)],
                 *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(feats)]).first()
    return ([float(row[f"m{i}"] or 0.0) for i in range(len(feats))],
            [float(row[f"s{i}"] or 0.0) for i in range(len(feats))])


def _cached(df: DataFrame) -> tuple[DataFrame, int]:
    df = cut_lineage(df)
    n = df.count()
    return df.repartition(training_partitions(n, df.sparkSession.sparkContext.defaultParallelism)).cache(), n


# ---------------------------------------------------------------- networks

def _net_rows(train: DataFrame, feats, means, stds, knots, yscale, n_splits: int) -> DataFrame:
    rows = _fold_masks(train, n_splits)
    rows = _scaled(rows, feats, means, stds)
    z = _normal_udf(knots)(F.col("delta_peak").cast("double"))
    ys = [(F.col(t).cast("double") - F.lit(yscale[t][0])) / F.lit(yscale[t][1]) for t in NET_TARGETS[:-1]] + [z]
    return rows.select("topic", "transition_date", "x", F.array(*ys).alias("y"),
                       F.array(*[F.col(t).cast("double") for t in NET_TARGETS]).alias("yo"), "mask", "tmask")


def _normal_udf(knots):
    @F.pandas_udf("double")
    def z(x: pd.Series) -> pd.Series:
        return pd.Series(MD.to_normal(x.to_numpy(float), knots))
    return z


def _to_output(pred: np.ndarray, knots, yscale) -> np.ndarray:
    """Network output mapped to the target scale: through the knots, else un-standardised."""
    return MD.from_normal(pred, knots) if knots else pred * yscale[1] + yscale[0]


def _target_scale(df: DataFrame, targets) -> dict:
    """Training mean and population std of each raw target (std 1 when constant)."""
    m, sd = _stats(df, list(targets))
    return {t: [mu, s if s > 0 else 1.0] for t, mu, s in zip(targets, m, sd)}


def _to_target_scale(pred: np.ndarray, target: str, knots, yscale) -> np.ndarray:
    if target == "delta_peak":
        return MD.from_normal(pred, knots)
    return _to_output(pred, [], yscale[target])


def _net_fold_errors(data: DataFrame, specs, weights, n_in: int, knots, yscale) -> np.ndarray:
    """Sum of absolute errors (target scale) and rows over each network's held-out rows."""
    items = [(s.target, s.trainset, s.hidden, w) for s, w in zip(specs, weights)]

    def partial(batches, state):
        its, kn, ysc = state
        acc = np.zeros(2 * len(its))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack([np.asarray(v, float) for v in pdf["x"]])
            Yo = np.stack([np.asarray(v, float) for v in pdf["yo"]])
            Tm = np.stack([np.asarray(v, bool) for v in pdf["tmask"]])
            for k, (t, s, hidden, w) in enumerate(its):
                rows = Tm[:, s]
                if rows.any():
                    p = _to_target_scale(N.forward(w, X[rows], hidden), NET_TARGETS[t], kn, ysc)
                    acc[2 * k] += np.abs(p - Yo[rows, t]).sum()
                    acc[2 * k + 1] += rows.sum()
        return acc

    return partition_sums(data, partial, (items, knots, yscale), 2 * len(items))


def _report(errors: dict, configs: list, names: list) -> tuple[list[tuple], dict]:
    """cv_mae per (target, config) as the unweighted mean of fold errors; the lowest wins."""
    rows, chosen = [], {}
    for name in names:
        scores = []
        for cid, cfg in enumerate(configs):
            folds = [s / n for (s, n) in errors.get((name, cid), []) if n > 0]
            scores.append((float(np.mean(folds)) if folds else None, cid, cfg))
        valid = [(v, cid) for v, cid, _ in scores if v is not None]
        best = min(valid)[1] if valid else 0
        chosen[name] = best
        rows += [(name, cid, json.dumps(cfg), v, cid == best) for v, cid, cfg in scores]
    return rows, chosen


def _train_settings(data: DataFrame, bundle: dict, settings, trainsets, max_iter: int) -> tuple[dict, dict]:
    """Train a network per (target number, config_id) and training set; their fold errors and the networks.

    At most ``NETS_AT_ONCE`` train in the same passes, so that what is sent to the tasks doesn't grow with the grid.
    """
    grid, knots, yscale, n_in = bundle["grid"], bundle["knots"], bundle["yscale"], len(bundle["features"])
    specs = [N.NetSpec(target=t, trainset=s, hidden=tuple(grid[cid]["hidden"]), alpha=grid[cid]["alpha"],
                       lr=grid[cid]["lr"], seed=NET_SEED, tag={"config": cid})
             for t, cid in settings for s in trainsets]
    errors, nets = {}, {}
    for first in range(0, len(specs), NETS_AT_ONCE):
        part = specs[first:first + NETS_AT_ONCE]
        weights = N.train_networks(data, part, n_in, max_iter=max_iter)
        sums = _net_fold_errors(data, part, weights, n_in, knots, yscale)
        for k, (s, w) in enumerate(zip(part, weights)):
            name, cid = NET_TARGETS[s.target], s.tag["config"]
            nets[(name, cid, s.trainset)] = (s.hidden, w)
            if s.trainset < bundle["n_splits"]:
                errors.setdefault((name, cid), []).append((sums[2 * k], sums[2 * k + 1]))
    return errors, nets


def _best_settings(errors: dict, grid, settings) -> list[tuple[int, int]]:
    """The better half of each target's settings, rounded up."""
    cv_mae = {(name, cid): v for name, cid, _, v, _ in _report(errors, grid, list(NET_TARGETS))[0] if v is not None}
    kept = []
    for t, name in enumerate(NET_TARGETS):
        mine = sorted((cv_mae.get((name, cid), np.inf), cid) for target, cid in settings if target == t)
        kept += [(t, cid) for _, cid in mine[:-(-len(mine) // HALVING)]]
    return kept


def tune_networks(train: DataFrame, cutoff: str, n_splits: int = MD.N_SPLITS, grid=NET_GRID,
                  max_iter: int = NET_MAX_ITER, stages: int = 1):
    """Grid search of the arc networks on walk-forward folds, all settings trained together.

    Returns a bundle: feature list, scaling statistics, target knots, the
    tuning report, the chosen setting per target, and the networks of every
    (target, setting, fold) with the full training set as fold ``n_splits``.

    A large grid takes several ``stages`` (successive halving): each but the last
    trains for half of the next one's iterations, but at least ``STAGE_MIN_ITER``,
    and lets only the better half of each target's settings go on.  Those that stop early have no error in the report.
    """
    feats = MD.arc_feature_columns(train)
    means, stds = _stats(train, feats)
    knots = MD.quantile_knots(train, "delta_peak")
    yscale = {**_target_scale(train, NET_TARGETS[:-1]), "delta_peak": [0.0, 1.0]}
    bundle = {"features": feats, "means": means, "stds": stds, "knots": knots, "yscale": yscale, "n_splits": n_splits,
              "grid": grid, "report": [], "chosen": {}, "nets": {}}
    if not knots:
        bundle["report"], bundle["chosen"] = _report({}, grid, list(NET_TARGETS))
        return bundle
    data, n = _cached(_net_rows(train, feats, means, stds, knots, yscale, n_splits))
    settings = [(t, cid) for t in range(len(NET_TARGETS)) for cid in range(len(grid))]
    for stage in range(stages - 1, 0, -1):
        errors, _ = _train_settings(data, bundle, settings, range(n_splits),
                                    min(max_iter, max(STAGE_MIN_ITER, max_iter // HALVING**stage)))
        settings = _best_settings(errors, grid, settings)
    errors, bundle["nets"] = _train_settings(data, bundle, settings, range(n_splits + 1), max_iter)
    bundle["report"], bundle["chosen"] = _report(errors, grid, list(NET_TARGETS))
    bundle["oof"] = _net_oof(data, bundle)
    data.unpersist()
    return bundle


def _net_oof(data: DataFrame, bundle) -> DataFrame:
    """Held-out predictions: each event scored by the chosen network of the fold that tests it."""
    n_splits, knots, yscale = bundle["n_splits"], bundle["knots"], bundle["yscale"]
    nets = {t: [bundle["nets"][(t, bundle["chosen"][t], s)] for s in range(n_splits)] for t in NET_TARGETS}

    def predict(X, s):
        for t in NET_TARGETS:
            hidden, w = nets[t][s]
            yield t, _to_target_scale(N.forward(w, X, hidden), t, knots, yscale)

    return data.mapInPandas(_held_out(predict, n_splits),
                            "topic string, transition_date date, target string, prediction double")


def _held_out(predict, n_splits: int):
    """mapInPandas body: each row scored by the models of the one fold that tests it.

    ``predict(X, fold)`` yields (target name, predictions) for a block of rows.
    """
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            T = np.stack([np.asarray(v, bool)[:n_splits] for v in pdf["tmask"]])
            X = np.stack([np.asarray(v, float) for v in pdf["x"]])
            fold = np.where(T.any(axis=1), T.argmax(axis=1), -1)
            for s in np.unique(fold[fold >= 0]):
                rows = fold == s
                keys = pdf.loc[rows, ["topic", "transition_date"]].reset_index(drop=True)
                for name, p in predict(X[rows], int(s)):
                    yield keys.assign(target=name, prediction=np.asarray(p, float))
    return run


# ---------------------------------------------------------------- quantile trees

def boosting_features(train: DataFrame) -> list[str]:
    top = MD.top_correlated(train, MD.arc_feature_columns(train), "delta_peak", 5, MD.EXTRA_FEATURES)
    rows = top.collect()
    ranked = sorted([r for r in rows if r["selected_by"] == "top"], key=lambda r: r["rank"])
    extra = [r["feature"] for r in rows if r["selected_by"] == "extra"]
    return [r["feature"] for r in ranked] + [e for e in MD.EXTRA_FEATURES if e in extra]


def tune_boosting(train: DataFrame, n_splits: int = BOOST_SPLITS, grid=BOOST_GRID, quantiles=QUANTILES):
    """Grid search of the delta_peak quantile trees on walk-forward folds.

    Settings that differ only in tree count share one ensemble: its error is
    read after each count of trees.
    """
    feats = boosting_features(train)
    bundle = {"features": feats, "n_splits": n_splits, "grid": grid, "report": [], "chosen": {}, "trees": {}}
    names = [_qname(q) for q in quantiles]
    if not feats or train.limit(1).count() == 0:
        bundle["report"], bundle["chosen"] = _report({}, grid, names)
        return bundle
    rows = _raw_x(_fold_masks(train, n_splits), feats).select(
        "topic", "transition_date", "x", F.col("delta_peak").cast("double").alias("y"), "mask", "tmask")
    data, _ = _cached(rows)
    def shape(c):
        return c["depth"], c["lr"], c.get("min_leaf", 1)

    shapes = sorted({shape(c) for c in grid})
    n_max = {sh: max(c["n_estimators"] for c in grid if shape(c) == sh) for sh in shapes}
    specs = [B.TreeSpec(q=q, trainset=s, depth=d, lr=lr, n_estimators=n_max[(d, lr, ml)], min_leaf=ml)
             for q in quantiles for (d, lr, ml) in shapes for s in range(n_splits + 1)]
    stages = sorted({c["n_estimators"] for c in grid})
    models, staged = B.train_quantile_trees(data, specs, len(feats), n_splits + 1, stages=stages)
    errors = {}
    for cid, c in enumerate(grid):
        for j, sp in enumerate(specs):
            if (sp.depth, sp.lr, sp.min_leaf) == shape(c) and sp.trainset < n_splits:
                errors.setdefault((_qname(sp.q), cid), []).append(staged.get((j, c["n_estimators"]), (0.0, 0)))
    bundle["report"], bundle["chosen"] = _report(errors, grid, names)
    for q in quantiles:
        c = grid[bundle["chosen"][_qname(q)]]
        for j, sp in enumerate(specs):
            if sp.q == q and (sp.depth, sp.lr, sp.min_leaf) == shape(c):
                m = dict(models[j])
                m["trees"] = m["trees"][:c["n_estimators"]]
                bundle["trees"][(q, sp.trainset)] = m
    bundle["oof"] = _tree_oof(data, bundle, quantiles)
    data.unpersist()
    return bundle


def _tree_oof(data: DataFrame, bundle, quantiles) -> DataFrame:
    n_splits = bundle["n_splits"]
    trees = bundle["trees"]

    def predict(X, s):
        for q in quantiles:
            yield _qname(q), B.predict_ensemble(trees[(q, s)], X)

    return data.mapInPandas(_held_out(predict, n_splits),
                            "topic string, transition_date date, target string, prediction double")


# ---------------------------------------------------------------- model store

NET_TABLE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("hidden", T.ArrayType(T.IntegerType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())), T.StructField("stds", T.ArrayType(T.DoubleType())),
    T.StructField("knots", T.ArrayType(T.DoubleType())), T.StructField("yscale", T.ArrayType(T.DoubleType())),
    T.StructField("settings", T.StringType()),
])
TREE_TABLE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("quantile", T.DoubleType()),
    T.StructField("init", T.DoubleType()), T.StructField("lr", T.DoubleType()), T.StructField("depth", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("trees", T.ArrayType(T.StructType([
        T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("value", T.ArrayType(T.DoubleType()))]))),
])


def store_networks(spark: SparkSession, nets: dict, path: str) -> None:
    """Write networks {name: (hidden, weights, features, means, stds, knots, yscale, settings)} as one table.

    ``knots`` (normal-score targets) or ``yscale`` (mean and std of a
    standardised target) map a network's output back to the target scale.
    """
    rows = [(name, [int(h) for h in hidden], [float(v) for v in w], list(f), [float(v) for v in m],
             [float(v) for v in s], [float(v) for v in (k or [])], [float(v) for v in ys], json.dumps(cfg))
            for name, (hidden, w, f, m, s, k, ys, cfg) in nets.items()]
    spark.createDataFrame(rows, NET_TABLE).coalesce(1).write.parquet(new_version(path))


def load_networks(spark: SparkSession, path: str) -> dict:
    """The networks of the newest version at ``path``; none where nothing is stored."""
    path = latest_version(spark, path)
    if path is None:
        return {}
    return {r["name"]: (tuple(r["hidden"]), np.asarray(r["weights"], float), list(r["features"]),
                        list(r["means"]), list(r["stds"]), list(r["knots"]), list(r["yscale"]),
                        json.loads(r["settings"]))
            for r in spark.read.parquet(path).collect()}


def store_trees(spark: SparkSession, trees: dict, features, path: str) -> None:
    rows = [(_qname(q), float(q), float(m["init"]), float(m["lr"]), int(m["depth"]), list(features),
             [([int(v) for v in f], [float(v) for v in t], [float(v) for v in val]) for f, t, val in m["trees"]])
            for q, m in trees.items()]
    spark.createDataFrame(rows, TREE_TABLE).coalesce(1).write.parquet(new_version(path))


def load_trees(spark: SparkSession, path: str) -> tuple[dict, list[str]]:
    """The quantile trees of the newest version at ``path`` and their features; none where nothing is stored."""
    out, feats = {}, []
    path = latest_version(spark, path)
    if path is None:
        return out, feats
    for r in spark.read.parquet(path).collect():
        feats = list(r["features"])
        out[float(r["quantile"])] = {"init": r["init"], "lr": r["lr"], "depth": r["depth"], "q": r["quantile"],
                                     "trees": [(np.asarray(t["feature"]), np.asarray(t["threshold"]),
                                                np.asarray(t["value"])) for t in r["trees"]]}
    return out, feats


def _final_networks(bundle) -> dict:
    s = bundle["n_splits"]
    out = {}
    for t in NET_TARGETS:
        cid = bundle["chosen"][t]
        if (t, cid, s) in bundle["nets"]:
            hidden, w = bundle["nets"][(t, cid, s)]
            out[f"nn_{t}"] = (hidden, w, bundle["features"], bundle["means"], bundle["stds"],
                              bundle["knots"] if t == "delta_peak" else [], bundle["yscale"][t], bundle["grid"][cid])
    return out


def _final_trees(bundle) -> dict:
    s = bundle["n_splits"]
    return {q: m for (q, ts), m in bundle["trees"].items() if ts == s}


# ---------------------------------------------------------------- scoring

def score_networks(df: DataFrame, nets: dict, key_cols) -> DataFrame:
    """Adds one column per stored network, each fed its own conformed feature row."""
    if not nets:
        return df.select(*key_cols)
    feats = sorted({f for v in nets.values() for f in v[2]})
    have = set(df.columns)
    base = df.select(*key_cols, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) if f in have
                                  else F.lit(0.0).alias(f) for f in feats])
    items = [(name, hidden, w, [feats.index(f) for f in fl], np.asarray(m, float), np.asarray(s, float), k, ys)
             for name, (hidden, w, fl, m, s, k, ys, _) in nets.items()]

    def run(batches):
        for pdf in batches:
            out = pdf[list(key_cols)].copy()
            raw = pdf[feats].to_numpy(float) if len(pdf) else np.zeros((0, len(feats)))
            for name, hidden, w, idx, m, s, k, ys in items:
                x = raw[:, idx] - m
                x = np.where(s > 0, x / np.where(s > 0, s, 1.0), x)
                p = N.forward(w, x, hidden) if len(pdf) else np.zeros(0)
                out[name] = _to_output(p, k, ys)
            yield out

    schema = T.StructType([df.schema[c] for c in key_cols] + [T.StructField(n, T.DoubleType()) for n in nets])
    return base.mapInPandas(run, schema)


def score_trees(df: DataFrame, trees: dict, feats, key_cols) -> DataFrame:
    names = {q: f"gbt_{_qname(q)}" for q in trees}
    have = set(df.columns)
    base = df.select(*key_cols, F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in have
                                          else F.lit(0.0) for f in feats]).alias("x"))

    def run(batches):
        for pdf in batches:
            out = pdf[list(key_cols)].copy()
            X = np.stack([np.asarray(v, float) for v in pdf["x"]]) if len(pdf) else np.zeros((0, len(feats)))
            for q, m in trees.items():
                out[names[q]] = B.predict_ensemble(m, X) if len(pdf) else np.zeros(0)
            yield out

    schema = T.StructType([df.schema[c] for c in key_cols] + [T.StructField(n, T.DoubleType()) for n in names.values()])
    return base.mapInPandas(run, schema)


# ---------------------------------------------------------------- jobs

def _arc_inputs(spark, data_dir, cutoff, reg=None):
    """(training-mode arcs, their rows up to the cut-off, zero-filled scoring arcs)."""
    arcs, score = MD.arc_tables(spark, data_dir, reg, cutoff)
    return arcs, arcs.where(F.col("transition_date") <= _cut(cutoff)), score


def fit_base_models(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model_dir: str | None = None,
                    reg: DataFrame | None = None, net_grid=NET_GRID, stages: int = 1):
    """Tune and fit the networks and quantile trees, store the chosen ones; returns both bundles."""
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    arcs, train, score = _arc_inputs(spark, data_dir, cutoff, reg)
    nb = tune_networks(train, cutoff, grid=net_grid, stages=stages)
    tb = tune_boosting(train)
    nets = _final_networks(nb)
    if nets:
        store_networks(spark, nets, f"{model_dir}/networks")
    trees = _final_trees(tb)
    if trees:
        store_trees(spark, trees, tb["features"], f"{model_dir}/quantile_trees")
    return arcs, score, nb, tb


def _report_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "target string, config_id int, config string, cv_mae double, chosen boolean")


def tune_arc_models(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model_dir: str | None = None,
                    net_grid=NET_GRID, stages: int = 1) -> DataFrame:
    """Walk-forward grid search for every arc network target and delta_peak quantile; stores the winners.

    ``net_grid`` and ``stages`` are those of ``tune_networks``.
    """
    _, _, nb, tb = fit_base_models(spark, data_dir, cutoff, model_dir, net_grid=net_grid, stages=stages)
    return _report_frame(spark, nb["report"] + tb["report"])


def fit_arc_regressors(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                       model_dir: str | None = None) -> DataFrame:
    """Held-out walk-forward predictions of the tuned networks, and test-split predictions of the refits.

    kind is ``oof`` for an event scored by the fold network that held it out,
    ``test`` for a complete event after the cut-off scored by the network
    refitted on all training events.
    """
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    arcs, train, _ = _arc_inputs(spark, data_dir, cutoff)
    nb = tune_networks(train, cutoff)
    nets = _final_networks(nb)
    schema = "topic string, transition_date date, target string, kind string, prediction double"
    if not nets:
        return spark.createDataFrame([], schema)
    store_networks(spark, nets, f"{model_dir}/networks")
    oof = nb["oof"].withColumn("kind", F.lit("oof"))
    test_rows = arcs.where(F.col("transition_date") > _cut(cutoff))
    scored = score_networks(test_rows, nets, ["topic", "transition_date"])
    test = scored.select("topic", "transition_date", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"nn_{t}").alias("prediction")) for t in NET_TARGETS
    ])).alias("p")).select("topic", "transition_date", "p.target", F.lit("test").alias("kind"), "p.prediction")
    return oof.select("topic", "transition_date", "target", "kind", "prediction").unionByName(test)


def fit_quantile_boosting(spark: SparkSession, data_dir: str, cutoff: str = MD.SPIKE_CUTOFF,
                          model_dir: str | None = None) -> DataFrame:
    """10th, 50th and 90th percentile forecasts of delta_peak for every arc event from tuned quantile trees."""
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    _, train, score = _arc_inputs(spark, data_dir, cutoff)
    tb = tune_boosting(train)
    trees = _final_trees(tb)
    schema = "topic string, transition_date date, quantile double, prediction double"
    if not trees:
        return spark.createDataFrame([], schema)
    store_trees(spark, trees, tb["features"], f"{model_dir}/quantile_trees")
    scored = score_trees(score, trees, tb["features"], ["topic", "transition_date"])
    return scored.select("topic", "transition_date", F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("quantile"), F.col(f"gbt_{_qname(q)}").alias("prediction")) for q in trees
    ])).alias("p")).select("topic", "transition_date", "p.quantile", "p.prediction")


def _have_base_models(spark: SparkSession, model_dir: str) -> bool:
    return all(latest_version(spark, f"{model_dir}/{name}") for name in ("networks", "quantile_trees"))


def stored_base_models(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model_dir: str | None = None,
                       reg: DataFrame | None = None):
    """The stored networks and quantile trees, fitted and stored first when the folder has none."""
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    if not _have_base_models(spark, model_dir):
        fit_base_models(spark, data_dir, cutoff, model_dir, reg)
    return load_base_models(spark, model_dir)


def load_base_models(spark: SparkSession, model_dir: str):
    return load_networks(spark, f"{model_dir}/networks"), *load_trees(spark, f"{model_dir}/quantile_trees")


PREDICT_COLUMNS = ["topic", "transition_date", *NN_COLUMNS, *GBT_COLUMNS, "spread"]


def predict_from(rows: DataFrame, nets: dict, trees: dict, tree_feats) -> DataFrame:
    """Network and quantile-tree forecasts for each row, with spread = q90 - q10."""
    keys = ["topic", "transition_date"]
    a = score_networks(rows, nets, keys)
    b = score_trees(rows, trees, tree_feats, keys)
    j = a.join(b, keys)
    for c in [*NN_COLUMNS, *GBT_COLUMNS]:
        if c not in j.columns:
            j = j.withColumn(c, F.lit(None).cast("double"))
    return j.withColumn("spread", F.col(GBT_COLUMNS[-1]) - F.col(GBT_COLUMNS[0])).select(*PREDICT_COLUMNS)


def predict_arcs(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model_dir: str | None = None) -> DataFrame:
    """Forecasts of the stored networks and quantile trees for every arc event (zero-filled rows)."""
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    if _have_base_models(spark, model_dir):
        score = MD.arc_tables(spark, data_dir, cutoff=cutoff)[1]
    else:
        _, score, _, _ = fit_base_models(spark, data_dir, cutoff, model_dir)
    nets, trees, tf = load_base_models(spark, model_dir)
    return predict_from(score, nets, trees, tf)


def _stack_frame(base: DataFrame, preds: DataFrame, base_feats) -> DataFrame:
    return base.select("topic", "transition_date", "delta_peak", "peak_level", *base_feats).join(
        preds, ["topic", "transition_date"])


def fit_stack(spark: SparkSession, data_dir: str, cutoff: str = MD.SPIKE_CUTOFF, model_dir: str | None = None,
              reg: DataFrame | None = None) -> DataFrame:
    """Second-level networks for delta_peak and peak level on base features and held-out base forecasts.

    Training events carry the walk-forward held-out forecasts of the base
    models (an event is scored only by models that never saw it); events of
    the test split carry the forecasts of the refitted base models.  The two
    networks stop early on a fixed tenth of the training events.
    """
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    arcs, _, nb, tb = fit_base_models(spark, data_dir, cutoff, model_dir, reg)
    out_schema = "topic string, transition_date date, stack_delta_peak double, stack_peak_level double"
    base_feats = tb["features"]
    if not base_feats or "oof" not in nb or "oof" not in tb:
        return spark.createDataFrame([], out_schema)
    oof = nb["oof"].unionByName(tb["oof"])
    names = [*NET_TARGETS, *[_qname(q) for q in QUANTILES]]
    cols = [*NN_COLUMNS, *GBT_COLUMNS]
    wide = oof.groupBy("topic", "transition_date").agg(*[
        F.first(F.when(F.col("target") == n, F.col("prediction")), ignorenulls=True).alias(c)
        for n, c in zip(names, cols)]).na.drop()
    train = _stack_frame(arcs.where(F.col("transition_date") <= _cut(cutoff)), wide, base_feats)
    nets_base = _final_networks(nb)
    trees = _final_trees(tb)
    test_rows = arcs.where(F.col("transition_date") > _cut(cutoff))
    test_preds = predict_from(test_rows, nets_base, trees, base_feats).drop("spread")
    test = _stack_frame(test_rows, test_preds, base_feats)
    feats = [*base_feats, *cols]
    stack = train_stack(train, feats)
    if not stack:
        return spark.createDataFrame([], out_schema)
    store_networks(spark, stack, f"{model_dir}/stack")
    return score_networks(test, stack, ["topic", "transition_date"]).select(
        "topic", "transition_date", "stack_delta_peak", "stack_peak_level")


def train_stack(train: DataFrame, feats) -> dict:
    """Fit both second-level networks with early stopping; returns them ready to store."""
    means, stds = _stats(train, feats)
    yscale = _target_scale(train, ["delta_peak", "peak_level"])
    hold = (F.abs(F.hash("topic", "transition_date")) % STACK_VALIDATION_SHARE) == 0
    ys = [(F.col(t).cast("double") - F.lit(yscale[t][0])) / F.lit(yscale[t][1]) for t in ("delta_peak", "peak_level")]
    rows = _scaled(train, feats, means, stds).select(
        "x", F.array(*ys).alias("y"),
        F.array(~hold).alias("mask"), F.array(hold).alias("vmask"))
    data, n = _cached(rows)
    if n == 0:
        data.unpersist()
        return {}
    targets = list(STACK_NETS)
    specs = [N.NetSpec(target=i, trainset=0, hidden=STACK_NETS[t][0], alpha=STACK_NETS[t][1], lr=STACK_LR,
                       seed=STACK_NETS[t][2], early_stopping=True, batch=STACK_BATCH)
             for i, t in enumerate(targets)]
    weights = N.train_networks(data, specs, len(feats), max_iter=NET_MAX_ITER)
    data.unpersist()
    scale = dict(zip(targets, (yscale["delta_peak"], yscale["peak_level"])))
    return {t: (STACK_NETS[t][0], w, feats, means, stds, [], scale[t],
                {"hidden": STACK_NETS[t][0], "alpha": STACK_NETS[t][1], "lr": STACK_LR, "batch": STACK_BATCH})
            for t, w in zip(targets, weights)}


def stored_regime_params(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """The stored regime parameters, fitted to all rows of ``features`` where the folder has none."""
    path = f"{model_dir}/regimes"
    if latest_version(spark, path) is None:
        fit_regime_params(features, cutoff=None).write.parquet(new_version(path))
    return spark.read.parquet(latest_version(spark, path))


def live_forecast(spark: SparkSession, data_dir: str, as_of=None, cutoff: str = CUTOFF,
                  model_dir: str | None = None) -> DataFrame:
    """Per topic as of a date: regime, panic and early-spike probabilities and stacked peak forecasts.

    Reads only rows dated on or before ``as_of``.  Regime parameters and models
    come from ``model_dir``; those that it lacks are fitted to the same rows and
    stored first.  Without a folder of its own, an ``as_of`` before ``cutoff``
    has its own models, so none has seen later rows.
    """
    if as_of is not None:
        cutoff = min(str(cutoff), str(as_of))
    model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    features, as_of = live.features_upto(spark, data_dir, as_of)
    past = features.where(F.col("date") <= _cut(cutoff))
    upto = regimes_of(features, params=stored_regime_params(spark, past, model_dir))
    latest = upto.groupBy("topic").agg(F.max("date").alias("date")).join(upto, ["topic", "date"])
    if latest_version(spark, f"{model_dir}/next_regime", "/meta") is None:
        MD.next_regime_classifier(spark, data_dir, cutoff=cutoff, model_dir=model_dir, reg=upto)
    panic = MD.stored_panic_prob(spark, latest, model_dir).select("topic", "panic_prob")
    if latest_version(spark, f"{model_dir}/early_spike", "/meta") is None:
        MD.early_spike_classifier(spark, data_dir, cutoff, model_dir, upto)
    starts = live.start_levels(upto, MD.stored_early_spike_prob(spark, upto, model_dir))
    stack_path = f"{model_dir}/stack"
    if latest_version(spark, stack_path) is None:
        # Fitting the stack fits and stores the base models as well.
        fit_stack(spark, data_dir, cutoff, model_dir, upto)
    nets, trees, tf = stored_base_models(spark, data_dir, cutoff, model_dir, upto)
    stack = load_networks(spark, stack_path)
    predicted = set(NN_COLUMNS) | set(GBT_COLUMNS)
    wanted = sorted(({f for v in [*nets.values(), *stack.values()] for f in v[2]} | set(tf)) - predicted)
    long = live.feature_rows(upto, starts, wanted or None)
    wide = long.groupBy("topic", "transition_date").pivot("feature", wanted or None).agg(F.first("value"))
    base = predict_from(wide, nets, trees, tf).drop("spread")
    feats = wide.join(base, ["topic", "transition_date"])
    if stack:
        stacked = score_networks(feats, stack, ["topic", "transition_date"])
    else:
        stacked = feats.select("topic", "transition_date", F.lit(None).cast("double").alias("stack_delta_peak"),
                               F.lit(None).cast("double").alias("stack_peak_level"))
    out = (starts.join(latest.select("topic", "regime", "regime_prob"), "topic")
           .join(panic, "topic", "left").join(stacked, ["topic", "transition_date"], "left"))
    return out.select(
        "topic", F.lit(as_of).cast("date").alias("as_of"), "transition_date", F.col("regime").cast("int"),
        "regime_prob", "panic_prob", "early_spike_prob", "start_level",
        F.col("stack_delta_peak").alias("forecast_delta_peak"),
        F.exp("stack_peak_level").alias("forecast_peak_level"),
    )

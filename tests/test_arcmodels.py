"""Arc model tuning, storage and scoring on a small arc table built in the test."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeflow.plans import arcmodels as A
from regimeflow.plans import modeling as MD

NET_GRID = [{"hidden": (4, 3), "alpha": 0.1, "lr": 0.05}, {"hidden": (4, 3), "alpha": 10.0, "lr": 0.05}]
TREE_GRID = [{"n_estimators": n, "depth": 2, "lr": 0.2} for n in (3, 6)]


@pytest.fixture(scope="module")
def arcs(spark):
    rng = np.random.default_rng(21)
    rows = []
    day = dt.date(2020, 1, 1)
    for i in range(44):
        f = rng.normal(size=4)
        start = float(2.5 + 0.1 * f[0])
        delta = float(0.2 + 0.1 * f[1] + 0.05 * rng.normal())
        # Two events share a date now and then, as transitions of two topics can.
        d = day + dt.timedelta(days=7 * (i - (i % 11 == 5)))
        rows.append((f"t{i % 3}", d, d, 0, 5, start + delta, start, int(3 + 2 * abs(f[2])), int(5 + abs(f[3]) * 4),
                     bool(i % 4 == 0), delta, int(delta > 0.1 * start), *map(float, f), float(rng.uniform())))
    cols = ("topic string, transition_date date, asof_date date, trough int, peak int, peak_level double, "
            "start_level double, t_up int, t_half int, t_half_censored boolean, delta_peak double, is_spike int, "
            "f0 double, f1 double, f2 double, f3 double, early_spike_prob double")
    return spark.createDataFrame(rows, cols).dropDuplicates(["topic", "transition_date"]).cache()


def _fold_mae_from_oof(oof, arcs, target, n_splits):
    folds = MD.walk_forward(arcs.select("topic", "transition_date"), n_splits).where("role = 'test'")
    j = oof.where(F.col("target") == target).join(folds, ["topic", "transition_date"]).join(
        arcs.select("topic", "transition_date", F.col(target.split("_q")[0]).cast("double").alias("y")),
        ["topic", "transition_date"])
    per = j.groupBy("fold").agg(F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("m")).collect()
    return float(np.mean([r["m"] for r in per]))


def test_network_tuning_reports_what_it_chooses(spark, arcs):
    b = A.tune_networks(arcs, "2030-01-01", n_splits=3, grid=NET_GRID, max_iter=25)
    rows = b["report"]
    assert len(rows) == len(A.NET_TARGETS) * len(NET_GRID)
    for t in A.NET_TARGETS:
        mine = [r for r in rows if r[0] == t]
        assert sum(r[4] for r in mine) == 1
        best = min(mine, key=lambda r: (r[3], r[1]))
        assert best[4]
        assert abs(_fold_mae_from_oof(b["oof"], arcs, t, 3) - best[3]) < 1e-9


def test_halving_reports_the_errors_of_the_whole_grid(spark, arcs, monkeypatch):
    grid = [{"hidden": (4, 3), "alpha": a, "lr": lr} for a, lr in ((0.1, 0.001), (0.1, 0.05), (3.0, 0.05), (100.0, 0.05), (1.0, 0.01))]
    whole = A.tune_networks(arcs, "2030-01-01", n_splits=2, grid=grid, max_iter=40)["report"]
    monkeypatch.setattr(A, "NETS_AT_ONCE", 17)
    halved = A.tune_networks(arcs, "2030-01-01", n_splits=2, grid=grid, max_iter=40, stages=3)["report"]
    for t in A.NET_TARGETS:
        error = {cid: v for name, cid, _, v, _ in whole if name == t}
        left = {cid: (v, chosen) for name, cid, _, v, chosen in halved if name == t and v is not None}
        assert len(left) == 2 and all(abs(v - error[cid]) < 1e-6 for cid, (v, _) in left.items())
        assert min(left.values())[1] and sum(chosen for _, chosen in left.values()) == 1


def test_boosting_tuning_reports_what_it_chooses(spark, arcs):
    b = A.tune_boosting(arcs, n_splits=3, grid=TREE_GRID, quantiles=(0.1, 0.5, 0.9))
    rows = b["report"]
    assert len(rows) == 3 * len(TREE_GRID)
    for q in (0.1, 0.5, 0.9):
        name = A._qname(q)
        mine = [r for r in rows if r[0] == name]
        best = min(mine, key=lambda r: (r[3], r[1]))
        assert best[4] and sum(r[4] for r in mine) == 1
        assert abs(_fold_mae_from_oof(b["oof"], arcs, name, 3) - best[3]) < 1e-9


def test_stored_models_score_the_same_whatever_the_partitioning(spark, arcs):
    nb = A.tune_networks(arcs, "2030-01-01", n_splits=3, grid=NET_GRID[:1], max_iter=10)
    tb = A.tune_boosting(arcs, n_splits=3, grid=TREE_GRID[:1], quantiles=(0.1, 0.5, 0.9))
    folder = tempfile.mkdtemp(prefix="arc-models-")
    A.store_networks(spark, A._final_networks(nb), f"{folder}/networks")
    A.store_trees(spark, A._final_trees(tb), tb["features"], f"{folder}/trees")
    nets = A.load_networks(spark, f"{folder}/networks")
    trees, feats = A.load_trees(spark, f"{folder}/trees")
    assert feats == tb["features"]
    one = A.predict_from(arcs.coalesce(1), nets, trees, feats).orderBy("topic", "transition_date").toPandas()
    many = A.predict_from(arcs.repartition(5), nets, trees, feats).orderBy("topic", "transition_date").toPandas()
    direct = A.predict_from(arcs, A._final_networks(nb), A._final_trees(tb), tb["features"]) \
        .orderBy("topic", "transition_date").toPandas()
    assert len(one) == arcs.count()
    for c in A.PREDICT_COLUMNS[2:]:
        assert np.allclose(one[c], many[c]) and np.allclose(one[c], direct[c])
    assert np.allclose(one["spread"], one["gbt_delta_peak_q90"] - one["gbt_delta_peak_q10"])

"""Data-parallel trainers: exact gradients, partition invariance, held-out fit, quantile coverage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeflow.models import boosting as B
from regimeflow.models import network as N
from regimeflow.models.parallel import partition_sums
from regimeflow.plans.arcmodels import _cached


def _net_frame(spark, X, y, parts, n_sets=1, vmask=None):
    rows = []
    for i in range(len(X)):
        r = (X[i].tolist(), [float(y[i])], [True] * n_sets)
        if vmask is not None:
            r = (*r, [bool(vmask[i])])
        rows.append(r)
    schema = "x array<double>, y array<double>, mask array<boolean>"
    if vmask is not None:
        schema += ", vmask array<boolean>"
    return spark.createDataFrame(rows, schema).repartition(parts).cache()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    w = N.init_params(3, (4, 2), seed=1)
    sse, g = N._grad_sums(w, X, y, (4, 2))
    eps = 1e-6
    for i in rng.choice(w.size, 12, replace=False):
        d = np.zeros_like(w)
        d[i] = eps
        up = 0.5 * ((N.forward(w + d, X, (4, 2)) - y) ** 2).sum()
        dn = 0.5 * ((N.forward(w - d, X, (4, 2)) - y) ** 2).sum()
        assert abs((up - dn) / (2 * eps) - g[i]) < 1e-5
    assert abs(sse - ((N.forward(w, X, (4, 2)) - y) ** 2).sum()) < 1e-9


def test_networks_of_one_shape_get_the_gradients_they_get_alone():
    rng = np.random.default_rng(2)
    X, y = rng.normal(size=(9, 3)), rng.normal(size=(2, 9))
    w = np.stack([N.init_params(3, (4, 2), seed=s) for s in (1, 2)])
    sse, g = N._grad_sums(w, X, y, (4, 2))
    for k in range(2):
        alone = N._grad_sums(w[k], X, y[k], (4, 2))
        assert np.allclose(sse[k], alone[0]) and np.allclose(g[k], alone[1])


def test_training_rows_are_spread_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    data, n = _cached(spark.range(1000 * cores).toDF("x"))
    sizes = data.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    data.unpersist()
    assert n == 1000 * cores and len(sizes) == cores and sizes.max() < 1100


def test_partition_sums_adds_every_partition(spark):
    df = spark.range(100).selectExpr("cast(id as double) as v").repartition(7)

    def partial(batches, state):
        acc = np.zeros(2)
        for pdf in batches:
            acc += [pdf["v"].sum() * state, len(pdf)]
        return acc

    assert partition_sums(df, partial, 2.0, 2).tolist() == [2.0 * sum(range(100)), 100.0]


def test_network_weights_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 3))
    y = X[:, 0] - 0.5 * X[:, 1] ** 2
    specs = [N.NetSpec(target=0, trainset=0, hidden=(5, 3), alpha=0.1, lr=0.01, seed=7)]
    a = N.train_networks(_net_frame(spark, X, y, 1), specs, 3, max_iter=40)[0]
    b = N.train_networks(_net_frame(spark, X, y, 5), specs, 3, max_iter=40)[0]
    assert np.allclose(a, b, atol=1e-9)


def test_network_fits_held_out_rows(spark):
    rng = np.random.default_rng(5)
    X = rng.uniform(-2, 2, size=(300, 2))
    y = np.sin(X[:, 0]) + 0.3 * X[:, 1]
    tr, te = slice(0, 240), slice(240, 300)
    specs = [N.NetSpec(target=0, trainset=0, hidden=(10, 5), alpha=0.01, lr=0.03, seed=2)]
    w = N.train_networks(_net_frame(spark, X[tr], y[tr], 3), specs, 2, max_iter=300)[0]
    mae = np.abs(N.forward(w, X[te], (10, 5)) - y[te]).mean()
    assert mae < 0.5 * np.abs(y[te] - y[tr].mean()).mean()


def test_early_stopping_keeps_best_validation_weights(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(60, 2))
    y = X[:, 0] + rng.normal(scale=0.1, size=60)
    hold = np.arange(60) % 10 == 0
    df = spark.createDataFrame(
        [(X[i].tolist(), [float(y[i])], [bool(not hold[i])], [bool(hold[i])]) for i in range(60)],
        "x array<double>, y array<double>, mask array<boolean>, vmask array<boolean>").repartition(2).cache()
    spec = N.NetSpec(target=0, trainset=0, hidden=(4, 3), alpha=0.1, lr=0.05, seed=3, early_stopping=True)
    w = N.train_networks(df, [spec], 2, max_iter=200)[0]
    val = np.abs(N.forward(w, X[hold], (4, 3)) - y[hold]).mean()
    assert val < np.abs(y[hold] - y[~hold].mean()).mean()


def _tree_frame(spark, X, y, parts):
    rows = [(X[i].tolist(), float(y[i]), [True], [False]) for i in range(len(X))]
    return spark.createDataFrame(rows, "x array<double>, y double, mask array<boolean>, tmask array<boolean>") \
        .repartition(parts).cache()


def _walk(x, feat, thr, depth):
    node = 0
    for _ in range(depth):
        if feat[node] < 0:
            break
        node = 2 * node + 1 if x[feat[node]] <= thr[node] else 2 * node + 2
    return node


def test_route_matches_a_node_by_node_walk():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(50, 3))
    feat = np.array([0, 2, -1, 1, 0, -1, -1])
    thr = np.array([0.1, -0.3, 0.0, 0.5, 0.2, 0.0, 0.0])
    got = B.route(X, feat, thr, 2)
    assert got.tolist() == [_walk(x, feat, thr, 2) for x in X]


@pytest.mark.parametrize("q", [0.1, 0.5, 0.9])
def test_quantile_trees_cover_their_quantile(spark, q):
    rng = np.random.default_rng(11)
    X = rng.uniform(0, 1, size=(200, 2))
    y = 3 * X[:, 0] + rng.uniform(0, 1, size=200)
    specs = [B.TreeSpec(q=q, trainset=0, depth=2, lr=0.2, n_estimators=30)]
    models, _ = B.train_quantile_trees(_tree_frame(spark, X, y, 3), specs, 2, 1)
    pred = B.predict_ensemble(models[0], X)
    assert abs((y < pred).mean() - q) <= 0.15
    loss = np.mean(np.maximum(q * (y - pred), (q - 1) * (y - pred)))
    c = np.quantile(y, q)
    assert loss < np.mean(np.maximum(q * (y - c), (q - 1) * (y - c)))


def test_quantile_trees_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(60, 3))
    y = X[:, 0] + rng.normal(size=60)
    specs = [B.TreeSpec(q=0.5, trainset=0, depth=2, lr=0.1, n_estimators=5)]
    a, _ = B.train_quantile_trees(_tree_frame(spark, X, y, 1), specs, 3, 1)
    b, _ = B.train_quantile_trees(_tree_frame(spark, X, y, 4), specs, 3, 1)
    assert np.allclose(B.predict_ensemble(a[0], X), B.predict_ensemble(b[0], X))


def test_report_picks_lowest_error_and_lowest_id_on_ties():
    from regimeflow.plans.arcmodels import _report

    errors = {("t", 0): [(2.0, 1)], ("t", 1): [(1.0, 1), (3.0, 1)], ("t", 2): [(4.0, 2)]}
    rows, chosen = _report(errors, [{"a": 0}, {"a": 1}, {"a": 2}], ["t"])
    assert chosen == {"t": 0}
    assert [r[3] for r in rows] == [2.0, 2.0, 2.0]
    assert [r[4] for r in rows] == [True, False, False]

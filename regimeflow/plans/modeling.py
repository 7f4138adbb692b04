"""Model jobs: regime and early-spike classifiers, the arc table, folds and target transforms."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.operators import events as E
from regimeflow.plans.daily import guarded_corr
from regimeflow.plans.events import asof_features
from regimeflow.plans.features import CUTOFF, FEATURE_TABLE_COLUMNS, MODEL_DROPPED, feature_table
from regimeflow.plans.regimes import fit_regime_params, regime_table, regimes_of
from regimeflow.session import cut_lineage
from regimeflow.sources.models import default_model_dir, load_model, save_model

# Random forest settings of the original study.
FOREST = {"numTrees": 400, "maxDepth": 7, "seed": 42}

REGIME_FEATURES = [
    c for c in FEATURE_TABLE_COLUMNS if c not in ("topic", "date", "level", "log_level", *MODEL_DROPPED)
]
TARGETS = ("peak_level", "t_up", "t_half", "delta_peak", "is_spike")
ARC_OUTPUTS = ("peak_level", "start_level", "t_up", "t_half", "t_half_censored", "delta_peak", "is_spike")
ARC_IDS = ("topic", "transition_date", "asof_date")


#: Spike models learn from transitions up to this day and are tested on later ones; the article history ends in 2024.
SPIKE_CUTOFF = "2022-06-30"


def _fit_forest(train: DataFrame, features_col: str, label: str):
    """Random forest, or the constant class when training saw one class only.

    Returns (model or None, constant or None).
    """
    classes = [r[0] for r in train.select(label).distinct().limit(3).collect()]
    if len(classes) == 0:
        return None, 0.5
    if len(classes) == 1:
        return None, float(classes[0])
    clf = RandomForestClassifier(featuresCol=features_col, labelCol=label, probabilityCol="_proba",
                                 rawPredictionCol="_raw", predictionCol="_pred", **FOREST)
    # A copy leaves out the training summary, which holds the session and cannot always be sent to tasks.
    return clf.fit(train).copy(), None


def _score(model, constant, df: DataFrame, features_col: str, out: str) -> DataFrame:
    if model is None:
        return df.withColumn(out, F.lit(constant).cast("double"))
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("_proba")[1]).drop("_proba", "_raw", "_pred")


def next_regime_classifier(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                           model_dir: str | None = None, reg: DataFrame | None = None) -> DataFrame:
    """Probability that tomorrow's row is in the panic regime, for every row.

    Trained on rows up to the cut-off with a next-row label, pooled over
    topics.  The fitted forest is stored with its feature order in ``model_dir``.
    ``reg`` takes a regime table that is at hand; without one, models go to the
    default folder if no other is given.
    """
    if reg is None:
        model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
    reg = regime_table(spark, data_dir) if reg is None else reg
    w = Window.partitionBy("topic").orderBy("date")
    rows = reg.withColumn("regime_next", F.lead("regime", 1).over(w))
    rows = VectorAssembler(inputCols=REGIME_FEATURES, outputCol="_x").transform(
        rows.withColumns({c: F.col(c).cast("double") for c in REGIME_FEATURES})
    )
    rows = cut_lineage(rows.select("topic", "date", "regime_next", "_x"))
    train = rows.where(F.col("regime_next").isNotNull() & (F.col("date") <= F.lit(cutoff).cast("date")))
    train = train.withColumn("regime_next", F.col("regime_next").cast("double"))
    model, constant = _fit_forest(train, "_x", "regime_next")
    if model_dir:
        save_model(spark, model, f"{model_dir}/next_regime", REGIME_FEATURES, {"cutoff": cutoff, "constant": constant})
    scored = _score(model, constant, rows, "_x", "panic_prob")
    return scored.select(
        "topic", "date", F.col("regime_next").cast("int"), "panic_prob",
        (F.col("panic_prob") >= 0.5).cast("int").alias("predicted_regime"),
    )


def stored_panic_prob(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """``features`` with panic_prob by the classifier that ``next_regime_classifier`` stored in ``model_dir``."""
    model, meta = load_model(spark, f"{model_dir}/next_regime")
    x = VectorAssembler(inputCols=[f"_{c}" for c in meta["features"]], outputCol="_x").transform(
        features.withColumns({f"_{c}": F.col(c).cast("double") for c in meta["features"]}))
    return _score(model, meta.get("constant"), x, "_x", "panic_prob").select(*features.columns, "panic_prob")


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted means."""
    d = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    classes = d.select(F.col(label).alias("c")).union(d.select(F.col(prediction).alias("c"))).distinct()
    counts = d.groupBy(label, prediction).count()
    per = classes.join(counts, (counts[label] == classes["c"]) | (counts[prediction] == classes["c"]), "left").groupBy("c").agg(
        F.sum(F.when((F.col(label) == F.col("c")) & (F.col(prediction) == F.col("c")), F.col("count")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col(prediction) == F.col("c"), F.col("count")).otherwise(0)).alias("pred_n"),
        F.sum(F.when(F.col(label) == F.col("c"), F.col("count")).otherwise(0)).alias("support"),
    )
    per = per.withColumns({
        "precision": F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0),
        "recall": F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0),
    })
    per = per.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    per = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1",
                     F.col("support").cast("bigint"), "tp")
    tot = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("n"), F.count(F.lit(1)).alias("k"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.when(F.col("n") > 0, F.col("tp") / F.col("n")).otherwise(0.0)
    extra = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), (F.col("wp") / F.col("n")).alias("precision"),
                 (F.col("wr") / F.col("n")).alias("recall"), (F.col("wf") / F.col("n")).alias("f1"),
                 F.col("n").alias("support")),
    )).alias("r")).select("r.*")
    return per.drop("tp").unionByName(extra.select("class", "precision", "recall", "f1", F.col("support").cast("bigint")))


def regime_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the next-regime forecast against the realised next regime."""
    pred = next_regime_classifier(spark, data_dir)
    return classification_report(pred, "regime_next", "predicted_regime")


def _early_spike_data(reg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The returns before each transition as a vector with its label, and the labels alone."""
    ev = E.event_windows(reg)
    labels = ev.select("topic", "transition_date", E.spike_timing(ev).alias("early_spike"))
    data = E.lookback_returns(reg).join(labels, ["topic", "transition_date"], "left")
    return cut_lineage(data.withColumn("_x", array_to_vector("returns"))), labels


def early_spike_classifier(spark: SparkSession, data_dir: str, cutoff: str = SPIKE_CUTOFF,
                           model_dir: str | None = None, reg: DataFrame | None = None,
                           past: DataFrame | None = None) -> DataFrame:
    """Probability that a transition spikes early, from its 30 preceding returns.

    Trained on labelled events up to the cut-off, pooled over topics.  Every
    transition with look-back history is scored; the others get 0.5.  ``reg``
    takes a regime table that is at hand, ``past`` another one to learn from.
    The model is stored in ``model_dir``; without that and ``reg``, in the default folder.
    """
    if reg is None:
        model_dir = model_dir or default_model_dir(spark, data_dir, cutoff)
        reg = regime_table(spark, data_dir)
    data = _early_spike_data(reg)
    train = (data if past is None else _early_spike_data(past))[0]
    train = train.where(F.col("early_spike").isNotNull() & (F.col("transition_date") <= F.lit(cutoff).cast("date")))
    model, constant = _fit_forest(train.withColumn("early_spike", F.col("early_spike").cast("double")), "_x", "early_spike")
    if model_dir:
        save_model(spark, model, f"{model_dir}/early_spike", [f"ret_{i}" for i in range(30)], {"cutoff": cutoff, "constant": constant})
    return _early_spike_scores(reg, *data, model, constant)


def _early_spike_scores(reg: DataFrame, data: DataFrame, labels: DataFrame, model, constant) -> DataFrame:
    transitions = reg.withColumn("_tr", E.transitions_flag()).where("_tr").select("topic", F.col("date").alias("transition_date"))
    scored = _score(model, constant, data, "_x", "early_spike_prob").select("topic", "transition_date", "early_spike_prob")
    out = transitions.join(scored, ["topic", "transition_date"], "left").join(labels, ["topic", "transition_date"], "left")
    return out.select("topic", "transition_date", F.col("early_spike").cast("int"),
                      F.coalesce("early_spike_prob", F.lit(0.5)).alias("early_spike_prob"))


def stored_early_spike_prob(spark: SparkSession, reg: DataFrame, model_dir: str) -> DataFrame:
    """The transitions of ``reg`` scored by the model that ``early_spike_classifier`` stored in ``model_dir``."""
    model, meta = load_model(spark, f"{model_dir}/early_spike")
    return _early_spike_scores(reg, *_early_spike_data(reg), model, meta.get("constant"))


def arc_table_from(reg: DataFrame, spike_probs: DataFrame, mode: str = "train") -> DataFrame:
    """One row per transition: arc outputs, as-of features, look-back statistics and spike probability."""
    ev = E.event_windows(reg)
    arcs = E.arc_metrics(E.regime_arc(ev)).select("topic", "transition_date", "trough", "peak", *ARC_OUTPUTS)
    asof = asof_features(ev, reg)
    lb = E.lookback_stats(ev, reg)
    t = (arcs.join(asof, ["topic", "transition_date"], "left")
         .join(lb, ["topic", "transition_date"], "left")
         .join(spike_probs.select("topic", "transition_date", "early_spike_prob"), ["topic", "transition_date"], "left"))
    return arc_mode(t, mode)


def arc_mode(t: DataFrame, mode: str) -> DataFrame:
    """The rows for a mode: ``raw`` all as they are, ``train`` the complete ones, ``score`` all with 0 for missing values."""
    if mode == "raw":
        return t
    if mode == "train":
        return t.na.drop()
    feats = [c for c in t.columns if c not in ("topic", "transition_date", "asof_date")]
    return t.na.fill(0, subset=[c for c in feats if c != "t_half_censored"])


def arc_tables(spark: SparkSession, data_dir: str, reg: DataFrame | None = None,
               cutoff: str = SPIKE_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Both arc tables (train, score) from one checkpointed build.

    The regime parameters and the early-spike model behind them learn from rows up
    to ``cutoff`` only, unless ``reg`` brings the regimes.
    """
    if reg is None:
        features = cut_lineage(feature_table(spark, data_dir))
        reg = regimes_of(features, params=cut_lineage(fit_regime_params(features, cutoff=cutoff)))
    probs = early_spike_classifier(spark, data_dir, cutoff, reg=reg)
    raw = cut_lineage(arc_table_from(reg, probs, mode="raw"))
    return arc_mode(raw, "train"), arc_mode(raw, "score")


def arc_table(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """The arc table: one row per transition, complete rows (train) or zero-filled (score)."""
    reg = regime_table(spark, data_dir)
    probs = early_spike_classifier(spark, data_dir, reg=reg)
    return cut_lineage(arc_table_from(reg, probs, mode))


def arc_feature_columns(arcs: DataFrame) -> list[str]:
    excluded = set(ARC_IDS) | set(ARC_OUTPUTS) | {"trough", "peak"}
    return [c for c in arcs.columns if c not in excluded]


def walk_forward(events: DataFrame, n_splits: int = 10, date_col: str = "transition_date") -> DataFrame:
    """Expanding-window fold membership cut on distinct event dates.

    With N distinct dates and size = N div (n+1), fold i tests the ``size``
    dates from N - (n-i)*size and trains on every earlier date, so no fold
    trains on its future, whatever the series.
    """
    dates = events.select(date_col).distinct()
    w = Window.orderBy(date_col)
    # Distinct event dates form a small calendar (one row per day with a
    # transition); ordering them needs one partition.
    ranked = dates.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    size = F.floor(F.col("_n") / (n_splits + 1))
    folds = ranked.select(date_col, "_i", "_n", size.alias("_size"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
    start = F.col("_n") - (n_splits - F.col("fold")) * F.col("_size")
    role = (F.when((F.col("_i") >= start) & (F.col("_i") < start + F.col("_size")), "test")
            .when(F.col("_i") < start, "train"))
    folds = folds.withColumn("role", role).where(F.col("role").isNotNull() & (F.col("_size") > 0))
    return events.join(folds.select(date_col, F.col("fold").cast("int"), "role"), date_col)


N_SPLITS = 10


def walk_forward_folds(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS) -> DataFrame:
    """Walk-forward fold membership (train or test) of every training arc event."""
    arcs = arc_table(spark, data_dir).select("topic", "transition_date")
    return walk_forward(arcs, n_splits).select("topic", "transition_date", "fold", "role")


def cv_mae_baseline(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS, targets=TARGETS) -> DataFrame:
    """Walk-forward MAE of the training-mean forecast for each arc target."""
    arcs = arc_table(spark, data_dir)
    long = arcs.select("topic", "transition_date", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in targets
    ])).alias("t")).select("topic", "transition_date", "t.target", "t.y")
    folds = walk_forward(long, n_splits)
    means = folds.where(F.col("role") == "train").groupBy("target", "fold").agg(F.avg("y").alias("_m"))
    test = folds.where(F.col("role") == "test").join(means, ["target", "fold"])
    per = test.groupBy("target", "fold").agg(F.count(F.lit(1)).alias("n_test"),
                                             F.avg(F.abs(F.col("y") - F.col("_m"))).alias("fold_mae"))
    return per.withColumn("cv_mae", F.avg("fold_mae").over(Window.partitionBy("target")))


def standardize(df: DataFrame, ids, features, train_filter) -> DataFrame:
    """Long table of (ids, feature, value, mean, std): centred and scaled by training statistics."""
    ids = list(ids)
    long = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("f"), train_filter.alias("_train")).select(*ids, "f.feature", "f.x", "_train")
    stats = long.where("_train").groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    j = long.join(stats, "feature")
    value = F.when(F.col("std") > 0, (F.col("x") - F.col("mean")) / F.col("std")).otherwise(F.col("x") - F.col("mean"))
    return j.select(*ids, "feature", value.alias("value"), "mean", "std")


def standardize_features(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Every arc feature centred and scaled by its training mean and population std."""
    arcs = arc_table(spark, data_dir)
    feats = arc_feature_columns(arcs)
    return standardize(arcs, ["topic", "transition_date"], feats,
                       F.col("transition_date") <= F.lit(cutoff).cast("date"))


def top_correlated(df: DataFrame, features, target: str = "delta_peak", k: int = 5, extras=()) -> DataFrame:
    """Top k features by absolute correlation with the target, then named extras."""
    long = df.select(F.col(target).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("f")).select("_y", "f.feature", "f.x")
    corr = long.groupBy("feature").agg(guarded_corr(F.col("x"), F.col("_y")).alias("corr"))
    ranked = corr.where(F.col("corr").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs("corr").desc(), F.col("feature"))).cast("int")
    )
    top = ranked.where(F.col("rank") <= k).withColumn("selected_by", F.lit("top"))
    if extras:
        ex = df.sparkSession.createDataFrame([(e, i) for i, e in enumerate(extras)], "feature string, _o int")
        ex = ex.join(top.select("feature"), "feature", "left_anti").join(corr, "feature", "left")
        ex = ex.select("feature", "corr", F.lit(None).cast("int").alias("rank"), F.lit("extra").alias("selected_by"))
        top = top.unionByName(ex)
    return top.select("feature", "corr", "rank", "selected_by")


EXTRA_FEATURES = ("early_spike_prob", "start_level")


def top_correlated_features(spark: SparkSession, data_dir: str, k: int = 5, extras=EXTRA_FEATURES,
                            cutoff: str = CUTOFF) -> DataFrame:
    """The five features most correlated with delta_peak on training arcs, plus named extras."""
    arcs = arc_table(spark, data_dir)
    train = arcs.where(F.col("transition_date") <= F.lit(cutoff).cast("date"))
    return top_correlated(train, arc_feature_columns(arcs), "delta_peak", k, extras)


QUANTILE_KNOTS = 10
U_EPS = 1e-7


def quantile_knots(values: DataFrame, col: str, n: int = QUANTILE_KNOTS) -> list[float]:
    """The n quantiles at probabilities j/(n-1), linear between order statistics (n numbers)."""
    probs = [j / (n - 1) for j in range(n)]
    row = values.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs])).alias("k")).first()
    return list(row["k"]) if row and row["k"] is not None else []


def _to_uniform(x, knots, probs):
    k = np.asarray(knots, float)
    p = np.asarray(probs, float)
    # Forward and backward interpolation averaged: a tied knot maps to the
    # mean of its lowest and highest probability.
    up = np.interp(x, k, p)
    down = -np.interp(-x, -k[::-1], -p[::-1])
    return np.clip(0.5 * (up + down), 0.0, 1.0)


def to_normal(x: np.ndarray, knots, eps: float = U_EPS) -> np.ndarray:
    """Normal scores of ``x`` through the quantile knots (NaN stays NaN)."""
    probs = [j / (len(knots) - 1) for j in range(len(knots))]
    nd = NormalDist()
    u = _to_uniform(np.asarray(x, float), knots, probs).clip(eps, 1 - eps)
    return np.array([nd.inv_cdf(float(v)) if v == v else np.nan for v in u])


def from_normal(z: np.ndarray, knots) -> np.ndarray:
    """Inverse of ``to_normal``: normal scores mapped back to the data scale."""
    probs = [j / (len(knots) - 1) for j in range(len(knots))]
    nd = NormalDist()
    u = np.array([nd.cdf(float(v)) for v in np.asarray(z, float)])
    return np.interp(u, probs, knots)


def normal_scores(df: DataFrame, col: str, knots, eps: float = U_EPS) -> DataFrame:
    """Adds z (normal score through the knots) and x_back (z mapped back to the data scale)."""

    @F.pandas_udf("double")
    def to_z(x: pd.Series) -> pd.Series:
        return pd.Series(to_normal(x.to_numpy(float), knots, eps))

    @F.pandas_udf("double")
    def back(z: pd.Series) -> pd.Series:
        return pd.Series(from_normal(z.to_numpy(float), knots))

    return df.withColumn("z", to_z(F.col(col))).withColumn("x_back", back(F.col("z")))


def quantile_normalize(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """delta_peak mapped to normal scores through ten training quantile knots, and back."""
    arcs = arc_table(spark, data_dir)
    train = arcs.where(F.col("transition_date") <= F.lit(cutoff).cast("date"))
    knots = quantile_knots(train, "delta_peak")
    base = arcs.select("topic", "transition_date", "delta_peak")
    if not knots:
        return base.withColumn("z", F.lit(None).cast("double")).withColumn("x_back", F.lit(None).cast("double"))
    return normal_scores(base, "delta_peak", knots)

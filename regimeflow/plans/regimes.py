"""Regime jobs: Markov-switching fit per topic, causal filtering, runs and summaries."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimeflow.models.markov import fit_ms_regression, hamilton_filter, split_state
from regimeflow.operators import regimes as R
from regimeflow.operators.scans import carried_probs, join_transfers, log_transfer, scan_blocks
from regimeflow.plans.features import CUTOFF, feature_table
from regimeflow.session import cut_lineage, spread_groups

FIT_RESPONSE = "ewm_zscore_flat"
FILTER_RESPONSE = "ewm_zscore"
REGRESSORS = ("shock_neg", "dominance_trigger")
THRESHOLD = 0.001

PARAM_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("llf", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("intercepts", T.ArrayType(T.DoubleType())),
        T.StructField("slopes", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("transition", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("regressors", T.StringType()),
    ]
)


def _fit_group(k: int, response: str, regressors):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        topic = pdf["topic"].iloc[0]
        ok = pdf[[response, *regressors]].notna().all(axis=1)
        d = pdf[ok]
        n = len(d)
        base = {"topic": topic, "k": k, "n_obs": n, "regressors": json.dumps(list(regressors))}
        if n < 3 * (len(regressors) + 1) * k:
            return pd.DataFrame([{**base, "llf": None, "iterations": 0, "converged": False, "sigma": None,
                                  "intercepts": None, "slopes": None, "transition": None}])
        X = np.column_stack([np.ones(n), d[list(regressors)].to_numpy(float)])
        try:
            res = fit_ms_regression(d[response].to_numpy(float), X, k=k)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            return pd.DataFrame([{**base, "llf": None, "iterations": 0, "converged": False, "sigma": None,
                                  "intercepts": None, "slopes": None, "transition": None}])
        return pd.DataFrame([{
            **base, "llf": res["llf"], "iterations": res["iterations"], "converged": res["converged"],
            "sigma": res["sigma"], "intercepts": res["coef"][:, 0].tolist(),
            "slopes": res["coef"][:, 1:].tolist(), "transition": res["P"].tolist(),
        }])
    return fit


def fit_regime_params(features: DataFrame, k: int = 2, response: str = FIT_RESPONSE, regressors=REGRESSORS,
                      cutoff: str | None = CUTOFF) -> DataFrame:
    """One parameter row per topic from an EM fit on its training rows.

    Each topic's daily series is one group of ``applyInPandas``: a series
    has one row per day, so a group stays small however many articles the
    topic has.  States are ordered by intercept; the last is panic.  A topic
    whose fit fails gets ``converged = false`` and NULL parameters.
    """
    rows = features
    if cutoff is not None:
        rows = rows.where(F.col("date") <= F.lit(cutoff).cast("date"))
    rows = rows.select("topic", "date", response, *regressors)
    rows = spread_groups(rows, "topic")
    return rows.groupBy("topic").applyInPandas(_fit_group(k, response, list(regressors)), PARAM_SCHEMA)


def _model_inputs(pdf: pd.DataFrame, response: str, regressors) -> tuple:
    """Response, design matrix, coefficients, sigma and transition matrix of one topic's rows."""
    first = pdf.iloc[0]
    slopes = np.asarray([np.asarray(s, float) for s in first["slopes"]])
    coef = np.column_stack([np.asarray(first["intercepts"], float), slopes])
    P = np.asarray([np.asarray(r, float) for r in first["transition"]])
    X = np.column_stack([np.ones(len(pdf)), pdf[list(regressors)].to_numpy(float)])
    return pdf[response].to_numpy(float), X, coef, float(first["sigma"]), P


def filter_states(features: DataFrame, params: DataFrame, response: str = FILTER_RESPONSE,
                  regressors=REGRESSORS, block: Column | None = None) -> DataFrame:
    """Causal (filtered) probability of every state on every feature row, as the array ``state_probs``.

    Parameters are frozen: each row's probability uses only that row and
    earlier ones.  The parameter table (one row per topic) is joined onto the
    series, then each topic's series is filtered in one ``applyInPandas``
    group.  Rows whose response or regressors are NULL are left out.  Series with
    many rows a day take a ``block``, a column that never falls with the date:
    each block then is a group of its own, with the same result.
    """
    out_schema = T.StructType([*features.schema.fields, T.StructField("state_probs", T.ArrayType(T.DoubleType()))])
    p = params.select("topic", "sigma", "intercepts", "slopes", "transition").na.drop()
    joined = features.join(p, "topic").na.drop(subset=[response, *regressors])

    def run(pdf: pd.DataFrame, transfer: np.ndarray | None = None) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        inputs = _model_inputs(pdf, response, regressors)
        start = None if transfer is None else carried_probs(transfer, inputs[-1])
        return pdf.assign(state_probs=list(hamilton_filter(*inputs, start=start)[0]))[out_schema.names]

    if block is None:
        # The group's function has one argument, as Spark passes the key to a second one.
        return joined.groupBy("topic").applyInPandas(lambda pdf: run(pdf), out_schema)
    return scan_blocks(joined, ["topic"], "date", block, lambda pdf: log_transfer(*_model_inputs(pdf, response, regressors)),
                       join_transfers, run, out_schema)


def filter_regimes(features: DataFrame, params: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``features`` with the probability of the last state, panic, and the 0/1 regime."""
    states = filter_states(features, params).withColumn("regime_prob", F.element_at("state_probs", -1))
    return states.withColumn("regime", (F.col("regime_prob") >= threshold).cast("int")).drop("state_probs")


def with_shared_params(features: DataFrame, params: DataFrame, k: int = 2, regressors=REGRESSORS) -> DataFrame:
    """Parameters for every topic of ``features``: its own, or those shared by all topics.

    A topic whose history is too short for a fit of its own, or which starts
    after the cut-off, gets the mean of the fitted topics' parameters, weighted
    by their observations.  States are ordered by intercept in every fit, so
    state i means the same for all.  Where no topic has a fit, the states are
    lasting ones, spread over one standard score to each side of 0.
    """
    fitted = params.where("intercepts is not null")

    def mean(value, otherwise):
        return F.coalesce(F.sum(value * F.col("n_obs")) / F.sum("n_obs"), F.lit(float(otherwise)))

    def table(name, otherwise):
        return F.array(*(F.array(*(mean(F.col(name)[i][j], v) for j, v in enumerate(row)))
                         for i, row in enumerate(otherwise)))

    lasting = np.full((k, k), 0.1 / (k - 1)) + np.eye(k) * (0.9 - 0.1 / (k - 1))
    shared = fitted.agg(
        mean(F.col("sigma"), 1).alias("shared_sigma"),
        F.array(*(mean(F.col("intercepts")[i], v) for i, v in enumerate(np.linspace(-1, 1, k)))).alias("shared_intercepts"),
        table("slopes", np.zeros((k, len(list(regressors))))).alias("shared_slopes"),
        table("transition", lasting).alias("shared_transition"),
    )
    names = ("sigma", "intercepts", "slopes", "transition")
    own = features.select("topic").distinct().join(fitted.select("topic", *names), "topic", "left")
    return own.join(F.broadcast(shared), how="left").select(
        "topic", *(F.coalesce(n, f"shared_{n}").alias(n) for n in names)
    )


def regimes_of(features: DataFrame, k: int = 2, threshold: float = THRESHOLD, params: DataFrame | None = None) -> DataFrame:
    """``features`` with regime_prob and regime, under ``params`` or those fitted to these rows alone."""
    params = cut_lineage(fit_regime_params(features, k=k)) if params is None else params
    return cut_lineage(filter_regimes(features, with_shared_params(features, params, k), threshold=threshold))


def regime_table(spark: SparkSession, data_dir: str, k: int = 2, threshold: float = THRESHOLD,
                 params: DataFrame | None = None) -> DataFrame:
    """Feature rows with regime_prob and regime under frozen parameters.

    ``params`` is a table that ``fit_regime_model`` returned, perhaps stored
    earlier; with it no later row changes an earlier result.  Without it the
    parameters are fitted first.
    """
    return regimes_of(cut_lineage(feature_table(spark, data_dir)), k, threshold, params)


def fit_regime_model(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Markov-switching regression of the flattened z-score on sentiment shocks, per topic."""
    return fit_regime_params(cut_lineage(feature_table(spark, data_dir)), k=k)


def filter_regime_probabilities(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD,
                                params: DataFrame | None = None) -> DataFrame:
    """Causal panic-state probability and 0/1 regime per topic and day, under stored parameters if given."""
    return regime_table(spark, data_dir, threshold=threshold, params=params).select("topic", "date", "regime_prob", "regime")


def regime_transition_matrix(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Full k x k transition probabilities per topic; each row sums to 1."""
    params = fit_regime_model(spark, data_dir, k=k).where(F.col("transition").isNotNull())
    rows = params.select("topic", F.posexplode("transition").alias("from_state", "row"))
    cells = rows.select("topic", "from_state", F.posexplode("row").alias("to_state", "prob"), F.size("row").alias("k"))
    # The last column is one minus the others, so every row sums to exactly 1.
    w_other = F.sum(F.when(F.col("to_state") < F.col("k") - 1, F.col("prob")).otherwise(0.0)).over(
        R.Window.partitionBy("topic", "from_state")
    )
    prob = F.when(F.col("to_state") == F.col("k") - 1, 1 - w_other).otherwise(F.col("prob"))
    return cells.select(
        "topic", F.col("from_state").cast("int"), F.col("to_state").cast("int"), prob.alias("prob")
    )


def regime_runs(spark: SparkSession, data_dir: str, min_duration: int = 1) -> DataFrame:
    """Consecutive runs of equal regime, transitions and sustained panic runs per topic."""
    reg = regime_table(spark, data_dir).select("topic", "date", "regime")
    runs = R.regime_runs(reg, min_duration=min_duration)
    return runs.select("topic", "date", "regime", "run_id", "run_length", "is_sustained", "regime_prev", "is_transition")


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regime run per topic: regime, first and last day, length."""
    reg = regime_table(spark, data_dir).select("topic", "date", "regime")
    return R.regime_spans(R.regime_runs(reg))


def panic_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: topics with a row, topics in panic, their share and the mean panic probability."""
    reg = regime_table(spark, data_dir)
    out = reg.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_topics"),
        F.count_if(F.col("regime") == 1).alias("n_panic"),
        F.avg("regime_prob").alias("mean_regime_prob"),
    )
    return out.select("date", "n_topics", "n_panic", (F.col("n_panic") / F.col("n_topics")).alias("panic_share"),
                      "mean_regime_prob")


def sentiment_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """News sentiment, shocks, dominance and level per topic in calm and panic regimes."""
    reg = regime_table(spark, data_dir)
    return reg.groupBy("topic", "regime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("overall_mean").alias("mean_overall"),
        F.avg("shock_neg").alias("mean_shock_neg"),
        F.avg("sentiment_dominance").alias("mean_dominance"),
        F.avg("level").alias("mean_level"),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panic probability scaled to [0, 1] per topic by its minimum and maximum."""
    reg = regime_table(spark, data_dir).select("topic", "date", "regime_prob")
    w = R.Window.partitionBy("topic")
    lo, hi = F.min("regime_prob").over(w), F.max("regime_prob").over(w)
    scaled = F.when(hi > lo, (F.col("regime_prob") - lo) / (hi - lo))
    return reg.select("topic", "date", scaled.alias("scaled"))


PANIC_STATES = (1, 2)


def three_state_regimes(spark: SparkSession, data_dir: str, panic_states=PANIC_STATES,
                        params: DataFrame | None = None) -> DataFrame:
    """The most probable of three volatility states per topic and day, and calm or panic by ``panic_states``.

    Of equally probable states the lowest counts.  ``params`` takes stored
    parameters of ``fit_regime_model`` with three states.
    """
    features = cut_lineage(feature_table(spark, data_dir))
    params = cut_lineage(fit_regime_params(features, k=3)) if params is None else params
    probs = F.col("state_probs")
    rows = filter_states(features, with_shared_params(features, params, k=3)).select(
        "topic", "date", *(probs[i].alias(f"prob_{i}") for i in range(3)),
        (F.array_position(probs, F.array_max(probs)) - 1).cast("int").alias("state"))
    rows = rows.withColumn("regime", F.col("state").isin(*panic_states).cast("int"))
    return rows.withColumn("regime_next", F.lead("regime").over(R.Window.partitionBy("topic").orderBy("date")))


#: Regressors that are compared, by number.
FEATURE_SETS = {
    1: ("shock_neg", "dominance_trigger"),
    2: ("shock_neg", "sentiment_dominance"),
    3: ("shock_pos", "shock_neg", "sentiment_dominance"),
    4: ("shock_neg", "mean_sentiment_decay", "sentiment_dominance"),
}


def _best_fit(y, X, k: int, smaller: list[dict]) -> dict:
    """The likeliest of the fits from the usual start and from each smaller model.

    A model reaches at least the likelihood of every model that it contains.
    """
    fits = [fit_ms_regression(y, X, k=k)]
    for fit in smaller:
        starts = [fit] if len(fit["P"]) == k else [split_state(fit, state) for state in range(len(fit["P"]))]
        fits += [fit_ms_regression(y, X, k=k, start=start) for start in starts]
    best = max(fits, key=lambda fit: fit["llf"])
    return {**best, "llf": max(fit["llf"] for fit in [*fits, *smaller])}


def _compare_group(pdf: pd.DataFrame) -> pd.DataFrame:
    d = pdf[pdf["train"]].sort_values("date").dropna()
    n, y = len(d), d[FIT_RESPONSE].to_numpy(float)
    fits, rows = {}, []
    for k in (2, 3):
        for number, names in FEATURE_SETS.items():
            if n >= 3 * (len(names) + 1) * k:
                smaller = [fits[2, number]] if (2, number) in fits and k == 3 else []
                inner = fits.get((k, 2)) if set(FEATURE_SETS[2]) < set(names) else None
                if inner:
                    # The same states, with no effect of the further regressor.
                    coef = np.zeros((k, len(names) + 1))
                    coef[:, [0, *(names.index(c) + 1 for c in FEATURE_SETS[2])]] = inner["coef"]
                    smaller.append({**inner, "coef": coef})
                fits[k, number] = _best_fit(y, np.column_stack([np.ones(n), d[list(names)].to_numpy(float)]), k, smaller)
            rows.append((pdf["topic"].iloc[0], k, number, n, fits[k, number]["llf"] if (k, number) in fits else None))
    return pd.DataFrame(rows, columns=["topic", "k", "feature_set", "n_obs", "llf"])


def compare_regime_models(features: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Two and three states and four sets of regressors per topic, ranked by AIC, with BIC.

    Each topic's daily series is one group.  A fit that has too few rows keeps
    its row, without a likelihood and rank.
    """
    names = sorted({name for names in FEATURE_SETS.values() for name in names})
    rows = features.select(
        "topic", "date", FIT_RESPONSE, *names, (F.col("date") <= F.lit(cutoff).cast("date")).alias("train"))
    fits = spread_groups(rows, "topic").groupBy("topic").applyInPandas(
        _compare_group, "topic string, k int, feature_set int, n_obs bigint, llf double")
    m = F.element_at(F.array(*(F.lit(len(names)) for names in FEATURE_SETS.values())), F.col("feature_set"))
    n_params = F.col("k") * (F.col("k") - 1) + F.col("k") * (m + 1) + 1
    scored = fits.select("*", (2 * n_params - 2 * F.col("llf")).alias("aic"),
                         (n_params * F.ln("n_obs") - 2 * F.col("llf")).alias("bic"))
    order = R.Window.partitionBy("topic").orderBy(F.col("aic").asc_nulls_last(), "k", "feature_set")
    return scored.withColumn("rank", F.when(F.col("aic").isNotNull(), F.row_number().over(order)))


def rank_regime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``compare_regime_models`` of the feature table."""
    return compare_regime_models(feature_table(spark, data_dir))

"""Hold-out tests: models fitted to the rows up to a cut-off, stored, and applied unchanged to later rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.plans import arcmodels as AM
from regimeflow.plans import modeling as MD
from regimeflow.plans.features import feature_table
from regimeflow.plans.regimes import filter_regimes, regimes_of, with_shared_params
from regimeflow.session import cut_lineage
from regimeflow.sources.models import latest_version

CUTOFF = "2022-06-30"
THRESHOLD = 0.01
#: The columns of the arc table and of the models' forecasts, by target and model.
FORECASTS = {
    **{(target, "nn"): f"nn_{target}" for target in AM.NET_TARGETS},
    **{("delta_peak", f"q{round(100 * q)}"): column for q, column in zip(AM.QUANTILES, AM.GBT_COLUMNS)},
    ("delta_peak", "stack"): "stack_delta_peak",
    ("peak_level", "stack"): "stack_peak_level",
}


def _new_folder(spark: SparkSession, data_dir: str, cutoff: str) -> str:
    return f"{AM.default_model_dir(spark, data_dir, cutoff)}-backtest-{uuid4().hex}"


def _split(features: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    past = F.col("date") <= F.lit(cutoff).cast("date")
    return features.where(past), features.where(~past)


def backtest_panic_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                            model_dir: str | None = None) -> DataFrame:
    """Regime and chance of panic tomorrow for each day after ``cutoff``, from models fitted to earlier days.

    Models come from ``model_dir``; those that it lacks are fitted and stored
    first.  Without a folder each run has a new one.
    """
    model_dir = model_dir or _new_folder(spark, data_dir, cutoff)
    past, later = _split(cut_lineage(feature_table(spark, data_dir)), cutoff)
    params = AM.stored_regime_params(spark, past, model_dir)
    if not latest_version(spark, f"{model_dir}/next_regime", "/meta"):
        MD.next_regime_classifier(spark, data_dir, cutoff, model_dir, regimes_of(past, params=params))
    rows = MD.stored_panic_prob(spark, filter_regimes(later, with_shared_params(later, params), THRESHOLD), model_dir)
    days = Window.partitionBy("topic").orderBy("date")
    return rows.select("topic", "date", "regime_prob", "regime", "panic_prob", F.lead("regime").over(days).alias("regime_next"),
                       F.lead("log_level").over(days).alias("log_level_next"))


def backtest_arc_forecasts(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                           model_dir: str | None = None) -> DataFrame:
    """Error of every spike forecast model on the transitions after ``cutoff``, beside that of the training mean.

    No model has seen a row after ``cutoff``: a transition whose path crosses
    it is not trained on.  The single forecasts are written to
    ``test_forecasts`` in the new folder ``model_dir``.
    """
    model_dir = model_dir or _new_folder(spark, data_dir, cutoff)
    features = cut_lineage(feature_table(spark, data_dir))
    params = AM.stored_regime_params(spark, _split(features, cutoff)[0], model_dir)
    past = regimes_of(_split(features, cutoff)[0], params=params)
    AM.fit_stack(spark, data_dir, cutoff, model_dir, past)
    nets, trees, tree_features = AM.load_base_models(spark, model_dir)
    stack = AM.load_networks(spark, f"{model_dir}/stack")

    whole = regimes_of(features, params=params)
    chances = MD.early_spike_classifier(spark, data_dir, cutoff, reg=whole, past=past)
    later = F.col("transition_date") > F.lit(cutoff).cast("date")
    events = cut_lineage(MD.arc_table_from(whole, chances, "raw").where(later))
    inputs = MD.arc_mode(events, "score")
    keys = ["topic", "transition_date"]
    base = cut_lineage(AM.predict_from(inputs, nets, trees, tree_features))
    forecasts = base.join(AM.score_networks(inputs.join(base, keys), stack, keys), keys)
    rows = events.select(*keys, *AM.NET_TARGETS).join(forecasts, keys)
    rows.select(*keys, F.explode(F.array(*(
        F.struct(F.lit(target).alias("target"), F.lit(model).alias("model"),
                 (F.col(column) if column in rows.columns else F.lit(None)).cast("double").alias("forecast"),
                 F.col(target).cast("double").alias("actual"))
        for (target, model), column in FORECASTS.items()))).alias("f")).select(*keys, "f.*").write.parquet(
        f"{model_dir}/test_forecasts")
    tested = spark.read.parquet(f"{model_dir}/test_forecasts").where("actual is not null")

    seen = MD.arc_table_from(past, MD.early_spike_classifier(spark, data_dir, cutoff, reg=past), "train")
    means = seen.agg(*(F.avg(target).alias(target) for target in AM.NET_TARGETS)).select(F.explode(F.array(*(
        F.struct(F.lit(target).alias("target"), F.col(target).alias("mean")) for target in AM.NET_TARGETS))).alias("m")).select("m.*")
    models = spark.createDataFrame(list(FORECASTS), "target string, model string").join(means, "target")
    return models.join(tested, ["target", "model"], "left").groupBy("target", "model").agg(
        F.count("actual").alias("n_test"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("baseline_mae"),
        F.avg((F.col("actual") < F.col("forecast")).cast("double")).alias("share_below"))

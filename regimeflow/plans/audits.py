"""Checks that live results would have been what the training tables say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.plans import live
from regimeflow.plans import modeling as MD
from regimeflow.plans.daily import news_to_daily
from regimeflow.plans.features import feature_table_from_daily
from regimeflow.plans.regimes import filter_regimes, fit_regime_params, with_shared_params
from regimeflow.session import cut_lineage, write_table
from regimeflow.sources.models import default_model_dir

#: Two values are equal within this share of the larger one.
TOLERANCE = 1e-9

#: The training table takes it from the path after the transition, which live scoring cannot know.
FUTURE_FEATURE = "start_level"


def _long(table: DataFrame, keys, features) -> DataFrame:
    cells = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features))
    return table.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.feature", "cell.value")


def compare_features(trained: DataFrame, lived: DataFrame, keys) -> DataFrame:
    """Per feature: events in both tables, how many of their values differ, and the largest difference.

    Both hold a ``value`` per event (``keys``) and ``feature``.  A null differs from any value, but not from a null.
    """
    both = trained.withColumnRenamed("value", "a").join(lived.withColumnRenamed("value", "b"), [*keys, "feature"])
    gap = F.abs(F.col("a") - F.col("b"))
    differs = F.when(gap.isNotNull(), gap > TOLERANCE * F.greatest(F.abs("a"), F.abs("b"))).otherwise(
        F.col("a").isNotNull() | F.col("b").isNotNull())
    return both.groupBy("feature").agg(
        F.count("*").alias("n_events"), F.count_if(differs).alias("n_different"), F.max(gap).alias("max_diff"))


def histories(series: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of ``series`` up to each event, as a series of its own whose ``topic`` is the event's ``history``.

    ``events`` holds topic, transition_date and history.
    """
    rows = series.join(events, "topic").where("date <= transition_date")
    return rows.withColumn("topic", F.col("history")).select(*series.columns)


def audit_live_features(spark: SparkSession, data_dir: str, build=feature_table_from_daily) -> DataFrame:
    """Per model feature, on how many past transitions live scoring would have seen another value than the arc table.

    ``build`` makes the feature rows from the daily table.  For each transition
    it runs again on the daily rows up to that day alone, so a feature that draws
    on later rows shows.  These histories are series of their own, and all are
    scored in the same passes.  Both sides use the same regime parameters and early-spike model.
    """
    daily = cut_lineage(news_to_daily(spark, data_dir))
    features = cut_lineage(build(daily))
    params = cut_lineage(with_shared_params(features, fit_regime_params(features)))
    regimes = cut_lineage(filter_regimes(features, params))
    model_dir = default_model_dir(spark, data_dir, "audit")
    probs = MD.early_spike_classifier(spark, data_dir, model_dir=model_dir, reg=regimes)
    arcs = cut_lineage(MD.arc_table_from(regimes, probs, "score"))
    names = [*MD.arc_feature_columns(arcs), FUTURE_FEATURE]
    events = arcs.select("topic", "transition_date", F.concat_ws(" ", "transition_date", "topic").alias("history"))

    own_params = params.join(events, "topic").withColumn("topic", F.col("history")).select(*params.columns)
    past = cut_lineage(filter_regimes(build(histories(daily, events)), own_params))
    starts = live.start_levels(past, MD.stored_early_spike_prob(spark, past, model_dir))
    lived = live.feature_rows(past, starts, names).select(F.col("topic").alias("history"), "feature", "value")
    trained = _long(arcs.join(events, ["topic", "transition_date"]), ["history"], names)
    listed = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    # Without transitions every feature still has its row.
    return listed.join(compare_features(trained, lived, ["history"]), "feature", "left").na.fill(0, ["n_events", "n_different"])


def looking_ahead(audit: DataFrame) -> DataFrame:
    """The features of an audit whose training values live scoring could not have seen."""
    return audit.where((F.col("n_different") > 0) & (F.col("feature") != FUTURE_FEATURE))


def run_audit_live_features(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    """Write the audit to ``out_dir`` and return the names of the features that look ahead."""
    write_table(audit_live_features(spark, data_dir), f"{out_dir}/live_feature_audit")
    audit = spark.read.parquet(f"{out_dir}/live_feature_audit")
    return sorted(r.feature for r in looking_ahead(audit).collect())

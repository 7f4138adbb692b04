"""The audit of live features finds features that look ahead."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from regimeflow.plans import audits
from regimeflow.plans.features import feature_table_from_daily


def test_values_differ_beyond_rounding_or_by_a_null(spark):
    trained = [(1, "a", 1.0), (2, "a", 2.0), (3, "a", None), (4, "a", None), (5, "a", 5.0), (1, "b", None), (9, "a", 1.0)]
    lived = [(1, "a", 1.0 + 1e-12), (2, "a", 2.5), (3, "a", None), (4, "a", 0.0), (5, "a", None), (1, "b", None)]
    tables = [spark.createDataFrame(rows, "event int, feature string, value double") for rows in (trained, lived)]
    got = {r.feature: tuple(r)[1:] for r in audits.compare_features(*tables, ["event"]).collect()}
    assert got == {"a": (5, 3, 0.5), "b": (1, 0, None)}


def _tomorrows_zscore(daily):
    w = Window.partitionBy("topic").orderBy("date")
    rows = feature_table_from_daily(daily)
    return rows.withColumn("zscore", F.coalesce(F.lead("zscore").over(w), "zscore"))


def test_only_features_of_later_rows_are_reported(spark, data_root):
    audit = audits.audit_live_features(spark, os.path.join(data_root, "sf0.1"), _tomorrows_zscore).cache()
    rows = audit.collect()
    assert len({r.n_events for r in rows}) == 1 and rows[0].n_events > 100
    found = {r.feature for r in audits.looking_ahead(audit).collect()}
    assert "zscore" in found and all(name.startswith("zscore") for name in found)


def test_features_keep_their_rows_without_transitions(spark, data_root):
    rows = audits.audit_live_features(spark, os.path.join(data_root, "odd"), lambda d: feature_table_from_daily(d).limit(0)).collect()
    assert len(rows) > 50 and {tuple(r)[1:] for r in rows} == {(0, 0, None)}

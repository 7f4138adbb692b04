"""Regimes under frozen parameters."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from regimeflow.plans import features, regimes


def test_every_feature_row_with_regressors_gets_a_regime(spark, sf001):
    rows = features.feature_table(spark, sf001).select("topic", "date").collect()
    found = regimes.filter_regime_probabilities(spark, sf001).collect()
    assert {(r.topic, r.date) for r in found} == {(r.topic, r.date) for r in rows}
    assert all(0 <= r.regime_prob <= 1 and r.regime in (0, 1) for r in found)


def test_later_quotes_change_no_earlier_regime(spark, sf001, tmp_path):
    params = regimes.fit_regime_model(spark, sf001)
    params.write.parquet(str(tmp_path / "params"))
    params = spark.read.parquet(str(tmp_path / "params"))
    early = tmp_path / "early"
    early.mkdir()
    for table in ("landed_articles", "model_scores", "fetch_plan"):
        os.symlink(f"{sf001}/{table}.parquet", early / f"{table}.parquet")
    spark.read.parquet(f"{sf001}/quotes.parquet").where(F.col("date") <= "2022-06-30").write.parquet(str(early / "quotes.parquet"))
    whole = {(r.topic, r.date): r for r in regimes.filter_regime_probabilities(spark, sf001, params=params).collect()}
    cut = regimes.filter_regime_probabilities(spark, str(early), params=params).collect()
    assert cut and all(abs(whole[r.topic, r.date].regime_prob - r.regime_prob) < 1e-9 for r in cut)


def test_three_states_are_probabilities_and_panic_states_only_narrow(spark, sf001):
    params = regimes.fit_regime_model(spark, sf001, k=3).checkpoint()
    both = {(r.topic, r.date): r for r in regimes.three_state_regimes(spark, sf001, params=params).collect()}
    top = {(r.topic, r.date): r for r in regimes.three_state_regimes(spark, sf001, (2,), params).collect()}
    assert len(both) == features.feature_table(spark, sf001).count() and both.keys() == top.keys()
    for key, row in both.items():
        probs = [row.prob_0, row.prob_1, row.prob_2]
        assert abs(sum(probs) - 1) < 1e-9 and row.state == probs.index(max(probs))
        assert row.regime == int(row.state > 0) and top[key].regime == int(row.state == 2)


def test_topics_without_any_fit_still_get_regimes(spark, sf001):
    rows = features.feature_table(spark, sf001).limit(3)
    found = regimes.regimes_of(rows).collect()
    assert len(found) == 3 and all(0 <= r.regime_prob <= 1 for r in found)


def test_larger_regime_models_reach_the_likelihood_of_smaller_ones(spark):
    rng = np.random.default_rng(7)
    names = sorted({name for names in regimes.FEATURE_SETS.values() for name in names})
    frame = pd.DataFrame(rng.normal(size=(90, len(names))), columns=names)
    state = np.repeat([0, 1, 2, 0, 1, 2], 15)
    frame[regimes.FIT_RESPONSE] = 2.5 * state + frame["shock_neg"] * state + rng.normal(0, 0.5, 90)
    frame["date"], frame["topic"] = pd.date_range("2020-01-01", periods=90).date, "long"
    frame = pd.concat([frame, frame.head(4).assign(topic="short")])
    rows = regimes.compare_regime_models(spark.createDataFrame(frame)).collect()
    assert len(rows) == 16 and all(r.llf is None and r["rank"] is None and r.n_obs == 4 for r in rows if r.topic == "short")
    llf = {(r.k, r.feature_set): r.llf for r in rows if r.topic == "long"}
    assert all(llf[3, s] >= llf[2, s] - 1e-6 for s in regimes.FEATURE_SETS)
    assert all(llf[k, s] >= llf[k, 2] - 1e-6 for k in (2, 3) for s in (3, 4))
    ranked = sorted((r for r in rows if r.topic == "long"), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 9)) and ranked[0].k == 3
    assert all(a.aic <= b.aic for a, b in zip(ranked, ranked[1:]))

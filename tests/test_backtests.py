"""Hold-out tests use models of the past only."""

import os

from pyspark.sql import functions as F

from regimeflow.plans import backtests


def test_panic_forecast_is_frozen_at_the_cutoff(spark, sf001, tmp_path):
    models = str(tmp_path / "models")
    whole = {(r.topic, r.date): r for r in backtests.backtest_panic_forecast(spark, sf001, model_dir=models).collect()}
    assert whole and all(str(day) > backtests.CUTOFF for _, day in whole)
    shorter = tmp_path / "shorter"
    shorter.mkdir()
    for table in ("landed_articles", "model_scores", "fetch_plan"):
        os.symlink(f"{sf001}/{table}.parquet", shorter / f"{table}.parquet")
    spark.read.parquet(f"{sf001}/quotes.parquet").where(F.col("date") <= "2024-01-31").write.parquet(str(shorter / "quotes.parquet"))
    for model_dir in (models, str(tmp_path / "fitted again")):
        rows = backtests.backtest_panic_forecast(spark, str(shorter), model_dir=model_dir).collect()
        assert 0 < len(rows) < len(whole)
        for r in rows:
            same = whole[r.topic, r.date]
            assert r.regime == same.regime and abs(r.regime_prob - same.regime_prob) < 1e-9
            assert abs(r.panic_prob - same.panic_prob) < 1e-9


def test_arc_forecast_report_has_a_row_for_every_model(spark, sf001, tmp_path):
    rows = backtests.backtest_arc_forecasts(spark, sf001, model_dir=str(tmp_path / "models")).collect()
    assert {(r.target, r.model) for r in rows} == set(backtests.FORECASTS) and len(rows) == 9
    assert "forecast" in spark.read.parquet(str(tmp_path / "models/test_forecasts")).columns

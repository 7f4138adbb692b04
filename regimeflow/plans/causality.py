"""Does news sentiment lead the volatility index, or follow it?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.models.regression import lag_test
from regimeflow.operators.windows import series_window
from regimeflow.plans.daily import news_to_daily


def sentiment_causality(daily: DataFrame, lags: int = 1) -> DataFrame:
    """F tests per topic whether past sentiment helps to forecast the index's move, and the other way round.

    A topic has one row a day, so its series fits one group.  Lags count rows.
    """
    log_level = F.when(F.col("level") > 0, F.ln("level"))
    rows = daily.select("topic", "date", F.col("overall_mean").alias("sentiment"),
                        (log_level - F.lag(log_level).over(series_window(["topic"]))).alias("move"))

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        sentiment, move = (pdf[c].to_numpy(np.float64, na_value=np.nan) for c in ("sentiment", "move"))
        found = [{"direction": "sentiment_to_level", **lag_test(move, sentiment, lags)},
                 {"direction": "level_to_sentiment", **lag_test(sentiment, move, lags)}]
        return pd.DataFrame(found).assign(topic=pdf["topic"].iloc[0])

    return rows.groupBy("topic").applyInPandas(
        test, "topic string, direction string, n_obs bigint, effect double, f_stat double, p_value double")


def sentiment_causality_test(spark: SparkSession, data_dir: str, lags: int = 1) -> DataFrame:
    """``sentiment_causality`` of the daily sentiment table."""
    return sentiment_causality(news_to_daily(spark, data_dir), lags)

"""Daily prices: one closing level per symbol and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_DAILY_PRICES_SQL = """
SELECT DISTINCT symbol, date, close FROM quotes WHERE close IS NOT NULL
"""


def daily_closes(quotes: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Cut quotes to (symbol, date, close) in [start, end) with a non-null close.

    Rows delivered twice are identical, so one per (symbol, date) is kept.
    The filters are written before the projection and reach the Parquet scan.
    """
    q = quotes.where(F.col("close").isNotNull())
    if symbols is not None:
        q = q.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        q = q.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        q = q.where(F.col("date") < F.lit(end).cast("date"))
    return q.groupBy("symbol", "date").agg(F.first("close").alias("close"))

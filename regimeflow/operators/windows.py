"""Keyed row-frame window features: lags, percent changes, rolling and EWM z-scores.

Every frame is ``Window.partitionBy(keys).orderBy(date)`` and counts rows, not
days.  All windows of one feature table share one partitioning and ordering,
so Spark plans a single exchange and sort for the whole chain; the EWM
recurrences then run per key on the same partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimeflow.operators.scans import long_ewm


def series_window(keys, order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def pct_change(x: str, w: Window, periods: int) -> Column:
    """x / x[periods rows earlier] - 1; NULL when the earlier value is 0 or absent."""
    return F.try_divide(F.col(x), F.lag(x, periods).over(w)) - 1


def rolling_zscore(x: str, w: Window, n: int) -> Column:
    """(x - mean) / sample std over the last n rows including this one; NULL under n rows."""
    frame = w.rowsBetween(-(n - 1), 0)
    mean = F.avg(x).over(frame)
    std = F.stddev_samp(x).over(frame)
    cnt = F.count(x).over(frame)
    return F.when(cnt >= n, F.try_divide(F.col(x) - mean, std))


def mean_of_previous(x: str, w: Window, n: int) -> Column:
    """Mean of up to n previous rows (the current row excluded)."""
    return F.avg(x).over(w.rowsBetween(-n, -1))


def ewm_stats(df: DataFrame, x: str, keys, span: int, prefix: str, order: str = "date") -> DataFrame:
    """Adjusted exponentially weighted mean, bias-corrected std and z-score of x per key group."""
    return ewm_columns(df, keys, {x: prefix}, span, order)


def ewm_columns(df: DataFrame, keys, columns: dict, span: int, order: str = "date",
                block: Column | None = None) -> DataFrame:
    """EWM mean, std and z-score of several columns per key group, in one ``applyInPandas``.

    Row i steps back has weight r^i, r = 1 - 2/(span+1) (adjusted form);
    missing values carry no weight but still age the others, and the std is
    bias-corrected.  An EWM is a recurrence along the whole series, so each
    key's series (one row per day) is one group, sorted by ``order``; its
    size is bounded by the calendar, not by the article volume.  ``columns``
    maps each input column to the prefix of its three outputs.

    Series with many rows a day take a ``block``, a column that never falls along
    ``order``: each block then is a group of its own, with the same result.
    """
    keys = list(keys)
    extra = [T.StructField(f"{p}_{k}", T.DoubleType()) for p in columns.values() for k in ("mean", "std")]
    schema = T.StructType(df.schema.fields + extra)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        for col, p in columns.items():
            e = pdf[col].astype("float64").ewm(span=span, adjust=True, ignore_na=False)
            pdf[f"{p}_mean"] = e.mean()
            pdf[f"{p}_std"] = np.sqrt(e.var(bias=False).clip(lower=0.0))
        return pdf[names]

    if block is None:
        out = df.groupBy(*keys).applyInPandas(run, schema)
    else:
        out = long_ewm(df, keys, columns, span, order, block)
    for col, p in columns.items():
        mean, std = f"{p}_mean", f"{p}_std"
        out = out.withColumns({mean: F.nanvl(F.col(mean), F.lit(None)), std: F.nanvl(F.col(std), F.lit(None))})
        out = out.withColumn(f"{p}_zscore", F.try_divide(F.col(col) - F.col(mean), F.col(std)))
    return out

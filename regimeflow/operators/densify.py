"""A row for every calendar day of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def densify_daily(df: DataFrame, keys=("topic",), date: str = "date") -> DataFrame:
    """One row per key and day, from the key's first date to its last.

    Each other column holds its value on that day or else the latest earlier
    value that is not null; columns are filled on their own.  Rows without a date
    are left out.  There should be one row per key and date; of several, one stays.

    The fill runs over the rows that exist.  Each row then stands for the days up
    to the next one, so no calendar is built or joined.
    """
    keys = list(keys)
    in_order = Window.partitionBy(*keys).orderBy(date)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in df.columns if c not in (*keys, date)]
    filled = df.where(F.col(date).isNotNull()).select(
        *keys, date, *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in others), F.lead(date).over(in_order).alias("_next")
    )
    last = F.coalesce(F.date_sub("_next", 1), F.col(date))
    days = F.when(last >= F.col(date), F.sequence(F.col(date), last))
    return filled.withColumn(date, F.explode(days)).select(*df.columns)

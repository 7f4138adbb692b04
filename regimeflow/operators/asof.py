"""As-of joins composed from equi-joins and keyed windows.

Spark has no SQL as-of join.  The forward join with a bounded tolerance is
rewritten as an equi-join: every trading row is expanded to the calendar days
that resolve to it (at most ``tolerance + 1``), the earliest trading day wins
per calendar day, and the news rows join on (symbol, day).  Keys stay
(symbol, day), so a symbol shared by many topics never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_calendar(prices: DataFrame, key: str, date: str, value: str, tolerance_days: int) -> DataFrame:
    """Map each (key, calendar day) to the first trading row on or after it.

    Only days at most ``tolerance_days`` before a trading day appear.  Returns
    ``key, cal_date, trade_date, value``.
    """
    expanded = prices.select(
        key,
        F.col(date).alias("trade_date"),
        F.col(value).alias(value),
        F.explode(F.sequence(F.lit(0), F.lit(tolerance_days))).alias("_back"),
    ).withColumn("cal_date", F.date_sub("trade_date", F.col("_back")))
    picked = expanded.groupBy(key, "cal_date").agg(
        F.min(F.struct("trade_date", value)).alias("_m")
    )
    return picked.select(key, "cal_date", F.col("_m.trade_date").alias("trade_date"), F.col(f"_m.{value}").alias(value))


def asof_forward(
    left: DataFrame,
    prices: DataFrame,
    left_key: str,
    left_date: str,
    price_key: str = "symbol",
    price_date: str = "date",
    value: str = "close",
    tolerance_days: int = 3,
    out: str = "level",
) -> DataFrame:
    """Attach the first ``value`` on or after each left date, within the tolerance.

    Left rows without such a price are dropped (inner semantics).
    """
    cal = forward_calendar(prices, price_key, price_date, value, tolerance_days)
    cal = cal.select(
        F.col(price_key).alias("_pk"), F.col("cal_date").alias("_pd"), F.col(value).alias(out)
    )
    joined = left.join(
        cal, (left[left_key] == cal["_pk"]) & (left[left_date] == cal["_pd"]), "inner"
    )
    return joined.drop("_pk", "_pd")


def asof_backward(events: DataFrame, series: DataFrame, keys, event_date: str, series_date: str = "date") -> DataFrame:
    """Latest series row on or before each event date, per key.

    Events and series rows are unioned and ordered per key; a running
    ``last(..., ignorenulls)`` carries the latest series row forward onto each
    event.  Events without an earlier row are dropped.
    """
    keys = list(keys)
    payload_cols = [c for c in series.columns if c not in keys]
    s = series.select(*keys, F.col(series_date).alias("_d"), F.struct(*payload_cols).alias("_row"), F.lit(1).alias("_is_series"))
    e = events.select(*keys, F.col(event_date).alias("_d"), F.lit(None).alias("_row"), F.lit(0).alias("_is_series"),
                      F.struct(*[c for c in events.columns if c not in keys]).alias("_ev"))
    s = s.withColumn("_ev", F.lit(None).cast(e.schema["_ev"].dataType))
    e = e.withColumn("_row", F.lit(None).cast(s.schema["_row"].dataType))
    u = s.unionByName(e)
    # Series rows sort before events on the same day, so "on or before" holds.
    w = Window.partitionBy(*keys).orderBy(F.col("_d"), F.col("_is_series").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = u.withColumn("_last", F.last("_row", ignorenulls=True).over(w))
    matched = u.where((F.col("_is_series") == 0) & F.col("_last").isNotNull())
    ev_cols = [c for c in events.columns if c not in keys]
    return matched.select(
        *keys,
        *[F.col(f"_ev.{c}").alias(c) for c in ev_cols],
        *[F.col(f"_last.{c}").alias(c) for c in payload_cols if c not in ev_cols],
    )


#: Days of one series that are searched as a unit by ``nearest_around``.
BLOCK_DAYS = 366


def nearest_around(
    left: DataFrame,
    series: DataFrame,
    key: str,
    date: str = "date",
    value: str = "close",
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """``left`` with the nearest values of its series around each date, however far away.

    Adds ``next_date`` and ``next_{value}``, the first on or after the date, and
    ``prev_date`` and ``prev_{value}``, the last strictly before it; they are null
    where there is none.  ``series`` holds ``key``, ``date`` and ``value`` and has
    one row per key and date; rows with a null value count as absent.  Rows of
    ``left`` with a null key or date find nothing.

    Only the days that ``left`` asks for take part, not its rows.  Each key's days
    are cut into blocks that are searched on their own, so one long series is
    spread over many tasks.  What lies beyond a block's edge comes from the first
    and last values of the key's other blocks, a row for each.
    """
    found = F.struct(F.col(date).alias("date"), F.col(value).alias("value")).alias("at")
    prices = series.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(date).alias("_day"), found)
    asked = left.select(F.col(key).alias("_key"), F.col(date).alias("_day")).distinct()
    asked = asked.withColumn("at", F.lit(None).cast(prices.schema["at"].dataType))
    days = prices.unionByName(asked).groupBy("_key", "_day").agg(F.max("at").alias("at"))
    days = days.withColumn("_block", F.floor(F.unix_date("_day") / block_days))

    across = Window.partitionBy("_key").orderBy("_block")
    beyond = days.groupBy("_key", "_block").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    beyond = beyond.select(
        "_key", "_block",
        F.first("first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
        F.last("last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    inside = Window.partitionBy("_key", "_block").orderBy("_day")
    near = days.select(
        "_key", "_day", "_block",
        F.first("at", ignorenulls=True).over(inside.rowsBetween(0, Window.unboundedFollowing)).alias("next"),
        F.last("at", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
    ).join(beyond, ["_key", "_block"])
    near = near.select("_key", "_day", F.coalesce("next", "after").alias("_next"), F.coalesce("prev", "before").alias("_prev"))
    joined = left.join(near, (left[key] == near["_key"]) & (left[date] == near["_day"]), "left")
    return joined.select(
        *(left[c] for c in left.columns),
        F.col("_next.date").alias("next_date"), F.col("_next.value").alias(f"next_{value}"),
        F.col("_prev.date").alias("prev_date"), F.col("_prev.value").alias(f"prev_{value}"),
    )

"""Nearest values however far away, and series with a row for every day."""

import datetime as dt
import random

import pytest

from regimeflow.operators.asof import nearest_around
from regimeflow.operators.densify import densify_daily

DAY = dt.date(2020, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


@pytest.mark.parametrize("block_days", [1, 7, 366, 100_000])
def test_nearest_values_equal_a_search(spark, block_days):
    """Gaps of months, dates before and after all prices, and series cut into blocks of any size."""
    rng = random.Random(block_days)
    prices = {k: sorted(rng.sample(range(400, 1600), n)) for k, n in (("a", 60), ("b", 3), ("none", 0))}
    rows = [(k, day(d), float(d) if d % 11 else None) for k, days in prices.items() for d in days]
    asked = [(i, rng.choice([*prices, "c", None]), day(rng.randrange(300, 1700))) for i in range(300)]
    asked += [(1000, "a", None), (1001, "a", asked[0][2]), (1002, "a", asked[0][2])]
    found = nearest_around(
        spark.createDataFrame(asked, "id int, k string, date date"), spark.createDataFrame(rows, "k string, date date, close double"),
        "k", block_days=block_days,
    ).collect()
    assert len(found) == len(asked)
    for r in found:
        own = [(d, c) for k, d, c in rows if k == r.k and c is not None]
        after = min((p for p in own if r.date and p[0] >= r.date), default=(None, None))
        before = max((p for p in own if r.date and p[0] < r.date), default=(None, None))
        assert (r.next_date, r.next_close, r.prev_date, r.prev_close) == (*after, *before)


def test_every_day_carries_the_last_known_values(spark):
    rows = [("t", day(0), 5, None), ("t", day(3), 7, "x"), ("t", day(4), None, None), ("t", day(6), 1, "y"), ("u", day(2), None, "z")]
    df = spark.createDataFrame([*rows, ("u", None, 9, "no")], "topic string, date date, n int, s string")
    got = [tuple(r) for r in densify_daily(df).orderBy("topic", "date").collect()]
    values = [(5, None)] * 3 + [(7, "x")] * 3 + [(1, "y")]
    assert got == [("t", day(i), *v) for i, v in enumerate(values)] + [("u", day(2), None, "z")]
    assert densify_daily(df.limit(0)).count() == 0

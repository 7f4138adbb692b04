"""Incremental refresh equals a full rebuild after late pages and late prices, and is idempotent."""

import os
import tempfile

import duckdb
import pytest

from compare import assert_same_rows
from regimeflow.plans import refresh as R
from regimeflow.sources.tables import TABLES


def _stage(src: str, dst: str, where: dict) -> str:
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    for t in TABLES:
        f = f"{src}/{t}.parquet"
        if not os.path.exists(f):
            continue
        cond = where.get(t, "TRUE")
        con.execute(f"COPY (SELECT * FROM '{f}' WHERE {cond}) TO '{dst}/{t}.parquet' (FORMAT PARQUET)")
    return dst


@pytest.fixture(scope="module")
def staged(sf001):
    base = tempfile.mkdtemp(prefix="refresh-test-")
    pages = duckdb.connect().execute(f"SELECT median(page_id) FROM '{sf001}/news_pages.parquet'").fetchall()[0][0]
    early = _stage(sf001, f"{base}/early", {"quotes": "date < DATE '2021-01-01'",
                                              "news_pages": f"page_id <= {pages}"})
    return base, early, sf001


def _rows(df):
    return df.toPandas()


def test_refresh_after_late_input_equals_full_rebuild(spark, staged):
    base, early, full = staged
    folder = f"{base}/state"
    v0 = R.refresh(spark, early, folder)
    v1 = R.refresh(spark, full, folder)
    assert v1 == v0 + 1
    got = spark.read.parquet(f"{folder}/runs/v={v1}/features")
    daily, feats = R.full_rebuild(spark, full, f"{base}/fresh-only")
    cols = list(feats.columns)
    assert_same_rows(_rows(got.select(*cols)), _rows(feats))
    assert_same_rows(_rows(R.stored_daily(spark, folder).select(*daily.columns)), _rows(daily))


def test_rerun_without_new_input_adds_no_version(spark, staged):
    base, _, full = staged
    folder = f"{base}/state-idem"
    v0 = R.refresh(spark, full, folder)
    assert R.refresh(spark, full, folder) == v0


def test_first_run_matches_news_to_daily_on_history_only(spark, staged, sf001):
    from regimeflow.plans.daily import news_to_daily

    base, _, _ = staged
    # With every page held back, the refreshed daily table is news_to_daily.
    only_history = _stage(sf001, f"{base}/history-only", {"news_pages": "FALSE"})
    folder = f"{base}/state-history"
    R.refresh(spark, only_history, folder)
    got = R.stored_daily(spark, folder)
    exp = news_to_daily(spark, only_history)
    assert_same_rows(_rows(got.select(*exp.columns)), _rows(exp))

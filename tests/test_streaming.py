"""Streamed daily sentiment does not depend on how the input is cut into files and batches."""

import os
import shutil

import pandas as pd

from compare import assert_same_rows
from regimeflow.operators.daily import DAILY_STAT_COLUMNS
from regimeflow.streaming.daily import read_daily, stream_daily
from regimeflow.streaming.pages import stream_topic_pages


def _land(frame: pd.DataFrame, folder: str, chunks: list[pd.DataFrame]) -> None:
    os.makedirs(folder)
    for i, part in enumerate(chunks):
        part.to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)


def test_many_small_batches_equal_one_run(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landed = pd.read_parquet(f"{src}/landed_articles.parquet")
    scores = pd.read_parquet(f"{src}/model_scores.parquet")
    n = 4
    arts = [landed.iloc[i::n] for i in range(n)]
    # Scores land in the opposite order: some arrive before their articles,
    # some after (a late score revises a day already written).
    ids = [set(a["row_id"]) for a in arts]
    sc = [scores[scores["row_id"].isin(ids[n - 1 - i])] for i in range(n)]
    rest = scores[~scores["row_id"].isin(set().union(*ids))]
    sc[-1] = pd.concat([sc[-1], rest])
    _land(landed, f"{tmp_path}/landed", arts)
    _land(scores, f"{tmp_path}/scores", sc)

    cols = ["topic", "date", *DAILY_STAT_COLUMNS]
    stream_daily(spark, f"{tmp_path}/landed", f"{tmp_path}/scores", f"{tmp_path}/many", max_files_per_trigger=1)
    many = read_daily(spark, f"{tmp_path}/many").select(*cols).toPandas()
    stream_daily(spark, f"{src}/landed_articles.parquet", f"{src}/model_scores.parquet", f"{tmp_path}/one")
    one = read_daily(spark, f"{tmp_path}/one").select(*cols).toPandas()
    assert len(one) > 0
    assert_same_rows(many, one)

"""Rolling price z-scores that stay right while quotes arrive late and out of order.

Each symbol keeps its closes as keyed state, in blocks of a year.  A late quote
enters at its date and changes the scores of the rows behind it whose window now
holds it; only the blocks around it are read.  Changed rows are written again,
and the newest version of a row counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from regimeflow.operators.asof import BLOCK_DAYS
from regimeflow.streaming import store
from regimeflow.streaming.pages import FILES_PER_TRIGGER, file_stream

#: Rows of a window, the scored one included.
WINDOW_ROWS = 30


class RollingScores(StatefulProcessor):
    """The scores that change when new closes of a symbol arrive."""

    def __init__(self, rows: int = WINDOW_ROWS, block_days: int = BLOCK_DAYS) -> None:
        self.rows, self.block_days = rows, block_days

    def init(self, handle) -> None:
        self.closes = handle.getMapState("closes", "block int", "days array<int>, closes array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = {day: close for frame in rows for day, close in zip(frame["day"].tolist(), frame["close"].tolist())}
        stored = sorted(block for (block,) in self.closes.keys())
        blocks: dict[int, dict[int, float]] = {}

        def block(number: int) -> dict[int, float]:
            if number not in blocks:
                blocks[number] = dict(zip(*self.closes.getValue((number,)))) if number in stored else {}
            return blocks[number]

        changed = {day for day, close in new.items() if block(day // self.block_days).get(day) != close}
        if not changed:
            return
        for day in changed:
            blocks[day // self.block_days][day] = new[day]
        for number in {day // self.block_days for day in changed}:
            days = sorted(blocks[number])
            self.closes.updateValue((number,), (days, [blocks[number][d] for d in days]))

        first, last = min(changed), max(changed)
        low, high = first // self.block_days, last // self.block_days
        for number in stored:
            if low < number < high:
                block(number)
        # Further blocks are read until a whole window lies to each side.
        for further, beyond in ((reversed([b for b in stored if b < low]), lambda d: d < first),
                                ([b for b in stored if b > high], lambda d: d > last)):
            for number in further:
                if sum(beyond(d) for of in blocks.values() for d in of) >= self.rows - 1:
                    break
                block(number)
        known = dict(sorted(pair for of in blocks.values() for pair in of.items()))
        days, closes = np.array(list(known)), np.array(list(known.values()))
        places = np.searchsorted(days, sorted(changed))[:, None] + np.arange(self.rows)
        places = np.unique(places[places < len(days)])
        yield pd.DataFrame({
            "symbol": key[0], "day": days[places], "close": closes[places], "zscore": rolling_scores(closes, places, self.rows)
        })

    def close(self) -> None:
        pass


def rolling_scores(closes: np.ndarray, places: np.ndarray, rows: int) -> list[float | None]:
    """The z-scores at some places of a series; none where a window isn't full or holds one value only."""
    scores = np.full(len(places), np.nan)
    full = places >= rows - 1
    if full.any():
        windows = np.lib.stride_tricks.sliding_window_view(closes, rows)[places[full] - rows + 1]
        with np.errstate(all="ignore"):
            scored = (closes[places[full]] - windows.mean(axis=1)) / windows.std(axis=1, ddof=1)
        scores[full] = np.where(np.ptp(windows, axis=1) > 0, scored, np.nan)
    return [None if np.isnan(s) else float(s) for s in scores]


def stream_zscores(spark: SparkSession, quotes_path: str, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run the stream of quotes until every landed file is processed (restartable)."""
    quotes = file_stream(spark, quotes_path, "symbol string, date date, close double", max_files_per_trigger)
    closes = quotes.where("close is not null and date is not null").select("symbol", F.unix_date("date").alias("day"), "close")
    scored = closes.groupBy("symbol").transformWithStateInPandas(
        RollingScores(), outputStructType="symbol string, day int, close double, zscore double", outputMode="Append", timeMode="None"
    )
    store.run_keyed_stream(scored, lambda batch, batch_id: store.write_batch_partition(batch, f"{root}/scores", batch_id), root)


def read_zscores(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each symbol's rows."""
    versions = store.read_batches(spark, f"{root}/scores", "symbol string, day int, close double, zscore double, batch int")
    newest = versions.groupBy("symbol", "day").agg(F.max_by(F.struct("close", "zscore"), "batch").alias("row"))
    return newest.select("symbol", F.date_from_unix_date("day").alias("date"), "row.close", "row.zscore")


def stream_price_zscores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Close and rolling z-score of every symbol and date once all landed quotes are in."""
    quotes = f"{data_dir.rstrip('/')}/quotes.parquet"
    state = store.state_root(spark, f"stream_price_zscores/{zlib.crc32(quotes.encode())}", root)
    stream_zscores(spark, quotes, state)
    return read_zscores(spark, state)

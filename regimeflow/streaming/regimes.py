"""Regimes that follow a stream of daily feature rows.

Each topic keeps the probabilities of its states, its last regime and its model
parameters as keyed state, a few numbers however long the series gets.  A new
row takes one step of the filter from there, so no earlier row is read again.
The state is stored with the stream's progress: a restarted stream goes on as if
it had never stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from regimeflow.models.markov import hamilton_filter
from regimeflow.plans.regimes import FILTER_RESPONSE, REGRESSORS, THRESHOLD, with_shared_params
from regimeflow.streaming import store
from regimeflow.streaming.pages import FILES_PER_TRIGGER, file_stream

_PARAMS = "sigma double, intercepts array<double>, slopes array<double>, transition array<double>"
_OUT = "topic string, date date, regime_prob double, regime int, is_transition boolean"


class RegimeFollower(StatefulProcessor):
    """One filter step for each new row of a topic; topics without parameters of their own take the shared ones."""

    def __init__(self, shared: tuple, threshold: float, response: str, regressors: tuple[str, ...]) -> None:
        self.shared, self.threshold, self.response, self.regressors = shared, threshold, response, list(regressors)

    def init(self, handle) -> None:
        self.params = handle.getValueState("params", _PARAMS)
        self.last = handle.getValueState("last", "probs array<double>, regime int")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.params.update((float(row["sigma"]), *(list(map(float, row[c])) for c in ("intercepts", "slopes", "transition"))))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).dropna(subset=[self.response, *self.regressors]).sort_values("date")
        if new.empty:
            return
        sigma, intercepts, slopes, transition = self.params.get() if self.params.exists() else self.shared
        k = len(intercepts)
        coef = np.column_stack([intercepts, np.reshape(slopes, (k, -1))])
        probs, regime = self.last.get() if self.last.exists() else (None, 1)  # a first row is no transition
        x = np.column_stack([np.ones(len(new)), new[self.regressors].to_numpy(float)])
        found, _, _ = hamilton_filter(
            new[self.response].to_numpy(float), x, coef, sigma, np.reshape(transition, (k, k)), None if probs is None else list(probs)
        )
        regimes = (found[:, -1] >= self.threshold).astype(int)
        self.last.update((found[-1].tolist(), int(regimes[-1])))
        before = np.append(regime, regimes[:-1])
        yield pd.DataFrame({
            "topic": key[0], "date": new["date"].to_numpy(), "regime_prob": found[:, -1], "regime": regimes,
            "is_transition": (regimes == 1) & (before == 0),
        })

    def close(self) -> None:
        pass


def follow_regimes(spark: SparkSession, features_path: str, params: DataFrame, root: str, threshold: float = THRESHOLD,
                   response: str = FILTER_RESPONSE, regressors=REGRESSORS, max_files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run the stream of feature rows in ``features_path`` until every landed file is processed (restartable).

    Each topic's rows land in date order.  ``params`` holds the fitted parameters,
    as ``fit_regime_model`` returns them; a restarted stream keeps those that it
    began with.  Rows go to ``{root}/regimes`` and turns from calm to panic to
    ``{root}/alerts``, a folder for each batch, so a batch that is run again
    replaces its own rows.
    """
    flat = {"slopes": F.flatten("slopes"), "transition": F.flatten("transition")}
    topics = params.select("topic").union(spark.createDataFrame([(None,)], "topic string"))
    own = with_shared_params(topics, params).withColumns(flat)
    shared = tuple(own.where("topic is null").drop("topic").first())
    read = spark.read.parquet(features_path).schema
    columns = ", ".join(f"{c} {read[c].dataType.simpleString()}" for c in ("topic", "date", response, *regressors))
    rows = file_stream(spark, features_path, columns, max_files_per_trigger).groupBy("topic").transformWithStateInPandas(
        RegimeFollower(shared, threshold, response, tuple(regressors)), outputStructType=_OUT, outputMode="Append",
        timeMode="None", initialState=own.where("topic is not null").groupBy("topic"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch_partition(batch, f"{root}/regimes", batch_id)
        found = spark.read.parquet(store.partition_dir(f"{root}/regimes", "batch", batch_id))
        store.write_batch_partition(found.where("is_transition").drop("is_transition"), f"{root}/alerts", batch_id)

    store.run_keyed_stream(rows, write, root)


def read_regimes(spark: SparkSession, root: str) -> DataFrame:
    """All rows that the stream has followed so far."""
    return store.read_batches(spark, f"{root}/regimes", _OUT).drop("batch")

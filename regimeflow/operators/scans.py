"""Recurrences along very long series, spread over many tasks.

Some features need every earlier row: exponentially weighted statistics, or the
filtered state of a Markov model.  ``scan_blocks`` cuts each series into blocks
of neighbouring rows and works in two passes.  The first sums up each block on
its own; the summaries, one row per block, are then joined in order, so that each
block gets the state at its start, from which the second pass goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimeflow.models.markov import log_densities, stationary

BLOCK, STATE = "_block", "_state"


def scan_blocks(
    df: DataFrame,
    keys: Iterable[str],
    order: str,
    block,
    summarise: Callable[[pd.DataFrame], np.ndarray],
    join: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[pd.DataFrame, np.ndarray | None], pd.DataFrame],
    schema: T.StructType,
) -> DataFrame:
    """Run a recurrence along each key's rows, block by block.

    ``block`` is a column that never falls along ``order`` and decides how many
    rows a task holds.  ``summarise`` turns a block's sorted rows into numbers, and
    ``join`` turns those of two neighbouring stretches into those of both; it must be
    associative.  ``finish`` gets a block's sorted rows and the summary of all rows
    before them, None for the first block, and returns rows of ``schema``.
    """
    keys = list(keys)
    rows = df.withColumn(BLOCK, block)
    names = [f.name for f in schema.fields]
    ids = T.StructType([*(df.schema[k] for k in keys), T.StructField(BLOCK, rows.schema[BLOCK].dataType)])
    states = T.StructType([*ids.fields, T.StructField(STATE, T.ArrayType(T.DoubleType()))])

    def first_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[ids.names].head(1)
        return out.assign(**{STATE: [summarise(pdf.sort_values(order, kind="mergesort")).tolist()]})

    def starts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK)
        before, state = [], None
        for own in pdf[STATE]:
            before.append(None if state is None else state.tolist())
            state = np.array(own) if state is None else join(state, np.array(own))
        return pdf.assign(**{STATE: before})

    def second_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        start = pdf[STATE].iloc[0]
        pdf = pdf.drop(columns=[STATE, BLOCK]).sort_values(order, kind="mergesort")
        return finish(pdf, None if start is None else np.array(start))[names]

    summaries = rows.groupBy(*ids.names).applyInPandas(first_pass, states)
    carried = summaries.groupBy(*keys).applyInPandas(starts, states)
    # Null keys form series too, as in any grouping.
    carried = carried.select(*(F.col(c).alias(f"_{c}_of_state") for c in ids.names), STATE)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_of_state")) for c in ids.names]
    return rows.join(carried, same).select(*rows.columns, STATE).groupBy(*ids.names).applyInPandas(second_pass, schema)


def _join_weighted(decay: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join weighted statistics of stretches; rows of (rows, weight, squared weight, mean, squared deviations)."""
    a, b = a.reshape(-1, 5).T, b.reshape(-1, 5).T
    aged = decay ** b[0]
    w_a, w_b = a[1] * aged, b[1]
    w = w_a + w_b
    share = np.divide(w_b, w, out=np.zeros_like(w), where=w > 0)
    gap = b[3] - a[3]
    return np.stack([a[0] + b[0], w, a[2] * aged**2 + b[2], a[3] + gap * share,
                     a[4] * aged + b[4] + gap**2 * w_a * share]).T.ravel()


def _weighted(x: pd.Series, span: int) -> np.ndarray:
    """The five statistics of ``_join_weighted`` after each row, from the rows so far."""
    decay = 1 - 2 / (span + 1)
    x, known = x.astype("float64"), x.notna().astype("float64")
    weights = x.ewm(span=span, adjust=True, ignore_na=False)
    w = known.ewm(span=span, adjust=True).sum()
    squared = known.ewm(alpha=1 - decay**2, adjust=True).sum()
    deviations = weights.var(bias=True).fillna(0.0).clip(lower=0.0) * w
    return np.column_stack([np.arange(1, len(x) + 1), w, squared, weights.mean().fillna(0.0), deviations])


def long_ewm(df: DataFrame, keys, columns: dict[str, str], span: int, order: str, block) -> DataFrame:
    """``df`` with the exponentially weighted mean and std of ``columns``, named by their prefixes.

    Weights and missing values are treated as in ``windows.ewm_columns``; a
    series may have any number of rows, as each ``block`` of it is a group of its own.
    """
    join = partial(_join_weighted, 1 - 2 / (span + 1))
    new = [T.StructField(f"{p}_{k}", T.DoubleType()) for p in columns.values() for k in ("mean", "std")]

    def summarise(pdf: pd.DataFrame) -> np.ndarray:
        return np.concatenate([_weighted(pdf[c], span)[-1] for c in columns])

    def finish(pdf: pd.DataFrame, start: np.ndarray | None) -> pd.DataFrame:
        for i, (column, prefix) in enumerate(columns.items()):
            stats = _weighted(pdf[column], span)
            if start is not None:
                before = np.tile(start.reshape(-1, 5)[i], len(stats))
                stats = join(before, stats.ravel()).reshape(-1, 5)
            _, w, squared, mean, deviations = stats.T
            spare = w**2 - squared
            # One value alone has no spread; rounding may leave a trace of it.
            known = spare > 1e-12 * w**2
            variance = np.divide(deviations * w, spare, out=np.full(len(w), np.nan), where=known)
            pdf[f"{prefix}_mean"] = np.where(w > 0, mean, np.nan)
            pdf[f"{prefix}_std"] = np.sqrt(variance)
        return pdf

    out = scan_blocks(df, keys, order, block, summarise, join, finish, T.StructType([*df.schema.fields, *new]))
    return out.withColumns({f.name: F.nanvl(f.name, F.lit(None)) for f in new})


def _then(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Products of matrices that are given by their logs, pair by pair; each is scaled to a largest entry of 1."""
    paths = later[:, :, :, None] + earlier[:, None, :, :]
    top = paths.max(axis=2)
    top = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        joined = np.log(np.exp(paths - top[:, :, None]).sum(axis=2)) + top
    return joined - joined.max(axis=(1, 2), keepdims=True)


def join_transfers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer of two neighbouring stretches, the earlier one first, from their own."""
    k = int(len(a) ** 0.5)
    return _then(a.reshape(1, k, k), b.reshape(1, k, k)).ravel()


def log_transfer(y, X, coef, sigma, P) -> np.ndarray:
    """How rows carry state probabilities from before the first to after the last, as the logs of a matrix.

    Its scale is arbitrary.  Neighbouring rows are joined in pairs, then pairs of pairs, and so on.
    """
    with np.errstate(divide="ignore"):
        steps = log_densities(y, X, coef, sigma)[:, :, None] + np.log(P.T)[None]
    while len(steps) > 1:
        even = len(steps) // 2 * 2
        steps = np.concatenate([_then(steps[0:even:2], steps[1:even:2]), steps[even:]])
    return steps[0].ravel()


def carried_probs(transfer: np.ndarray, P: np.ndarray) -> np.ndarray:
    """State probabilities after the rows that ``transfer`` stands for, which begin with the stationary ones."""
    k = len(P)
    with np.errstate(divide="ignore"):
        logs = transfer.reshape(k, k) + np.log(stationary(P))[None]
    probs = np.exp(logs - logs.max()).sum(axis=1)
    return probs / probs.sum()

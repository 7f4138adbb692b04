"""Cleaning of CSV exports for other tools."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from regimeflow.sources.articles import clean_fields, drop_blank_rows
from regimeflow.sources.tables import read_csv_table, write_csv_table


class CleanReport(NamedTuple):
    kept: int
    dropped: int


def clean_csv(spark: SparkSession, source: str, target: str) -> CleanReport:
    """Write the CSV files at ``source`` to the new folder ``target`` with clean white space.

    Records whose fields are all empty are dropped; repeated records and the
    order of the columns stay.  Every value is text.  The records are counted
    while they are written.
    """
    read, kept = Observation(), Observation()
    records = read_csv_table(spark, source)
    fields = records.columns
    filled = drop_blank_rows(records.observe(read, F.count("*").alias("n")), fields)
    write_csv_table(clean_fields(filled.observe(kept, F.count("*").alias("n")), fields), target)
    return CleanReport(kept.get["n"], read.get["n"] - kept.get["n"])

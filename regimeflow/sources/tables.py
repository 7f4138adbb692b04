"""Scans of the stored input tables.

Every job reads its inputs through :func:`read_table`, which takes the folder
holding the tables as an argument and returns a lazy Parquet scan, so filters
and column selections reach the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fetch_plan",
    "lexicon",
    "landed_articles",
    "news_pages",
    "ticker_payloads",
    "quotes",
    "model_scores",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 CSV files with a header, as text columns; fields may hold line breaks and doubled quotes."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def write_csv_table(df: DataFrame, path: str, columns=None) -> None:
    """Write ``df``, or its ``columns`` in that order, to a new folder of such CSV files.

    Missing values become empty fields.
    """
    df.select(*(columns or df.columns)).write.csv(path, mode="error", header=True, escape='"', emptyValue="",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)

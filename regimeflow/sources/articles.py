"""The landed article history: cleaning and publication dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from regimeflow.functions.dates import parse_utc_timestamp, utc_date
from regimeflow.functions.text import as_text, normalize_whitespace

TEXT_FIELDS = ("topic", "title", "description", "source", "published_at", "url")

CLEAN_LANDED_ARTICLES_SQL = r"""
SELECT row_id,
       trim(regexp_replace(coalesce(topic, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS topic,
       trim(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS title,
       trim(regexp_replace(coalesce(description, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS description,
       trim(regexp_replace(coalesce(source, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS source,
       trim(regexp_replace(coalesce(published_at, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS published_at,
       trim(regexp_replace(coalesce(url, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS url
FROM landed_articles
WHERE coalesce(topic, '') <> '' OR coalesce(title, '') <> '' OR coalesce(description, '') <> ''
   OR coalesce(source, '') <> '' OR coalesce(published_at, '') <> '' OR coalesce(url, '') <> ''
"""

RESOLVE_ARTICLE_DATES_SQL = r"""
WITH s AS (SELECT row_id, trim(published_at) AS p FROM landed_articles),
t AS (
  SELECT row_id,
         CASE
           WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}') THEN try_strptime(p || ' +00:00', '%Y-%m-%d %z')
           WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(replace(p, 'Z', '+00:00'), 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
           WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(replace(p, 'T', ' '), '%Y-%m-%d %H:%M:%S%z')
           WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(p, 'T', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z')
         END AS ts
  FROM s
)
SELECT row_id, ts AS published_ts, CAST(timezone('UTC', ts) AS DATE) AS date FROM t
"""


def drop_blank_rows(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Drop lines whose fields are all empty (missing counts as empty).

    Runs before cleaning, so a line holding only white space survives.
    """
    any_filled = F.lit(False)
    for f in fields:
        any_filled = any_filled | (as_text(f) != "")
    return df.where(any_filled)


def clean_fields(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Normalise white space in every text field; nothing else changes."""
    return df.withColumns({f: normalize_whitespace(f) for f in fields})


def clean_landed(landed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Cleaned history: blank lines dropped, white space normalised.

    If an ``Observation`` is given, it receives ``n_lines`` and ``n_kept`` when
    the result is first computed, so kept and dropped counts are reported by
    the same pass that writes the table.
    """
    base = landed.select("row_id", *TEXT_FIELDS)
    if observation is not None:
        base = base.withColumn("_kept", F.lit(True))
        any_filled = F.lit(False)
        for f in TEXT_FIELDS:
            any_filled = any_filled | (as_text(f) != "")
        base = base.withColumn("_kept", any_filled).observe(
            observation,
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("_kept")).alias("n_kept"),
        )
        return clean_fields(base.where("_kept").drop("_kept"))
    return clean_fields(drop_blank_rows(base))


def resolve_dates(landed: DataFrame) -> DataFrame:
    """UTC publication instant and calendar date parsed from ``published_at``."""
    ts = parse_utc_timestamp("published_at")
    return landed.select("row_id", ts.alias("published_ts")).withColumn(
        "date", utc_date("published_ts")
    )


def dated_clean_articles(landed: DataFrame, keep=()) -> DataFrame:
    """Cleaned lines with the UTC date of their raw time stamp, in one pass, and the columns ``keep`` as they are.

    The date comes from the raw ``published_at`` (trimmed) exactly as
    :func:`resolve_dates` gives it; cleaning and dating need no join.
    """
    base = drop_blank_rows(landed.select("row_id", *TEXT_FIELDS, *keep))
    return base.select(
        "row_id",
        *keep,
        *[normalize_whitespace(f).alias(f) for f in TEXT_FIELDS],
        utc_date(parse_utc_timestamp("published_at")).alias("date"),
    )

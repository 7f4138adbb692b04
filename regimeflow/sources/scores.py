"""Tone-model output: one signed sentiment per article field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeflow.functions.sentiment import output_label, signed_sentiment

MODEL_SIGNED_SCORES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores
), latest AS (SELECT row_id, field, lower(trim(label)) AS lab, score FROM ranked WHERE rn = 1)
SELECT row_id, field,
       CASE WHEN lab IS NULL OR score IS NULL THEN 'neutral' ELSE lab END AS label,
       CASE WHEN lab IS NULL OR score IS NULL THEN 0.05
            WHEN lab = 'positive' THEN score
            WHEN lab = 'negative' THEN -score
            ELSE score / 10 END AS sentiment
FROM latest
"""


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (row_id, field), the score row with the latest scored_at, then highest score_id.

    ``max_by`` aggregates partially before the shuffle, so a field scored many
    times moves only one candidate per partition.
    """
    picked = scores.groupBy("row_id", "field").agg(
        F.max_by(F.struct("label", "score"), F.struct("scored_at", "score_id")).alias("s")
    )
    return picked.select("row_id", "field", F.col("s.label").alias("label"), F.col("s.score").alias("score"))


def model_signed_scores(scores: DataFrame) -> DataFrame:
    """Signed sentiment per (row_id, field) from the latest tone-model result."""
    latest = latest_scores(scores)
    return latest.select(
        "row_id",
        "field",
        output_label("label", "score").alias("label"),
        signed_sentiment("label", "score").alias("sentiment"),
    )


def article_field_sentiment(scores: DataFrame) -> DataFrame:
    """One row per article with both field sentiments (title and description).

    A single aggregation on row_id picks the latest score of each field;
    articles lacking either field's score are left out.
    """
    key = F.struct("scored_at", "score_id")
    val = F.struct("label", "score")
    picked = scores.groupBy("row_id").agg(
        F.max_by(val, F.when(F.col("field") == "title", key)).alias("t"),
        F.max_by(val, F.when(F.col("field") == "description", key)).alias("d"),
    )
    picked = picked.where(F.col("t").isNotNull() & F.col("d").isNotNull())
    return picked.select(
        "row_id",
        signed_sentiment("d.label", "d.score").alias("summary_sentiment"),
        signed_sentiment("t.label", "t.score").alias("headline_sentiment"),
    )

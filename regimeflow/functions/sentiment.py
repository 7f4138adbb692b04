"""Sentiment expressions: signed scores from a three-class label and confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence given to a text the model failed on; it is scored as neutral.
FAILED_CONFIDENCE = 0.5


def normalized_label(label) -> Column:
    """Lower-cased, trimmed label; a missing label stays NULL."""
    col = label if not isinstance(label, str) else F.col(label)
    return F.lower(F.trim(col))


def signed_sentiment(label, confidence) -> Column:
    """+confidence for positive, -confidence for negative, confidence/10 otherwise.

    A missing label or confidence is a model failure: neutral with confidence
    0.5, hence +0.05.  Neutral scores are therefore above 0 and count as
    positive in the daily counts, as in the original study.
    """
    lab = normalized_label(label)
    conf = confidence if not isinstance(confidence, str) else F.col(confidence)
    failed = lab.isNull() | conf.isNull()
    return (
        F.when(failed, F.lit(FAILED_CONFIDENCE) / 10)
        .when(lab == "positive", conf)
        .when(lab == "negative", -conf)
        .otherwise(conf / 10)
    )


def output_label(label, confidence) -> Column:
    """The lower-case label, or 'neutral' for a failed score."""
    lab = normalized_label(label)
    conf = confidence if not isinstance(confidence, str) else F.col(confidence)
    return F.when(lab.isNull() | conf.isNull(), F.lit("neutral")).otherwise(lab)

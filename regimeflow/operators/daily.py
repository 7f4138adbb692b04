"""Daily sentiment statistics per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_FIELDS = ("summary", "headline")


def daily_sentiment_stats(scored: DataFrame, keys, date: str = "date") -> DataFrame:
    """Per (keys, date): mean, min, max, count above 0 and count below 0 of each field.

    ``scored`` has ``summary_sentiment`` and ``headline_sentiment``.  The
    overall mean, min and max are the averages of the two fields' statistics
    and the overall counts their sums.  One aggregation computes every
    statistic; partial aggregation runs before the shuffle.
    """
    aggs = []
    for f in STAT_FIELDS:
        c = F.col(f"{f}_sentiment")
        aggs += [
            F.avg(c).alias(f"{f}_mean"),
            F.min(c).alias(f"{f}_min"),
            F.max(c).alias(f"{f}_max"),
            F.count_if(c > 0).alias(f"{f}_pos_count"),
            F.count_if(c < 0).alias(f"{f}_neg_count"),
        ]
    daily = scored.groupBy(*keys, date).agg(*aggs)
    s, h = STAT_FIELDS
    return daily.withColumns(
        {
            "overall_mean": (F.col(f"{s}_mean") + F.col(f"{h}_mean")) / 2,
            "overall_min": (F.col(f"{s}_min") + F.col(f"{h}_min")) / 2,
            "overall_max": (F.col(f"{s}_max") + F.col(f"{h}_max")) / 2,
            "overall_pos_count": F.col(f"{s}_pos_count") + F.col(f"{h}_pos_count"),
            "overall_neg_count": F.col(f"{s}_neg_count") + F.col(f"{h}_neg_count"),
        }
    )


DAILY_STAT_COLUMNS = [
    f"{f}_{s}"
    for f in ("summary", "headline", "overall")
    for s in ("mean", "min", "max", "pos_count", "neg_count")
]

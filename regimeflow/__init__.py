"""regimeflow: Spark-native news-sentiment and volatility-regime analytics.

The library turns raw news feeds, tone-model scores and daily prices into a
daily sentiment table per series (topic or ticker), derives rolling and
exponentially weighted features, filters Markov regimes, extracts
calm-to-panic event windows and spike arcs, and fits and applies the
forecasting and volatility models that sit on top of them.

Every job is a DataFrame-to-DataFrame function.  Series are keyed (topic,
ticker, symbol) and every time-series operator partitions by its keys, so a
cluster scales with the number of articles and of series.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value for Python workers.

    Grouped-map and Arrow functions defined here then reach executors with
    the task, so a cluster runs them without installing the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

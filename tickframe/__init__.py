"""tickframe: market time-series analytics as Spark DataFrame jobs.

Daily and intraday OHLCV series for many venues and assets are profiled,
aligned, enriched with technical indicators, ranked, scaled, split and used
to train and score forecasting models, all as DataFrame-to-DataFrame
operators that Spark partitions by series.
"""

__version__ = "0.1.0"

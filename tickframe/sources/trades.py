"""OHLCV bars rolled up from raw trade prints.

A trade counts once per ``trade_id`` (repeats are identical) and only with a
positive price and quantity. Bars aggregate by (venue, asset, bucket) with
``min_by``/``max_by`` on ``(traded_at, trade_id)``, which is order-insensitive
and combines map-side, so a hot asset's trades are reduced before the shuffle
and repeats collapse in the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.quantiles import exact_percentiles
from tickframe.schema import SERIES

BAR_VALUES = ["open", "high", "low", "close", "volume", "trade_count"]


def counted_trades(trades: DataFrame) -> DataFrame:
    """Trades with a present, positive price and a positive quantity."""
    return trades.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0) & (F.col("qty") > 0))


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id (repeats are identical copies)."""
    return counted_trades(trades).dropDuplicates(["trade_id"])


def bars(trades: DataFrame, bucket: Column, name: str) -> DataFrame:
    """Bars per (venue_id, asset_id, ``name``) of counted, de-duplicated trades.

    De-duplication is an aggregation on ``trade_id``; the bar aggregation
    then runs over unique trades.
    """
    t = unique_trades(trades).select(
        "venue_id", "asset_id", bucket.alias(name), "traded_at", "trade_id", "price", "qty"
    )
    order = F.struct("traded_at", "trade_id")
    return t.groupBy("venue_id", "asset_id", name).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.col("price") * F.col("qty")).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    return bars(trades, F.to_date("traded_at"), "trade_date")


def hourly_bars(trades: DataFrame) -> DataFrame:
    return bars(trades, F.date_trunc("hour", "traded_at").cast("timestamp_ntz"), "bar_start")


def screened_trades(trades: DataFrame) -> DataFrame:
    """``trades``, one row each, with their ``usual_price`` and ``fault``; reads them several times.

    The usual price is the median of the asset's sound trades of the day on all
    venues, if there are three. A price more than ten times above or below it is
    an outlier. Any number of trades can share an asset and a day.
    """
    def unsound(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c) | (F.abs(c) == float("inf")) | (F.col(c) <= 0)

    fault = F.when(unsound("price"), "price").when(unsound("qty"), "quantity")
    day = ["asset_id", "traded_on"]
    checked = trades.select(
        "trade_id", *SERIES, "traded_at", "price", "qty", F.to_date("traded_at").alias("traded_on"), fault.alias("own_fault"))
    sound = checked.where("own_fault IS NULL")
    enough = sound.groupBy(*day).agg(F.count("*").alias("n")).where("n >= 3")
    medians = exact_percentiles(sound.select(*day, "price"), ["price"], day, (0.5,)).join(enough, day)
    usual = medians.select(*day, F.col("percentiles")[0].alias("usual_price"))
    far = (F.col("price") > 10 * F.col("usual_price")) | (F.col("price") < F.col("usual_price") / 10)
    return checked.join(usual, day, "left").select(
        "trade_id", *SERIES, "traded_at", "price", "qty", "usual_price", F.coalesce("own_fault", F.when(far, "outlier")).alias("fault"))

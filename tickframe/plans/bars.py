"""Jobs that build bars from trades and indicators over intraday bars and single trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.indicators import add_indicators
from tickframe.operators.long_series import long_moving_averages
from tickframe.plans.common_sql import CURRENT_QUOTES_CTE, FEATURES_CTE, FEATURE_SELECT, with_ctes
from tickframe.schema import PRICE_VOLUME, QUOTE_KEY, SERIES
from tickframe.session import run_dir, written
from tickframe.sources.quotes import read_current_prices
from tickframe.sources.tables import read_table
from tickframe.sources.trades import counted_trades, daily_bars, hourly_bars, screened_trades


def build_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per venue and asset from raw trades."""
    return daily_bars(read_table(spark, data_dir, "trades"))


_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) * FROM trades
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND qty > 0
)
SELECT venue_id, asset_id, {bucket} AS {name},
       arg_min(price, (traded_at, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, trade_id)) AS close, sum(price * qty) AS volume, count(*) AS trade_count
FROM t GROUP BY ALL"""

BUILD_DAILY_BARS_SQL = _BARS_SQL.format(bucket="CAST(traded_at AS DATE)", name="trade_date")


def build_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars per venue and asset from raw trades."""
    return hourly_bars(read_table(spark, data_dir, "trades"))


BUILD_HOURLY_BARS_SQL = _BARS_SQL.format(bucket="date_trunc('hour', traded_at)", name="bar_start")


def backfill_daily_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current quotes with missing days and values taken from the day's trades.

    ``filled`` names the columns that came from trades. Values that a quote
    has stay as they are, odd ones too.
    """
    path = out_dir or run_dir(spark, "completed_quotes")
    quotes = read_current_prices(spark, data_dir).select(*QUOTE_KEY, F.struct(*PRICE_VOLUME).alias("quote"))
    traded = build_daily_bars(spark, data_dir).select(*QUOTE_KEY, F.struct(*PRICE_VOLUME).alias("bar"))
    quote, bar = F.col("quote"), F.col("bar")
    names = F.array(*[F.when(quote[c].isNull() & bar[c].isNotNull(), c) for c in PRICE_VOLUME])
    completed = quotes.join(traded, list(QUOTE_KEY), "full").select(
        *QUOTE_KEY, *[F.coalesce(quote[c], bar[c]).alias(c) for c in PRICE_VOLUME], F.array_compact(names).alias("filled"))
    completed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_FILLED = ", ".join(f"CASE WHEN q.{c} IS NULL AND b.{c} IS NOT NULL THEN '{c}' END" for c in PRICE_VOLUME)
BACKFILL_DAILY_QUOTES_SQL = with_ctes(
    CURRENT_QUOTES_CTE, "daily AS (" + BUILD_DAILY_BARS_SQL + ")",
    body="SELECT venue_id, asset_id, trade_date, " + ", ".join(f"coalesce(q.{c}, b.{c}) AS {c}" for c in PRICE_VOLUME)
         + f", list_filter([{_FILLED}], lambda x: x IS NOT NULL) AS filled"
         + " FROM current_quotes q FULL JOIN daily b USING (venue_id, asset_id, trade_date)",
)


def hourly_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten indicators over hourly bars (windows count bars) and return it."""
    path = out_dir or run_dir(spark, "hourly_features")
    b = hourly_bars(read_table(spark, data_dir, "trades"))
    add_indicators(b, "close", SERIES, "bar_start").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# The daily feature definitions over hourly bars: the bars take the place of the
# current quotes, with bar_start as the series order.
_HOURLY_AS_QUOTES = "current_quotes AS (SELECT venue_id, asset_id, bar_start AS trade_date, open, high, low, " \
    "close, volume, trade_count FROM (" + BUILD_HOURLY_BARS_SQL + "))"
HOURLY_FEATURE_TABLE_SQL = with_ctes(
    _HOURLY_AS_QUOTES, FEATURES_CTE[len(CURRENT_QUOTES_CTE):].lstrip().lstrip(","),
    body="SELECT f.venue_id, f.asset_id, f.trade_date AS bar_start, f.open, f.high, f.low, f.close, f.volume, "
         "q.trade_count, " + ", ".join(f"f.{c.strip()}" for c in FEATURE_SELECT.split(",")[8:])
         + " FROM features f JOIN current_quotes q USING (venue_id, asset_id, trade_date)",
)


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages and MACD over every single trade of an asset, all venues together.

    Windows and spans count trades, in order of ``traded_at`` and ``trade_id``.
    A busy asset's trades are spread over many tasks.
    """
    trades = counted_trades(read_table(spark, data_dir, "trades")).select("trade_id", "asset_id", "traded_at", "price")
    return long_moving_averages(trades, "price", ["asset_id"], ["traded_at", "trade_id"])


# The daily feature definitions over trades: each asset is one series and a trade's number takes the place of the day.
_TRADES_AS_QUOTES = "current_quotes AS (SELECT 0 AS venue_id, asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY " \
    "traded_at, trade_id) AS trade_date, price AS open, price AS high, price AS low, price AS close, qty AS volume, trade_id, " \
    "traded_at FROM (SELECT DISTINCT ON (trade_id) * FROM trades WHERE price > 0 AND NOT isnan(price) AND qty > 0))"
TICK_INDICATORS_SQL = with_ctes(
    _TRADES_AS_QUOTES, FEATURES_CTE[len(CURRENT_QUOTES_CTE):].lstrip().lstrip(","),
    body="SELECT q.trade_id, asset_id, q.traded_at, f.close AS price, f.sma_50, f.sma_200, f.ema_50, f.ema_200, f.macd, f.signal_line"
         " FROM features f JOIN current_quotes q USING (venue_id, asset_id, trade_date)",
)


def screen_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every trade before bars are built from it, and return all with their fault, if any.

    Sound trades are written to ``sound`` in the job's folder, the others with
    their fault to ``quarantine``; the same trades give the same two tables.
    """
    base = out_dir or run_dir(spark, "screened_trades")
    unique = read_table(spark, data_dir, "trades").dropDuplicates(["trade_id"])
    with written(unique, "unique_trades") as unique, written(screened_trades(unique), "screening") as checked:
        checked.where("fault IS NULL").write.mode("overwrite").parquet(f"{base}/sound")
        checked.where("fault IS NOT NULL").write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/sound").unionByName(spark.read.parquet(f"{base}/quarantine"))


SCREEN_TRADES_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, venue_id, asset_id, traded_at, price, qty,
         CASE WHEN price IS NULL OR isnan(price) OR isinf(price) OR price <= 0 THEN 'price'
              WHEN isnan(qty) OR isinf(qty) OR qty <= 0 THEN 'quantity' END AS own
  FROM trades
), usual AS (
  SELECT asset_id, CAST(traded_at AS DATE) AS traded_on, median(price) AS usual_price
  FROM t WHERE own IS NULL GROUP BY ALL HAVING count(*) >= 3
)
SELECT trade_id, venue_id, t.asset_id, traded_at, price, qty, usual_price,
       CASE WHEN own IS NOT NULL THEN own WHEN price > 10 * usual_price OR price < usual_price / 10 THEN 'outlier' END AS fault
FROM t LEFT JOIN usual u ON t.asset_id = u.asset_id AND CAST(t.traded_at AS DATE) = u.traded_on"""

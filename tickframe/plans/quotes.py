"""Jobs over the current daily quotes: merging loads, selecting and aligning series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import prep, series
from tickframe.plans.common_sql import CURRENT_QUOTES_CTE, with_ctes
from tickframe.schema import DAY, PEER_ASSETS, PRICES, PRICE_VOLUME, QUOTE_KEY, TARGET_ASSET
from tickframe.session import run_dir
from tickframe.sources.quotes import (
    CURRENT_COLUMNS,
    merge_quote_loads,
    read_current_prices,
    read_current_quotes,
    stored_quotes,
)
from tickframe.sources.tables import read_table


def write_current_quotes(stored: DataFrame, path: str) -> None:
    stored.write.mode("overwrite").parquet(path)


def upsert_daily_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        batches: int = 1) -> DataFrame:
    """Merge every load of daily quotes into the stored current-quotes table.

    The load log is applied in ``batches`` runs by load time (1 = all at
    once); each run folds its loads into the stored table and writes it, so
    a stopped job restarts from the last stored table.
    """
    out_dir = out_dir or run_dir(spark, "current_quotes")
    raw = read_table(spark, data_dir, "daily_quotes")
    if batches <= 1:
        stored = stored_quotes(raw)
        path = f"{out_dir}/v0"
        write_current_quotes(stored, path)
    else:
        bounds = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        lo, hi = bounds[0], bounds[1]
        step, kind = (hi - lo) / batches, raw.schema["loaded_at"].dataType
        path = None
        for i in range(batches):
            start = lo + step * i
            part = raw.where(F.col("loaded_at") >= F.lit(str(start)).cast(kind))
            if i < batches - 1:
                part = part.where(F.col("loaded_at") < F.lit(str(lo + step * (i + 1))).cast(kind))
            if path is None:
                stored = stored_quotes(part)
            else:
                stored = merge_quote_loads(spark.read.parquet(path), part)
            path = f"{out_dir}/v{i}"
            write_current_quotes(stored, path)
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


UPSERT_DAILY_QUOTES_SQL = with_ctes(CURRENT_QUOTES_CTE, body="SELECT * FROM current_quotes")


def filter_since(spark: SparkSession, data_dir: str, t: dt.date | str = "2020-01-01") -> DataFrame:
    """Current quote rows on or after ``t``."""
    return series.filter_since(read_current_prices(spark, data_dir), t)


FILTER_SINCE_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, trade_date, open, high, low, close, volume
FROM current_quotes WHERE trade_date >= DATE '2020-01-01'""")


def filter_since_year(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Current quote rows from calendar year ``year`` on."""
    return series.filter_since_year(read_current_prices(spark, data_dir), year)


FILTER_SINCE_YEAR_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, trade_date, open, high, low, close, volume
FROM current_quotes WHERE year(trade_date) >= 2021""")


def drop_columns(spark: SparkSession, data_dir: str,
                 names: Sequence[str] = ("currency", "close", "Currency")) -> DataFrame:
    """Current quotes without the columns that are not model inputs."""
    quotes = read_current_quotes(spark, data_dir).select(*QUOTE_KEY, *PRICE_VOLUME, "currency")
    return series.drop_columns(quotes, names)


DROP_COLUMNS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, trade_date, open, high, low, volume FROM current_quotes""")


def qualify_columns(spark: SparkSession, data_dir: str, asset_id: int = TARGET_ASSET) -> DataFrame:
    """An asset's close under ``<symbol>_close``, the symbol read from the catalogue.

    The column name comes from one catalogue row, the only value read on the
    driver.
    """
    assets = read_table(spark, data_dir, "assets")
    row = assets.where(F.col("asset_id") == asset_id).select("symbol").first()
    if row is None:
        raise ValueError(f"asset {asset_id} is not in the catalogue")
    return series.qualify_columns(read_current_prices(spark, data_dir), asset_id, row[0])


QUALIFY_COLUMNS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, trade_date, close AS kvr_close FROM current_quotes WHERE asset_id = 101""")


def select_series(spark: SparkSession, data_dir: str,
                  symbols: Sequence[str] = ("KVR", "LMX", "TQZ")) -> DataFrame:
    """Full current history of the chosen assets on every venue."""
    assets = read_table(spark, data_dir, "assets")
    return series.select_series(read_current_prices(spark, data_dir), assets, symbols)


SELECT_SERIES_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT a.symbol, q.venue_id, q.asset_id, q.trade_date, q.open, q.high, q.low, q.close, q.volume
FROM current_quotes q JOIN assets a USING (asset_id)
WHERE upper(trim(a.symbol)) IN ('KVR', 'LMX', 'TQZ')""")


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, row count, lowest and last close per series."""
    return series.series_extent(read_current_prices(spark, data_dir))


SERIES_EXTENT_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS n_rows, min(close) AS min_close, arg_max_null(close, trade_date) AS last_close
FROM current_quotes GROUP BY venue_id, asset_id""")


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows of every series."""
    out = series.head_rows(read_current_prices(spark, data_dir), n)
    return out.select(*QUOTE_KEY, F.col("rn").cast("int").alias("rn"), *PRICE_VOLUME)


HEAD_ROWS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT * FROM (
  SELECT venue_id, asset_id, trade_date,
         CAST(row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS INTEGER) AS rn,
         open, high, low, close, volume
  FROM current_quotes) WHERE rn <= 5""")


def tail_rows(spark: SparkSession, data_dir: str, n: int = 2191) -> DataFrame:
    """The last ``n`` current rows of every series, renumbered from 0."""
    out = series.tail_rows(read_current_prices(spark, data_dir), n)
    return out.select(*QUOTE_KEY, "row_index", *PRICE_VOLUME)


TAIL_ROWS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, trade_date,
       CAST(least(cnt, 2191) - rb AS INTEGER) AS row_index, open, high, low, close, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date DESC) AS rb,
         count(*) OVER (PARTITION BY venue_id, asset_id) AS cnt
  FROM current_quotes) WHERE rb <= 2191""")


def mark_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated market event placed on the series it concerns."""
    events = read_table(spark, data_dir, "market_events")
    return series.mark_event(read_current_prices(spark, data_dir), events)


MARK_EVENT_SQL = with_ctes(CURRENT_QUOTES_CTE, """
s AS (SELECT venue_id, asset_id, min(close) AS marker_close FROM current_quotes GROUP BY ALL)""", body="""
SELECT s.venue_id, s.asset_id, e.event_id, e.event_date, e.kind,
  (SELECT count(*) FROM current_quotes q WHERE q.venue_id = s.venue_id AND q.asset_id = s.asset_id
     AND q.trade_date < e.event_date) AS rows_before,
  (SELECT count(*) FROM current_quotes q WHERE q.venue_id = s.venue_id AND q.asset_id = s.asset_id
     AND q.trade_date >= e.event_date) AS rows_from,
  s.marker_close,
  (SELECT arg_min_null(q.close, q.trade_date) FROM current_quotes q WHERE q.venue_id = s.venue_id
     AND q.asset_id = s.asset_id AND q.trade_date >= e.event_date) AS first_close_from
FROM s JOIN market_events e ON e.asset_id = s.asset_id OR e.asset_id IS NULL""")


def align_common_start(spark: SparkSession, data_dir: str, target: int = TARGET_ASSET,
                       peers: Sequence[int] = PEER_ASSETS) -> DataFrame:
    """Target and peer series of each venue trimmed to their common start."""
    out = series.align_common_start(read_current_prices(spark, data_dir), target, peers)
    return out.select("venue_id", "asset_id", "trade_date", "close", "start_date")


STUDY_STARTS_CTE = """
firsts AS (
  SELECT venue_id, asset_id, min(trade_date) AS f FROM current_quotes
  WHERE asset_id IN (101, 102, 103) GROUP BY ALL
),
starts AS (
  SELECT venue_id, max(f) AS start_date FROM firsts GROUP BY venue_id
  HAVING max(CASE WHEN asset_id = 101 THEN 1 ELSE 0 END) = 1
)"""

ALIGN_COMMON_START_SQL = with_ctes(CURRENT_QUOTES_CTE, STUDY_STARTS_CTE, body="""
SELECT q.venue_id, q.asset_id, q.trade_date, q.close, s.start_date
FROM current_quotes q JOIN starts s USING (venue_id)
WHERE q.asset_id IN (101, 102, 103) AND q.trade_date >= s.start_date""")


def attach_peer_closes(spark: SparkSession, data_dir: str, target: int = TARGET_ASSET,
                       peers: Sequence[int] = PEER_ASSETS) -> DataFrame:
    """Target rows with each peer's same-venue, same-day close."""
    out = series.attach_peer_closes(read_current_prices(spark, data_dir), target, peers)
    return out.select("venue_id", "trade_date", "close", *[f"close_{p}" for p in peers])


ATTACH_PEER_CLOSES_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT t.venue_id, t.trade_date, t.close, p2.close AS close_102, p3.close AS close_103
FROM current_quotes t
LEFT JOIN current_quotes p2 ON p2.venue_id = t.venue_id AND p2.trade_date = t.trade_date AND p2.asset_id = 102
LEFT JOIN current_quotes p3 ON p3.venue_id = t.venue_id AND p3.trade_date = t.trade_date AND p3.asset_id = 103
WHERE t.asset_id = 101""")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' close scaled to [0, 1] by its own minimum and maximum."""
    quotes = read_current_prices(spark, data_dir).select(*QUOTE_KEY, "close")
    return prep.minmax_scale(quotes)


MINMAX_SQL_BODY = """
SELECT venue_id, asset_id, trade_date, close,
  CASE WHEN close IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END AS scaled_close
FROM (SELECT *, min(close) OVER (PARTITION BY venue_id, asset_id) AS lo,
             max(close) OVER (PARTITION BY venue_id, asset_id) AS hi FROM {src})"""

MINMAX_SCALE_SQL = with_ctes(CURRENT_QUOTES_CTE, body=MINMAX_SQL_BODY.format(src="current_quotes"))


def normalized_price_comparison(spark: SparkSession, data_dir: str, target: int = TARGET_ASSET,
                                peers: Sequence[int] = PEER_ASSETS) -> DataFrame:
    """Target and peer closes from their common start, each min-max scaled."""
    aligned = series.align_common_start(read_current_prices(spark, data_dir), target, peers)
    return prep.minmax_scale(aligned.select(*QUOTE_KEY, "close"))


NORMALIZED_PRICE_COMPARISON_SQL = with_ctes(CURRENT_QUOTES_CTE, STUDY_STARTS_CTE, """
aligned AS (
  SELECT q.venue_id, q.asset_id, q.trade_date, q.close
  FROM current_quotes q JOIN starts s USING (venue_id)
  WHERE q.asset_id IN (101, 102, 103) AND q.trade_date >= s.start_date
)""", body=MINMAX_SQL_BODY.format(src="aligned"))


def consolidate_venues(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one price history per asset: each day's median prices and summed volume over all venues.

    Only finite prices above zero and finite volumes from zero up count, so one
    venue's gap or error leaves a day's price usable. ``close_spread`` tells how
    far the venues' closes lie apart, as a share of the merged close.
    """
    path = out_dir or run_dir(spark, "consolidated_quotes")

    def finite(c: str) -> Column:
        return F.col(c) < float("inf")

    prices = {c: F.when(finite(c) & (F.col(c) > 0), F.col(c)) for c in PRICES}
    merged = read_current_prices(spark, data_dir).groupBy("asset_id", DAY).agg(
        *[F.median(value).alias(c) for c, value in prices.items()],
        F.sum(F.when(finite("volume") & (F.col("volume") >= 0), F.col("volume"))).alias("volume"),
        F.count("*").alias("n_venues"), (F.max(prices["close"]) - F.min(prices["close"])).alias("apart"))
    merged.select("asset_id", DAY, *PRICE_VOLUME, "n_venues", (F.col("apart") / F.col("close")).alias("close_spread")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_COUNTED = "CASE WHEN {c} > 0 AND NOT isinf({c}) THEN {c} END"
CONSOLIDATE_VENUES_SQL = with_ctes(CURRENT_QUOTES_CTE, body="SELECT asset_id, trade_date, "
    + ", ".join(f"median({_COUNTED.format(c=c)}) AS {c}" for c in PRICES)
    + ", sum(CASE WHEN volume >= 0 AND NOT isinf(volume) THEN volume END) AS volume, count(*) AS n_venues, "
    + "(max({c}) - min({c})) / median({c}) AS close_spread".format(c=_COUNTED.format(c="close"))
    + " FROM current_quotes GROUP BY ALL")

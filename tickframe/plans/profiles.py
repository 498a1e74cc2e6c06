"""Profiling jobs: summaries, missing values, shares, quality and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import series, stats
from tickframe.plans.common_sql import CURRENT_QUOTES_CTE, FEATURES_CTE, with_ctes
from tickframe.plans.features import MULTI_ASSET_CTE, daily_features, feature_rows
from tickframe.schema import FEATURE_VALUES, PEER_ASSETS, PRICE_VOLUME, QUOTE_KEY, TARGET_ASSET
from tickframe.session import run_dir
from tickframe.sources.quotes import read_current_prices, read_current_quotes
from tickframe.sources.tables import read_table
from tickframe.sources.trades import unique_trades


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every price and volume column."""
    return stats.describe_series(read_current_prices(spark, data_dir))


_LONG_QUOTES = """
long_q AS (
  SELECT venue_id, asset_id, column_name, v FROM current_quotes
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (open, high, low, close, volume))
)"""

DESCRIBE_SERIES_SQL = with_ctes(CURRENT_QUOTES_CTE, _LONG_QUOTES, body="""
SELECT venue_id, asset_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long_q GROUP BY ALL""")


def approx_describe(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As describe_series with sketch quartiles of bounded memory."""
    return stats.approx_describe(read_current_prices(spark, data_dir), accuracy=accuracy)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every series."""
    quotes = read_current_quotes(spark, data_dir).select(*QUOTE_KEY, *PRICE_VOLUME, "currency")
    return stats.null_counts(quotes)


NULL_COUNTS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, column_name, null_count FROM (
  SELECT venue_id, asset_id,
    count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
    count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
    count(*) FILTER (WHERE volume IS NULL) AS volume, count(*) FILTER (WHERE currency IS NULL) AS currency
  FROM current_quotes GROUP BY ALL)
UNPIVOT (null_count FOR column_name IN (open, high, low, close, volume, currency))""")


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values per column of every series."""
    quotes = read_current_quotes(spark, data_dir).select(*QUOTE_KEY, *PRICE_VOLUME, "currency")
    return stats.non_null_counts(quotes)


NON_NULL_COUNTS_SQL = with_ctes(CURRENT_QUOTES_CTE, body="""
SELECT venue_id, asset_id, column_name, present_count FROM (
  SELECT venue_id, asset_id, count(trade_date) AS trade_date, count(open) AS open, count(high) AS high,
         count(low) AS low, count(close) AS close, count(volume) AS volume, count(currency) AS currency
  FROM current_quotes GROUP BY ALL)
UNPIVOT (present_count FOR column_name IN (trade_date, open, high, low, close, volume, currency))""")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dropping incomplete feature rows per series."""
    return stats.cleaning_report(daily_features(spark, data_dir))


CLEANING_REPORT_SQL = with_ctes(FEATURES_CTE, body="""
SELECT venue_id, asset_id, count(*) AS rows_before,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
         AND close IS NOT NULL AND volume IS NOT NULL AND sma_50 IS NOT NULL AND sma_200 IS NOT NULL
         AND ema_50 IS NOT NULL AND ema_200 IS NOT NULL AND macd IS NOT NULL AND signal_line IS NOT NULL
         AND rsi IS NOT NULL AND daily_return IS NOT NULL AND volatility IS NOT NULL
         AND price_direction IS NOT NULL) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM features GROUP BY ALL""")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of up days and other days per series, before cleaning."""
    from tickframe.operators.indicators import price_direction

    quotes = read_current_prices(spark, data_dir).select(*QUOTE_KEY, "close")
    return stats.value_shares(price_direction(quotes))


VALUE_SHARES_SQL = with_ctes(FEATURES_CTE, body="""
SELECT venue_id, asset_id, price_direction, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY venue_id, asset_id) AS pct
FROM features GROUP BY venue_id, asset_id, price_direction""")


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counts of load and value problems in the daily quotes."""
    raw = read_table(spark, data_dir, "daily_quotes")
    return stats.quote_quality_report(raw, read_current_prices(spark, data_dir))


QUOTE_QUALITY_REPORT_SQL = with_ctes(CURRENT_QUOTES_CTE, """
loads AS (
  SELECT r.venue_id, r.asset_id, r.raw_rows, r.raw_rows - d.distinct_rows AS repeat_rows
  FROM (SELECT venue_id, asset_id, count(*) AS raw_rows FROM daily_quotes GROUP BY ALL) r
  JOIN (SELECT venue_id, asset_id, count(*) AS distinct_rows
        FROM (SELECT DISTINCT * FROM daily_quotes) GROUP BY ALL) d USING (venue_id, asset_id)
),
keyed AS (
  SELECT venue_id, asset_id, trade_date, count(DISTINCT loaded_at) AS nl,
         count(DISTINCT loaded_at) FILTER (WHERE loaded_at >= CAST(trade_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late
  FROM daily_quotes GROUP BY ALL
),
vals AS (
  SELECT venue_id, asset_id, count(*) AS days,
    count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS incomplete_days,
    count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND (high < low OR close < low OR close > high OR open < low OR open > high)) AS bad_range_days,
    count(*) FILTER (WHERE close <= 0) AS nonpositive_close_days,
    count(*) FILTER (WHERE volume < 0) AS negative_volume_days,
    CAST(datediff('day', min(trade_date), max(trade_date)) + 1 - count(*) AS BIGINT) AS gap_days
  FROM current_quotes GROUP BY ALL
)""", body="""
SELECT l.venue_id, l.asset_id, l.raw_rows, l.repeat_rows, k.restated_days, k.late_rows, v.days, v.incomplete_days, v.bad_range_days, v.nonpositive_close_days, v.negative_volume_days, v.gap_days
FROM loads l JOIN vals v USING (venue_id, asset_id)
JOIN (SELECT venue_id, asset_id, count(*) FILTER (WHERE nl > 1) AS restated_days,
             CAST(sum(late) AS BIGINT) AS late_rows FROM keyed GROUP BY ALL) k USING (venue_id, asset_id)""")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the 15 feature columns per series."""
    return stats.correlation_matrix(daily_features(spark, data_dir))


def _pairs_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT venue_id, asset_id, '{a}' AS col_a, '{b}' AS col_b, "
                f"CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM features"
            )
    return "\nUNION ALL\n".join(parts)


_R_SQL = """
SELECT venue_id, asset_id, col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) >= 2
        AND regr_sxx(b, a) > 0 AND regr_syy(b, a) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a)))) END AS r
FROM pairs GROUP BY ALL"""

CORRELATION_MATRIX_SQL = with_ctes(
    FEATURES_CTE, "pairs AS (" + _pairs_sql(list(FEATURE_VALUES)) + ")", body=_R_SQL
)


def rank_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 feature columns of each series ranked by signed r with close."""
    return stats.rank_by_correlation(daily_features(spark, data_dir))


def _close_pairs_sql(cols: list[str], src: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT venue_id, asset_id, '{a}' AS col_a, 'close' AS col_b, CAST({a} AS DOUBLE) AS a, "
        f"close AS b FROM {src}"
        for a in cols
    )


_RANK_SQL = """
SELECT venue_id, asset_id,
       CAST(row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY r DESC NULLS LAST, col_a) AS INTEGER) AS rank,
       col_a AS column_name, r, n
FROM (""" + _R_SQL + ")"

RANK_BY_CORRELATION_SQL = with_ctes(
    FEATURES_CTE, "pairs AS (" + _close_pairs_sql(list(FEATURE_VALUES), "features") + ")", body=_RANK_SQL
)


def describe_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary statistics of price and quantity over all counted trades of each asset, with exact quartiles.

    An asset's trades are a series without a bound, so no step holds them together.
    """
    path = out_dir or run_dir(spark, "counted_trades")
    unique_trades(read_table(spark, data_dir, "trades")).select("asset_id", "price", "qty").write.mode("overwrite").parquet(path)
    return stats.describe_long_series(spark.read.parquet(path), ("price", "qty"), ("asset_id",))


DESCRIBE_TRADES_SQL = """
SELECT asset_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (UNPIVOT (SELECT DISTINCT ON (trade_id) asset_id, price, qty FROM trades WHERE price > 0 AND NOT isnan(price) AND qty > 0)
      ON price, qty INTO NAME column_name VALUE v)
GROUP BY ALL"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily returns between every two assets of a venue, to find useful peers."""
    return stats.return_correlations(read_current_prices(spark, data_dir).select(*QUOTE_KEY, "close"))


RETURN_CORRELATIONS_SQL = with_ctes(CURRENT_QUOTES_CTE, """
filled AS (
  SELECT venue_id, asset_id, trade_date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS c
  FROM current_quotes
),
returns AS (
  SELECT venue_id, asset_id, trade_date,
         c / nullif(lag(c) OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date), 0) - 1 AS r
  FROM filled
)""", body="""
SELECT a.venue_id, a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS n_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.venue_id = b.venue_id AND a.trade_date = b.trade_date AND a.asset_id < b.asset_id
WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""")


def peer_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target features and peer closes ranked by r with the target close, per venue."""
    quotes = read_current_prices(spark, data_dir)
    multi = series.multi_asset_rows(feature_rows(quotes.where(F.col("asset_id") == TARGET_ASSET)), quotes)
    cols = list(FEATURE_VALUES) + [f"close_{p}" for p in PEER_ASSETS]
    pairs = stats.correlation_pairs(multi, cols, ["venue_id"], against=["close"])
    w = Window.partitionBy("venue_id").orderBy(F.col("r").desc_nulls_last(), F.col("col_a"))
    return pairs.select(
        "venue_id",
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("col_a").alias("column_name"),
        "r",
        "n",
    )


PEER_CORRELATION_RANKING_SQL = with_ctes(
    FEATURES_CTE,
    MULTI_ASSET_CTE,
    "pairs AS (" + _close_pairs_sql(list(FEATURE_VALUES) + ["close_102", "close_103"], "multi") + ")",
    body="""
SELECT venue_id, CAST(row_number() OVER (PARTITION BY venue_id ORDER BY r DESC NULLS LAST, col_a) AS INTEGER) AS rank,
       col_a AS column_name, r, n
FROM (""" + _R_SQL.replace("venue_id, asset_id,", "venue_id,", 1) + ")",
)

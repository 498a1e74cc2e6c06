"""Jobs over the daily feature table: quotes plus the ten technical indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators import series
from tickframe.operators.prep import PRESETS
from tickframe.plans.common_sql import (
    COMPLETE_FEATURES,
    FEATURE_SELECT,
    FEATURES_CTE,
    with_ctes,
)
from tickframe.schema import FEATURE_VALUES, PRICE_VOLUME, QUOTE_KEY, TARGET_ASSET
from tickframe.session import run_dir
from tickframe.sources.quotes import read_current_prices

FEATURE_COLUMNS = list(QUOTE_KEY) + list(FEATURE_VALUES)


def feature_rows(quotes: DataFrame) -> DataFrame:
    """Current price rows with the ten indicators appended, one row per series day."""
    return ind.add_indicators(quotes.select(*QUOTE_KEY, *PRICE_VOLUME))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the quotes in ``data_dir`` (not written)."""
    return feature_rows(read_current_prices(spark, data_dir))


def compute_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily feature table and return it as stored."""
    path = out_dir or run_dir(spark, "daily_features")
    daily_features(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COMPUTE_FEATURE_TABLE_SQL = with_ctes(FEATURES_CTE, body=f"SELECT {FEATURE_SELECT} FROM features")


def _quote_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_prices(spark, data_dir).select(*QUOTE_KEY, "close")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 50- and 200-row simple moving averages of close."""
    return ind.sma(_quote_close(spark, data_dir), "close", (50, 200))


SMA_SQL = with_ctes(FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, sma_50, sma_200 FROM features")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted EMAs of close with spans 12, 26, 50 and 200."""
    return ind.ema(_quote_close(spark, data_dir), "close", (12, 26, 50, 200))


EMA_SQL = with_ctes(FEATURES_CTE, body="""
SELECT n.venue_id, n.asset_id, n.trade_date, n.close, e.e12 AS ema_12, e.e26 AS ema_26,
       e.e50 AS ema_50, e.e200 AS ema_200
FROM numbered n JOIN ema_rec e USING (venue_id, asset_id, rn)""")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line: 12-span minus 26-span EMA of close."""
    return ind.macd_line(_quote_close(spark, data_dir), keep_signal=False)


MACD_SQL = with_ctes(FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, macd FROM features")


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line and its 9-span signal line."""
    return ind.macd_line(_quote_close(spark, data_dir), keep_signal=True)


MACD_SIGNAL_SQL = with_ctes(
    FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, macd, signal_line FROM features"
)


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of close from the previous row."""
    return ind.price_diff(_quote_close(spark, data_dir))


PRICE_DIFF_SQL = with_ctes(FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, d AS diff FROM features")


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row mean up-move and down-move of close."""
    return ind.avg_gain_loss(_quote_close(spark, data_dir))


AVG_GAIN_LOSS_SQL = with_ctes(
    FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, avg_gain, avg_loss FROM features"
)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row relative strength index with plain means."""
    return ind.rsi(_quote_close(spark, data_dir))


RSI_SQL = with_ctes(FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, rsi FROM features")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change of close from the previous row."""
    return ind.daily_return(_quote_close(spark, data_dir))


DAILY_RETURN_SQL = with_ctes(
    FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, daily_return FROM features"
)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-row volatility of daily returns, not annualised."""
    return ind.volatility(ind.daily_return(_quote_close(spark, data_dir)))


VOLATILITY_SQL = with_ctes(
    FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, daily_return, volatility FROM features"
)


def price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when close rose from the previous row, else 0."""
    return ind.price_direction(_quote_close(spark, data_dir))


PRICE_DIRECTION_SQL = with_ctes(
    FEATURES_CTE, body="SELECT venue_id, asset_id, trade_date, close, price_direction FROM features"
)


def slice_rows(spark: SparkSession, data_dir: str, start: int = 199, stop: int = 205) -> DataFrame:
    """Feature rows at 0-based positions ``start`` to ``stop - 1`` of every series."""
    return series.slice_rows(daily_features(spark, data_dir), start, stop)


SLICE_ROWS_SQL = with_ctes(FEATURES_CTE, body=f"""
SELECT {FEATURE_SELECT}, CAST(rn - 1 AS INTEGER) AS row_index FROM features WHERE rn - 1 >= 199 AND rn - 1 < 205""")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every value present."""
    return series.drop_incomplete(daily_features(spark, data_dir))


DROP_INCOMPLETE_SQL = with_ctes(FEATURES_CTE, body=f"SELECT {FEATURE_SELECT} FROM features WHERE {COMPLETE_FEATURES}")


def select_features(spark: SparkSession, data_dir: str, preset: str = "full_history") -> DataFrame:
    """Model inputs and target of a preset from complete feature rows."""
    complete = series.drop_incomplete(daily_features(spark, data_dir))
    return series.select_features(complete, PRESETS[preset])


SELECT_FEATURES_SQL = with_ctes(FEATURES_CTE, body=f"""
SELECT venue_id, asset_id, trade_date, low, high, open, daily_return, rsi, sma_50, close
FROM features WHERE {COMPLETE_FEATURES}""")


def multi_asset_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete target feature rows from the common start with peer closes."""
    quotes = read_current_prices(spark, data_dir)
    return series.multi_asset_rows(feature_rows(quotes.where(F.col("asset_id") == TARGET_ASSET)), quotes)


MULTI_ASSET_CTE = """
target_rows AS (SELECT * FROM features WHERE asset_id = 101 AND """ + COMPLETE_FEATURES + """),
m_starts AS (
  SELECT t.venue_id, greatest(t.tf, coalesce(p.f102, t.tf), coalesce(p.f103, t.tf)) AS start_date
  FROM (SELECT venue_id, min(trade_date) AS tf FROM target_rows GROUP BY venue_id) t
  LEFT JOIN (SELECT venue_id,
                    min(CASE WHEN asset_id = 102 THEN trade_date END) AS f102,
                    min(CASE WHEN asset_id = 103 THEN trade_date END) AS f103
             FROM current_quotes WHERE asset_id IN (102, 103) GROUP BY venue_id) p USING (venue_id)
),
multi AS (
  SELECT t.*, p2.close AS close_102, p3.close AS close_103
  FROM target_rows t JOIN m_starts s USING (venue_id)
  LEFT JOIN current_quotes p2 ON p2.venue_id = t.venue_id AND p2.trade_date = t.trade_date AND p2.asset_id = 102
  LEFT JOIN current_quotes p3 ON p3.venue_id = t.venue_id AND p3.trade_date = t.trade_date AND p3.asset_id = 103
  WHERE t.trade_date >= s.start_date
)"""

MULTI_ASSET_TRAINING_SET_SQL = with_ctes(FEATURES_CTE, MULTI_ASSET_CTE,
                                         body=f"SELECT {FEATURE_SELECT}, close_102, close_103 FROM multi")

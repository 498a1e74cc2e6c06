"""Jobs that score stored forecasts and the naive same-day baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import evaluate, prep, series
from tickframe.plans.common_sql import COMPLETE_FEATURES, CURRENT_QUOTES_CTE, FEATURES_CTE, with_ctes
from tickframe.plans.features import daily_features
from tickframe.schema import DAY, PRICE_VOLUME, SERIES
from tickframe.sources.quotes import read_current_prices
from tickframe.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecasts"), read_current_prices(spark, data_dir)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, low and high as same-day estimates of close on each series' test rows."""
    complete = series.drop_incomplete(daily_features(spark, data_dir))
    split = prep.chronological_split(complete.select(*SERIES, DAY, *PRICE_VOLUME))
    return evaluate.baseline_metrics(split.where(F.col("split") == "test"))


_METRICS = """count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
  100 * avg(abs((y - p) / y)) FILTER (WHERE y <> 0) AS mape,
  100 * avg(2 * abs(p - y) / (abs(y) + abs(p))) FILTER (WHERE abs(y) + abs(p) > 0) AS smape,
  count(*) FILTER (WHERE y <> 0) AS n_mape, count(*) FILTER (WHERE abs(y) + abs(p) > 0) AS n_smape"""

BASELINE_METRICS_SQL = with_ctes(FEATURES_CTE, """
test_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS rn_c,
           count(*) OVER (PARTITION BY venue_id, asset_id) AS n_all
    FROM features WHERE """ + COMPLETE_FEATURES + """)
  WHERE rn_c > floor(n_all * 0.8::DOUBLE) + floor(n_all * 0.1::DOUBLE)
),
long_rows AS (
  SELECT venue_id, asset_id, predictor, close AS y, p
  FROM test_rows UNPIVOT (p FOR predictor IN (open, low, high))
)""", body=f"SELECT venue_id, asset_id, predictor, {_METRICS} FROM long_rows GROUP BY ALL")

_LATEST_CTE = """
latest AS (
  SELECT f.* REPLACE (CASE WHEN lower(CAST(f.predicted_close AS VARCHAR)) LIKE '%nan%' THEN NULL
                            ELSE f.predicted_close END AS predicted_close)
  FROM forecasts f JOIN (
    SELECT model_name, venue_id, asset_id, arg_max(run_id, (made_at, run_id)) AS run_id
    FROM forecasts GROUP BY ALL) r USING (model_name, venue_id, asset_id, run_id)
),
traced AS (
  SELECT l.model_name, l.venue_id, l.asset_id, l.trade_date, l.predicted_close,
         q.close AS actual_close, q.open, q.low, q.high
  FROM latest l LEFT JOIN current_quotes q USING (venue_id, asset_id, trade_date)
)"""


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of each model's latest stored forecasts per series."""
    return evaluate.forecast_errors(*_inputs(spark, data_dir))


FORECAST_ERRORS_SQL = with_ctes(CURRENT_QUOTES_CTE, _LATEST_CTE, body=f"""
SELECT model_name, venue_id, asset_id, {_METRICS}, avg((y - p) * (y - p)) AS mse
FROM (SELECT *, actual_close AS y, predicted_close AS p FROM traced
      WHERE actual_close IS NOT NULL AND predicted_close IS NOT NULL) GROUP BY ALL""")


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model's latest forecasts get the day's price direction right."""
    return evaluate.direction_accuracy(*_inputs(spark, data_dir))


DIRECTION_ACCURACY_SQL = with_ctes(CURRENT_QUOTES_CTE, _LATEST_CTE, """
before AS (
  SELECT venue_id, asset_id, trade_date, lag(close) OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS c
  FROM current_quotes
)""", body="""
SELECT model_name, venue_id, asset_id, count(*) AS n, count(*) FILTER (WHERE actual_close > c) AS up_days,
       count(*) FILTER (WHERE predicted_close > c) AS predicted_up_days,
       count(*) FILTER (WHERE (actual_close > c) = (predicted_close > c)) AS hits, hits / n AS hit_rate
FROM traced JOIN before USING (venue_id, asset_id, trade_date)
WHERE actual_close IS NOT NULL AND predicted_close IS NOT NULL AND c IS NOT NULL GROUP BY ALL""")


def compare_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's latest forecasts beside open, low and high on the same days."""
    return evaluate.compare_with_baselines(*_inputs(spark, data_dir))


COMPARE_WITH_BASELINES_SQL = with_ctes(CURRENT_QUOTES_CTE, _LATEST_CTE, """
usable AS (
  SELECT * FROM traced WHERE predicted_close IS NOT NULL AND actual_close IS NOT NULL
    AND open IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
),
long_rows AS (
  SELECT model_name, venue_id, asset_id, model_name AS predictor, actual_close AS y, predicted_close AS p FROM usable
  UNION ALL
  SELECT model_name, venue_id, asset_id, predictor, actual_close AS y, p
  FROM (SELECT model_name, venue_id, asset_id, actual_close, open, low, high FROM usable)
  UNPIVOT (p FOR predictor IN (open, low, high))
)""", body=f"SELECT model_name, venue_id, asset_id, predictor, {_METRICS} FROM long_rows GROUP BY ALL")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models of each series ranked by the error of their latest forecasts."""
    return evaluate.model_leaderboard(forecast_errors(spark, data_dir))


MODEL_LEADERBOARD_SQL = with_ctes(CURRENT_QUOTES_CTE, _LATEST_CTE, body="""
SELECT model_name, venue_id, asset_id, rmse, mae,
       CAST(row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY rmse, mae, model_name) AS INTEGER) AS rank
FROM (SELECT model_name, venue_id, asset_id,
             sqrt(avg((actual_close - predicted_close) ** 2)) AS rmse,
             avg(abs(actual_close - predicted_close)) AS mae
      FROM traced WHERE actual_close IS NOT NULL AND predicted_close IS NOT NULL GROUP BY ALL)""")


def prediction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest forecast beside the day's actual close, open, low and high."""
    return evaluate.prediction_trace(*_inputs(spark, data_dir))


PREDICTION_TRACE_SQL = with_ctes(CURRENT_QUOTES_CTE, _LATEST_CTE, body="SELECT * FROM traced")

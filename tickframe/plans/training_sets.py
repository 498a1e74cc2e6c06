"""Jobs that scale, split and shape feature rows into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import prep, series
from tickframe.plans.common_sql import COMPLETE_FEATURES, FEATURES_CTE, with_ctes
from tickframe.plans.features import daily_features, feature_rows
from tickframe.schema import DAY, SERIES
from tickframe.session import run_dir
from tickframe.sources.quotes import read_current_prices

FULL_HISTORY = prep.PRESETS["full_history"]
SCALED = list(FULL_HISTORY) + ["close"]


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.drop_incomplete(daily_features(spark, data_dir))


def _selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_features(_complete(spark, data_dir), FULL_HISTORY)


def standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised full_history inputs and target; writes the fitted scaler table.

    The scaler (series, column, center, scale) is written first and the rows
    are scaled from the stored table, so the rows and any later inverse use
    the very same numbers.
    """
    base = out_dir or run_dir(spark, "standard_scale")
    rows = _selected(spark, data_dir)
    scaler = prep.fit_standard_scaler(rows, SCALED)
    prep.scaler_long(scaler, SCALED).write.mode("overwrite").parquet(f"{base}/scaler")
    stored = spark.read.parquet(f"{base}/scaler")
    wide = stored.groupBy(*SERIES).agg(
        *[F.max(F.when(F.col("column") == c, F.col("center"))).alias(f"{c}__center") for c in SCALED],
        *[F.max(F.when(F.col("column") == c, F.col("scale"))).alias(f"{c}__scale") for c in SCALED],
    )
    return prep.apply_standard_scaler(rows, wide, SCALED)


_SCALED_CTE = """
sel AS (SELECT venue_id, asset_id, trade_date, low, high, open, daily_return, rsi, sma_50, close
        FROM features WHERE """ + COMPLETE_FEATURES + """),
fit AS (
  SELECT venue_id, asset_id,
    avg(low) AS c_low, CASE WHEN stddev_pop(low) = 0 THEN 1 ELSE stddev_pop(low) END AS s_low,
    avg(high) AS c_high, CASE WHEN stddev_pop(high) = 0 THEN 1 ELSE stddev_pop(high) END AS s_high,
    avg(open) AS c_open, CASE WHEN stddev_pop(open) = 0 THEN 1 ELSE stddev_pop(open) END AS s_open,
    avg(daily_return) AS c_ret, CASE WHEN stddev_pop(daily_return) = 0 THEN 1 ELSE stddev_pop(daily_return) END AS s_ret,
    avg(rsi) AS c_rsi, CASE WHEN stddev_pop(rsi) = 0 THEN 1 ELSE stddev_pop(rsi) END AS s_rsi,
    avg(sma_50) AS c_sma, CASE WHEN stddev_pop(sma_50) = 0 THEN 1 ELSE stddev_pop(sma_50) END AS s_sma,
    avg(close) AS c_close, CASE WHEN stddev_pop(close) = 0 THEN 1 ELSE stddev_pop(close) END AS s_close
  FROM sel GROUP BY ALL
),
scaled AS (
  SELECT venue_id, asset_id, trade_date,
    (low - c_low) / s_low AS z_low, (high - c_high) / s_high AS z_high, (open - c_open) / s_open AS z_open,
    (daily_return - c_ret) / s_ret AS z_daily_return, (rsi - c_rsi) / s_rsi AS z_rsi,
    (sma_50 - c_sma) / s_sma AS z_sma_50, (close - c_close) / s_close AS z_close
  FROM sel JOIN fit USING (venue_id, asset_id)
)"""

STANDARD_SCALE_SQL = with_ctes(FEATURES_CTE, _SCALED_CTE, body="SELECT * FROM scaled")


def inverse_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised rows returned to price units with the stored scaler."""
    base = out_dir or run_dir(spark, "inverse_scale")
    scaled = standard_scale(spark, data_dir, base)
    return prep.inverse_standard_scaler(scaled, spark.read.parquet(f"{base}/scaler"), SCALED)


INVERSE_SCALE_SQL = with_ctes(FEATURES_CTE, _SCALED_CTE, body="""
SELECT venue_id, asset_id, trade_date, low, high, open, daily_return, rsi, sma_50, close FROM sel""")


def chronological_split(spark: SparkSession, data_dir: str, train: float = 0.8,
                        validation: float = 0.1) -> DataFrame:
    """Complete rows of each series labelled train, validation or test by time."""
    out = prep.chronological_split(_complete(spark, data_dir).select(*SERIES, DAY), train, validation)
    return out.select(*SERIES, DAY, "rn", "split")


_SPLIT_CTE = """
numbered_c AS (
  SELECT venue_id, asset_id, trade_date,
         CAST(row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS INTEGER) AS rn,
         count(*) OVER (PARTITION BY venue_id, asset_id) AS n_all
  FROM features WHERE """ + COMPLETE_FEATURES + """
),
split_rows AS (
  SELECT venue_id, asset_id, trade_date, rn,
    CASE WHEN rn <= floor(n_all * 0.8::DOUBLE) THEN 'train'
         WHEN rn <= floor(n_all * 0.8::DOUBLE) + floor(n_all * 0.1::DOUBLE) THEN 'validation'
         ELSE 'test' END AS split
  FROM numbered_c
)"""

CHRONOLOGICAL_SPLIT_SQL = with_ctes(FEATURES_CTE, _SPLIT_CTE, body="SELECT * FROM split_rows")


def split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and size of each split of each series."""
    return prep.split_boundaries(chronological_split(spark, data_dir))


SPLIT_BOUNDARIES_SQL = with_ctes(FEATURES_CTE, _SPLIT_CTE, body="""
SELECT venue_id, asset_id, split, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS n_rows FROM split_rows GROUP BY ALL""")


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five time-ordered folds per series with their sizes and date bounds."""
    return prep.expanding_folds(_complete(spark, data_dir).select(*SERIES, DAY), k)


EXPANDING_FOLDS_SQL = with_ctes(FEATURES_CTE, """
pos AS (
  SELECT venue_id, asset_id, trade_date,
         row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) - 1 AS j,
         count(*) OVER (PARTITION BY venue_id, asset_id) AS n_all
  FROM features WHERE """ + COMPLETE_FEATURES + """
),
folds AS (SELECT unnest(range(5)) AS fold)""", body="""
SELECT p.venue_id, p.asset_id, CAST(f.fold AS INTEGER) AS fold,
  CAST(count(*) FILTER (WHERE p.j < p.n_all - (5 - f.fold) * (p.n_all // 6)) AS BIGINT) AS n_train,
  CAST(count(*) FILTER (WHERE p.j >= p.n_all - (5 - f.fold) * (p.n_all // 6)
                          AND p.j < p.n_all - (4 - f.fold) * (p.n_all // 6)) AS BIGINT) AS n_test,
  min(p.trade_date) FILTER (WHERE p.j < p.n_all - (5 - f.fold) * (p.n_all // 6)) AS train_first,
  max(p.trade_date) FILTER (WHERE p.j < p.n_all - (5 - f.fold) * (p.n_all // 6)) AS train_last,
  min(p.trade_date) FILTER (WHERE p.j >= p.n_all - (5 - f.fold) * (p.n_all // 6)
                              AND p.j < p.n_all - (4 - f.fold) * (p.n_all // 6)) AS test_first,
  max(p.trade_date) FILTER (WHERE p.j >= p.n_all - (5 - f.fold) * (p.n_all // 6)
                              AND p.j < p.n_all - (4 - f.fold) * (p.n_all // 6)) AS test_last
FROM pos p CROSS JOIN folds f WHERE p.n_all // 6 > 0 GROUP BY ALL""")


def to_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised rows shaped as one-step sequences with the target."""
    scaled = standard_scale(spark, data_dir, out_dir or run_dir(spark, "to_sequences"))
    return prep.to_sequences(scaled, [f"z_{c}" for c in FULL_HISTORY], "z_close")


TO_SEQUENCES_SQL = with_ctes(FEATURES_CTE, _SCALED_CTE, body="""
SELECT venue_id, asset_id, trade_date,
       [[z_low, z_high, z_open, z_daily_return, z_rsi, z_sma_50]] AS x, [z_close] AS y
FROM scaled""")


def prepare_training_set(spark: SparkSession, data_dir: str, preset: str = "full_history",
                         out_dir: str | None = None) -> DataFrame:
    """Complete, standardised, split rows of a preset; writes scaler and cleaning counts."""
    base = out_dir or run_dir(spark, f"training_set_{preset}")
    quotes = read_current_prices(spark, data_dir)
    ts = prep.prepare_training_set(feature_rows(quotes), quotes, preset, store_at=f"{base}/candidates")
    ts.scaler.write.mode("overwrite").parquet(f"{base}/scaler")
    ts.dropped.write.mode("overwrite").parquet(f"{base}/dropped")
    ts.rows.write.mode("overwrite").parquet(f"{base}/rows")
    return spark.read.parquet(f"{base}/rows").select(*SERIES, DAY, "split", "x", "y")


PREPARE_TRAINING_SET_SQL = with_ctes(FEATURES_CTE, _SCALED_CTE, """
numbered_s AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS rn,
         count(*) OVER (PARTITION BY venue_id, asset_id) AS n_all FROM scaled
)""", body="""
SELECT venue_id, asset_id, trade_date,
  CASE WHEN rn <= floor(n_all * 0.8::DOUBLE) THEN 'train'
       WHEN rn <= floor(n_all * 0.8::DOUBLE) + floor(n_all * 0.1::DOUBLE) THEN 'validation'
       ELSE 'test' END AS split,
  [z_low, z_high, z_open, z_daily_return, z_rsi, z_sma_50] AS x, z_close AS y
FROM numbered_s""")

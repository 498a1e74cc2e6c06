"""Forecast evaluation: error metrics, naive baselines and leaderboards.

Every metric set is one aggregation per group over rows where both the
actual close and the prediction are present; baselines are unpivoted into
predictor rows so that models and baselines share one code path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null
from tickframe.functions.metrics import error_metric_aggs
from tickframe.schema import DAY, SERIES

METRIC_COLUMNS = ["n", "rmse", "mae", "mape", "smape", "n_mape", "n_smape"]
BASELINES = ("open", "low", "high")


def metrics_by(rows: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p",
               with_mse: bool = False) -> DataFrame:
    """n, rmse, mae, mape, smape, n_mape, n_smape per group of ``keys``."""
    usable = rows.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    return usable.groupBy(*keys).agg(*error_metric_aggs(y, p, with_mse))


def baseline_rows(rows: DataFrame, keys: Sequence[str], predictors: Sequence[str] = BASELINES,
                  target: str = "close") -> DataFrame:
    """One (keys, predictor, y, p) row per input row and baseline predictor."""
    return rows.select(*keys, F.col(target).alias("y"), *predictors).unpivot(
        [*keys, "y"], list(predictors), "predictor", "p"
    )


def baseline_metrics(test_rows: DataFrame, series: Sequence[str] = SERIES,
                     predictors: Sequence[str] = BASELINES) -> DataFrame:
    """Same-day open, low and high as predictions of close, per series."""
    long = baseline_rows(test_rows, series, predictors)
    return metrics_by(long, [*series, "predictor"]).select(*series, "predictor", *METRIC_COLUMNS)


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows of the latest run per (model, series).

    Latest is the greatest ``made_at``, ties to the greater ``run_id``; the
    run table is aggregated first, so the join back is against one row per
    (model, series).
    """
    runs = forecasts.groupBy("model_name", *SERIES).agg(
        F.max_by("run_id", F.struct("made_at", "run_id")).alias("run_id")
    )
    f = forecasts.withColumn("predicted_close", nan_to_null("predicted_close"))
    return f.join(runs, ["model_name", *SERIES, "run_id"], "left_semi")


def forecast_rows(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Latest forecasts with the day's current close, open, low and high (left join)."""
    q = quotes.select(*SERIES, DAY, F.col("close").alias("actual_close"), "open", "low", "high")
    return latest_forecasts(forecasts).join(q, [*SERIES, DAY], "left")


def forecast_errors(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Error metrics of each model's latest forecasts against current closes."""
    rows = forecast_rows(forecasts, quotes)
    out = metrics_by(rows, ["model_name", *SERIES], "actual_close", "predicted_close", with_mse=True)
    return out.select("model_name", *SERIES, *METRIC_COLUMNS, "mse")


def prediction_trace(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every latest forecast row beside the day's actual close, open, low and high."""
    return forecast_rows(forecasts, quotes).select(
        "model_name", *SERIES, DAY, "predicted_close", "actual_close", "open", "low", "high"
    )


def direction_accuracy(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """How often the latest forecasts of each model and series get the direction right.

    A day, and its forecast, is up if it lies above the close of the series'
    previous row. Days without an earlier close don't count.
    """
    before = F.lag("close").over(Window.partitionBy(*SERIES).orderBy(DAY))
    days = quotes.select(*SERIES, DAY, "close", before.alias("before")).where(F.col("close").isNotNull() & F.col("before").isNotNull())
    rows = latest_forecasts(forecasts).where(F.col("predicted_close").isNotNull()).join(days, [*SERIES, DAY])
    up, forecast_up = F.col("close") > F.col("before"), F.col("predicted_close") > F.col("before")
    return rows.groupBy("model_name", *SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(up).alias("up_days"), F.count_if(forecast_up).alias("predicted_up_days"),
        F.count_if(up == forecast_up).alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.col("n"))


def compare_with_baselines(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Model and open/low/high baselines scored on exactly the same days."""
    rows = forecast_rows(forecasts, quotes)
    usable = rows.where(
        F.col("predicted_close").isNotNull()
        & F.col("actual_close").isNotNull()
        & F.col("open").isNotNull()
        & F.col("low").isNotNull()
        & F.col("high").isNotNull()
    )
    keys = ["model_name", *SERIES]
    model = usable.select(*keys, F.col("model_name").alias("predictor"),
                          F.col("actual_close").alias("y"), F.col("predicted_close").alias("p"))
    base = baseline_rows(usable, keys, BASELINES, "actual_close")
    long = model.unionByName(base)
    return metrics_by(long, [*keys, "predictor"]).select(*keys, "predictor", *METRIC_COLUMNS)


def model_leaderboard(errors: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Models of each series ranked by rmse, then mae, then name."""
    w = Window.partitionBy(*series).orderBy("rmse", "mae", "model_name")
    return errors.select(
        "model_name", *series, "rmse", "mae", F.row_number().over(w).cast("int").alias("rank")
    )

"""Jobs that carry fitted models further: month-by-month updates, and training with the settings a search found."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import prep, series, training
from tickframe.operators import recurrent as rn
from tickframe.operators.trials import best_trials
from tickframe.plans.features import feature_rows
from tickframe.schema import DAY, PEER_ASSETS, SERIES, TARGET_ASSET
from tickframe.session import path_exists, run_dir
from tickframe.sources.quotes import read_current_prices
from tickframe.sources.tables import read_table

#: Passes over a month's rows by which a model adapts to them.
UPDATE_PASSES = 5


def update_models_online(spark: SparkSession, data_dir: str, targets: tuple[int, ...] = (TARGET_ASSET,), out_dir: str | None = None,
                         cfg: rn.TrainConfig = rn.TrainConfig(), passes: int = UPDATE_PASSES) -> DataFrame:
    """Adapt each target series' gru model to its test rows month by month, and compare it with the unchanged model.

    A month is scored before the model sees it. The scaler knows training rows
    only, so later prices change nothing before them. Every month's weights are
    stored as a link of a chain in ``out_dir``, those of the series with rows in
    that month; a run on a folder that holds some links goes on from the last one.
    """
    base = out_dir or run_dir(spark, "online_models")
    inputs = prep.PRESETS["full_history"]

    def written_once(name: str, make) -> DataFrame:
        if not path_exists(spark, f"{base}/{name}/_SUCCESS"):
            make().write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def complete() -> DataFrame:
        quotes = read_current_prices(spark, data_dir).where(F.col("asset_id").isin([*targets]))
        return series.drop_incomplete(feature_rows(quotes)).select(*SERIES, DAY, *inputs, "close")

    rows, wide = prep.split_and_scale(written_once("complete", complete), inputs, fit_on_train=True)
    scaler = written_once("scaler", lambda: prep.scaler_long(wide, [*inputs, "close"]))
    rows = written_once("rows", lambda: rows)
    start = written_once("start", lambda: training.train_per_series(rows, scaler, ("gru",), cfg=cfg))

    month, test = F.trunc(DAY, "month"), rows.where(F.col("split") == "test")
    fixed = written_once("fixed", lambda: training.errors_by_month(test, scaler, start))
    # A series' month goes on from the one before it that has rows, or from the start. There are at most as many such pairs as pairs of months.
    earlier = fixed.select(*SERIES, "month", F.lag("month").over(Window.partitionBy(*SERIES).orderBy("month")).alias("before"))
    sources: dict[dt.date, list[dt.date | None]] = {}
    for r in sorted(earlier.select("month", "before").distinct().collect(), key=lambda r: (r.month, r.before or dt.date.min)):
        sources.setdefault(r.month, []).append(r.before)
    links: dict[dt.date | None, DataFrame] = {None: start}
    for first_day, befores in sources.items():
        due = [earlier.where((F.col("month") == F.lit(first_day)) & F.col("before").eqNullSafe(F.lit(b))).select(*SERIES) for b in befores]
        current = reduce(DataFrame.unionAll, [
            links[b].select(*SERIES, "model", "weights").join(F.broadcast(own), list(SERIES)) for b, own in zip(befores, due)])
        links[first_day] = written_once(f"links/{first_day:%Y-%m}", lambda: training.continue_training(
            test.where(month == F.lit(first_day)), scaler, current, passes, cfg=cfg))
    updated = [link.select(*SERIES, F.lit(m).alias("month"), F.col("rmse").alias("rmse_updated")) for m, link in links.items() if m]
    nothing = spark.createDataFrame([], "venue_id long, asset_id long, month date, rmse_updated double")
    return fixed.join(reduce(DataFrame.unionAll, updated, nothing), [*SERIES, "month"]).select(
        *SERIES, "month", "n", F.col("rmse").alias("rmse_fixed"), "rmse_updated")


# Settings found by searches ------------------------------------------------------


def _peer_closes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closes of the studied assets per venue and day, and each one's first day per venue."""
    studied = (TARGET_ASSET, *PEER_ASSETS)
    closes = series.peer_closes(quotes, studied)
    firsts = quotes.where(F.col("asset_id").isin([*studied])).groupBy("venue_id").agg(
        *[F.min(F.when(F.col("asset_id") == p, F.col(DAY))).alias(f"first_{p}") for p in studied])
    return closes, firsts


def experiment_rows(features: DataFrame, quotes: DataFrame, experiment: str) -> tuple[DataFrame, DataFrame]:
    """Scaled and split rows of an experiment, and their scaler, for whatever asset is the target of a series.

    All but the full history begin on the common start: the latest of the
    series' first complete row and the first rows of its peers, those of the
    studied assets on its venue that aren't the target itself.
    """
    rows = series.drop_incomplete(features)
    if experiment == "full_history":
        return prep.split_and_scale(rows, prep.PRESETS["full_history"])
    studied = (TARGET_ASSET, *PEER_ASSETS)
    closes, firsts = _peer_closes(quotes)
    own = rows.groupBy(*SERIES).agg(F.min(DAY).alias("first_complete")).join(firsts, "venue_id", "left")
    peers = [F.when(F.col("asset_id") != p, F.col(f"first_{p}")) for p in studied]
    starts = own.select(*SERIES, F.greatest("first_complete", *peers).alias("start_date"))
    rows = rows.join(starts, list(SERIES)).where(F.col(DAY) >= F.col("start_date"))
    if experiment != "with_peers":
        return prep.split_and_scale(rows, prep.PRESETS[experiment])

    columns = [f"close_{p}" for p in studied]
    rows = rows.join(closes, ["venue_id", DAY], "left").dropna(subset=columns)
    inputs = [*prep.PRESETS["recent_ema"], *columns]
    scaled, scaler = prep.split_and_scale(rows, inputs)

    def of_a_peer(value: Column, at: Column) -> Column:
        """Whether an input is anything but the target's own close among the peers'."""
        own_place = F.array_position(F.array(*[F.lit(p) for p in studied]), F.col("asset_id").cast("int"))
        return (own_place == 0) | (at != own_place + len(inputs) - len(studied) - 1)

    return scaled.withColumn("x", F.filter("x", of_a_peer)), scaler


def train_tuned_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: rn.TrainConfig = rn.TrainConfig()) -> DataFrame:
    """Train each logged search's family on its series with the best settings it found, and report the test error.

    One model per search; searches whose series lacks training or validation
    rows have none. The best weights stay in the job's folder by search.
    """
    base = out_dir or run_dir(spark, "tuned_models")
    best_trials(read_table(spark, data_dir, "tuning_trials")).write.mode("overwrite").parquet(f"{base}/best")
    best = spark.read.parquet(f"{base}/best")
    quotes = read_current_prices(spark, data_dir)
    wanted = best.select(*SERIES).distinct()
    feature_rows(quotes.join(wanted, list(SERIES), "left_semi")).write.mode("overwrite").parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")

    key, parts = ["search_id"], []
    for experiment in prep.PRESETS:
        rows, scaler = experiment_rows(features, quotes, experiment)
        searches = best.where(F.col("experiment") == experiment).select("search_id", "family", *SERIES)
        close = scaler.select(*SERIES, F.col("close__center").alias("center"), F.col("close__scale").alias("scale"))
        parts.append(rows.join(close, list(SERIES)).join(searches, list(SERIES)).select(*key, "family", DAY, "split", "x", "y", "close", "center", "scale"))
    reduce(DataFrame.unionAll, parts).write.mode("overwrite").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    scaler = rows.select(*key, F.lit("close").alias("column"), "center", "scale").distinct()
    settings = best.select(*key, F.col("family").alias("model"), *training.SETTINGS)
    fits = [training.train_per_series(rows.where(F.col("family") == f), scaler, (f,), cfg=cfg, series=key, settings=settings) for f in rn.FAMILIES]
    reduce(DataFrame.unionAll, fits).write.mode("overwrite").parquet(f"{base}/models")
    models = spark.read.parquet(f"{base}/models")

    error = F.col("predicted_close") - F.col("actual_close")
    errors = training.predict(rows, scaler, models, series=key).groupBy(*key).agg(
        F.sqrt(F.avg(error * error)).alias("test_rmse"), F.avg(F.abs(error)).alias("test_mae"))
    found = best.select(*key, "trial_id", "family", "experiment", *SERIES)
    return found.join(models.drop("test_rmse"), key).join(errors, key, "left").select(
        *found.columns, "n_train", "n_val", "n_test", "epochs_run", "best_epoch", "best_val_loss", "test_rmse", "test_mae")

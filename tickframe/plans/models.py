"""Recurrent-model jobs: train per series, score, and evaluate against naive baselines.

Every job prepares its training set once and writes it (rows and scaler)
under the job's folder before training, so the grouped fits read a short
lineage and a lost executor recomputes from stored rows. Fitted weights,
loss histories and test predictions are written beside them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import evaluate, prep, series, training
from tickframe.operators import recurrent as rn
from tickframe.plans.features import feature_rows
from tickframe.schema import DAY, PEER_ASSETS, SERIES, TARGET_ASSET
from tickframe.session import run_dir, written
from tickframe.sources.fits import FitStore, fingerprint
from tickframe.sources.quotes import read_current_prices
from tickframe.sources.tables import read_table

FAMILY_NAMES = ("gru", "lstm", "bigru")
EXPERIMENTS = ("full_history", "with_peers", "recent_rsi")
#: Rows of a shard of pooled training.
SHARD_ROWS = 5000
FIT_OUTPUT = list(SERIES) + training.FIT_COLUMNS


def prepared_set(spark: SparkSession, data_dir: str, preset: str, base: str,
                 targets: Sequence[int] = (TARGET_ASSET,)) -> tuple[DataFrame, DataFrame]:
    """Write the preset's prepared rows and scaler for the target assets; return them as stored."""
    quotes = read_current_prices(spark, data_dir)
    ts = prep.prepare_training_set(feature_rows(quotes.where(F.col("asset_id").isin(list(targets)))), quotes, preset,
                                   store_at=f"{base}/candidates")
    rows = ts.rows.where(F.col("asset_id").isin(list(targets)))
    rows.write.mode("overwrite").parquet(f"{base}/rows")
    ts.scaler.where(F.col("asset_id").isin(list(targets))).write.mode("overwrite").parquet(f"{base}/scaler")
    ts.dropped.where(F.col("asset_id").isin(list(targets))).write.mode("overwrite").parquet(f"{base}/dropped")
    return spark.read.parquet(f"{base}/rows"), spark.read.parquet(f"{base}/scaler")


def fit_models(spark: SparkSession, data_dir: str, preset: str = "full_history",
               targets: Sequence[int] = (TARGET_ASSET,), families: Sequence[str] = FAMILY_NAMES,
               out_dir: str | None = None, cfg: rn.TrainConfig = rn.TrainConfig(),
               tuned: DataFrame | None = None) -> str:
    """Prepare, train and store models; returns the folder holding rows, scaler and models.

    ``tuned`` holds best trials as the tuning job stores them (its table
    ``best``); those of this preset set the layers and learning rate of their
    series and family.
    """
    base = out_dir or run_dir(spark, f"models_{preset}")
    rows, scaler = prepared_set(spark, data_dir, preset, base, targets)
    settings = None if tuned is None else tuned.where(F.col("experiment") == preset).withColumnRenamed("family", "model")
    models = training.train_per_series(rows, scaler, families, cfg=cfg, settings=settings)
    models.write.mode("overwrite").parquet(f"{base}/models")
    return base


def recorded_fit(spark: SparkSession, data_dir: str, preset: str = "full_history", targets: Sequence[int] = (TARGET_ASSET,),
                 families: Sequence[str] = FAMILY_NAMES, store: FitStore | None = None,
                 cfg: rn.TrainConfig = rn.TrainConfig(), again: bool = True) -> str:
    """Train the models and record the run; returns its id.

    Unless ``again``, a run already stored for the same quotes and parameters is taken as it is.
    """
    store = store or FitStore(spark)
    parameters = {"preset": preset, "targets": sorted(targets), "families": sorted(families), "training": asdict(cfg)}
    read = read_table(spark, data_dir, "daily_quotes").where(F.col("asset_id").isin([*targets, *PEER_ASSETS]))
    data = fingerprint(read)
    run_id = None if again else store.latest(data, parameters)
    if run_id is None:
        run_id = store.new_run()
        fit_models(spark, data_dir, preset, targets, families, store.folder(run_id), cfg)
        store.record(run_id, data, parameters)
    return run_id


def train_per_series(spark: SparkSession, data_dir: str, preset: str = "full_history",
                     targets: Sequence[int] = (TARGET_ASSET,), families: Sequence[str] = FAMILY_NAMES,
                     store: FitStore | None = None) -> DataFrame:
    """Fit report per series and family; the run's weights and loss histories stay in ``store``."""
    store = store or FitStore(spark)
    return store.models(recorded_fit(spark, data_dir, preset, targets, families, store)).select(*FIT_OUTPUT)


def model_weights(spark: SparkSession, data_dir: str, run: str | None = None, store: FitStore | None = None,
                  cfg: rn.TrainConfig = rn.TrainConfig()) -> DataFrame:
    """The losses of every epoch and all weights of the models of a stored run, to compare fits without training again.

    By default the latest run over these quotes with default parameters; it is
    made first if there is none.
    """
    store = store or FitStore(spark)
    run = run or recorded_fit(spark, data_dir, store=store, cfg=cfg, again=False)
    fits = training.with_weight_lists(store.models(run))
    return fits.select(*SERIES, "model", F.lit(run).alias("run_id"), "n_train", "n_val", "n_test", "epochs_run", "best_epoch",
                       "best_val_loss", "train_loss", "val_loss", "weights")


def fit_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gru network on every series of the target asset."""
    return train_per_series(spark, data_dir, families=("gru",))


def fit_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lstm network on every series of the target asset."""
    return train_per_series(spark, data_dir, families=("lstm",))


def fit_bigru(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bidirectional gru network on every series of the target asset."""
    return train_per_series(spark, data_dir, families=("bigru",))


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """Score the stored test rows with the stored models of ``base`` and write the result."""
    rows = spark.read.parquet(f"{base}/rows")
    scaler = spark.read.parquet(f"{base}/scaler")
    models = spark.read.parquet(f"{base}/models")
    training.predict(rows, scaler, models).write.mode("overwrite").parquet(f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


def predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-row predictions in price units of the gru, lstm and bigru models of each series."""
    base = fit_models(spark, data_dir, out_dir=out_dir)
    return predictions(spark, base)


def experiment_metrics(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Model and baseline error metrics over each series' test rows."""
    preds = predictions(spark, base)
    model_rows = preds.select(*SERIES, F.col("model").alias("predictor"),
                              F.col("actual_close").alias("y"), F.col("predicted_close").alias("p"))
    models = evaluate.metrics_by(model_rows, [*SERIES, "predictor"])
    test = spark.read.parquet(f"{base}/rows").where(F.col("split") == "test").select(*SERIES, DAY)
    quotes = read_current_prices(spark, data_dir).select(*SERIES, DAY, "open", "low", "high", "close")
    baselines = evaluate.baseline_metrics(test.join(quotes, [*SERIES, DAY]))
    return models.select(*SERIES, "predictor", *evaluate.METRIC_COLUMNS).unionByName(baselines)


def run_experiment(spark: SparkSession, data_dir: str, preset: str = "full_history",
                   targets: Sequence[int] = (TARGET_ASSET,), out_dir: str | None = None,
                   tuned: DataFrame | None = None, cfg: rn.TrainConfig = rn.TrainConfig()) -> DataFrame:
    """Prepare, train, score and evaluate the three networks against open, low and high.

    ``tuned`` passes the best trials of a search on to training (see :func:`fit_models`).
    """
    base = fit_models(spark, data_dir, preset, targets, out_dir=out_dir, cfg=cfg, tuned=tuned)
    metrics = experiment_metrics(spark, data_dir, base)
    metrics.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def compare_experiments(spark: SparkSession, data_dir: str, experiments: Sequence[str] = EXPERIMENTS,
                        targets: Sequence[int] = (TARGET_ASSET,), out_dir: str | None = None,
                        cfg: rn.TrainConfig = rn.TrainConfig()) -> DataFrame:
    """The experiment under each preset, side by side; each preset keeps its own folder."""
    root = out_dir or run_dir(spark, "experiments")
    parts = []
    for name in experiments:
        m = run_experiment(spark, data_dir, name, targets, out_dir=f"{root}/{name}", cfg=cfg)
        parts.append(m.select(F.lit(name).alias("experiment"), *m.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_pooled(spark: SparkSession, data_dir: str, preset: str = "full_history", family: str = "gru",
                 out_dir: str | None = None, cfg: rn.TrainConfig = rn.TrainConfig(), shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One network over the train rows of every series, trained data-parallel by shard.

    The prepared rows are written once, dealt to shards of about ``shard_rows``
    rows, so their number depends on the data and not on the cluster.
    Every shard sends back its weights each epoch; very large sets call for
    larger shards.
    Returns the per-epoch history (epoch, train_loss, val_loss, shards, rows,
    best_epoch); the best weights are written beside it.
    """
    base = out_dir or run_dir(spark, f"pooled_{preset}_{family}")
    quotes = read_current_prices(spark, data_dir)
    ts = prep.prepare_training_set(feature_rows(quotes), quotes, preset)
    with written(ts.rows, "pooled_rows") as prepared:
        shards = 1 + prepared.count() // shard_rows
        dealt = prepared.withColumn("shard", F.pmod(F.xxhash64(*SERIES, DAY), F.lit(shards))).repartition(shards, "shard")
        dealt.sortWithinPartitions("shard", *SERIES, DAY).write.mode("overwrite").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    spec = rn.FAMILIES[family]
    params, _ = training.train_pooled(rows.where(F.col("split") == "train"),
                                      rows.where(F.col("split") == "validation"),
                                      spec, len(ts.features), cfg, epoch_log=f"{base}/history")
    spark.createDataFrame([(family, preset, bytearray(rn.pack(params)))], "model string, preset string, weights binary") \
        .write.mode("overwrite").parquet(f"{base}/model")
    return spark.read.parquet(f"{base}/history").drop("val_rows")


def pooled_training_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Losses, shards and rows of each epoch of pooled training, to follow a fit too large for one task."""
    base = out_dir or run_dir(spark, "pooled_history")
    train_pooled(spark, data_dir, out_dir=base)
    history = spark.read.parquet(f"{base}/history").where("val_rows > 0")
    return history.select(
        F.col("epoch").cast("int"), F.col("rows").alias("n_train"), F.col("val_rows").alias("n_val"),
        F.col("shards").cast("int").alias("n_shards"), "train_loss", "val_loss")


def next_day_rows(spark: SparkSession, data_dir: str, targets: Sequence[int], path: str) -> DataFrame:
    """Write the complete feature rows of the target assets with today's and the next row's close; return them as stored."""
    quotes = read_current_prices(spark, data_dir).where(F.col("asset_id").isin(list(targets)))
    following = F.lead("close").over(Window.partitionBy(*SERIES).orderBy(DAY))
    complete = series.drop_incomplete(feature_rows(quotes).withColumn("next_close", following))
    complete.select(*SERIES, DAY, *prep.PRESETS["full_history"], F.col("close").alias("today"), "next_close").write.parquet(path)
    return spark.read.parquet(path)


def forecast_next_day(spark: SparkSession, data_dir: str, targets: Sequence[int] = (TARGET_ASSET,),
                      families: Sequence[str] = FAMILY_NAMES, out_dir: str | None = None,
                      cfg: rn.TrainConfig = rn.TrainConfig()) -> DataFrame:
    """Forecast each target series' next close from the day's features, and score the models on later days.

    The scaler sees training rows only. The naive forecast is the day's own
    close. ``next_close`` is the forecast made from the series' last complete
    row, dated ``as_of``. Test forecasts are kept in the job's folder.
    """
    base = out_dir or run_dir(spark, "next_day")
    cols = prep.PRESETS["full_history"]
    days = next_day_rows(spark, data_dir, targets, f"{base}/candidates")

    known = days.where(F.col("next_close").isNotNull()).select(*SERIES, DAY, *cols, F.col("next_close").alias("close"))
    rows, wide = prep.split_and_scale(known, cols, fit_on_train=True)
    rows.write.parquet(f"{base}/rows")
    wide.write.parquet(f"{base}/scaler")
    rows, wide = spark.read.parquet(f"{base}/rows"), spark.read.parquet(f"{base}/scaler")
    scaler = prep.scaler_long(wide, [*cols, "close"])
    training.train_per_series(rows, scaler, families, cfg=cfg).write.parquet(f"{base}/models")
    fitted = spark.read.parquet(f"{base}/models")
    training.predict(rows, scaler, fitted).write.parquet(f"{base}/predictions")

    scored = spark.read.parquet(f"{base}/predictions").join(days.select(*SERIES, DAY, "today"), [*SERIES, DAY])
    error, naive = F.col("predicted_close") - F.col("actual_close"), F.col("today") - F.col("actual_close")
    errors = scored.groupBy(*SERIES, "model").agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"), F.avg(F.abs(naive)).alias("naive_mae"))
    last = days.groupBy(*SERIES).agg(F.max_by(F.struct(DAY, *cols), DAY).alias("d")).select(*SERIES, "d.*").join(wide, list(SERIES))
    newest = last.select(*SERIES, DAY, F.lit("newest").alias("split"), prep.scaled_inputs(cols).alias("x"), F.lit(None).cast("double").alias("close"))
    coming = training.predict(newest, scaler, fitted, split="newest").select(
        *SERIES, "model", F.col(DAY).alias("as_of"), F.col("predicted_close").alias("next_close"))
    key = [*SERIES, "model"]
    return fitted.select(*key, "n_train", "n_val", "n_test").join(errors, key, "left").join(coming, key)


def main(argv: list[str] | None = None) -> None:
    """Run the experiment as a standalone job: ``python -m tickframe.plans.models --data DIR``."""
    import argparse

    ap = argparse.ArgumentParser(description="Train, score and evaluate the recurrent models.")
    ap.add_argument("--data", required=True, help="folder holding daily_quotes.parquet")
    ap.add_argument("--preset", default="full_history", choices=sorted(prep.PRESETS))
    ap.add_argument("--target", type=int, nargs="+", default=[TARGET_ASSET], help="target asset ids")
    ap.add_argument("--out", help="job folder (default: a new folder under spark.checkpoint.dir)")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickframe-experiment").getOrCreate()
    run_experiment(spark, args.data, args.preset, tuple(args.target), args.out).show(100, truncate=False)


if __name__ == "__main__":
    main()

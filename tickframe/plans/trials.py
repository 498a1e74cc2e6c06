"""Jobs over the hyperparameter trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import trials as tr
from tickframe.session import run_dir
from tickframe.sources.tables import read_table


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-loss finished trial of every search, with its settings."""
    return tr.best_trials(read_table(spark, data_dir, "tuning_trials"))


BEST_TRIAL_SQL = """
SELECT search_id, arg_min(search_name, (val_loss, trial_id)) AS search_name,
  arg_min(family, (val_loss, trial_id)) AS family, arg_min(experiment, (val_loss, trial_id)) AS experiment,
  arg_min(venue_id, (val_loss, trial_id)) AS venue_id, arg_min(asset_id, (val_loss, trial_id)) AS asset_id,
  arg_min(trial_id, (val_loss, trial_id)) AS trial_id, arg_min(units_1, (val_loss, trial_id)) AS units_1,
  arg_min(units_2, (val_loss, trial_id)) AS units_2, arg_min(dropout_1, (val_loss, trial_id)) AS dropout_1,
  arg_min(dropout_2, (val_loss, trial_id)) AS dropout_2,
  arg_min(learning_rate, (val_loss, trial_id)) AS learning_rate, arg_min(epochs, (val_loss, trial_id)) AS epochs,
  min(val_loss) AS best_val_loss
FROM tuning_trials
WHERE status = 'COMPLETED' AND val_loss IS NOT NULL AND NOT isnan(val_loss) AND NOT isinf(val_loss)
GROUP BY search_id"""


def write_params_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON record of best settings per search (replacing the folder) and read it back."""
    path = out_dir or run_dir(spark, "best_params_json")
    records = tr.params_json(tr.best_trials(read_table(spark, data_dir, "tuning_trials")))
    records.write.mode("overwrite").json(path)
    return spark.read.schema("search_id bigint, search_name string, params_json string").json(path)


WRITE_PARAMS_JSON_SQL = """
SELECT search_id, search_name,
  to_json({'units_first_layer': units_1, 'units_second_layer': units_2, 'dropout_1': dropout_1,
           'dropout_2': dropout_2, 'learning_rate': learning_rate, 'best_val_loss': best_val_loss}) AS params_json
FROM (""" + BEST_TRIAL_SQL + ")"


def write_params_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a text file of 'label: value' lines per search (replacing the folder) and read them back."""
    path = out_dir or run_dir(spark, "best_params_text")
    files = tr.params_files(tr.best_trials(read_table(spark, data_dir, "tuning_trials")))
    files.write.mode("overwrite").partitionBy("search_id").text(path)
    # A search's lines are one record, so its file is read whole and numbered here.
    back = spark.read.option("wholetext", True).text(path)
    lines = back.select(F.col("search_id").cast("long").alias("search_id"), F.posexplode(F.split(F.rtrim(F.regexp_replace("value", "\n+$", "")), "\n")))
    return lines.select("search_id", (F.col("pos") + 1).alias("line_no"), F.split("col", ": ", 2)[0].alias("label"), F.col("col").alias("line"))


def resume_trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials an interrupted search must still run, with their settings."""
    return tr.unfinished_trials(read_table(spark, data_dir, "tuning_trials"))


RESUME_TRIAL_LOG_SQL = """
SELECT trial_id, arg_min(search_id, logged_at) AS search_id, arg_min(search_name, logged_at) AS search_name,
  arg_min(units_1, logged_at) AS units_1, arg_min(units_2, logged_at) AS units_2,
  arg_min(dropout_1, logged_at) AS dropout_1, arg_min(dropout_2, logged_at) AS dropout_2,
  arg_min(learning_rate, logged_at) AS learning_rate, arg_min(epochs, logged_at) AS epochs
FROM tuning_trials t
WHERE status = 'RUNNING'
  AND NOT EXISTS (SELECT 1 FROM tuning_trials f WHERE f.trial_id = t.trial_id AND f.status IN ('COMPLETED', 'FAILED'))
GROUP BY trial_id"""

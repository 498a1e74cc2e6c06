"""Incremental upkeep of the stored feature table as quote loads arrive.

The store holds the current quotes and their indicators in one table, in parts
by series bucket and year. A set of loads changes some days of some series.
For each of these series, rows are computed anew from its earliest changed day
on; earlier rows stay as they are. What such rows need from before that day is
little: the last 200 rows for the moving windows, and the state of the
exponential averages, which is stored with every row.

Only the parts from the earliest changed year of a bucket on are written, once
each, and the table switches to them all at once (see ``PartTable``). A stopped
run leaves the table as it was and can simply be repeated. A row is replaced
only by a later load, so the result doesn't depend on how loads are grouped.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.indicators import ema_path, window_indicators
from tickframe.plans.features import FEATURE_COLUMNS
from tickframe.schema import DAY, INDICATORS, PRICE_VOLUME, QUOTE_KEY, SERIES
from tickframe.session import run_dir, ship_package, written
from tickframe.sources.parts import BUCKET_ROWS, PartTable, series_bucket
from tickframe.sources.quotes import stored_quotes
from tickframe.sources.tables import read_table

#: Rows before a changed day that its indicators look back on.
LOOKBACK = 200
AVERAGES = {"ema_12": 12, "ema_26": 26, "ema_50": 50, "ema_200": 200}

#: Rows of the store: the feature table, and what later rows need to go on from a row.
#: ``missing`` counts the rows since the last present close, ``row_no`` those of the series so far.
STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in SERIES] + [T.StructField(DAY, T.DateType())]
    + [T.StructField(c, T.IntegerType() if c == "price_direction" else T.DoubleType()) for c in (*PRICE_VOLUME, *INDICATORS)]
    + [T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("ema_12", T.DoubleType()), T.StructField("ema_26", T.DoubleType()),
       T.StructField("missing", T.LongType()), T.StructField("row_no", T.LongType())])


def resumed_path(x: np.ndarray, span: int, last: float, missing: int = 0) -> np.ndarray:
    """The exponential average of ``x`` that goes on from ``last``, which ``missing`` absent values followed."""
    before = [last] + [np.nan] * missing
    return ema_path(np.concatenate([before, x]), span)[len(before):]


def resume_averages(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of one series after its first ones with ``known`` set, with averages that go on from the last of those."""
    rows = rows.sort_values(DAY, ignore_index=True)
    known = int(rows["known"].sum())
    last = rows.iloc[known - 1] if known else None
    out = rows.iloc[known:].copy()
    x = out["close"].to_numpy(np.float64, na_value=np.nan)
    missing = 0 if last is None else int(last["missing"])
    for name, span in AVERAGES.items():
        out[name] = resumed_path(x, span, np.nan if last is None else last[name], missing)
    out["macd"] = out["ema_12"] - out["ema_26"]
    out["signal_line"] = resumed_path(out["macd"].to_numpy(), 9, np.nan if last is None else last["signal_line"])
    number = np.arange(1, len(x) + 1)
    present = np.maximum.accumulate(np.where(np.isnan(x), 0, number))
    out["missing"] = number - present + np.where(present == 0, missing, 0)
    out["row_no"] = number + (0 if last is None else int(last["row_no"]))
    return out[STORE_SCHEMA.names]


class FeatureStore:
    """The feature table under ``root``, kept current load by load.

    Its parts are named for the number of buckets, the bucket and the year. A new
    table gets ``buckets`` buckets, or as many as its first loads call for; give
    their number where the first loads are few and many will follow.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.table = PartTable(spark, root, STORE_SCHEMA)
        self.buckets = next((int(p.split("-")[0]) for p in self.table.parts()), buckets)

    def features(self) -> DataFrame:
        return self.table.read().select(*FEATURE_COLUMNS)

    def _parts_since(self, first_years: Mapping[int, int], back: int = 0) -> set[str]:
        """Stored parts of the buckets in ``first_years``, from ``back`` years before the year given there on."""
        split = {p: tuple(map(int, p.split("-")[1:])) for p in self.table.parts()}
        return {p for p, (bucket, year) in split.items() if bucket in first_years and year >= first_years[bucket] - back}

    def apply(self, loads: DataFrame, change: str) -> None:
        """Fold ``loads`` into the table as the change ``change``; a change that was made already does nothing."""
        if change in self.table.changes():
            return
        new = stored_quotes(loads, PRICE_VOLUME, with_versions=False).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
        with written(new, "new_quotes") as new:
            self.buckets = self.buckets or 1 + new.count() // BUCKET_ROWS
            touched = new.groupBy(series_bucket(self.buckets).alias("bucket")).agg(F.min(F.year(DAY)).alias("year"))
            first_years = {r.bucket: r.year for r in touched.collect()}
            replaced = self._parts_since(first_years)
            stored = self.table.read(replaced)
            later = stored.select(*QUOTE_KEY, F.col("loaded_at").alias("stored_at"))
            changed = new.join(later, list(QUOTE_KEY), "left").where("stored_at IS NULL OR loaded_at > stored_at").drop("stored_at")
            starts = changed.groupBy(*SERIES).agg(F.min(DAY).alias("from_day"))
            with written(changed, "changed_quotes") as changed, written(starts, "changed_series") as starts:
                dated = stored.join(starts, list(SERIES), "left")
                kept = dated.where(F.col("from_day").isNull() | (F.col(DAY) < F.col("from_day"))).select(*STORE_SCHEMA.names)
                values = [*QUOTE_KEY, *PRICE_VOLUME, "loaded_at"]
                after = dated.where(F.col(DAY) >= F.col("from_day")).select(*values).join(changed, list(QUOTE_KEY), "left_anti")
                fresh = self._compute(after.unionByName(changed.select(*values)), self._rows_before(starts, first_years))
                part = F.concat_ws("-", F.lit(self.buckets), series_bucket(self.buckets), F.year(DAY))
                self.table.replace(kept.unionByName(fresh).withColumn("part", part), change, replaced)

    def _rows_before(self, starts: DataFrame, first_years: Mapping[int, int]) -> DataFrame:
        """The last ``LOOKBACK`` stored rows of each series before its ``from_day``.

        The year before the first changed one nearly always holds them. Older parts
        are opened only for series whose row numbers say that more rows exist.
        """
        near, every = (self._parts_since(first_years, back) for back in (1, 9999))
        before = self.table.read(near).join(starts, list(SERIES)).where(F.col(DAY) < F.col("from_day"))
        if every > near:
            found = before.groupBy(*SERIES).agg(F.count("*").alias("n"), F.max("row_no").alias("last"))
            lacking = starts.join(found, list(SERIES), "left").where(f"n IS NULL OR n < {LOOKBACK} AND n < last").select(*starts.columns)
            if not lacking.isEmpty():
                before = before.unionByName(self.table.read(every - near).join(lacking, list(SERIES)))
        latest = Window.partitionBy(*SERIES).orderBy(F.desc(DAY))
        return before.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= LOOKBACK).drop("from_day")

    def _compute(self, rows: DataFrame, before: DataFrame) -> DataFrame:
        """``rows`` with their indicators, given the rows ``before`` them in each series."""
        ship_package(self.spark)
        state = ["ema_12", "ema_26", "ema_50", "ema_200", "signal_line", "missing", "row_no"]
        nothing = [F.lit(None).cast(STORE_SCHEMA[c].dataType).alias(c) for c in state]
        both = before.select(*rows.columns, *state, "back").unionByName(rows.select("*", *nothing, F.lit(0).alias("back")))
        ready = window_indicators(both).where("back <= 1").withColumn("known", F.col("back") == 1)
        return ready.groupBy(*SERIES).applyInPandas(resume_averages, STORE_SCHEMA)


def median_load_time(raw: DataFrame):
    """The (approximate) median ``loaded_at``; any split point gives the same refreshed table."""
    return raw.agg(F.percentile_approx("loaded_at", 0.5, 10000)).first()[0]


def refreshed_store(spark: SparkSession, data_dir: str, cutoff=None, work_dir: str | None = None) -> FeatureStore:
    """The store built from loads up to ``cutoff`` and then brought up to date with the later ones."""
    raw = read_table(spark, data_dir, "daily_quotes")
    cutoff = cutoff if cutoff is not None else median_load_time(raw)
    at = F.lit(str(cutoff)).cast(raw.schema["loaded_at"].dataType)  # whatever the session's time zone
    store = FeatureStore(spark, work_dir or run_dir(spark, "feature_refresh"))
    store.apply(raw.where(F.col("loaded_at") <= at), "initial")
    store.apply(raw.where(F.col("loaded_at") > at), "after_cutoff")
    return store


def refresh_features_incremental(spark: SparkSession, data_dir: str, cutoff=None, work_dir: str | None = None) -> DataFrame:
    """Bring a stored feature table up to date after later loads, and return it.

    The table is first built from the loads up to ``cutoff`` (default: the median
    ``loaded_at``) unless ``work_dir`` holds it already. Repeating a stopped run
    on the same ``work_dir`` ends with the same table.
    """
    return refreshed_store(spark, data_dir, cutoff, work_dir).features()


def feature_store_buckets(spark: SparkSession, data_dir: str, cutoff=None, work_dir: str | None = None) -> DataFrame:
    """For each bucket of the refreshed feature store: rows, series, days covered, stored parts and what the last change rewrote.

    ``rewritten_parts`` of a bucket's ``parts`` were last written by its newest
    change, ``last_change``; uneven buckets or changes that rewrite nearly
    everything show that the number of buckets should grow.
    """
    store = refreshed_store(spark, data_dir, cutoff, work_dir)
    order = {change: i for i, change in enumerate(store.table.changes())}
    parts = spark.createDataFrame([(*map(int, p.split("-")[1:]), order[c], c) for p, c in store.table.parts().items()], "bucket long, year long, no long, change string")
    newest = parts.groupBy("bucket").agg(F.max_by("change", "no").alias("last_change"), F.count("*").alias("parts"))
    rewritten = parts.join(newest, "bucket").groupBy("bucket", "last_change", "parts").agg(F.count_if(F.col("change") == F.col("last_change")).alias("rewritten_parts"))
    series = store.features().groupBy(*SERIES).agg(F.count("*").alias("n"), F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    held = series.groupBy(series_bucket(store.buckets).alias("bucket")).agg(
        F.sum("n").alias("rows"), F.count("*").alias("series"), F.max("n").alias("longest_series"), F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    return held.join(F.broadcast(rewritten), "bucket")

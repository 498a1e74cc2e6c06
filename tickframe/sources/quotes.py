"""Current daily quotes: one row per venue, asset and day, the latest load winning.

Loads arrive as rows of ``daily_quotes``; a key may be loaded many times,
restated later with corrected values, or repeated exactly. The current row of
a key is the one with the greatest ``loaded_at``. Merging is an aggregation
keyed by (venue_id, asset_id, trade_date) with map-side partial aggregation,
so exact copies and restatements collapse before the shuffle, even when one
key holds a large share of the rows.

The stored form keeps ``load_times``, the sorted distinct load times of the
key, so that merging loads in several runs, in any order, gives the same
``versions`` and ``first_loaded_at`` as merging them all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import clean_currency, nan_to_null
from tickframe.schema import DAY, PRICE_VOLUME, QUOTE_KEY, SERIES
from tickframe.sources.tables import read_table

CURRENT_COLUMNS = list(QUOTE_KEY) + list(PRICE_VOLUME) + [
    "currency",
    "loaded_at",
    "first_loaded_at",
    "versions",
]
#: What is stored, so that later loads can be merged.
STORED_COLUMNS = CURRENT_COLUMNS + ["load_times"]
STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in SERIES] + [T.StructField(DAY, T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_VOLUME]
    + [T.StructField("currency", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
       T.StructField("first_loaded_at", T.TimestampNTZType()), T.StructField("versions", T.IntegerType()),
       T.StructField("load_times", T.ArrayType(T.TimestampNTZType()))])


def _load_row(raw: DataFrame) -> DataFrame:
    """Normalise one load row: NaN to NULL, currency trimmed and upper-cased."""
    return raw.select(
        *QUOTE_KEY,
        *[nan_to_null(c).alias(c) for c in PRICE_VOLUME],
        clean_currency("currency").alias("currency"),
        "loaded_at",
    )


def stored_quotes(raw: DataFrame, values: tuple[str, ...] = PRICE_VOLUME + ("currency",),
                  with_versions: bool = True) -> DataFrame:
    """Merge load rows into the stored form: current values plus ``load_times``.

    Each value is taken with its own ``max_by`` over ``loaded_at``: rows that
    share a key and ``loaded_at`` are identical, so all values come from the
    same winning row, and fixed-width buffers keep the aggregation hash-based.
    """
    # The aggregation is keyed by the full (series, day) key, not by series, so
    # copies of one key collapse map-side before the shuffle however many there are.
    rows = _load_row(raw)
    aggs = [F.max_by(c, "loaded_at").alias(c) for c in values]
    aggs.append(F.max("loaded_at").alias("loaded_at"))
    if with_versions:
        aggs.append(F.array_sort(F.collect_set("loaded_at")).alias("load_times"))
    merged = rows.groupBy(*QUOTE_KEY).agg(*aggs)
    if not with_versions:
        return merged
    return merged.select(
        *QUOTE_KEY,
        *values,
        "loaded_at",
        F.col("load_times")[0].alias("first_loaded_at"),
        F.size("load_times").cast("int").alias("versions"),
        "load_times",
    )


def current_quotes(raw: DataFrame) -> DataFrame:
    """One current row per key with ``first_loaded_at`` and ``versions``."""
    return stored_quotes(raw).select(*CURRENT_COLUMNS)


def current_prices(raw: DataFrame) -> DataFrame:
    """Current open, high, low, close and volume per key, nothing else."""
    return stored_quotes(raw, PRICE_VOLUME, with_versions=False).select(*QUOTE_KEY, *PRICE_VOLUME)


def merge_quote_loads(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Fold new load rows into a stored table made by :func:`stored_quotes`.

    A stored row is replaced only by a load with a later ``loaded_at``, so
    reapplying loads already merged changes nothing. A stored row that came
    from a landed file has no ``loaded_at``, and any load replaces it.
    """
    new = stored_quotes(loads).alias("n")
    old = stored.alias("o")
    joined = old.join(new, list(QUOTE_KEY), "full_outer")
    loaded = F.col("n.load_times").isNotNull()
    take_new = loaded & (F.col("o.loaded_at").isNull() | (F.col("n.loaded_at") > F.col("o.loaded_at")))

    def pick(c: str):
        return F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

    times = F.array_sort(
        F.array_union(
            F.coalesce(F.col("o.load_times"), F.array().cast("array<timestamp_ntz>")),
            F.coalesce(F.col("n.load_times"), F.array().cast("array<timestamp_ntz>")),
        )
    )
    return joined.select(
        *QUOTE_KEY,
        *[pick(c).alias(c) for c in PRICE_VOLUME],
        pick("currency").alias("currency"),
        pick("loaded_at").alias("loaded_at"),
        F.get(times, F.lit(0)).alias("first_loaded_at"),
        F.nullif(F.size(times), F.lit(0)).cast("int").alias("versions"),
        times.alias("load_times"),
    )


def read_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quotes of the ``daily_quotes`` table in ``data_dir``."""
    return current_quotes(read_table(spark, data_dir, "daily_quotes"))


def read_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices and volume of the ``daily_quotes`` table in ``data_dir``."""
    return current_prices(read_table(spark, data_dir, "daily_quotes"))

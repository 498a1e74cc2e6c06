"""Exact percentiles of series of any length, by narrowing the range that holds them.

A range of values is cut into equal slots and the rows in each are counted.
The counts tell which slot holds the wanted rank, and that slot's smallest and
largest values are the next, narrower range. A few such passes leave one value.
Only counts are ever shuffled, at most ``SLOTS`` for each range, and no task or
buffer holds the values of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import run_dir

SLOTS = 4096


def _narrow(values: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Ranks of ``wanted`` with the slot that holds them: its ``low``, ``high`` and the number of values ``before`` it."""
    spans = wanted.where("low < high").select(*key, "low", "high").distinct()
    share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    slot = F.when(F.col("value") == F.col("high"), SLOTS - 1).otherwise(F.least(F.floor(share * SLOTS), F.lit(SLOTS - 2)))
    counts = values.join(spans, list(key)).where("value BETWEEN low AND high").groupBy(*key, "low", "high", slot.alias("slot")).agg(
        F.count("*").alias("n"), F.min("value").alias("slot_low"), F.max("value").alias("slot_high"))
    earlier = Window.partitionBy(*key, "low", "high").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("skipped", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    place = F.col("rank") - F.col("before")
    found = wanted.join(counts, [*key, "low", "high"]).where((place >= F.col("skipped")) & (place < F.col("skipped") + F.col("n")))
    return found.select(*key, "rank", (F.col("before") + F.col("skipped")).alias("before"), F.col("slot_low").alias("low"), F.col("slot_high").alias("high"))


def exact_percentiles(rows: DataFrame, columns: Sequence[str], series: Sequence[str], shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """For each series and column, ``percentiles``: the interpolated values at ``shares``, in that order.

    The result is that of Spark's ``percentile``. Null values don't count, and a
    column without values gives no row. Values must be finite. Each pass reads
    the columns once more, so rows that are costly to make should be stored first.
    """
    spark, key = rows.sparkSession, [*series, "column_name"]
    values = rows.unpivot(list(series), list(columns), "column_name", "value").where("value IS NOT NULL").withColumn("value", F.col("value").cast("double"))
    spans = values.groupBy(*key).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    base, step = run_dir(spark, "percentiles"), 0
    spans.write.parquet(f"{base}/spans")
    spans = spark.read.parquet(f"{base}/spans")
    positions = F.array(*[F.lit(float(p)) * (F.col("n") - 1) for p in shares])
    ranks = F.array_distinct(F.flatten(F.transform(positions, lambda p: F.array(F.floor(p), F.ceil(p)))))
    wanted = spans.select(*key, F.explode(ranks).alias("rank"), F.lit(0).cast("long").alias("before"), "low", "high")
    found = []
    while True:
        wanted.write.parquet(f"{base}/pass={step}")
        wanted = spark.read.parquet(f"{base}/pass={step}")
        found.append(f"{base}/pass={step}")
        if wanted.where("low < high").isEmpty():
            break
        wanted, step = _narrow(values, wanted, key), step + 1
    known = spark.read.parquet(*found).where("low = high").groupBy(*key).agg(F.map_from_entries(F.collect_set(F.struct("rank", "low"))).alias("at"))

    def between(position):
        below, above = F.floor(position), F.ceil(position)
        return F.when(below == above, F.col("at")[below]).otherwise(
            (above - position) * F.col("at")[below] + (position - below) * F.col("at")[above])

    return spans.join(known, key).select(*key, F.transform(positions, between).alias("percentiles"))

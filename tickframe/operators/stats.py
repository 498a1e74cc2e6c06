"""Per-series profiles: summaries, missing values, shares, quality and correlation.

Wide per-column statistics are computed in one aggregation per series and then
turned long with ``stack`` (a narrow projection), so each profile scans its
input once and shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import nan_to_null, present
from tickframe.functions.metrics import pearson_r_aggs
from tickframe.operators.quantiles import exact_percentiles
from tickframe.schema import DAY, FEATURE_VALUES, PRICE_VOLUME, SERIES
from tickframe.session import ship_package


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], value: str) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows."""
    return df.unpivot(list(keys), list(columns), "column_name", value)


def _summary(df: DataFrame, series: Sequence[str], columns: Sequence[str], quartiles: Column | None) -> DataFrame:
    """One row per series and column; ``quartiles`` aggregates ``_v`` to a list of three, or is left out."""
    long = _long(df.select(*series, *columns), series, columns, "_v")
    v = F.col("_v")
    cuts = [] if quartiles is None else [quartiles.alias("_qs")]
    agg = long.groupBy(*series, "column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), *cuts, F.max(v).alias("max"))
    return agg if quartiles is None else _with_quartiles(agg, series)


def _with_quartiles(agg: DataFrame, series: Sequence[str]) -> DataFrame:
    cuts = [F.col("_qs")[i].alias(name) for i, name in enumerate(("q25", "median", "q75"))]
    return agg.select(*series, "column_name", "count", "mean", "std", "min", *cuts, "max")


def describe_series(df: DataFrame, columns: Sequence[str] = PRICE_VOLUME,
                    series: Sequence[str] = SERIES) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The quartiles hold a series' values in the aggregation buffer, which is
    bounded by its length. :func:`describe_long_series` and, with a rank error,
    :func:`approx_describe` need bounded memory.
    """
    return _summary(df, series, columns, F.percentile("_v", [0.25, 0.5, 0.75]))


def approx_describe(df: DataFrame, columns: Sequence[str] = PRICE_VOLUME,
                    series: Sequence[str] = SERIES, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_series` with sketch quartiles (rank error 1/accuracy)."""
    return _summary(df, series, columns, F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy))


def describe_long_series(df: DataFrame, columns: Sequence[str], series: Sequence[str]) -> DataFrame:
    """As :func:`describe_series`, quartiles included, for series of any length; reads ``df`` several times."""
    quartiles = exact_percentiles(df, columns, series).withColumnRenamed("percentiles", "_qs")
    return _with_quartiles(_summary(df, series, columns, None).join(quartiles, [*series, "column_name"], "left"), series)


def null_counts(df: DataFrame, columns: Sequence[str] = PRICE_VOLUME + ("currency",),
                series: Sequence[str] = SERIES) -> DataFrame:
    """Rows where each column is NULL (or NaN), per series; zeros included."""
    def missing(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        if dtype in ("double", "float"):
            return ~present(c)
        return F.col(c).isNull()

    wide = df.groupBy(*series).agg(*[F.count_if(missing(c)).alias(c) for c in columns])
    return _long(wide, series, columns, "null_count")


def non_null_counts(df: DataFrame, columns: Sequence[str] = (DAY,) + PRICE_VOLUME + ("currency",),
                    series: Sequence[str] = SERIES) -> DataFrame:
    """Rows where each column is present (not NULL, not NaN), per series."""
    def has(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        if dtype in ("double", "float"):
            return present(c)
        return F.col(c).isNotNull()

    wide = df.groupBy(*series).agg(*[F.count_if(has(c)).alias(c) for c in columns])
    return _long(wide, series, columns, "present_count")


def cleaning_report(features: DataFrame, columns: Sequence[str] = FEATURE_VALUES,
                    series: Sequence[str] = SERIES) -> DataFrame:
    """Rows before and after dropping incomplete rows, and the difference."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    out = features.groupBy(*series).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(complete).alias("rows_after"),
    )
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def value_shares(df: DataFrame, column: str = "price_direction",
                 series: Sequence[str] = SERIES) -> DataFrame:
    """Count and percentage of rows per value of ``column``, per series."""
    counts = df.groupBy(*series, column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*series))
    return counts.withColumn("pct", 100.0 * F.col("n") / total)


def correlation_pairs(features: DataFrame, columns: Sequence[str] = FEATURE_VALUES,
                      series: Sequence[str] = SERIES,
                      against: Sequence[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson r per series for column pairs.

    With ``against`` given, pairs are (column, a) for each a in ``against``;
    otherwise every ordered pair of ``columns``. Each input row is expanded
    into one (col_a, col_b, a, b) row per unordered pair inside the same
    stage that aggregates them, so nothing is materialised or shuffled beyond
    the partial sums; each aggregated pair then yields its mirror in the same
    narrow projection.
    """
    cols = list(columns)
    if against is None:
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    else:
        pairs = [(a, b) for b in against for a in cols]
    structs = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(a).cast("double").alias("a"),
                F.col(b).cast("double").alias("b"),
            )
            for a, b in pairs
        ]
    )
    exploded = features.select(*series, F.inline(structs))
    agg = exploded.groupBy(*series, "col_a", "col_b").agg(*pearson_r_aggs("a", "b"))
    if against is not None:
        return agg
    both = F.array(
        F.struct(F.col("col_a").alias("x"), F.col("col_b").alias("y")),
        F.struct(F.col("col_b").alias("x"), F.col("col_a").alias("y")),
    )
    ordered = F.when(F.col("col_a") == F.col("col_b"), F.slice(both, 1, 1)).otherwise(both)
    return agg.select(*series, F.explode(ordered).alias("p"), "n", "r").select(
        *series, F.col("p.x").alias("col_a"), F.col("p.y").alias("col_b"), "n", "r")


def _dense(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns of each row's asset on ``days``, in units of their size and 0 where missing, and where they are present."""
    values, held = (np.zeros((len(rows), len(days))) for _ in range(2))
    for i, (own, r) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, own)
        values[i, at], held[i, at] = (r - np.mean(r)) / (np.std(r) or 1), 1
    return values, held


def _correlate(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """Common days and correlation of the returns of every asset of ``one`` with every one of ``other``, pairs once."""
    days = np.unique(np.concatenate([*one["days"], *other["days"]]))
    (x, in_x), (y, in_y) = _dense(one, days), _dense(other, days)
    n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    var_x, var_y = n * (x**2 @ in_y.T) - sum_x**2, n * (in_x @ (y**2).T) - sum_y**2
    with np.errstate(all="ignore"):
        r = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x * var_y)
    first, second = np.meshgrid(one["asset_id"], other["asset_id"], indexing="ij")
    wanted = (n >= 2) & ((first < second) | (one is not other))
    # Returns that hardly vary on the common days lose their digits in the products, so these few pairs are done singly.
    for i, j in np.argwhere(wanted & ~(np.minimum(var_x, var_y) > 1e-5 * n**2)):
        common = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = (np.asarray(d["returns"].iloc[k])[np.isin(d["days"].iloc[k], days[common])] for d, k in ((one, i), (other, j)))
        r[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return pd.DataFrame({"venue_id": one["venue_id"].iloc[0], "asset_a": np.minimum(first, second)[wanted], "asset_b": np.maximum(first, second)[wanted],
                         "n_days": n[wanted].astype(np.int64), "correlation": np.clip(r[wanted], -1, 1)})


def return_correlations(quotes: DataFrame, block: int = 500) -> DataFrame:
    """Correlation of the daily returns of every two assets of a venue over their common days.

    A missing close counts as the last one before it. Pairs with fewer than
    two common days are left out; a return that never changes has no
    correlation. Assets of a venue are dealt to blocks of about ``block``, and
    each pair of blocks is one matrix product, so a series is sent once for
    every block and not once for every other asset.
    """
    ship_package(quotes.sparkSession)
    days = Window.partitionBy(*SERIES).orderBy(DAY)
    filled = quotes.select(*SERIES, DAY, F.last("close", ignorenulls=True).over(days).alias("c"))
    change = (F.try_divide(F.col("c"), F.lag("c").over(days)) - 1).alias("r")
    returns = filled.select(*SERIES, F.unix_date(DAY).alias("day"), change).where(F.col("r").isNotNull())
    # A daily series is bounded by its calendar.
    packed = returns.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("day", "r"))).alias("s")).select(
        *SERIES, F.col("s.day").alias("days"), F.col("s.r").alias("returns"))
    parts = returns.select(*SERIES).distinct().groupBy("venue_id").agg(F.ceil(F.count("*") / block).alias("parts"))
    dealt = packed.join(parts, "venue_id").withColumn("part", F.pmod(F.xxhash64("asset_id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["part"] == rows[c].iloc[0]] for c in ("low", "high"))
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            high = low
        return _correlate(low, high) if len(low) and len(high) else pd.DataFrame(columns=["venue_id", "asset_a", "asset_b", "n_days", "correlation"])

    blocks = dealt.select(*SERIES, "days", "returns", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = blocks.groupBy("venue_id", "low", "high").applyInPandas(correlate, "venue_id long, asset_a long, asset_b long, n_days long, correlation double")
    return found.withColumn("correlation", nan_to_null("correlation"))


def correlation_matrix(features: DataFrame, columns: Sequence[str] = FEATURE_VALUES,
                       series: Sequence[str] = SERIES) -> DataFrame:
    """r and n for every ordered pair of ``columns`` (a column with itself too)."""
    return correlation_pairs(features, columns, series).select(*series, "col_a", "col_b", "n", "r")


def rank_by_correlation(features: DataFrame, target: str = "close",
                        columns: Sequence[str] = FEATURE_VALUES,
                        series: Sequence[str] = SERIES) -> DataFrame:
    """Columns ranked by signed r with ``target``: descending, NULLs last, then name."""
    pairs = correlation_pairs(features, columns, series, against=[target])
    w = Window.partitionBy(*series).orderBy(F.col("r").desc_nulls_last(), F.col("col_a"))
    return pairs.select(
        *series,
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("col_a").alias("column_name"),
        "r",
        "n",
    )


def quote_quality_report(raw: DataFrame, current: DataFrame,
                         series: Sequence[str] = SERIES) -> DataFrame:
    """Per-series counts of load and value problems in the daily quotes.

    ``raw`` is the load log, ``current`` its current rows. Load problems
    (repeats, restatements, late loads) come from one aggregation per key of
    the log, value problems from one aggregation of current rows.
    """
    per_key = (
        raw.groupBy(*series, DAY, "loaded_at")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*series, DAY)
        .agg(
            F.sum("_copies").alias("_raw"),
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(
                F.col("loaded_at") >= F.col(DAY).cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS")
            ).alias("_late"),
        )
    )
    loads = per_key.groupBy(*series).agg(
        F.sum("_raw").alias("raw_rows"),
        (F.sum("_raw") - F.sum("_distinct")).alias("repeat_rows"),
        F.count_if(F.col("_distinct") > 1).alias("restated_days"),
        F.sum("_late").alias("late_rows"),
    )
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    all_prices = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    bad_range = all_prices & ((h < l) | (c < l) | (c > h) | (o < l) | (o > h))
    values = current.groupBy(*series).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull()).alias("incomplete_days"),
        F.count_if(bad_range).alias("bad_range_days"),
        F.count_if(c <= 0).alias("nonpositive_close_days"),
        F.count_if(v < 0).alias("negative_volume_days"),
        (F.datediff(F.max(DAY), F.min(DAY)) + 1 - F.count(F.lit(1))).cast("long").alias("gap_days"),
    )
    return loads.join(values, list(series)).select(
        *series, "raw_rows", "repeat_rows", "restated_days", "late_rows", "days",
        "incomplete_days", "bad_range_days", "nonpositive_close_days", "negative_volume_days", "gap_days",
    )

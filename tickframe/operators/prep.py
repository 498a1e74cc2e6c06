"""Scaling, time-ordered splitting and model-input shaping.

Scalers are fitted with one partial aggregation per series and applied with
a join on the series key, so the fitted table is the single source of truth
for both scaling and undoing it. Splits and folds are row-number arithmetic
over a series window; nothing is ever split at random.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.series import align_common_start, multi_asset_rows
from tickframe.schema import DAY, FEATURE_VALUES, PEER_ASSETS, SERIES, TARGET_ASSET

# Model inputs of each experiment preset, in order; the target is close.
PRESETS: dict[str, tuple[str, ...]] = {
    "full_history": ("low", "high", "open", "daily_return", "rsi", "sma_50"),
    "with_peers": ("low", "high", "open", "daily_return", "sma_50", "close_102", "ema_50", "close_103"),
    "recent_rsi": ("low", "high", "open", "daily_return", "rsi", "sma_50"),
    "recent_ema": ("low", "high", "open", "daily_return", "sma_50", "ema_50"),
}

SPLITS = ("train", "validation", "test")


def minmax_scale(df: DataFrame, value: str = "close", series: Sequence[str] = SERIES,
                 out: str = "scaled_close") -> DataFrame:
    """(x - lo) / (hi - lo) per series; 0 for a constant series, NULL stays NULL."""
    whole = Window.partitionBy(*series)
    lo = F.min(value).over(whole)
    hi = F.max(value).over(whole)
    scaled = F.when(F.col(value).isNull(), F.lit(None)).when(hi == lo, 0.0).otherwise(
        (F.col(value) - lo) / (hi - lo)
    )
    return df.withColumn(out, scaled.cast("double"))


def fit_standard_scaler(df: DataFrame, columns: Sequence[str],
                        series: Sequence[str] = SERIES) -> DataFrame:
    """Wide scaler table: per series, ``<c>__center`` (mean) and ``<c>__scale``.

    The scale is the population standard deviation; 0 becomes 1.
    """
    aggs = []
    for c in columns:
        aggs.append(F.avg(c).alias(f"{c}__center"))
        sd = F.stddev_pop(c)
        aggs.append(F.when(sd == 0, 1.0).otherwise(sd).alias(f"{c}__scale"))
    return df.groupBy(*series).agg(*aggs)


def scaler_long(scaler: DataFrame, columns: Sequence[str], series: Sequence[str] = SERIES) -> DataFrame:
    """The scaler as rows (series, column, center, scale)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__center").alias("center"),
                F.col(f"{c}__scale").alias("scale"),
            )
            for c in columns
        ]
    )
    return scaler.select(*series, F.inline(entries))


def apply_standard_scaler(df: DataFrame, scaler: DataFrame, columns: Sequence[str],
                          series: Sequence[str] = SERIES, prefix: str = "z_",
                          keep: Sequence[str] = ()) -> DataFrame:
    """z = (c - center) / scale for each column, joined on the series key."""
    joined = df.join(scaler, list(series))
    scaled = [((F.col(c) - F.col(f"{c}__center")) / F.col(f"{c}__scale")).alias(f"{prefix}{c}") for c in columns]
    return joined.select(*[c for c in df.columns if c not in columns or c in keep], *scaled)


def inverse_standard_scaler(df: DataFrame, scaler_rows: DataFrame, columns: Sequence[str],
                            series: Sequence[str] = SERIES, prefix: str = "z_") -> DataFrame:
    """c = z * scale + center, with the scaler given as (series, column, center, scale) rows."""
    wide = scaler_rows.groupBy(*series).agg(
        *[F.max(F.when(F.col("column") == c, F.col("center"))).alias(f"{c}__center") for c in columns],
        *[F.max(F.when(F.col("column") == c, F.col("scale"))).alias(f"{c}__scale") for c in columns],
    )
    joined = df.join(wide, list(series))
    restored = [(F.col(f"{prefix}{c}") * F.col(f"{c}__scale") + F.col(f"{c}__center")).alias(c) for c in columns]
    others = [c for c in df.columns if not any(c == f"{prefix}{x}" for x in columns)]
    return joined.select(*others, *restored)


def split_label(rn: Column, n: Column, train: float = 0.8, validation: float = 0.1) -> Column:
    """'train' for the first floor(N*train) rows, then floor(N*validation), then 'test'."""
    n_train = F.floor(n.cast("double") * F.lit(float(train)))
    n_val = F.floor(n.cast("double") * F.lit(float(validation)))
    return (
        F.when(rn <= n_train, F.lit("train"))
        .when(rn <= n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def chronological_split(df: DataFrame, train: float = 0.8, validation: float = 0.1,
                        series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """Append ``rn`` (1-based) and ``split`` by time order within each series."""
    w = Window.partitionBy(*series).orderBy(order)
    whole = Window.partitionBy(*series)
    out = df.withColumn("rn", F.row_number().over(w).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    return out.withColumn("split", split_label(F.col("rn"), F.col("_n"), train, validation)).drop("_n")


def split_boundaries(split_rows: DataFrame, series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """First and last date and size of each non-empty split of each series."""
    return split_rows.groupBy(*series, "split").agg(
        F.min(order).alias("first_date"),
        F.max(order).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def fold_blocks(df: DataFrame, k: int = 5, series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """Append ``_pos`` (0-based), ``_n``, ``_m`` = N // (k+1) and ``block``.

    Block -1 holds the rows before the first test block; block i (0..k-1) is
    fold i's test block. Series with m = 0 get NULL blocks.
    """
    w = Window.partitionBy(*series).orderBy(order)
    whole = Window.partitionBy(*series)
    out = df.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(whole))
    out = out.withColumn("_m", F.floor(F.col("_n") / (k + 1)))
    start = F.col("_n") - F.lit(k) * F.col("_m")
    block = F.when(F.col("_m") > 0, F.when(F.col("_pos") < start, -1).otherwise(
        F.floor((F.col("_pos") - start) / F.col("_m"))
    ))
    return out.withColumn("block", block.cast("int"))


def expanding_folds(df: DataFrame, k: int = 5, series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """Fold sizes and date bounds: fold i tests block i and trains on all before it.

    Rows are summarised per block in one aggregation; each fold's train bounds
    come from the blocks before it, so no row is copied per fold.
    """
    blocks = fold_blocks(df, k, series, order).where(F.col("block").isNotNull())
    per = blocks.groupBy(*series, "block").agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.first("_n").alias("_n"),
        F.first("_m").alias("_m"),
    )
    w = Window.partitionBy(*series).orderBy("block")
    whole = Window.partitionBy(*series)
    per = per.select(
        "*",
        F.lag("_last").over(w).alias("train_last"),
        F.min(F.when(F.col("block") == -1, F.col("_first"))).over(whole).alias("train_first"),
    )
    folds = per.where(F.col("block") >= 0)
    return folds.select(
        *series,
        F.col("block").alias("fold"),
        (F.col("_n") - (F.lit(k) - F.col("block")) * F.col("_m")).cast("long").alias("n_train"),
        F.col("_rows").cast("long").alias("n_test"),
        "train_first",
        "train_last",
        F.col("_first").alias("test_first"),
        F.col("_last").alias("test_last"),
    )


def fold_rows(df: DataFrame, k: int = 5, series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """Each row once per fold it serves, with ``fold`` and ``role`` ('train' or 'test').

    A row in block b trains folds b+1..k-1 and tests fold b; a row before the
    first block trains every fold. The copies are bounded by k per row.
    """
    blocks = fold_blocks(df, k, series, order).where(F.col("block").isNotNull())
    folds = F.sequence(F.greatest(F.col("block"), F.lit(0)), F.lit(k - 1))
    out = blocks.select("*", F.explode(folds).alias("fold"))
    role = F.when(F.col("fold") == F.col("block"), "test").otherwise("train")
    return out.withColumn("role", role).drop("_pos", "_n", "_m", "block")


def to_sequences(scaled: DataFrame, features: Sequence[str], target: str,
                 keys: Sequence[str] = SERIES + (DAY,)) -> DataFrame:
    """One-step sequences: x = [[f1..fk]], y = [target]."""
    return scaled.select(
        *keys,
        F.array(F.array(*[F.col(f) for f in features])).alias("x"),
        F.array(F.col(target)).alias("y"),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Prepared rows with their scaler and the per-series cleaning counts."""

    rows: DataFrame  # series, trade_date, split, x array<double>, y double, close
    scaler: DataFrame  # series, column, center, scale
    dropped: DataFrame  # series, rows_before, rows_kept, rows_dropped
    features: tuple[str, ...]


def preset_rows(features: DataFrame, quotes: DataFrame, preset: str,
                target: int = TARGET_ASSET, peers: Sequence[int] = PEER_ASSETS) -> DataFrame:
    """The candidate rows of a preset, before dropping incomplete ones."""
    if preset == "full_history":
        return features
    if preset == "with_peers":
        return multi_asset_rows(features, quotes, target, peers)
    if preset in ("recent_rsi", "recent_ema"):
        rows = multi_asset_rows(features, quotes, target, peers)
        return rows.drop(*[f"close_{p}" for p in peers])
    raise ValueError(f"unknown preset {preset!r}")


def scaled_inputs(columns: Sequence[str]) -> Column:
    """The array of standardised ``columns`` of rows joined with a wide scaler table."""
    return F.array(*[(F.col(c) - F.col(f"{c}__center")) / F.col(f"{c}__scale") for c in columns])


def split_and_scale(kept: DataFrame, columns: Sequence[str], train: float = 0.8, validation: float = 0.1,
                    series: Sequence[str] = SERIES, fit_on_train: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split complete rows by date and standardise ``columns`` and close; return the rows and the wide scaler.

    The scaler is fitted on all rows of a series or, with ``fit_on_train``, on
    its training rows alone, so that nothing of the later rows leaks into them.
    """
    split = chronological_split(kept, train, validation, series).drop("rn")
    fitted_on = split.where(F.col("split") == "train") if fit_on_train else kept
    scaler = fit_standard_scaler(fitted_on, list(dict.fromkeys([*columns, "close"])), series)
    y = (F.col("close") - F.col("close__center")) / F.col("close__scale")
    rows = split.join(scaler, list(series)).select(
        *series, DAY, "split", scaled_inputs(columns).alias("x"), y.alias("y"), "close")
    return rows, scaler


def prepare_training_set(features: DataFrame, quotes: DataFrame, preset: str = "full_history",
                         train: float = 0.8, validation: float = 0.1,
                         target: int = TARGET_ASSET, peers: Sequence[int] = PEER_ASSETS,
                         series: Sequence[str] = SERIES, fit_on_train: bool = False,
                         store_at: str | None = None) -> TrainingSet:
    """Complete, standardised and split rows of a preset, with the scaler kept.

    Rows with a NULL among the feature-table values or the preset's columns
    are dropped; features and target are scaled per series (see
    :func:`split_and_scale`) and the kept rows are split 80/10/10 by date.
    With ``store_at`` the candidate rows are written there first, so that
    rows, scaler and counts all come from one computation of the features.
    """
    cols = PRESETS[preset]
    candidates = preset_rows(features, quotes, preset, target, peers)
    needed = list(dict.fromkeys(list(FEATURE_VALUES) + list(cols)))
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    scaled_cols = list(dict.fromkeys([*cols, "close"]))
    flagged = candidates.select(*series, DAY, *scaled_cols, complete.alias("_complete"))
    if store_at:
        flagged.write.mode("overwrite").parquet(store_at)
        flagged = flagged.sparkSession.read.parquet(store_at)
    dropped = flagged.groupBy(*series).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if("_complete").alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_kept"))
    rows, scaler = split_and_scale(flagged.where("_complete").drop("_complete"), cols, train, validation, series, fit_on_train)
    return TrainingSet(rows, scaler_long(scaler, scaled_cols, series), dropped, tuple(cols))

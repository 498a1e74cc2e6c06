"""Technical indicators over ordered series.

All frames count rows, not calendar days. Every operator takes the series key
columns, the ordering column and the value column, so the same code serves
daily quotes and intraday bars.

Rolling values use Spark window functions over one shared
``partitionBy(series).orderBy(order)`` specification, so every indicator is
computed after a single shuffle and sort. The exponential averages are a
recursion that no window function expresses; they run in one Arrow-batched
pandas pass per series placed after the windows, which reuses the windows'
partitioning and adds no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schema import DAY, SERIES
from tickframe.session import ship_package


def series_window(series: Sequence[str] = SERIES, order: str = DAY):
    return Window.partitionBy(*series).orderBy(order)


def trailing(n: int, series: Sequence[str] = SERIES, order: str = DAY):
    """The frame of the last ``n`` rows up to and including the current one."""
    return series_window(series, order).rowsBetween(-(n - 1), 0)


def sma_expr(value: str, n: int, series=SERIES, order=DAY) -> Column:
    """Mean of the last n values; NULL unless all n rows exist and are present."""
    frame = trailing(n, series, order)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def diff_expr(value: str, series=SERIES, order=DAY) -> Column:
    """Change from the previous row; NULL on row 1 or when either is NULL."""
    return F.col(value) - F.lag(value, 1).over(series_window(series, order))


def return_expr(value: str, series=SERIES, order=DAY) -> Column:
    """Fractional change from the previous row; NULL when the previous is 0."""
    prev = F.lag(value, 1).over(series_window(series, order))
    return F.try_divide(F.col(value), prev) - 1.0


def direction_expr(value: str, series=SERIES, order=DAY) -> Column:
    """1 when the value rose from the previous row, else 0 (ties, NULLs, row 1)."""
    prev = F.lag(value, 1).over(series_window(series, order))
    return F.when(F.col(value) > prev, 1).otherwise(0).cast("int")


def sma(df: DataFrame, value: str = "close", windows: Sequence[int] = (50, 200),
        series=SERIES, order=DAY) -> DataFrame:
    """Append ``sma_<n>`` for each window length."""
    return df.withColumns({f"sma_{n}": sma_expr(value, n, series, order) for n in windows})


def price_diff(df: DataFrame, value: str = "close", series=SERIES, order=DAY) -> DataFrame:
    return df.withColumn("diff", diff_expr(value, series, order))


def avg_gain_loss(df: DataFrame, value: str = "close", n: int = 14,
                  series=SERIES, order=DAY) -> DataFrame:
    """Append ``avg_gain`` and ``avg_loss``: n-row means of up and down moves.

    A missing change counts as 0 for both; rows 1 to n-1 are NULL.
    """
    frame = trailing(n, series, order)
    d = diff_expr(value, series, order)
    tmp = df.withColumn("_d", d)
    gain = F.when(F.col("_d") > 0, F.col("_d")).otherwise(0.0)
    loss = F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0.0)
    full = F.count(F.lit(1)).over(frame) == n
    return tmp.withColumns(
        {
            "avg_gain": F.when(full, F.avg(gain).over(frame)),
            "avg_loss": F.when(full, F.avg(loss).over(frame)),
        }
    ).drop("_d")


def rsi_expr(avg_gain: str = "avg_gain", avg_loss: str = "avg_loss") -> Column:
    """Plain-mean RSI: 100 with no losses, NULL when flat or warming up."""
    g, l = F.col(avg_gain), F.col(avg_loss)
    return F.when(l > 0, 100.0 - 100.0 / (1.0 + g / l)).when(g > 0, F.lit(100.0))


def rsi(df: DataFrame, value: str = "close", n: int = 14, series=SERIES, order=DAY,
        keep_inputs: bool = False) -> DataFrame:
    out = avg_gain_loss(df, value, n, series, order).withColumn("rsi", rsi_expr())
    return out if keep_inputs else out.drop("avg_gain", "avg_loss")


def daily_return(df: DataFrame, value: str = "close", series=SERIES, order=DAY) -> DataFrame:
    return df.withColumn("daily_return", return_expr(value, series, order))


def volatility(df: DataFrame, returns: str = "daily_return", n: int = 50,
               series=SERIES, order=DAY) -> DataFrame:
    """Sample std of the last n returns times sqrt(n); NULL unless all n present."""
    frame = trailing(n, series, order)
    vol = F.when(
        F.count(returns).over(frame) == n,
        F.stddev_samp(returns).over(frame) * math.sqrt(n),
    )
    return df.withColumn("volatility", vol)


def price_direction(df: DataFrame, value: str = "close", series=SERIES, order=DAY) -> DataFrame:
    return df.withColumn("price_direction", direction_expr(value, series, order))


# Exponential averages ---------------------------------------------------------


def ema_path(x: np.ndarray, span: int) -> np.ndarray:
    """Unadjusted EMA with a = 2/(span+1), seeded by the first present value.

    NaN marks a missing value: the average is carried through it and ages, so
    after g missing rows the next value x gives
    ``(d*y + a*x) / (d + a)`` with ``d = (1-a)**(g+1)``.
    """
    return pd.Series(x).ewm(span=span, adjust=False, ignore_na=False).mean().to_numpy()


def ema_frame(values: np.ndarray, spans: Sequence[int], macd: tuple[int, int, int] | None):
    """EMA columns for one ordered series: ``ema_<span>``, and MACD if asked."""
    cols = {}
    need = set(spans)
    if macd:
        need |= {macd[0], macd[1]}
    paths = {s: ema_path(values, s) for s in sorted(need)}
    for s in spans:
        cols[f"ema_{s}"] = paths[s]
    if macd:
        fast, slow, signal = macd
        line = paths[fast] - paths[slow]
        cols["macd"] = line
        cols["signal_line"] = ema_path(line, signal)
    return cols


def with_emas(df: DataFrame, value: str = "close", spans: Sequence[int] = (50, 200),
              macd: tuple[int, int, int] | None = (12, 26, 9),
              series: Sequence[str] = SERIES, order: str = DAY) -> DataFrame:
    """Append ``ema_<span>`` columns and, with ``macd``, ``macd`` and ``signal_line``.

    One grouped pandas pass per series: rows are sorted by ``order`` inside
    the task and every column is passed through unchanged.
    """
    ship_package(df.sparkSession)
    added = [f"ema_{s}" for s in spans] + (["macd", "signal_line"] if macd else [])
    fields = [f for f in df.schema.fields if f.name not in added]
    schema = T.StructType(fields + [T.StructField(c, T.DoubleType()) for c in added])
    names = [f.name for f in fields]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = pd.to_numeric(pdf[value], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
        cols = ema_frame(x, spans, macd)
        out = pdf[names].copy()
        for c in added:
            out[c] = cols[c]
        return out

    return df.groupBy(*series).applyInPandas(per_series, schema)


def ema(df: DataFrame, value: str = "close", spans: Sequence[int] = (12, 26, 50, 200),
        series=SERIES, order=DAY) -> DataFrame:
    return with_emas(df, value, spans, None, series, order)


def macd_line(df: DataFrame, value: str = "close", fast: int = 12, slow: int = 26,
              signal: int = 9, series=SERIES, order=DAY, keep_signal: bool = True) -> DataFrame:
    out = with_emas(df, value, (), (fast, slow, signal), series, order)
    return out if keep_signal else out.drop("signal_line")


def window_indicators(df: DataFrame, value: str = "close", series: Sequence[str] = SERIES,
                      order: str = DAY) -> DataFrame:
    """Append the indicators that look back over a bounded number of rows: all but the exponential averages."""
    return (
        sma(df, value, (50, 200), series, order)
        .transform(lambda d: rsi(d, value, 14, series, order))
        .transform(lambda d: daily_return(d, value, series, order))
        .transform(lambda d: volatility(d, "daily_return", 50, series, order))
        .transform(lambda d: price_direction(d, value, series, order))
    )


def add_indicators(df: DataFrame, value: str = "close", series: Sequence[str] = SERIES,
                   order: str = DAY) -> DataFrame:
    """Append the ten indicator columns to ordered price rows.

    sma_50, sma_200, ema_50, ema_200, macd, signal_line, rsi, daily_return,
    volatility and price_direction, in that order after the input columns.
    """
    base = df.columns
    full = with_emas(window_indicators(df, value, series, order), value, (50, 200), (12, 26, 9), series, order)
    return full.select(
        *base,
        "sma_50",
        "sma_200",
        "ema_50",
        "ema_200",
        "macd",
        "signal_line",
        "rsi",
        "daily_return",
        "volatility",
        "price_direction",
    )

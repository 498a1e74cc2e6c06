"""Indicator values on tiny hand-worked series, and their laws."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import indicators as ind
from tickframe.operators.series import drop_incomplete

DAY0 = dt.date(2020, 1, 1)


def series_df(spark, closes, venue=1, asset=1):
    rows = [(venue, asset, DAY0 + dt.timedelta(days=i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, close double")


def ordered(df):
    return df.orderBy("venue_id", "asset_id", "trade_date").toPandas()


def close_to(a, b, tol=1e-6):
    if b is None:
        return a is None or (isinstance(a, float) and math.isnan(a))
    return a is not None and not math.isnan(a) and abs(a - b) <= tol * max(1.0, abs(b))


def test_short_windows_match_hand_values(spark):
    closes = [10, 11, 13, 12, 12, 12, 12, 15]
    df = series_df(spark, closes)
    out = (
        ind.sma(df, "close", (3,))
        .transform(lambda d: ind.rsi(d, "close", 3))
        .transform(ind.daily_return)
        .transform(lambda d: ind.volatility(d, "daily_return", 3))
        .transform(ind.price_direction)
    )
    out = ordered(ind.with_emas(out, "close", (3,), (3, 7, 3)))
    want = {
        "sma_3": [None, None, 11.333333, 12, 12.333333, 12, 12, 13],
        "ema_3": [10, 10.5, 11.75, 11.875, 11.9375, 11.96875, 11.984375, 13.492188],
        "macd": [0, 0.25, 0.8125, 0.671875, 0.535156, 0.416992, 0.320557, 0.994324],
        "signal_line": [0, 0.125, 0.46875, 0.570312, 0.552734, 0.484863, 0.402710, 0.698517],
        "rsi": [None, None, 100, 75, 66.666667, 0, None, 100],
        "daily_return": [None, 0.1, 0.181818, -0.076923, 0, 0, 0, 0.25],
        "volatility": [None, None, None, 0.229067, 0.230133, 0.076923, 0, 0.25],
    }
    for col, values in want.items():
        for i, v in enumerate(values):
            assert close_to(out[col][i], v, 1e-5), (col, i, out[col][i], v)
    assert list(out["price_direction"]) == [0, 1, 1, 0, 0, 0, 0, 1]


def test_ema_ages_through_missing_values(spark):
    out = ordered(ind.ema(series_df(spark, [10, None, 16]), "close", (7,)))
    assert [round(v, 6) for v in out["ema_7"]] == [10, 10, 11.846154]


def test_ema_starts_at_first_present_value(spark):
    out = ordered(ind.ema(series_df(spark, [None, None, 5, 7]), "close", (3,)))
    assert out["ema_3"][0] is None or math.isnan(out["ema_3"][0])
    assert list(out["ema_3"][2:]) == [5.0, 6.0]


def test_return_after_zero_price_is_null(spark):
    out = ordered(ind.daily_return(series_df(spark, [5, 0, 4])))
    r = list(out["daily_return"])
    assert (r[0] is None or math.isnan(r[0])) and r[1] == -1.0 and (r[2] is None or math.isnan(r[2]))


def test_cleaning_drops_warm_up_rows(spark):
    df = series_df(spark, [100 + i for i in range(260)])
    df = df.selectExpr("*", "close as open", "close as high", "close as low", "close * 10 as volume")
    feats = ind.add_indicators(df.select("venue_id", "asset_id", "trade_date", "open", "high", "low", "close", "volume"))
    # A steadily rising series has no losses, so RSI is 100, never NULL after warm-up.
    assert drop_incomplete(feats).count() == 61


def pandas_reference(closes):
    """Brute-force indicators with pandas over one series, NaN for missing."""
    s = pd.Series(closes, dtype="float64")
    out = pd.DataFrame({"close": s})
    out["sma_50"] = s.rolling(50).mean()
    d = s.diff()
    gain = d.where(d > 0, 0.0).fillna(0.0)
    loss = (-d).where(d < 0, 0.0).fillna(0.0)
    g, l = gain.rolling(14).mean(), loss.rolling(14).mean()
    rsi = 100 - 100 / (1 + g / l)
    rsi[(l == 0) & (g > 0)] = 100.0
    rsi[(l == 0) & (g == 0)] = np.nan
    out["rsi"] = rsi
    prev = s.shift(1)
    out["daily_return"] = (s / prev - 1).where(prev != 0)
    out["volatility"] = out["daily_return"].rolling(50).std() * math.sqrt(50)
    out["ema_50"] = s.ewm(span=50, adjust=False).mean().where(s.notna().cummax())
    return out


def test_matches_pandas_on_random_series_with_gaps(spark):
    rng = random.Random(7)
    closes = []
    x = 100.0
    for i in range(400):
        x *= 1 + rng.uniform(-0.03, 0.03)
        closes.append(None if rng.random() < 0.05 else x)
    df = series_df(spark, closes).selectExpr(
        "*", "close as open", "close as high", "close as low", "close as volume"
    )
    got = ordered(ind.add_indicators(df.select("venue_id", "asset_id", "trade_date", "open", "high", "low", "close", "volume")))
    want = pandas_reference([math.nan if c is None else c for c in closes])
    for col in ["sma_50", "rsi", "daily_return", "volatility", "ema_50"]:
        for i in range(len(closes)):
            w = want[col][i]
            assert close_to(got[col][i], None if math.isnan(w) else w, 1e-9), (col, i)


def test_series_do_not_affect_each_other_and_order_does_not_matter(spark):
    a = [10, 11, 12, 11, 13, 15, 14]
    b = [5, 4, 6, 7, 7, 8, 6]
    rows = [(1, 1, DAY0 + dt.timedelta(days=i), float(c)) for i, c in enumerate(a)]
    rows += [(1, 2, DAY0 + dt.timedelta(days=i), float(c)) for i, c in enumerate(b)]
    random.Random(3).shuffle(rows)
    both = spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, close double").repartition(3)
    got = ordered(ind.with_emas(ind.rsi(both, "close", 3), "close", (3,), None))
    alone = ordered(ind.with_emas(ind.rsi(series_df(spark, a), "close", 3), "close", (3,), None))
    first = got[got.asset_id == 1].reset_index(drop=True)
    pd.testing.assert_series_equal(first["ema_3"], alone["ema_3"])
    pd.testing.assert_series_equal(first["rsi"], alone["rsi"])


@pytest.mark.parametrize("extra", [1, 30])
def test_appending_days_changes_no_earlier_row(spark, extra):
    base = [100 + math.sin(i / 3) * 5 for i in range(80)]
    more = base + [100 + i for i in range(extra)]
    cols = ["sma_50", "ema_50", "rsi", "macd", "signal_line"]

    def feats(closes):
        df = series_df(spark, closes).selectExpr("*", "close as open", "close as high", "close as low", "close as volume")
        return ordered(ind.add_indicators(df.select("venue_id", "asset_id", "trade_date", "open", "high", "low", "close", "volume")))

    short, long = feats(base), feats(more)
    pd.testing.assert_frame_equal(short[cols], long[cols].iloc[: len(base)].reset_index(drop=True))
    assert long["rsi"].dropna().between(0, 100).all()

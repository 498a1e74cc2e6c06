"""Percentiles by narrowing ranges, and correlations by blocks of assets, on rows made up here."""

import datetime as dt

import numpy as np
import pytest

from tickframe.operators.quantiles import exact_percentiles
from tickframe.operators.stats import return_correlations


def test_percentiles_equal_those_of_all_values(spark):
    rng = np.random.default_rng(3)
    columns = {
        1: np.concatenate([rng.standard_normal(3001), [1e9, -1e12, 1e-300]]), 2: rng.integers(0, 4, 500).astype(float),
        3: np.array([7.5]), 4: np.array([1.0, np.nextafter(1, 2), 2.0, 3.0]), 5: np.full(90, -2.5), 6: np.array([]),
    }
    rows = [(s, float(x), None if i % 3 else float(-x)) for s, xs in columns.items() for i, x in enumerate(xs)] + [(6, None, None)]
    got = {(r.s, r.column_name): r.percentiles for r in exact_percentiles(
        spark.createDataFrame(rows, "s long, a double, b double").repartition(3), ["a", "b"], ["s"], (0, 0.25, 0.5, 0.9, 1)).collect()}
    assert len(got) == 10
    for s, xs in columns.items():
        if len(xs):
            assert np.allclose(got[s, "a"], np.percentile(xs, [0, 25, 50, 90, 100]), rtol=1e-14, atol=0), s
            assert np.allclose(got[s, "b"], np.percentile(-xs[::3], [0, 25, 50, 90, 100]), rtol=1e-14, atol=0), s


@pytest.mark.parametrize("block", [3, 500])
def test_correlations_by_blocks_equal_those_of_each_pair(spark, block):
    rng, prices = np.random.default_rng(4), {}
    for asset in range(1, 11):
        held = rng.random(60) < (0.04 if asset == 3 else 0.8)
        prices[asset] = {d: p for d, p in enumerate((100 * np.exp(rng.standard_normal(60).cumsum() / 20)).tolist()) if held[d]}
    prices[11] = dict.fromkeys(range(60), 5.0)
    prices[12] = {d: 5.0 if d < 50 else float(d) for d in range(60)}
    prices[13] = {d: 3.0 + d % 2 for d in range(45)}
    returns = {a: {d: p[d] / p[before] - 1 for before, d in zip(sorted(p), sorted(p)[1:])} for a, p in prices.items()}
    expected = {}
    for a in returns:
        for b in returns:
            common = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(common) >= 2:
                x, y = ([returns[k][d] for d in common] for k in (a, b))
                expected[a, b] = (len(common), np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None)
    rows = [(1, a, dt.date(2022, 1, 1) + dt.timedelta(days=d), p) for a, days in prices.items() for d, p in days.items()]
    got = return_correlations(spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, close double"), block).collect()
    assert len(got) == len(expected)
    for r in got:
        n, wanted = expected[r.asset_a, r.asset_b]
        assert r.n_days == n and (r.correlation is None if wanted is None else abs(r.correlation - wanted) < 1e-9), r

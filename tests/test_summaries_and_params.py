"""Approximate summaries stay within their rank bound; saved settings read back exactly."""

import re

import numpy as np
import pandas as pd
from oracle import duck

from tickframe.plans import profiles, trials

KEY = ["venue_id", "asset_id", "column_name"]


def test_approx_describe_quartiles_within_rank_bound(spark, sf001):
    approx = profiles.approx_describe(spark, sf001).toPandas()
    exact = profiles.describe_series(spark, sf001).toPandas()
    both = approx.merge(exact, on=KEY, suffixes=("", "_x"))
    assert len(both) == len(exact) == len(approx)
    for c in ("count", "mean", "std", "min", "max"):
        a, b = both[c].astype(float), both[f"{c}_x"].astype(float)
        assert np.allclose(a.fillna(-1), b.fillna(-1), rtol=1e-9)
    con = duck(sf001)
    long = con.execute("""
        WITH q AS (
          SELECT venue_id, asset_id, trade_date,
                 arg_max_null(CASE WHEN isnan(open) THEN NULL ELSE open END, loaded_at) AS open,
                 arg_max_null(CASE WHEN isnan(high) THEN NULL ELSE high END, loaded_at) AS high,
                 arg_max_null(CASE WHEN isnan(low) THEN NULL ELSE low END, loaded_at) AS low,
                 arg_max_null(CASE WHEN isnan(close) THEN NULL ELSE close END, loaded_at) AS close,
                 arg_max_null(CASE WHEN isnan(volume) THEN NULL ELSE volume END, loaded_at) AS volume
          FROM daily_quotes GROUP BY ALL)
        UNPIVOT q ON open, high, low, close, volume INTO NAME column_name VALUE v""").df()
    groups = {k: np.sort(g["v"].dropna().to_numpy()) for k, g in long.groupby(KEY)}
    for _, r in both.iterrows():
        vals = groups.get((r["venue_id"], r["asset_id"], r["column_name"]), np.array([]))
        n = len(vals)
        if n == 0:
            assert pd.isna(r["q25"]) and pd.isna(r["median"]) and pd.isna(r["q75"])
            continue
        for p, c in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            ranks = np.nonzero(vals == r[c])[0] + 1
            assert len(ranks), (r[c], c)
            assert np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_params_text_reads_back_to_the_best_trials(spark, sf001, tmp_path):
    lines = trials.write_params_text(spark, sf001, str(tmp_path / "text")).toPandas()
    best = trials.best_trial(spark, sf001).toPandas().set_index("search_id")
    for file in (tmp_path / "text").glob("search_id=*/part-*.txt"):
        assert re.fullmatch(r"(\w+: \S+\n){6}", file.read_text())
    assert set(lines["search_id"]) == set(best.index)
    labels = ["units_first_layer", "units_second_layer", "dropout_1", "dropout_2", "learning_rate", "best_val_loss"]
    source = dict(zip(labels, ["units_1", "units_2", "dropout_1", "dropout_2", "learning_rate", "best_val_loss"]))
    for sid, g in lines.groupby("search_id"):
        g = g.sort_values("line_no")
        assert g["label"].tolist() == labels
        for _, r in g.iterrows():
            label, value = r["line"].split(": ", 1)
            assert label == r["label"]
            want = best.loc[sid, source[label]]
            if label.startswith("units"):
                assert value == str(int(want))
            else:
                assert float(value) == float(want)

"""Stored runs, monthly updates and training with found settings, with short trainings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import training
from tickframe.operators.recurrent import TrainConfig
from tickframe.plans import adaptive, models
from tickframe.session import path_exists

SHORT = TrainConfig(max_epochs=3)


@pytest.fixture(scope="module")
def quotes_dir(spark, tmp_path_factory):
    """Quotes of one target series, made up here: 900 days of a random walk; and the same with other prices in the last month."""
    prices = 100 * np.exp(np.random.default_rng(1).standard_normal(900).cumsum() / 40)
    day, out = dt.date(2020, 1, 1), {}
    for name, factor in (("plain", 1.0), ("changed", 1.3)):
        rows = []
        for i, p in enumerate(prices.tolist()):
            p *= factor if i >= 885 else 1.0
            rows.append((1, 101, day + dt.timedelta(days=i), p, p * 1.01, p * 0.99, p, 10.0, "USD", dt.datetime(2023, 1, 1)))
        out[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, open double, high double, low double, close double, volume double, "
                                    "currency string, loaded_at timestamp_ntz").write.parquet(f"{out[name]}/daily_quotes.parquet")
    return out


def test_monthly_updates_resume_and_never_look_ahead(spark, quotes_dir, tmp_path, monkeypatch):
    def by_month(folder, out):
        rows = adaptive.update_models_online(spark, folder, out_dir=str(tmp_path / out), cfg=SHORT).collect()
        return [(r.month, r.n, r.rmse_fixed, r.rmse_updated) for r in sorted(rows, key=lambda r: r.month)]

    whole = by_month(quotes_dir["plain"], "whole")
    assert sum(m[1] for m in whole) == 71 and len(whole) > 2  # the last tenth of 701 complete rows, rounded up
    assert whole[0][2] == whole[0][3] and all(m[2] != m[3] for m in whole[1:])

    step, calls = training.continue_training, []

    def stop_at_second(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped after the first month")
        return step(*args, **kwargs)

    monkeypatch.setattr(training, "continue_training", stop_at_second)
    with pytest.raises(RuntimeError):
        by_month(quotes_dir["plain"], "stopped")
    assert by_month(quotes_dir["plain"], "stopped") == whole
    assert len(calls) == len(whole) + 1 and path_exists(spark, f"{tmp_path}/stopped/links/{whole[0][0]:%Y-%m}")
    assert by_month(quotes_dir["changed"], "changed")[:-1] == whole[:-1]


def test_tuned_models_train_with_the_settings_found(spark, quotes_dir, tmp_path):
    trials = [(1, 10, "gru", "full_history", 101, 32, 64, 0.5), (2, 10, "gru", "full_history", 101, 64, 32, 0.4), (3, 10, "gru", "full_history", 101, 96, 96, None),
              (4, 11, "lstm", "recent_rsi", 101, 32, 96, 0.3), (5, 12, "bigru", "recent_ema", 101, 32, 32, 0.3), (6, 13, "gru", "full_history", 999, 32, 32, 0.3)]
    spark.createDataFrame(
        [(t, s, f"search {s}", f, e, 1, a, u, v, 0.1, 0.0, 0.001, 20, "COMPLETED", loss) for t, s, f, e, a, u, v, loss in trials],
        "trial_id long, search_id long, search_name string, family string, experiment string, venue_id long, asset_id long, units_1 int, units_2 int, "
        "dropout_1 double, dropout_2 double, learning_rate double, epochs int, status string, val_loss double").write.parquet(f"{quotes_dir['plain']}/tuning_trials.parquet")
    got = {r.search_id: r for r in adaptive.train_tuned_models(spark, quotes_dir["plain"], str(tmp_path), SHORT).collect()}
    assert {s: r.trial_id for s, r in got.items()} == {10: 2, 11: 4, 12: 5}
    best = {r.search_id: r for r in spark.read.parquet(f"{tmp_path}/best").collect()}
    fits = {r.search_id: r for r in training.with_weight_lists(spark.read.parquet(f"{tmp_path}/models"), ["search_id"]).collect()}
    gates = {"gru": lambda i, u: 3 * u * (i + 2), "lstm": lambda i, u: 3 * u * (i + 1)}
    for search, r in got.items():
        b = best[search]
        assert (r.trial_id, r.family, r.venue_id, r.asset_id) == (b.trial_id, b.family, b.venue_id, b.asset_id)
        assert r.test_mae <= r.test_rmse and r.epochs_run <= 3
        if r.family in gates:
            size = gates[r.family]
            assert len(fits[search].weights) == size(6, b.units_1) + size(b.units_1, b.units_2) + b.units_2 + 1


def test_peers_are_the_studied_assets_but_the_target(spark, tmp_path):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(320)]
    quotes = spark.createDataFrame(
        [(1, a, d, *[100.0 + a + i % 7 + i / 10] * 4, 5.0) for a in (101, 102, 103, 200) for i, d in enumerate(days) if a != 103 or i >= 250],
        "venue_id long, asset_id long, trade_date date, open double, high double, low double, close double, volume double")
    from tickframe.plans.features import feature_rows

    features = feature_rows(quotes.where("asset_id IN (101, 200)")).cache()
    rows, _ = adaptive.experiment_rows(features, quotes, "with_peers")
    found = {r.asset_id: (r.inputs, r.first) for r in rows.groupBy("asset_id").agg(F.max(F.size("x")).alias("inputs"), F.min("trade_date").alias("first")).collect()}
    assert found == {101: (8, days[250]), 200: (9, days[250])}
    whole, _ = adaptive.experiment_rows(features, quotes, "full_history")
    assert whole.agg(F.min("trade_date")).first()[0] == days[199]


def test_a_month_stores_only_the_models_that_it_changed(spark, tmp_path):
    def series(venue, first):
        """Made-up quotes of 500 days."""
        prices = (100 + np.random.default_rng(venue).standard_normal(500).cumsum() / 4).tolist()
        return [(venue, 101, first + dt.timedelta(days=i), p, p + 1, p - 1, p, 10.0, "USD", dt.datetime(2023, 1, 1)) for i, p in enumerate(prices)]

    quotes = series(1, dt.date(2018, 1, 1)) + series(2, dt.date(2018, 3, 1)) + series(3, dt.date(2020, 1, 1))
    gap = {(2, dt.date(2019, 6, 1) + dt.timedelta(days=i)) for i in range(30)}  # this series has no rows in a month between others
    spark.createDataFrame([q for q in quotes if (q[0], q[2]) not in gap], "venue_id long, asset_id long, trade_date date, open double, high double, low double, close double, "
                          "volume double, currency string, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/daily_quotes.parquet")
    got = adaptive.update_models_online(spark, str(tmp_path), out_dir=f"{tmp_path}/out", cfg=TrainConfig(max_epochs=1), passes=1).collect()
    months = {(r.venue_id, f"{r.month:%Y-%m}") for r in got}
    assert len(got) == len(months) and {v for v, _ in months} == {1, 2, 3}
    assert (2, "2019-05") not in months or (2, "2019-06") not in months
    assert {(r.venue_id, m) for m in {m for _, m in months} for r in spark.read.parquet(f"{tmp_path}/out/links/{m}").collect()} == months
    for venue in (1, 2, 3):
        own = sorted((r for r in got if r.venue_id == venue), key=lambda r: r.month)
        assert own[0].rmse_fixed == own[0].rmse_updated and all(r.rmse_fixed != r.rmse_updated for r in own[1:])

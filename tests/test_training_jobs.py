"""Grouped training, scoring, pooled training and tuning on small made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators import recurrent as rn
from tickframe.operators import training

SMALL = {
    "gru": rn.NetworkSpec("gru", False, (8, 8), (0.0, 0.0)),
    "lstm": rn.NetworkSpec("lstm", False, (8, 4), (0.4, 0.0)),
    "bigru": rn.NetworkSpec("gru", True, (6, 4), (0.4, 0.4)),
}


def _prepared(spark, series=((1, 101), (2, 101)), n=60, seed=0):
    """Made-up prepared rows: scaled inputs with a planted linear target, split 80/10/10."""
    rng = np.random.default_rng(seed)
    rows, scaler = [], []
    for v, a in series:
        x = rng.normal(size=(n, 3))
        y = 0.7 * x[:, 0] - 0.3 * x[:, 1] + 0.05 * rng.normal(size=n)
        for i in range(n):
            split = "train" if i < int(n * 0.8) else ("validation" if i < int(n * 0.8) + int(n * 0.1) else "test")
            rows.append((v, a, dt.date(2020, 1, 1) + dt.timedelta(days=i), split, x[i].tolist(), float(y[i]),
                         float(y[i] * 10 + 100)))
        scaler.append((v, a, "close", 100.0, 10.0))
    df = spark.createDataFrame(rows, "venue_id bigint, asset_id bigint, trade_date date, split string, "
                                     "x array<double>, y double, close double")
    sc = spark.createDataFrame(scaler, "venue_id bigint, asset_id bigint, column string, center double, scale double")
    return df, sc


def test_train_per_series_laws(spark):
    rows, scaler = _prepared(spark)
    cfg = rn.TrainConfig(max_epochs=12)
    got = training.train_per_series(rows, scaler, ("gru", "lstm", "bigru"), SMALL, cfg).toPandas()
    assert len(got) == 6
    assert (got["epochs_run"] == np.minimum(12, got["best_epoch"] + 5)).all()
    assert (got[["n_train", "n_val", "n_test"]].values == [48, 6, 6]).all()
    again = training.train_per_series(rows, scaler, ("gru", "lstm", "bigru"), SMALL, cfg).toPandas()
    key = ["venue_id", "model"]
    a, b = got.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True)
    assert a["best_val_loss"].tolist() == b["best_val_loss"].tolist()
    alone = training.train_per_series(rows.where("venue_id = 1"), scaler, ("gru",), SMALL, cfg).toPandas()
    both = a[(a["venue_id"] == 1) & (a["model"] == "gru")]
    assert alone["best_val_loss"].iloc[0] == both["best_val_loss"].iloc[0]


def test_best_trial_of_a_search_sets_layers_and_learning_rate(spark):
    rows, scaler = _prepared(spark)
    best = spark.createDataFrame([(1, 101, "gru", 64, 32, 0.1, 0.0, 0.01)], "venue_id bigint, asset_id bigint, model string, "
                                 "units_1 int, units_2 int, dropout_1 double, dropout_2 double, learning_rate double")
    got = training.train_per_series(rows, scaler, ("gru",), SMALL, rn.TrainConfig(max_epochs=2), settings=best).toPandas()
    widths = {r.venue_id: rn.unpack(r.weights)["out.W"].shape[0] for r in got.itertuples()}
    assert widths == {1: 32, 2: 8}


def test_series_without_validation_rows_give_no_row(spark):
    rows, scaler = _prepared(spark, n=5)
    got = training.train_per_series(rows, scaler, ("gru",), SMALL, rn.TrainConfig(max_epochs=3)).toPandas()
    assert len(got) == 0


def test_predict_scores_exactly_the_test_rows_in_price_units(spark):
    rows, scaler = _prepared(spark)
    models = training.train_per_series(rows, scaler, ("gru", "lstm"), SMALL, rn.TrainConfig(max_epochs=5))
    preds = training.predict(rows, scaler, models, SMALL).toPandas()
    test = rows.where("split = 'test'").toPandas()
    assert len(preds) == 2 * len(test)
    assert np.isfinite(preds["predicted_close"]).all()
    merged = preds.merge(test, on=["venue_id", "asset_id", "trade_date"])
    assert np.allclose(merged["actual_close"], merged["close"])
    fitted = models.toPandas()
    for _, m in fitted.iterrows():
        mine = merged[(merged["venue_id"] == m["venue_id"]) & (merged["model"] == m["model"])]
        rmse = np.sqrt(np.mean((mine["predicted_close"] - mine["actual_close"]) ** 2))
        assert rmse == pytest.approx(m["test_rmse"], rel=1e-5)


def test_pooled_training_learns_across_shards(spark):
    rows, _ = _prepared(spark, series=((1, 101), (2, 101), (3, 101)), n=80)
    train = rows.where("split = 'train'").repartition(3)
    val = rows.where("split = 'validation'")
    spec = SMALL["gru"]
    params, hist = training.train_pooled(train, val, spec, 3, rn.TrainConfig(max_epochs=8, patience=3))
    assert (hist["shards"] == 3).all()
    assert hist["val_loss"].min() < hist["val_loss"].iloc[0]
    assert rn.mse(spec, params, np.stack(val.toPandas()["x"]), val.toPandas()["y"].to_numpy()) == \
        pytest.approx(hist["val_loss"].min(), rel=1e-4)


def _search_data(spark, rows, searches):
    sid = searches.first()["search_id"]
    return rows.where("venue_id = 1 AND split != 'test'").select(F.lit(sid).alias("search_id"), "trade_date",
                                                                   "split", "x", "y")


def test_shards_of_a_task_leave_it_as_one_sum():
    rng, spec = np.random.default_rng(0), SMALL["gru"]
    start = rn.init_params(spec, 3, rng)
    names = sorted(start)

    def rows(shard, n):
        return pd.DataFrame({"shard": shard, "x": list(rng.normal(size=(n, 3))), "y": rng.normal(size=n), "train": [True] * (n - 2) + [False] * 2})

    shards = [rows(0, 12), rows(1, 22)]
    alone = [training.train_shards([s], spec, rn.pack(start), names, 1, chunk=100) for s in shards]
    both = training.train_shards([pd.concat(shards)], spec, rn.pack(start), names, 1, chunk=100)
    assert len(both) == len(alone[0]) == len(alone[1])
    assert both["n"].tolist() == [4, *[30] * (len(both) - 1)] and both["shards"].tolist() == [0, *[2] * (len(both) - 1)]
    assert np.allclose(np.concatenate(both["w"]), np.concatenate(alone[0]["w"]) + np.concatenate(alone[1]["w"]), rtol=1e-12)

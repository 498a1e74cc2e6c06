"""Laws of the registered model jobs on the sample tables."""

import numpy as np
import pandas as pd
from oracle import duck
from pyspark.sql import functions as F

from tickframe.plans import common_sql, models


def test_run_experiment_rows_and_baselines(spark, sf001, tmp_path):
    base = str(tmp_path / "exp")
    got = models.run_experiment(spark, sf001, out_dir=base).toPandas()
    assert sorted(got["predictor"].unique()) == ["bigru", "gru", "high", "low", "lstm", "open"]
    assert (got.groupby(["venue_id", "asset_id"]).size() == 6).all()
    test = spark.read.parquet(f"{base}/rows").where(F.col("split") == "test").select(
        "venue_id", "asset_id", "trade_date").toPandas()
    quotes = duck(sf001).execute(common_sql.with_ctes(common_sql.CURRENT_QUOTES_CTE,
                                                      body="SELECT * FROM current_quotes")).df()
    test["trade_date"] = pd.to_datetime(test["trade_date"])
    quotes["trade_date"] = pd.to_datetime(quotes["trade_date"])
    rows = test.merge(quotes, on=["venue_id", "asset_id", "trade_date"])
    for name in ("open", "low", "high"):
        for (v, a), g in rows.groupby(["venue_id", "asset_id"]):
            g = g.dropna(subset=["close", name])
            mine = got[(got["venue_id"] == v) & (got["asset_id"] == a) & (got["predictor"] == name)].iloc[0]
            err = g["close"] - g[name]
            assert mine["n"] == len(g)
            assert np.isclose(mine["rmse"], np.sqrt(np.mean(err ** 2)))
            assert np.isclose(mine["mae"], np.mean(np.abs(err)))
    preds = spark.read.parquet(f"{base}/predictions").toPandas()
    assert len(preds) == 3 * len(test)
    assert np.isfinite(preds["predicted_close"]).all()


def test_pooled_training_shards_by_rows(spark, sf001, tmp_path):
    from tickframe.operators import recurrent as rn

    hist = models.train_pooled(spark, sf001, out_dir=str(tmp_path / "pooled"),
                               cfg=rn.TrainConfig(max_epochs=2), shard_rows=200).toPandas()
    assert len(hist) == 2
    rows = spark.read.parquet(str(tmp_path / "pooled" / "rows")).count()
    assert (hist["shards"] == 1 + rows // 200).all() and rows > 400
    assert hist["val_loss"].notna().all()
    assert spark.read.parquet(str(tmp_path / "pooled" / "model")).count() == 1


def test_next_day_forecasts_are_scaled_by_training_rows_alone(spark, sf001, tmp_path):
    from tickframe.operators import recurrent as rn
    from tickframe.plans.features import daily_features

    base = str(tmp_path / "next")
    got = models.forecast_next_day(spark, sf001, families=("gru",), out_dir=base, cfg=rn.TrainConfig(max_epochs=2)).toPandas()
    rows = spark.read.parquet(f"{base}/rows").toPandas().sort_values("trade_date")
    features = daily_features(spark, sf001).where("asset_id = 101").toPandas().sort_values("trade_date")
    assert len(got)
    for r in got.itertuples():
        own = rows[(rows["venue_id"] == r.venue_id)]
        train = own[own["split"] == "train"]
        assert (r.n_train, r.n_val + r.n_test) == (len(train), len(own) - len(train))
        assert abs(train["y"].mean()) < 1e-6 and np.isclose(train["y"].std(ddof=0), 1)
        days = features[features["venue_id"] == r.venue_id].reset_index(drop=True)
        days["next"] = days["close"].shift(-1)
        complete = days.dropna(subset=[c for c in days.columns if c != "next"])
        assert pd.Timestamp(r.as_of) == pd.Timestamp(complete["trade_date"].iloc[-1]) and np.isfinite(r.next_close)
        test = complete.dropna(subset=["next"]).iloc[-r.n_test:]
        assert np.isclose(r.naive_mae, (test["close"] - test["next"]).abs().mean())


def test_experiments_are_compared_side_by_side(spark, sf001, tmp_path):
    from tickframe.operators import recurrent as rn

    got = models.compare_experiments(spark, sf001, ("full_history", "recent_rsi"), out_dir=str(tmp_path), cfg=rn.TrainConfig(max_epochs=1)).toPandas()
    assert set(got["experiment"]) == {"full_history", "recent_rsi"}
    alone = spark.read.parquet(f"{tmp_path}/recent_rsi/metrics").toPandas()
    own = got[got["experiment"] == "recent_rsi"]
    assert len(own) == len(alone) == 6 and sorted(own["rmse"]) == sorted(alone["rmse"])

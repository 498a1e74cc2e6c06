"""Splits, folds, scalers, correlation and metrics on small worked inputs."""

import datetime as dt

import pytest

from tickframe.operators import evaluate, prep, stats

DAY0 = dt.date(2021, 1, 1)


def numbered(spark, n, venue=1, asset=1):
    rows = [(venue, asset, DAY0 + dt.timedelta(days=i), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, close double")


@pytest.mark.parametrize("n,sizes", [(2191, (1752, 219, 220)), (19, (15, 1, 3)), (9, (7, 0, 2))])
def test_split_sizes_truncate_separately(spark, n, sizes):
    out = prep.chronological_split(numbered(spark, n)).groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in out}
    assert tuple(got.get(s, 0) for s in ("train", "validation", "test")) == sizes


def test_split_never_puts_later_rows_earlier(spark):
    out = prep.chronological_split(numbered(spark, 50)).orderBy("trade_date").toPandas()
    rank = {"train": 0, "validation": 1, "test": 2}
    labels = [rank[s] for s in out["split"]]
    assert labels == sorted(labels)


def test_expanding_folds_test_blocks(spark):
    out = prep.expanding_folds(numbered(spark, 20)).orderBy("fold").toPandas()
    starts = [(r.test_first - DAY0).days for r in out.itertuples()]
    ends = [(r.test_last - DAY0).days + 1 for r in out.itertuples()]
    assert list(zip(starts, ends)) == [(5, 8), (8, 11), (11, 14), (14, 17), (17, 20)]
    assert list(out["n_train"]) == [5, 8, 11, 14, 17]
    assert all((r.train_last - DAY0).days == s - 1 for r, s in zip(out.itertuples(), starts))


def test_fold_rows_never_train_on_later_rows(spark):
    rows = prep.fold_rows(numbered(spark, 20)).toPandas()
    for fold, g in rows.groupby("fold"):
        assert g[g.role == "train"].trade_date.max() < g[g.role == "test"].trade_date.min()


def test_minmax_and_standard_scale(spark):
    rows = [(1, 1, DAY0 + dt.timedelta(days=i), float(v)) for i, v in enumerate([1, 2, 3])]
    rows += [(1, 2, DAY0 + dt.timedelta(days=i), 7.0) for i in range(3)]
    df = spark.createDataFrame(rows, "venue_id long, asset_id long, trade_date date, close double")
    mm = prep.minmax_scale(df).orderBy("asset_id", "trade_date").toPandas()
    assert list(mm["scaled_close"]) == [0.0, 0.5, 1.0, 0.0, 0.0, 0.0]
    scaler = prep.fit_standard_scaler(df, ["close"])
    z = prep.apply_standard_scaler(df, scaler, ["close"]).orderBy("asset_id", "trade_date").toPandas()
    assert [round(v, 6) for v in z["z_close"]] == [-1.224745, 0.0, 1.224745, 0.0, 0.0, 0.0]
    back = prep.inverse_standard_scaler(
        prep.apply_standard_scaler(df, scaler, ["close"]), prep.scaler_long(scaler, ["close"]), ["close"]
    ).orderBy("asset_id", "trade_date").toPandas()
    assert [round(v, 9) for v in back["close"]] == [1, 2, 3, 7, 7, 7]


def test_pairwise_complete_correlation_and_constant_column(spark):
    rows = [(1, 1, 1.0, 2.0, 5.0), (1, 1, 2.0, None, 5.0), (1, 1, 4.0, 5.0, 5.0), (1, 1, 3.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "venue_id long, asset_id long, a double, b double, c double")
    out = stats.correlation_matrix(df, ["a", "b", "c"]).toPandas().set_index(["col_a", "col_b"])
    assert out.loc[("a", "b"), "n"] == 3
    assert round(out.loc[("a", "b"), "r"], 6) == 0.590301
    assert out.loc[("b", "a"), "r"] == out.loc[("a", "b"), "r"]
    assert out.loc[("a", "c"), "r"] is None or out.loc[("a", "c"), "r"] != out.loc[("a", "c"), "r"]


def test_quartiles_interpolate(spark):
    rows = [(1, 1, float(v)) for v in (1, 2, 3, 10)]
    df = spark.createDataFrame(rows, "venue_id long, asset_id long, close double")
    out = stats.describe_series(df, ["close"]).first()
    assert (out["q25"], out["median"], out["q75"]) == (1.75, 2.5, 4.75)


def test_error_metrics(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0), (1, 400.0, 400.0)], "k int, y double, p double")
    r = evaluate.metrics_by(df, ["k"]).first()
    assert round(r["rmse"], 6) == 12.909944 and r["mae"] == 10.0
    assert round(r["mape"], 6) == 6.666667 and round(r["smape"], 6) == 6.683375
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 100.0, 110.0)], "k int, y double, p double")
    r = evaluate.metrics_by(df, ["k"]).first()
    assert round(r["mape"], 6) == 10.0 and round(r["smape"], 6) == 9.52381
    assert r["n_mape"] == 1 and r["n_smape"] == 1

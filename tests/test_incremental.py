"""The feature store brought up to date load by load equals the table built from all loads."""

import datetime as dt

import numpy as np
import pytest
from oracle import duck, frames_match

from tickframe.plans import features, incremental
from tickframe.sources.parts import PartTable

KEY = ["venue_id", "asset_id", "trade_date"]


def full_build(folder):
    return duck(folder).execute(features.COMPUTE_FEATURE_TABLE_SQL).df()


def test_refresh_after_a_stop_equals_full_build(spark, odd_dir, tmp_path, monkeypatch):
    work = str(tmp_path / "store")
    before = incremental.refreshed_store(spark, odd_dir, cutoff="2018-01-01 00:00:00", work_dir=work)
    count, changes = before.features().count(), before.table.changes()
    assert changes == ["initial", "after_cutoff"]

    work, replace = str(tmp_path / "stopped"), PartTable.replace

    def stop(self, rows, change, parts=None):
        if change == "after_cutoff":
            rows.write.partitionBy("part").parquet(f"{self.root}/changes/{change}")
            raise RuntimeError("stopped before the new parts were listed")
        replace(self, rows, change, parts)

    monkeypatch.setattr(PartTable, "replace", stop)
    with pytest.raises(RuntimeError):
        incremental.refresh_features_incremental(spark, odd_dir, work_dir=work)
    monkeypatch.undo()
    left = incremental.FeatureStore(spark, work)
    assert left.table.changes() == ["initial"] and 0 < left.features().count() < count
    got = incremental.refresh_features_incremental(spark, odd_dir, work_dir=work).toPandas()
    assert not frames_match(got, full_build(odd_dir), KEY)


def test_refresh_with_an_early_cutoff(spark, sf001, tmp_path):
    got = incremental.refresh_features_incremental(spark, sf001, cutoff="2014-01-01 00:00:00", work_dir=str(tmp_path)).toPandas()
    assert not frames_match(got, full_build(sf001), KEY)


def loads(spark, rows):
    """Quote loads made up here: (asset, day, close, hour of the load)."""
    start = dt.datetime(2019, 1, 1)
    return spark.createDataFrame(
        [(1, a, (start + dt.timedelta(days=d)).date(), 1.0, 2.0, 0.5, c, 10.0, "USD", start + dt.timedelta(hours=h)) for a, d, c, h in rows],
        "venue_id long, asset_id long, trade_date date, open double, high double, low double, close double, volume double, currency string, loaded_at timestamp_ntz")


def test_only_days_from_the_earliest_changed_one_are_computed(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    prices = (100 + rng.standard_normal(1200).cumsum()).tolist()
    for i in (0, 1, 500, 799, 800, 801):
        prices[i] = None
    history = [(a, d, prices[d], 0) for a in (1, 2) for d in range(1200) if a == 1 or not 150 < d < 900]
    later = [(1, 802, 55.0, 5), (2, 950, 66.0, 5), (1, 1200, 77.0, 5), (1, 700, 1.0, -5)]  # the last one is older than what is stored
    store = incremental.FeatureStore(spark, str(tmp_path / "store"), buckets=1)
    store.apply(loads(spark, history), "first")
    computed = []
    compute = incremental.FeatureStore._compute
    monkeypatch.setattr(incremental.FeatureStore, "_compute", lambda self, rows, before: computed.append(rows.count()) or compute(self, rows, before))
    store.apply(loads(spark, later), "second")
    store.apply(loads(spark, later), "second")
    assert computed == [(1201 - 802) + (1200 - 950)]
    assert set(store.table.parts()) == {"1-0-2019", "1-0-2020", "1-0-2021", "1-0-2022"}
    assert {p for p, change in store.table.parts().items() if change == "first"} == {"1-0-2019"}  # day 700 lies in 2020

    whole = incremental.FeatureStore(spark, str(tmp_path / "whole"), buckets=3)
    whole.apply(loads(spark, history + later), "all")
    got, want = (s.table.read().toPandas().drop(columns="loaded_at") for s in (store, whole))
    assert not frames_match(got, want, KEY)
    built = features.feature_rows(whole.table.read()).toPandas()
    assert not frames_match(store.features().toPandas(), built, KEY)


def test_buckets_add_up(spark, odd_dir):
    held = incremental.feature_store_buckets(spark, odd_dir).toPandas()
    assert held["rows"].sum() == len(full_build(odd_dir))
    assert (held["rewritten_parts"] <= held["parts"]).all() and set(held["last_change"]) <= {"initial", "after_cutoff"}


def test_a_part_without_rows_is_gone_and_old_versions_stay_readable(spark, tmp_path):
    rows = spark.createDataFrame([(i, str(i % 3)) for i in range(9)], "x long, part string")
    table = PartTable(spark, str(tmp_path), rows.drop("part").schema)
    assert table.read().count() == 0
    table.replace(rows, "a")
    table.replace(rows.where("part = '1'"), "b", {"1", "2"})
    assert table.parts() == {"0": "a", "1": "b"} and table.read({"1", "2"}).count() == 3
    assert table.read(version=table.versions()[0]).count() == 9
    assert [p.rsplit("/", 2)[1:] for p in table.superseded()] == [["a", "part=1"], ["a", "part=2"]]


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "xxhash64(id) AS value", "'p' AS part")
    table = PartTable(spark, str(tmp_path), rows.drop("part").schema)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        table.replace(rows, "first")
    finally:
        spark.conf.set(size, before)
    assert len(table.read().inputFiles()) > 1
    assert table.read().exceptAll(rows.drop("part")).isEmpty() and table.read().count() == 200_000

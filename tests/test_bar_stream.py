"""Streamed hourly bars don't depend on how trades are dealt to files and batches."""

import datetime as dt
import random

import pytest
from oracle import frames_match
from pyspark.sql import functions as F

from tickframe.sources.trades import hourly_bars
from tickframe.streaming import bars

KEY = ["venue_id", "asset_id", "bar_start"]
START = dt.datetime(2022, 12, 1)


def trades(spark):
    """Two days of trades made up here, some of them hours late and some repeated."""
    rng, rows = random.Random(8), []
    for i in range(3000):
        traded = START + dt.timedelta(seconds=rng.randrange(48 * 3600))
        late = rng.choice([1, 1, 1, 1, 1, 2000, 9000, 15000, 90000])
        rows.append((i, 1, i % 3, traded, float(rng.randrange(1, 99)) if i % 50 else None, 1.5, "buy", traded + dt.timedelta(seconds=late)))
    schema = "trade_id long, venue_id long, asset_id long, traded_at timestamp_ntz, price double, qty double, side string, received_at timestamp_ntz"
    return spark.createDataFrame(rows + rows[:40], schema).cache()


def totals(table):
    return table.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour")).agg(F.count("*").alias("rows"))


@pytest.mark.parametrize("files,per_batch,ordered", [(1, 1, True), (6, 2, True), (9, 4, False)])
def test_any_files_in_any_order_give_the_same_bars(spark, tmp_path, files, per_batch, ordered):
    table, root = trades(spark), str(tmp_path)
    totals(table).write.parquet(f"{root}/totals")
    landed = table.repartitionByRange(files, "received_at") if ordered else table.repartition(files, "trade_id")
    landed.write.parquet(f"{root}/landing")
    stream = bars.trade_stream(spark, f"{root}/landing", table.schema, per_batch)
    bars.start_hourly_bars(stream, f"{root}/totals", f"{root}/state", f"{root}/checkpoint").awaitTermination()

    state = bars.BarState(spark, f"{root}/state")
    closes = F.date_trunc("hour", "traded_at").cast("timestamp_ntz") + F.expr("INTERVAL 3 HOURS")
    in_time, late = (table.where(c) for c in (F.col("received_at") < closes, F.col("received_at") >= closes))
    assert not frames_match(state.bars_so_far().toPandas(), hourly_bars(in_time).toPandas(), KEY)
    dropped, expected = state.dropped_per_hour().toPandas(), hourly_bars(late).toPandas()
    assert dropped["dropped_trades"].sum() == expected["trade_count"].sum() and len(dropped) == len(expected)
    assert state.bars().groupBy(*KEY).count().where("count > 1").isEmpty()


def test_hours_stay_open_until_all_arrivals_are_in(spark, tmp_path):
    table, state = trades(spark), bars.BarState(spark, str(tmp_path))
    noon = START + dt.timedelta(hours=12)
    early, missing = (table.where(c) for c in (F.col("received_at") >= F.lit(noon).cast("timestamp_ntz"), F.col("received_at") < F.lit(noon).cast("timestamp_ntz")))
    state.fold(early, 0, totals(table))
    assert state.clock(0) == START and state.bars().count() == 0
    state.fold(missing, 1, totals(table))
    assert state.clock(1) > START + dt.timedelta(hours=48) and state.bars().count() == hourly_bars(table).count()

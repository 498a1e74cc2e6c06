"""Averages over blocks of a series equal those over the series as a whole."""

import numpy as np
import pytest

from tickframe.operators.indicators import sma, with_emas
from tickframe.operators.long_series import decay, long_moving_averages, reach


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_blocks_equal_one_task(spark, partitions):
    rng = np.random.default_rng(partitions)
    lengths = {1: 9000, 2: 700, 3: 1, 4: 60}
    rows = [(s, int(t), float(p), "kept") for s, n in lengths.items() for t, p in enumerate(100 * np.exp(rng.standard_normal(n).cumsum() / 50))]
    table = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))] + rows[:50], "s long, t long, price double, note string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = long_moving_averages(table, "price", ["s"], ["t"]).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    plain = with_emas(sma(table.distinct(), "price", (50, 200), ["s"], "t"), "price", series=["s"], order="t").toPandas()
    got, plain = (d.sort_values(["s", "t"], ignore_index=True) for d in (got, plain))
    assert len(got) == len(rows) and set(got["note"]) == {"kept"}
    for column in ["price", "sma_50", "sma_200", "ema_50", "ema_200", "macd", "signal_line"]:
        assert np.allclose(got[column], plain[column], rtol=1e-11, atol=1e-10, equal_nan=True), column


def test_signal_over_an_average_of_its_own_span(spark):
    table = spark.createDataFrame([(1, t, 50.0 + t % 7) for t in range(400)], "s long, t long, price double").repartition(4)
    got = long_moving_averages(table, "price", ["s"], ["t"], macd=(9, 26, 9)).toPandas().sort_values("t")
    plain = with_emas(table, "price", macd=(9, 26, 9), series=["s"], order="t").toPandas().sort_values("t")
    assert np.allclose(got["signal_line"], plain["signal_line"], atol=1e-12)


def test_no_rows_give_no_rows(spark):
    assert long_moving_averages(spark.createDataFrame([], "s long, t long, price double"), "price", ["s"], ["t"]).count() == 0


def test_a_start_fades_within_reach():
    assert 1e-36 < decay(200) ** reach([9, 200], [50]) < 1e-34
    assert reach([2], [500]) == 500

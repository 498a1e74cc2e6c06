"""Moving averages over series too long for one task.

Rows are range-partitioned by series and order, so a long series spans many
partitions: its blocks. Each block starts its exponential averages at zero and
its windows empty. An average is linear in the value it starts from, so a
block comes down to a factor and an offset, and chaining these over the blocks
of a series, one short row each, gives what every block really starts from.

Adding that to the rows needs no second shuffle of the series: the start fades
by a constant factor a row, and beyond ``reach`` rows it no longer changes a
double. Only the first rows of each block are joined with their start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.indicators import ema_path
from tickframe.session import run_dir, ship_package


def decay(span: int) -> float:
    """What is left of an average after one more row."""
    return 1 - 2 / (span + 1)


def reach(spans: Sequence[int], windows: Sequence[int]) -> int:
    """Rows after which a block's start shows neither in its averages (below 1e-35 of it) nor in its windows."""
    return max([math.ceil(-80 / math.log(decay(n))) for n in spans] + list(windows))


@dataclass
class Block:
    """The rows of one series that a task has read so far."""

    windows: Sequence[int]
    spans: Sequence[int]
    signal: int
    rows: int = 0
    first: float = 0.0
    averages: dict[str, float] = field(default_factory=dict)
    recent: np.ndarray = field(default_factory=lambda: np.empty(0))

    def follow(self, x: np.ndarray, macd: tuple[int, int, int]) -> dict[str, np.ndarray]:
        """The columns of the next values ``x``: row numbers, window sums and averages that started at zero."""
        if not self.rows:
            self.first = float(x[0])
        known = np.concatenate([self.recent, x])
        out = {"_row": self.rows + np.arange(1, len(x) + 1)}
        for n in self.windows:
            out[f"_sum_{n}"] = pd.Series(known).rolling(n, min_periods=1).sum().to_numpy()[len(self.recent):]
        for n in self.spans:
            out[f"_ema_{n}"] = self._average(f"_ema_{n}", x, n)
        out["_signal"] = self._average("_signal", out[f"_ema_{macd[0]}"] - out[f"_ema_{macd[1]}"], self.signal)
        self.rows += len(x)
        self.recent = known[-max(self.windows) + 1:]
        return out

    def _average(self, name: str, x: np.ndarray, span: int) -> np.ndarray:
        path = ema_path(np.concatenate([[self.averages.get(name, 0.0)], x]), span)[1:]
        self.averages[name] = float(path[-1])
        return path


def resumed(own: Mapping, start: Mapping, rows, spans: Sequence[int], macd: tuple[int, int, int]) -> dict:
    """Averages of a block's row number ``rows``, from its own (started at zero) and the block's ``start``.

    Numbers and columns both work. The signal line takes in what the starts of
    its two averages add to the MACD line of every row up to this one.
    """
    out = {f"_ema_{n}": own[f"_ema_{n}"] + decay(n) ** rows * start[f"_ema_{n}"] for n in spans}
    fast, slow, signal = map(decay, macd)

    def through(line: float):
        total = rows * line**rows if line == signal else line * (line**rows - signal**rows) / (line - signal)
        return (1 - signal) * total

    added = through(fast) * start[f"_ema_{macd[0]}"] - through(slow) * start[f"_ema_{macd[1]}"]
    return out | {"_signal": own["_signal"] + signal**rows * start["_signal"] + added}


def _moved(column: pa.Array, first: bool) -> np.ndarray:
    """Whether each value differs from the one before; the first value only counts as one that does if ``first``."""
    values = column.to_numpy(zero_copy_only=False)
    return np.concatenate([[True] * first, values[1:] != values[:-1]])


def _scan_blocks(rows: DataFrame, value: str, series: Sequence[str], order: Sequence[str],
                 windows: Sequence[int], spans: Sequence[int], macd: tuple[int, int, int]) -> DataFrame:
    """All rows in order with their block's columns, and one row with ``_end`` for each block of each series."""
    ship_package(rows.sparkSession)
    key = [*series, *order]
    sums, averages = [f"_sum_{n}" for n in windows], [*(f"_ema_{n}" for n in spans), "_signal"]
    values = ", ".join(f"{c} double" for c in [*sums, *averages])
    end = f"_end struct<rows: long, first: double, recent: array<double>, {', '.join(f'{c}: double' for c in averages)}>"
    blocks = rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_block", F.spark_partition_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema) + f", _row long, {values}, {end}"
    end_type = pa.struct([("rows", pa.int64()), ("first", pa.float64()), ("recent", pa.list_(pa.float64())), *((c, pa.float64()) for c in averages)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last, closing = Block(windows, spans, macd[2]), None, None

        def closed() -> pa.RecordBatch:
            """The closing row of the block: its series, its number and where it ended."""
            summary = {"rows": block.rows, "first": block.first, "recent": block.recent, **block.averages}
            own = [closing.column(c) if c in (*series, "_block") else pa.nulls(1, closing.schema.field(c).type) for c in closing.schema.names]
            added = [pa.nulls(1, pa.int64()), *(pa.nulls(1, pa.float64()) for _ in [*sums, *averages]), pa.array([summary], end_type)]
            return pa.RecordBatch.from_arrays([*own, *added], [*closing.schema.names, "_row", *sums, *averages, "_end"])

        for batch in batches:
            keys = batch.select(key) if last is None else pa.concat_batches([last, batch.select(key)])
            moved = {c: _moved(keys[c], first=last is None) for c in key}
            last = keys.slice(keys.num_rows - 1)
            fresh = np.any([*moved.values()], axis=0)
            batch, starts = batch.filter(pa.array(fresh)), np.flatnonzero(np.any([moved[c] for c in series], axis=0)[fresh])
            for a, b in zip([0, *starts], [*starts, batch.num_rows]):
                if a in starts and block.rows:
                    yield closed()
                    block = Block(windows, spans, macd[2])
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                columns = block.follow(part[value].to_numpy(zero_copy_only=False), macd)
                closing = part.slice(part.num_rows - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(columns[c]) for c in ["_row", *sums, *averages]), pa.nulls(part.num_rows, end_type)],
                    [*part.schema.names, "_row", *sums, *averages, "_end"])
        if block.rows:
            yield closed()

    return blocks.mapInArrow(run, schema)


def _chain(ends: DataFrame, series: Sequence[str], windows: Sequence[int], spans: Sequence[int], macd: tuple[int, int, int]) -> DataFrame:
    """What each block of each series starts from: its averages, and ``_before``, sums of the last 0, 1, 2, ... values before it."""
    averages = [*(f"_ema_{n}" for n in spans), "_signal"]
    keys = ends.select(*series, "_block").schema

    def follow(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_block")
        start = {c: blocks["first"].iloc[0] for c in averages} | {"_signal": 0.0}
        recent, starts = np.empty(0), []
        for own in blocks.to_dict("records"):
            starts.append(start | {"_before": np.cumsum([0.0, *recent[::-1]])})
            start = resumed(own, start, own["rows"], spans, macd)
            recent = np.concatenate([recent, own["recent"]])[-max(windows) + 1:]
        return pd.concat([blocks[[*series, "_block"]].reset_index(drop=True), pd.DataFrame(starts)], axis=1)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keys] + [f"{c} double" for c in averages] + ["_before array<double>"])
    return ends.select(*series, "_block", "_end.*").groupBy(*series).applyInPandas(follow, schema)


def long_moving_averages(rows: DataFrame, value: str, series: Sequence[str], order: Sequence[str], windows: Sequence[int] = (50, 200),
                         spans: Sequence[int] = (50, 200), macd: tuple[int, int, int] = (12, 26, 9)) -> DataFrame:
    """Append ``sma_<n>``, ``ema_<n>``, ``macd`` and ``signal_line`` to the rows of series of any length.

    The values are those of ``sma`` and ``with_emas``, but no task holds a whole
    series. ``order`` tells the rows of a series apart: rows equal in it are
    copies and count once. ``value`` must be present in every row.
    """
    spark, needed = rows.sparkSession, sorted({*spans, *macd[:2]})
    path = run_dir(spark, "series_blocks")
    _scan_blocks(rows, value, series, order, windows, needed, macd).write.parquet(path)
    scanned = spark.read.parquet(path)
    far = reach([*needed, macd[2]], windows)

    def finished(part: DataFrame, averages: Mapping, before) -> DataFrame:
        out = {}
        for n in windows:
            missing = F.greatest(n - F.col("_row"), F.lit(0)).cast("int")
            out[f"sma_{n}"] = (F.col(f"_sum_{n}") + before(missing)) / n
        out |= {f"ema_{n}": averages[f"_ema_{n}"] for n in spans}
        out |= {"macd": averages[f"_ema_{macd[0]}"] - averages[f"_ema_{macd[1]}"], "signal_line": averages["_signal"]}
        return part.select(*rows.columns, *[c.alias(name) for name, c in out.items()])

    names = [*(f"_ema_{n}" for n in needed), "_signal"]
    starts = _chain(scanned.where("_end IS NOT NULL"), series, windows, needed, macd)
    starts = starts.select(*series, "_block", F.struct(*names, "_before").alias("_start"))
    head = scanned.where(F.col("_row") <= far).join(starts, [*series, "_block"])
    own = {c: F.col(c) for c in names}
    averages = resumed(own, {c: F.col("_start")[c] for c in names}, F.col("_row"), needed, macd)
    head = finished(head, averages, lambda missing: F.get(F.col("_start")["_before"], missing))
    return head.unionAll(finished(scanned.where(F.col("_row") > far), own, lambda missing: F.lit(0.0)))

"""Hourly trade bars built continuously, each appended once when it can no longer change.

A trade belongs to the hour of its ``traded_at``. It counts only if it
arrives (``received_at``) before the hour's end plus the allowed lateness;
later arrivals go to a side table of dropped trades per hour. Counted trades
have a price above zero and a positive quantity; each ``trade_id`` counts once.

Files can hold any stretch of arrivals and come in any order, so the latest
arrival seen doesn't tell which earlier ones are still on their way. The feed
therefore publishes control totals: how many rows it received in each hour. The
arrival clock stands where the first hour with rows still missing begins.

Every micro-batch is folded into a small table of open trades: the trades of
hours that have not closed yet, which is bounded by the lateness window, not
by the feed. Hours whose close time the clock has reached are rolled up with
the same built-in aggregation as the batch bars and appended to the bar table.
Each batch writes its bars, its dropped trades, its open trades, its counts and
its clock to folders named for the batch id, reading only those of the batch
before, so a batch replayed after a restart replaces its own output: bars are
neither lost nor written twice, however the trades are dealt to files and batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.session import path_exists
from tickframe.sources.trades import counted_trades, hourly_bars

BAR_COLUMNS = ["venue_id", "asset_id", "bar_start", "open", "high", "low", "close", "volume", "trade_count"]
TRADE_COLUMNS = ["trade_id", "venue_id", "asset_id", "traded_at", "price", "qty", "received_at", "side"]


def trade_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Trade files arriving in ``folder``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def with_bar_times(trades: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Counted trades with their hour, its close time and whether they arrived in time."""
    bar_start = F.date_trunc("hour", F.col("traded_at")).cast("timestamp_ntz")
    closes = bar_start + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    return counted_trades(trades).select(
        "trade_id", "venue_id", "asset_id", "traded_at", "price", "qty", "received_at",
        bar_start.alias("bar_start"), closes.alias("closes_at"),
    ).withColumn("in_time", F.col("received_at") < F.col("closes_at"))


def _at(moment: datetime) -> Column:
    """``moment`` as a literal without a time zone, so the session's zone doesn't move it."""
    return F.lit(str(moment)).cast("timestamp_ntz")


class BarState:
    """Folders of the bar stream under ``root``: bars, dropped trades, open trades and clock per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _batch(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def open_trades(self, batch_id: int) -> DataFrame:
        path = self._batch("open", batch_id)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"the open trades of batch {batch_id} are missing: {path}")
        return self.spark.read.parquet(path)

    def clock(self, batch_id: int):
        path = self._batch("clock", batch_id)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path).first()["clock"]

    def _advance_clock(self, batch: DataFrame, batch_id: int, totals: DataFrame, before: datetime | None) -> datetime | None:
        """Count the arrivals of ``batch`` by hour and return the time up to which all are in."""
        hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
        counts = batch.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("seen"))
        if batch_id > 0:
            counts = counts.unionByName(self.spark.read.parquet(self._batch("arrivals", batch_id - 1)))
        if before is not None:  # earlier hours are complete
            counts, totals = (t.where(F.col("hour") >= _at(before)) for t in (counts, totals))
        counts.groupBy("hour").agg(F.sum("seen").alias("seen")).write.mode("overwrite").parquet(self._batch("arrivals", batch_id))
        seen = self.spark.read.parquet(self._batch("arrivals", batch_id))
        lacking = F.when(F.coalesce("seen", F.lit(0)) < F.col("rows"), F.col("hour"))
        first, end = totals.join(seen, "hour", "left").agg(F.min(lacking), F.max(F.col("hour") + F.expr("INTERVAL 1 HOUR"))).first()
        return first or end or before

    def fold(self, batch: DataFrame, batch_id: int, totals: DataFrame, lateness_hours: int = 2) -> None:
        """Fold one batch of trades into the state; ``totals`` has the ``rows`` received in each ``hour`` so far."""
        spark = self.spark
        timed = with_bar_times(batch, lateness_hours)
        before = self.clock(batch_id - 1) if batch_id > 0 else None
        clock = self._advance_clock(batch, batch_id, totals, before)

        if before is not None:  # more rows than the feed announced can't change a bar that is out
            timed = timed.withColumn("in_time", F.col("in_time") & (F.col("closes_at") > _at(before)))
        late = timed.where(~F.col("in_time")).select("trade_id", "venue_id", "asset_id", "bar_start", "price", "qty")
        late.write.mode("overwrite").parquet(self._batch("dropped", batch_id))

        pending = timed.where("in_time").select(*[c for c in timed.columns if c != "in_time"])
        if batch_id > 0:
            pending = self.open_trades(batch_id - 1).unionByName(pending)
        pending = pending.dropDuplicates(["trade_id"])
        closed = F.lit(False) if clock is None else F.col("closes_at") <= _at(clock)
        hourly_bars(pending.where(closed)).select(*BAR_COLUMNS).write.mode("overwrite").parquet(self._batch("bars", batch_id))
        pending.where(~closed).write.mode("overwrite").parquet(self._batch("open", batch_id))
        spark.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("overwrite") \
            .parquet(self._batch("clock", batch_id))

    def bars(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/bars").select(*BAR_COLUMNS)

    def bars_so_far(self) -> DataFrame:
        """The bars appended, and those of the hours still open after the last batch as they stand."""
        last = self.spark.read.parquet(f"{self.root}/clock").agg(F.max("batch")).first()[0]
        return self.bars().unionByName(hourly_bars(self.open_trades(last)).select(*BAR_COLUMNS))

    def dropped_per_hour(self) -> DataFrame:
        """Late trades dropped per series and hour, over all batches."""
        late = self.spark.read.parquet(f"{self.root}/dropped").dropDuplicates(["trade_id"])
        return late.groupBy("venue_id", "asset_id", "bar_start").agg(
            F.count(F.lit(1)).alias("dropped_trades"), F.sum(F.col("price") * F.col("qty")).alias("dropped_volume"))


def start_hourly_bars(trades: DataFrame, totals_dir: str, state_dir: str, checkpoint_dir: str, lateness_hours: int = 2,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream that folds every batch of trades into the bar state under ``state_dir``.

    The table in ``totals_dir`` (``hour`` of arrival, ``rows`` received, repeats
    included) grows hour by hour; an hour without arrivals needs no row.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        BarState(spark, state_dir).fold(batch.select(*TRADE_COLUMNS), batch_id, spark.read.parquet(totals_dir), lateness_hours)

    writer = trades.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

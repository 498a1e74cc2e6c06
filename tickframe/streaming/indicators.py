"""Keep the daily feature table current while quote loads arrive as a stream.

Each micro-batch is folded into the feature store as one change: the series it
touches are computed anew from their earliest changed day on. A load only wins
its key if it is the latest seen, and a batch replayed after a restart is not
applied twice, so the table does not depend on batch sizes, order of arrival or
restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans.incremental import FeatureStore

LOAD_COLUMNS = ["venue_id", "asset_id", "trade_date", "open", "high", "low", "close", "volume", "currency",
                "loaded_at"]


def quote_load_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Quote load files arriving in ``folder``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def keep_features_current(loads: DataFrame, state_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that folds every batch of loads into the feature store under ``state_dir``."""
    root = state_dir.rstrip("/")

    def fold(batch: DataFrame, batch_id: int) -> None:
        FeatureStore(batch.sparkSession, f"{root}/store").apply(batch.select(*LOAD_COLUMNS), f"batch_{batch_id}")

    writer = loads.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feature table as the stream has left it."""
    return FeatureStore(spark, f"{state_dir.rstrip('/')}/store").features()

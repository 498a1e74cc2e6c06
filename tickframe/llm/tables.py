"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import run_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from the written rows, so a lost executor costs only
    its own tasks and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; batches for which it returns None yield no rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of ``column`` as UTF-8 bytes, one at a time; null counts as empty."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def fold(doc_id: str, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document, by the checksum of its id's text (0 without an id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (``doc_id``, ``text``, ``label``) outside the fold ``held_out``.

    The rows with the smallest hashes of ``doc_id`` are taken, so the choice
    is the same on every run. Their ids are few by that bound, so they are
    broadcast and the texts of other documents are never shuffled. A document
    labelled more than once counts as positive if any of its labels is.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

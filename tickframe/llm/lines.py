"""Removal of lines that repeat across documents, through sharded perfect-hash arrays.

A line is known by the 128-bit hash of its key, the trimmed and lower-cased
line. Keys found in enough documents go into shards. Each shard is a minimal
perfect hash over its keys, which numbers them without storing them, and three
plain arrays in that order: fingerprints, document counts and the document that
keeps the line. Line hashes are sent past the arrays of their shard; the lines
themselves never leave their document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import map_batches, stored, utf8
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

SPACE = b" \t\n\x0b\x0c\r"
#: Keys of a shard, and line hashes that pass one copy of a shard in one task.
SHARD_KEYS = 100_000
PROBES = 500_000


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line's key, or None for a key of fewer than ``min_chars`` code points."""
    key = line.strip(SPACE).lower()  # of bytes: only A to Z change
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


@dataclass
class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    On each level a key claims one bit. Keys that claim the same bit go on to
    the next level; a key's number is that of the bits set before its own.
    """

    levels: list[np.ndarray]
    ranks: list[np.ndarray]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, ranks, before = [], [], 0
        while len(keys):
            size = 2 * len(keys)
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            ranks.append((before + np.cumsum(alone) - 1).astype(np.int32))
            before += int(alone.sum())
            keys = keys[~alone[at]]
        return cls(levels, ranks)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that wasn't built in, any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, rank) in enumerate(zip(self.levels, self.ranks)):
            at = self._place(keys[left], level, len(alone))
            hit = alone[at]
            out[left[hit]] = rank[at[hit]]
            left = left[~hit]
        return out


@dataclass
class LineShard:
    """Arrays over the keys of one shard, in the order of its perfect hash."""

    numbers: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, rows: pd.DataFrame) -> LineShard:
        keys = rows["h1"].to_numpy().view(np.uint64)
        distinct = PerfectHash.build(np.unique(keys))
        order = np.empty(len(rows), np.int64)
        order[distinct.number(keys)] = np.arange(len(rows))
        return cls(distinct, *(rows[c].to_numpy()[order] for c in ("h2", "n_docs", "keeper")))

    def dropped(self, h1: np.ndarray, h2: np.ndarray, doc_id: np.ndarray, min_docs: int) -> np.ndarray:
        """Which of these lines repeat in ``min_docs`` documents and are kept by another one."""
        at = self.numbers.number(h1.view(np.uint64))
        return (at >= 0) & (self.fingerprints[at] == h2) & (self.documents[at] >= min_docs) & (self.keepers[at] != doc_id)


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row (``doc_id``, ``h1``, ``h2``) for each distinct long line of a document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for i, text in enumerate(utf8(batch["text"])):
            own = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
            rows += [i] * len(own)
            found += own
        h = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(h[:, 0]), pa.array(h[:, 1])], ["doc_id", "h1", "h2"])

    return map_batches(documents.where(F.length("text") >= min_chars).select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, h1 long, h2 long")


def count_copies(lines: DataFrame, shards: int) -> DataFrame:
    """How many copies of its arrays each ``shard`` needs: one for every ``PROBES`` line hashes that it gets.

    Over all shards that is one copy per ``PROBES`` lines and one per shard at most.
    """
    return lines.groupBy(F.pmod("h2", F.lit(shards)).alias("shard")).agg(F.ceil(F.count("*") / PROBES).alias("copies"))


def probe(lines: DataFrame, repeated: DataFrame, min_docs: int) -> DataFrame:
    """Return ``doc_id`` and ``h1`` of the lines that their document loses.

    Each task first meets the arrays of its shard and then the line hashes,
    one batch at a time. A shard that gets many hashes is copied, so a line that
    is everywhere is looked up in many tasks.
    """
    ship_package(lines.sparkSession)
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    copies = F.broadcast(stored(count_copies(lines, shards), "line_copies"))  # a row for every SHARD_KEYS repeated keys
    shard = F.pmod("h2", F.lit(shards)).alias("shard")
    arrays = repeated.groupBy(shard).applyInPandas(
        lambda rows: pd.DataFrame({"shard": [int(rows["h2"].iloc[0]) % shards], "arrays": [pickle.dumps(LineShard.build(rows))]}), "shard long, arrays binary"
    )
    arrays = arrays.join(copies, "shard").select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "arrays", *[F.lit(None).cast("long").alias(c) for c in ("doc_id", "h1", "h2")])
    hashes = lines.withColumn("shard", shard).join(copies, "shard").select("shard", F.pmod(F.xxhash64("doc_id"), "copies").alias("copy"), F.lit(None).cast("binary").alias("arrays"), "doc_id", "h1", "h2")
    # The arrays sort before the hashes, whose own column for them is null.
    met = arrays.unionByName(hashes).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("arrays").isNull())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, index = None, None
        for batch in batches:
            own, copy = batch["shard"].to_numpy(), batch["copy"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (copy[1:] != copy[:-1])]))
            for a, b in zip(starts, [*starts[1:], len(own)]):
                if (own[a], copy[a]) != here:
                    here, blob = (own[a], copy[a]), batch["arrays"][int(a)].as_py()
                    index = pickle.loads(blob) if blob else None  # no line of this shard repeats
                    a += blob is not None
                if index is None or a == b:
                    continue
                part = batch.slice(int(a), int(b - a))
                h1, h2 = part["h1"].to_numpy(), part["h2"].to_numpy()
                doc_id = part["doc_id"].fill_null(-1 << 63).to_numpy()
                lost = pa.array(index.dropped(h1, h2, doc_id, min_docs))
                yield pa.RecordBatch.from_arrays([part["doc_id"].filter(lost), part["h1"].filter(lost)], ["doc_id", "h1"])

    return met.mapInArrow(look_up, "doc_id long, h1 long")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take repeated lines out of every document but one.

    A line's key is the line without white space at its ends, in lower case
    (A to Z only). Lines whose key has ``min_chars`` code points and occurs in
    ``min_docs`` documents stay only in the document with the largest
    ``doc_id`` that has them. Rows that share an integer ``doc_id`` count as
    one document, as do all rows without one.

    Returns ``doc_id``, ``text`` (the other lines, null if it was null),
    ``rest`` (the other columns as a struct), ``n_lines`` before and
    ``n_dropped``. A null or empty text is one empty line.
    """
    lines = stored(hash_lines(documents, min_chars), "lines")
    repeated = stored(
        lines.groupBy("h1", "h2").agg(F.countDistinct(F.coalesce("doc_id", F.lit(-1 << 63))).alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs),
        "repeated_lines",
    )
    lost = probe(lines, repeated, min_docs).groupBy(F.col("doc_id").alias("_lost_id")).agg(F.collect_set("h1").alias("_lost"))
    others = [F.col(c) for c in documents.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
    rows = documents.select("doc_id", "text", F.struct(*others).alias("rest"))
    marked = rows.join(lost, F.col("doc_id").cast("long").eqNullSafe(F.col("_lost_id")), "left").select("doc_id", "text", "rest", "_lost")

    def strip(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_lines, n_dropped = [], [], []
        for text, hashes in zip(batch["text"].cast(pa.binary()), batch["_lost"]):
            text, gone = text.as_py(), {*(hashes.as_py() or ())}
            lines = (text or b"").split(b"\n")
            kept = lines
            if gone:
                kept = [x for x in lines if (h := line_hash(x, min_chars)) is None or int.from_bytes(h[:8], "little", signed=True) not in gone]
            texts.append(text if text is None else b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), batch["rest"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["doc_id", "text", "rest", "n_lines", "n_dropped"],
        )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(marked, strip, f"{kinds}, n_lines long, n_dropped long")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all documents and give each kept text's digest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

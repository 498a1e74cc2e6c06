"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A register keeps the smallest hash that falls into it as a leading-zero count
and ten mantissa bits. Eight registers make a band; documents that agree on a
band become candidates. Candidates are gathered into clusters, and within a
cluster similarities are first estimated from registers, corrected for chance
collisions, and then confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.tables import map_batches, stored, utf8
from tickframe.sources.tables import read_table

#: 64 bands of 8 registers miss a pair of similarity 0.8 once in 100,000 times.
BANDS, ROWS = 64, 8
MANTISSA_BITS = 10
#: Sets below this size fill each register from a hash function of its own; larger ones deal
#: their hashes out to registers. Sizes between the two bounds are signed both ways, since two
#: sets of similarity 0.8 differ in size by a fifth at most.
SMALL, LARGE = 640, 512
_MULTIPLIERS = np.random.default_rng(8).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents and shingles of a block; larger clusters are dealt to several.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(h))
    runs = h[: len(h) - size + 1].copy()
    for k in range(1, size):
        runs = mix(runs) + h[k : len(h) - size + 1 + k]
    return np.unique(mix(runs))


def compress(smallest: np.ndarray) -> np.ndarray:
    """Registers: the leading zeros of each hash and the bits after its first one."""
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    return ((64 - exponent) << MANTISSA_BITS | ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint64)


def small_registers(shingles: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """One register for each of ``count`` hash functions."""
    smallest = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        np.minimum(smallest, (shingles[at : at + 256, None] * _MULTIPLIERS[None, :count]).min(axis=0), out=smallest)
    return compress(smallest)


def large_registers(shingles: np.ndarray) -> np.ndarray:
    """For each of ``ROWS`` hash functions, one register for each of ``BANDS`` parts of the hashes."""
    out = np.empty((BANDS, ROWS), np.uint64)
    starts = np.arange(BANDS, dtype=np.uint64) << np.uint64(58)
    for row in range(ROWS):
        h = np.sort(shingles * _MULTIPLIERS[row])
        at = np.searchsorted(h, starts)
        first = h[at.clip(max=len(h) - 1)]
        filled = (at < len(h)) & (first >> np.uint64(58) == starts >> np.uint64(58))
        out[:, row] = np.where(filled, compress(first << np.uint64(6)), np.uint64(0xFFFF))
    return out.ravel()


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of a set's registers; twice as many for sets between the two sizes."""
    schemes = [f(shingles) for f, used in ((small_registers, len(shingles) < SMALL), (large_registers, len(shingles) >= LARGE)) if used]
    kinds = [k for k, used in enumerate((len(shingles) < SMALL, len(shingles) >= LARGE)) if used]
    hashes = []
    for kind, registers in zip(kinds, schemes):
        h = np.arange(BANDS, dtype=np.uint64) + np.uint64(BANDS * kind + 1)
        for column in registers.reshape(BANDS, ROWS).T:
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + column)
        hashes.append(h)
    return np.concatenate(hashes)


def estimate(registers: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of rows of ``registers``, without the matches due to chance.

    Two unrelated registers match if both their zeros and their mantissas do.
    With zeros spread geometrically that is one in 3 * 2**MANTISSA_BITS.
    """
    same = np.zeros((len(registers), len(registers)), np.float32)
    for column in registers.T:
        same += column[:, None] == column[None, :]
    chance = 1 / (3 << MANTISSA_BITS)
    return (same / registers.shape[1] - chance) / (1 - chance)


def spread_labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix reaches."""
    labels = np.arange(len(linked))
    while True:
        new = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        new = np.minimum(labels, new)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def confirm(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of ``sets`` under links of at least ``percent`` hundredths of similarity, as each one's first set.

    Estimates split the sets into groups with over five standard errors to
    spare; within a group all intersections come from one matrix product.
    """
    labels = np.arange(len(sets))
    registers = np.stack([small_registers(s, 128) for s in sets])
    margin = 5 * np.sqrt(percent / 100 * (1 - percent / 100) / registers.shape[1])
    likely = spread_labels(estimate(registers) >= percent / 100 - margin)
    for group in np.unique(likely):
        own = np.flatnonzero(likely == group)
        if len(own) == 1:
            continue
        sizes = np.array([len(sets[i]) for i in own])
        _, column, n = np.unique(np.concatenate([sets[i] for i in own]), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(own)), sizes), n > 1
        column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
        both = np.zeros((len(own), len(own)), np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for at in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            part = np.zeros((len(own), 4096), np.float32)
            part[row[a:b], column[a:b] - at] = 1
            both += part @ part.T
        both = both.astype(np.int64)  # whole numbers below 2**24 are exact
        labels[own] = own[spread_labels(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))]
    return labels


def sign(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's ``doc_id``, the hash of its words (``s1``, ``s2``), ``n_shingles`` and band hashes."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole, sizes, bands = [], [], []
        for text in utf8(batch["text"]):
            words = text.lower().split()
            shingles = shingle_set(words, shingle_words)
            whole.append(xxhash.xxh3_128_digest(b" ".join(words)))
            sizes.append(len(shingles))
            bands.append(band_hashes(shingles).view(np.int64) if len(shingles) else [])
        s = np.frombuffer(b"".join(whole), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(s[:, 0]), pa.array(s[:, 1]), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "s1", "s2", "n_shingles", "bands"],
        )

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, s1 long, s2 long, n_shingles long, bands array<long>")


def candidate_clusters(signed: DataFrame) -> DataFrame:
    """Documents connected by shared bands: ``node`` and its cluster, ``component``.

    Each document is linked to the smallest one with the same band, so a band
    shared by many gives as many links as it has documents.
    """
    bands = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("band", "first")
    return connected_components(bands.join(shared, "band").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))


def _parts() -> Column:
    """Blocks that a group of members fills."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES))


def first_blocks(members: DataFrame) -> DataFrame:
    """Deal each cluster to blocks: ``part``, and ``others``, the blocks that a member is compared in.

    A cluster's first document goes into all of its blocks, so that what is
    linked to it there is joined across them.
    """
    sizes = members.groupBy("component").agg(_parts().alias("parts"), F.min("node").alias("first"))
    part = F.pmod(F.xxhash64("node"), "parts")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    return members.join(sizes, "component").select(
        "node", "component", "n_shingles", "parts", F.lit(None).cast("long").alias("part"), F.when(F.col("node") == F.col("first"), everywhere).otherwise(F.array(part)).alias("others"))


def remaining_blocks(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Deal out clusters that are not yet one group, so that all pairs meet but those within the largest group.

    ``labels`` names the group of each ``node`` that has links. The blocks of
    members outside the largest group come first; each of them meets every block.
    """
    known = members.join(labels.select("node", F.col("component").alias("label")), "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = known.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    known = known.join(largest, "component").withColumn("apart", F.col("label") != F.col("largest"))
    parts = known.groupBy("component", "apart").agg(_parts().alias("parts")).groupBy("component").agg(
        *[F.max(F.when(F.col("apart") == apart, F.col("parts"))).alias(name) for apart, name in ((True, "outside"), (False, "inside"))])
    place = F.xxhash64("node")
    part = F.when(F.col("apart"), F.pmod(place, "outside")).otherwise(F.col("outside") + F.pmod(place, "inside"))
    last = F.col("outside") - 1 + F.when(F.col("apart"), F.col("inside")).otherwise(0)
    return known.join(parts, "component").select("node", "component", part.alias("part"), F.sequence(F.lit(0).cast("long"), last).alias("others"))


def similar_links(documents: DataFrame, dealt: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same documents as all similar pairs that meet in a block or a pair of blocks."""
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(dealt.select("node", "component", "part", "others"), "node")

    def shingle(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text.lower().split(), shingle_words).tobytes() for text in utf8(batch["text"])]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "component", "part", "others")), pa.array(sets, pa.binary())], ["node", "component", "part", "others", "shingles"])

    sets = map_batches(texts.select("node", "component", "part", "others", "text"), shingle, "node long, component long, part long, others array<long>, shingles binary")
    # Without a part of its own, a member is in each of the other blocks alone.
    blocks = sets.withColumn("other", F.explode("others")).withColumn("part", F.coalesce("part", "other")).select(
        "node", "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "shingles")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        nodes = rows["node"].to_numpy()
        first = confirm([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent) if len(rows) > 1 else np.arange(len(rows))
        linked = first != np.arange(len(rows))
        return pd.DataFrame({"a": nodes[first[linked]], "b": nodes[linked]})

    return blocks.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def confirmed_links(documents: DataFrame, clusters: DataFrame, sizes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same documents of each cluster as all its similar pairs do.

    A cluster of several blocks is first compared block by block. Most of its
    members are one group by then, and only the others have to meet every block.
    """
    members = clusters.join(sizes, clusters["node"] == sizes["doc_id"]).select("node", "component", "n_shingles")
    dealt = stored(first_blocks(members), "blocks")
    links = stored(similar_links(documents, dealt, shingle_words, percent), "similar")
    large = dealt.where("parts > 1").select("node", "component", "n_shingles")
    if large.isEmpty():
        return links
    groups = connected_components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
    return links.unionAll(similar_links(documents, stored(remaining_blocks(large, groups), "blocks"), shingle_words, percent))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` hundredths of their union.

    Words are split at ASCII white space and compared without the case of A to
    Z. Returns for each row ``doc_id`` (an integer), ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over such pairs. Texts
    with the same words count as one text while pairs are sought. Null texts,
    texts without words and rows without a ``doc_id`` are linked with nothing;
    rows that share a ``doc_id`` should share a text too.
    """
    signed = stored(sign(documents, shingle_words), "signed")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = usable.groupBy("s1", "s2").agg(F.min("doc_id").alias("first"))
    # One document stands for all with its words; only the copies' short rows are shuffled by text.
    copies = stored(usable.select("doc_id", "s1", "s2", "n_shingles").join(firsts, ["s1", "s2"]).select("doc_id", "first", "n_shingles"), "copies")
    distinct = copies.where("doc_id = first").select("doc_id", "n_shingles").distinct()
    clusters = stored(candidate_clusters(usable.join(distinct.select("doc_id"), "doc_id", "left_semi")), "clusters")
    links = confirmed_links(documents, clusters, distinct, shingle_words, percent)
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    named = copies.join(components, "first", "left").select(F.col("doc_id").alias("_id"), F.coalesce("component", "first").alias("component_id")).distinct()
    return signed.join(named, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by their two-word shingles and keep the first of each group."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

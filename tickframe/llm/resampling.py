"""Draw documents that resemble a target corpus, by importance weights of hashed word n-grams.

Words and pairs of words fall into buckets. A bucket's gain is the logarithm of
how much more of the target's n-grams it holds than of the corpus's, and a
document's weight is the mean gain of its n-grams. Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement, in
proportion to the exponential of their weights.

Texts are handled column by column with Arrow's kernels: a batch of texts
becomes one dictionary of words and one array of indices into it, n-grams are
that array beside its shifted self, and only distinct n-grams are hashed.
Texts are read once for the counts and once for the weights; storing their
buckets in between would take about as much room as the texts themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import map_batches, stored
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

BUCKETS = 10_000
#: Everything but letters, digits and characters beyond ASCII, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text handled at a time; a longer text is handled alone.
SLAB = 4 << 20


def slabs(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``SLAB`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    part = np.cumsum(sizes) // SLAB
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(starts[:-1], starts[1:]) if b > a)


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words, those of all pairs of neighbours, and each text's number of words.

    Pairs are those of one text; the last word of each text has none.
    """
    split = pc.split_pattern_regex(pc.fill_null(pc.ascii_lower(texts), ""), pattern=SEPARATORS)
    pieces, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(pieces, "")  # before a leading separator and after a last one there is no word
    words, owner = pieces.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy()
    index = words.indices.to_numpy().astype(np.int64)
    known = [w.encode() for w in words.dictionary.to_pylist()]
    sums = np.fromiter(map(crc32, known), np.int64, len(known))
    inside = owner[1:] == owner[:-1]
    pairs, place = np.unique(index[:-1][inside] * len(known) + index[1:][inside], return_inverse=True)
    first, second = np.divmod(pairs, max(len(known), 1))
    spaced = [b" " + w for w in known]  # a checksum goes on where the first word's ended
    both = np.fromiter(map(crc32, map(spaced.__getitem__, second.tolist()), sums[first].tolist()), np.int64, len(pairs))
    return (sums % buckets)[index], (both % buckets)[place], np.bincount(owner, minlength=len(texts))


def count_buckets(table: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts of ``table`` fall into each bucket.

    Each task sends one number for each bucket, and one sum for each comes back.
    """
    ship_package(table.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slabs(batch["text"]):
                words, pairs, _ = ngram_buckets(texts, buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = table.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share of the target over that of the corpus, floored."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + size) / ((corpus + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values`` with the given ``lengths``, 0 for empty ones."""
    running, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(lengths)
    return running[ends] - running[ends - lengths]


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its n-grams."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, sums = [], []
        for texts in slabs(batch["text"]):
            words, pairs, n = ngram_buckets(texts, len(gains))
            n_words.append(n)
            sums.append(sum_runs(gains[words], n) + sum_runs(gains[pairs], np.maximum(n - 1, 0)))
        n = np.concatenate(n_words)
        features = n + np.maximum(n - 1, 0)
        weights = np.concatenate(sums) // np.maximum(features, 1)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(features), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, run, "doc_id long, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``place``, counted from 1 in ``order``, without gathering them in one task.

    Sorted rows are written with their number inside their partition; the
    sizes of the partitions before give the rest.
    """
    local = F.monotonically_increasing_id()
    spread = stored(rows.orderBy(*order).withColumn("_local", local), "sorted")
    part = F.shiftright("_local", 33)
    sizes = spread.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_local").bitwiseAND((1 << 33) - 1) + 1
    return spread.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("place", place).drop("_part", "_local", "_before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` hundredths of the ``documents`` with at least ``min_words`` words, those like ``target`` likelier.

    Returns for each row ``doc_id`` (an integer), ``n_features``, ``weight``,
    ``score`` (the weight and noise that depends on ``seed`` and ``doc_id``
    alone) and ``rank`` among those drawn, or null. Words are runs of letters,
    digits and characters beyond ASCII, without the case of A to Z. Null and
    empty texts have no n-grams and weigh 0. Rows that share a ``doc_id`` share
    their noise. Rows without a ``doc_id`` have no score and are never drawn.
    An empty target prefers documents of n-grams that are rare in the corpus.
    """
    gains = bucket_gains(count_buckets(documents, buckets), count_buckets(target, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(documents, gains).withColumn("score", score), "weighed")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    ranked = numbered(scored.where(eligible), F.desc("score"), "doc_id", "weight", "n_features")
    drawn = percent * scored.where(eligible).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")).unionAll(rest)


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of all documents, those whose wording resembles the benchmark likelier."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Benchmark passages in training documents, exact or edited.

Pairs of nearby words pick the stretches of a document that may hold an item.
Smith-Waterman alignment then scores how much of the item is there, whatever
words were changed. The pairs are chosen so that no stretch is missed that the
alignment would accept, however common its phrases or many its copies are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import map_batches, utf8
from tickframe.sources.tables import read_table

MATCH, MISMATCH, GAP = 2, -1, -1
#: ASCII letters in lower case, digits as they are, and all other ASCII characters as spaces.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Characters of test items searched for in one pass over the documents, which bounds what each worker holds.
SLICE = 1 << 23
#: Items that share a word pair before it counts as a common phrase, and pairs of places and items looked at together.
COMMON, TOGETHER = 20, 1 << 21


def hash_words(text: bytes) -> np.ndarray:
    """A hash for each word, without case and punctuation."""
    words = text.translate(_FOLD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes, in this order."""
    pairs = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return pairs ^ (pairs >> np.uint64(29))


def hash_pairs(words: np.ndarray, apart: int) -> np.ndarray:
    """A hash for each word with the one ``apart`` places after it, whatever that distance is."""
    return join_hashes(words[:-apart], words[apart:])


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    return reduce(join_hashes, [words[k : len(words) - size + 1 + k] for k in range(size)])


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """The best local alignment score of two word sequences."""
    row, steps, best = np.zeros(len(passage) + 1, np.int64), -GAP * np.arange(len(passage) + 1), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item, all at once
        best = max(best, int(row.max()))
    return best


class ItemIndex:
    """Test items by their word pairs, to find every stretch of a document that may align with one.

    With a match worth 2 and an error -1, an alignment of m matches and e errors
    that scores ``c`` or more has at least m - 1 - e / 2 >= c / 2 - 1 matches that
    the next one follows after one error at most. Each of these is a place of the
    item whose word forms a pair, with the next one or the one after, that the
    document has too. The places with the commonest pairs can be left out if as
    many fewer are asked for, so nothing is lost by it.
    """

    def __init__(self, items: list[np.ndarray], min_words: int, least: float, long_match: int) -> None:
        self.items = items
        sizes = np.array([len(w) for w in items], np.int64)
        self.full = MATCH * np.minimum(sizes, long_match / least)
        self.least = np.maximum(least * self.full, MATCH * min_words)
        self.reach = np.ceil(3 * sizes - self.least).astype(np.int64)
        hits = np.maximum(np.ceil(self.least / 2).astype(np.int64) - 1, 1)
        pairs = np.concatenate([*(hash_pairs(w, apart) for w in items for apart in (1, 2)), np.empty(0, np.uint64)])
        first = np.cumsum(sizes) - sizes
        place = np.concatenate([*(start + np.arange(n - apart) for start, n in zip(first, sizes) for apart in (1, 2)), np.empty(0, np.int64)]).astype(np.int64)
        _, which, often = np.unique(pairs, return_inverse=True, return_counts=True)
        shared, owner = np.zeros(sizes.sum(), np.int64), np.repeat(np.arange(len(items)), sizes)
        np.maximum.at(shared, place, often[which])  # 0 for an item's last word, which starts no pair
        order = np.lexsort((-shared, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - first[owner[order]]
        left_out = np.clip(np.bincount(owner[shared > COMMON], minlength=len(items)), hits // 2, hits - 1)
        self.hits = hits - left_out
        rest = np.flatnonzero(rank[place] >= left_out[owner[place]])
        rest = rest[np.argsort(pairs[rest], kind="stable")]
        self.owner = owner[place[rest]]
        self.keys, self.first, self.often = np.unique(pairs[rest], return_index=True, return_counts=True)
        self.mask = np.uint64((1 << max(16, (8 * len(self.keys)).bit_length())) - 1)
        self.known = np.zeros(int(self.mask) + 1, bool)
        self.known[self.keys & self.mask] = True

    def _starts(self, at: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Items (upper half) and places (lower half) from which enough of the item's pairs follow within its reach."""
        n = self.often[key]
        entry = np.repeat(self.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        found = np.unique((self.owner[entry] << 32) | np.repeat(at, n))
        item = found >> 32
        last = np.arange(len(found)) + self.hits[item] - 1
        inside = last < len(found)
        found, item, last = found[inside], item[inside], found[last[inside]]
        return found[last - found <= self.reach[item]]

    def stretches(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Each item's number with the start and end of a stretch that holds enough of its pairs."""
        places, keys = [], []
        for apart in (1, 2):
            pairs = hash_pairs(words, apart)
            at = np.flatnonzero(self.known[pairs & self.mask])
            key = np.minimum(np.searchsorted(self.keys, pairs[at]), len(self.keys) - 1)
            same = self.keys[key] == pairs[at]
            places.append(at[same])
            keys.append(key[same])
        at, key = np.concatenate(places), np.concatenate(keys)
        order = np.argsort(at, kind="stable")
        at, key = at[order], key[order]
        load = np.cumsum(self.often[key])
        starts, begin = [np.empty(0, np.int64)], 0
        while begin < len(at):  # a part of the text at a time, with what its last stretches reach
            end = np.searchsorted(load, (load[begin - 1] if begin else 0) + TOGETHER)
            end = np.searchsorted(at, max(at[min(end, len(at) - 1)], at[begin] + 1)) if end < len(at) else end
            beyond = np.searchsorted(at, at[end - 1] + self.reach.max(), "right")
            found = self._starts(at[begin:beyond], key[begin:beyond])
            starts.append(found[(found & 0xFFFFFFFF) <= at[end - 1]])
            begin = end
        found = np.sort(np.concatenate(starts))
        out: list[tuple[int, int, int]] = []
        for i, at in zip((found >> 32).tolist(), (found & 0xFFFFFFFF).tolist()):
            start, end = max(0, at - int(self.reach[i])), at + int(self.reach[i]) + 2
            if out and out[-1][0] == i and start <= out[-1][2]:
                start = out.pop()[1]
            out.append((i, start, end))
        return out

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Number, start of the stretch and share of a verbatim copy's score for each item that ``words`` hold."""
        if len(words) > 2 and len(self.keys):
            for i, start, end in self.stretches(words):
                if (score := align(self.items[i], words[start:end])) >= self.least[i]:
                    yield i, start, score / self.full[i]


class ShortItems:
    """Test items too short to be told from chance once edited; only their whole wording counts."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.runs: dict[int, dict[int, list[int]]] = {}
        for i, words in items:
            self.runs.setdefault(len(words), {}).setdefault(int(hash_runs(words, len(words))[0]), []).append(i)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Number, first place and full score of each item that ``words`` hold."""
        for size, known in self.runs.items():
            if len(words) >= size:
                runs = hash_runs(words, size)
                at = np.flatnonzero(np.isin(runs, np.fromiter(known, np.uint64, len(known))))
                hashes, first = np.unique(runs[at], return_index=True)
                yield from ((i, int(start), 1.0) for h, start in zip(hashes.tolist(), at[first]) for i in known[h])


def find_contamination(documents: DataFrame, benchmark: DataFrame, min_words: int = 5, least: float = 0.5, long_match: int = 50,
                       short_items: bool = True) -> DataFrame:
    """Find the test items that documents hold, whole or edited.

    An item counts as held if the alignment reaches the share ``least`` of a
    verbatim copy's score, or that of a copy of ``long_match`` words, and in any
    case that of ``min_words`` equal words; fewer can't be told from chance.
    Items of fewer words count where a document has all of them in a row, or
    never without ``short_items``: many a clean text has their few words.

    Returns ``doc_id``, ``item_id``, ``score`` (that share) and ``start``, the
    place of the first word of the stretch. Null and empty texts hold nothing, and
    empty items are never found. Repeated documents and items give repeated rows.
    """
    items = benchmark.select("item_id", "text")
    slices = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE
    kinds = [documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]

    def search(part: DataFrame) -> DataFrame:
        rows = part.toArrow()
        words = [hash_words(t) for t in utf8(rows["text"])]
        chosen = [i for i, w in enumerate(words) if len(w) >= min_words]
        short = [i for i, w in enumerate(words) if 0 < len(w) < min_words and short_items]
        ids = rows["item_id"].combine_chunks().take(pa.array(chosen + short, pa.int64()))
        indexes = ItemIndex([words[i] for i in chosen], min_words, least, long_match), ShortItems([(len(chosen) + k, words[i]) for k, i in enumerate(short)])
        shared = documents.sparkSession.sparkContext.broadcast((indexes, ids))

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            indexes, ids = shared.value
            texts = (hash_words(text) for text in utf8(batch["text"]))
            found = [(d, *hit) for d, words in enumerate(texts) for index in indexes for hit in index.find(words)]
            doc, item, start, score = (pa.array(c, k) for c, k in zip([*zip(*found)] or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64())))
            return pa.RecordBatch.from_arrays([batch["doc_id"].take(doc), ids.take(item), score, start], ["doc_id", "item_id", "score", "start"])

        return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, start long")

    found = [search(items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k) if slices > 1 else items) for k in range(slices)]
    return reduce(DataFrame.unionAll, found).withColumn("score", F.least("score", F.lit(1.0)))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all documents that hold items of the benchmark."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Best-fit packing of tokenized documents into sequences, improved by local search.

Pieces are packed block by block, each block a bounded number of pieces in one
task. Best fit decreasing fills the first sequences; the search then takes the
emptiest ones apart and exchanges their pieces against pieces of fuller ones,
one for one or two for one, always raising the squared fill, until sequences
come out empty.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import map_batches, stored, utf8
from tickframe.sources.tables import read_table

END = array("I", [0]).tobytes()
#: Words whose ids a worker remembers; after that it starts over.
REMEMBERED = 1_500_000
#: Marks that end a word and are tokens of their own.
STOPS = b",.;:!?"


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """The ids of a text as 32-bit integers.

    The vocabulary drops white space and case, and no token crosses white
    space, so a text's ids are those of its words, and a word's ids are
    looked up once they are known.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core runs a task of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        """Look up new words in one call; each word of letters closes with one word-end token."""
        texts = [w.decode() for w in words]
        letters = [w for w, t in zip(words, texts) if t.isalpha()]
        ids = np.array(tokenizer.encode(b" ".join(letters).decode(), add_special_tokens=False).ids, np.uint32)
        stops = np.flatnonzero(ends[ids]) + 1
        if len(stops) == len(letters):
            whole, at = ids.tobytes(), [0, *(4 * stops).tolist()]
            known.update((w, whole[a:b]) for w, a, b in zip(letters, at, at[1:]))
        others = [(w, t) for w, t in zip(words, texts) if w not in known]
        found = tokenizer.encode_batch_fast([t for _, t in others], add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for (w, _), e in zip(others, found))

    def encode(text: bytes) -> bytes:
        words = text.lower().split()
        ids = [*map(known.get, words)]
        if None in ids:
            if len(known) > REMEMBERED:
                known.clear()
            new = {w for w in words if w not in known}
            # A stop after a letter or digit starts a token, so "word," is "word" and ",".
            stems = {w: stem for w in new if len(stem := w.rstrip(STOPS)) < len(w) and stem[-1:].isalnum()}
            plain = [*{w for x in new for w in ((stems[x], x[len(stems[x]) :]) if x in stems else (x,)) if w not in known}]
            learn(plain)
            known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items())
            ids = [*map(known.get, words)]
        return b"".join(ids)

    return encode


def tokenize(documents: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A
    null or empty text is the single id 0.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = _encoder(tokenizer_file)
        rows: list[tuple[int, int, int, int, int]] = []
        for i, text in enumerate(utf8(batch["text"])):
            ids = encode(text) + END
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                rows.append((i, piece, at // 4, len(own) // 4, zlib.crc32(own)))
        at, *columns = (np.array(c, np.int64) for c in zip(*rows))
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), lambda b: cut(b) if b.num_rows else None, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Pool:
    """Loose pieces by length; finds the longest piece that fits in a few steps."""

    def __init__(self, capacity: int) -> None:
        self.by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.lengths = 0  # bit n is set while there is a piece of length n

    def add(self, length: int, piece: int) -> None:
        self.by_length[length].append(piece)
        self.lengths |= 1 << length

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` that is there, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1) if most > 0 else 0

    def take(self, length: int) -> int:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return piece


def best_fit(pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    gaps = Pool(capacity)
    for p in sorted(pieces, key=lambda p: -lengths[p]):
        fitting = gaps.lengths >> lengths[p]
        if fitting:
            gap = lengths[p] + (fitting & -fitting).bit_length() - 1
            b = gaps.take(gap)
            bins[b].append(p)
        else:
            gap, b = capacity, len(bins)
            bins.append([p])
        if gap > lengths[p]:
            gaps.add(gap - lengths[p], b)
    return bins


def fill_up(bin_: list[int], gap: int, pool: Pool, lengths: list[int]) -> int:
    """Raise the fill of ``bin_`` from ``pool`` by moves and exchanges until none helps; return the gap left."""
    while gap:
        if length := pool.longest(gap):  # move a piece in
            bin_.append(pool.take(length))
            gap -= length
            continue
        best = (0, 0, 0, 0)  # what it gains, the place in the bin, and the lengths that come instead
        for i, p in enumerate(bin_):
            room = lengths[p] + gap
            one = pool.longest(room)
            best = max(best, (one - lengths[p], i, one, 0))
            # Two for one: the longest piece of at most half the room, and the longest that fits beside it.
            if (small := pool.longest(room // 2)) and (large := pool.longest(room - small)) and (large != small or len(pool.by_length[small]) > 1):
                best = max(best, (small + large - lengths[p], i, large, small))
        gain, i, one, two = best
        if gain <= 0:
            break
        out = bin_.pop(i)
        bin_ += [pool.take(n) for n in (one, two) if n]
        pool.add(lengths[out], out)
        gap -= gain
    return gap


def pack(lengths: list[int], capacity: int, rounds: int = 30) -> list[list[int]]:
    """Pack pieces of the given lengths into few bins of ``capacity``; return each bin's pieces.

    Each round empties the least full bins into a pool, fills the others up
    from it and packs the rest anew. It stops at the least possible number of
    bins or after ``rounds`` rounds.
    """
    bins = best_fit([*range(len(lengths))], lengths, capacity)
    least = -(-sum(lengths) // capacity)
    for k in range(rounds):
        if len(bins) <= least:
            break
        fill = [sum(lengths[p] for p in b) for b in bins]
        order = sorted(range(len(bins)), key=lambda b: fill[b])
        open_bins = [b for b in order if fill[b] < capacity]
        # The pool starts with the bins in excess and widens when it brings nothing.
        loose = {*open_bins[: max(2, 2 * (len(bins) - least) * (k + 1))]}
        pool = Pool(capacity)
        for b in loose:
            for p in bins[b]:
                pool.add(lengths[p], p)
        for b in reversed(open_bins):
            if b not in loose:
                fill_up(bins[b], capacity - fill[b], pool, lengths)
        rest = [p for held in pool.by_length for p in held]
        bins = [b for i, b in enumerate(bins) if i not in loose] + best_fit(rest, lengths, capacity)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int, block_pieces: int = 25_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table with a ``length``).

    Blocks take turns through the rows of each partition, so they are of equal
    size whatever keys repeat. A block leaves at most a few sequences underfull.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def place(block: pd.DataFrame) -> pd.DataFrame:
        lengths = block["length"].tolist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, own in enumerate(pack(lengths, capacity)):
            at = 0
            for p in own:
                sequence[p], offset[p] = k, at
                at += lengths[p]
        block["sequence_id"] = block["_block"].astype("int64") * (1 << 32) + sequence
        block["offset"] = offset
        return block.drop(columns="_block")

    dealt = pieces.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    return dealt.groupBy("_block").applyInPandas(place, f"{kinds}, sequence_id long, offset long")


def pack_table(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize ``documents`` and pack all of them into sequences of at most ``capacity`` ids."""
    return pack_pieces(stored(tokenize(documents, tokenizer_file, capacity), "pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids of the word-level vocabulary.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_table(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))

"""Documents whose SimHash fingerprints differ in few bits, by a self-join of a binary trie.

A fingerprint holds, for each of 64 bits, what most of a text's shingle hashes
have there. Sorted fingerprints form a binary trie: a node is the range of
those that share their first bits. The join walks down pairs of nodes
together, counts the bits in which they differ so far, and drops a pair as
soon as that exceeds the budget.

To spread the walk, the 64 bits are cut into one part more than the budget
allows errors. Two close fingerprints agree on one part at least, so one trie
is grown for each part, with its bits first, and each node below that part is
joined on its own. Nodes too large for a task are first taken apart further,
again as pairs of nodes within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.tables import map_batches, stored, utf8
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

BITS = 64
SEED = 42
#: Bits by which a node that is too large is taken apart at a time.
STEP = 8
#: Fingerprints that a task joins at a time; larger pairs of nodes are taken apart.
BLOCK = 50_000
#: Node pairs that a task walks at a time.
CHUNK = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The bits that are set in more than half of the hashes of a text's shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shifted = [words[k:] for k in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    count = len(shifted[-1])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def sign(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each row's ``doc_id`` and its fingerprint as a signed integer."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        signs = [fingerprint(text, shingle_words) for text in utf8(batch["text"])]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signs, pa.int64())], ["doc_id", "fingerprint"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


# The walk inside a task --------------------------------------------------------


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``labels`` names each row's group by its first row."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(labels, high[apart], low[apart])
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = further


def join_nodes(bits: np.ndarray, pairs: np.ndarray, budget: int) -> np.ndarray:
    """Groups of rows of ``bits`` connected by differences of at most ``budget`` bits.

    ``pairs`` has a column for each pair of nodes: where the first one's rows
    begin and end, the same for the second, and the bits in which the two
    differ so far (0 at the start). The rows of a node are sorted and distinct,
    and a node can be paired with itself. Pairs whose rows are all in one group
    already can't connect anything new and are dropped.
    """
    labels = np.arange(len(bits))
    ones = np.zeros((BITS, len(bits) + 1), np.int32)  # rows before each one that have the bit set
    for level in range(BITS):
        np.cumsum(bits >> np.uint64(level) & np.uint64(1), out=ones[level, 1:])
    waiting = [(BITS - 1, pairs)]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > CHUNK:
            waiting += [(level, part) for part in np.array_split(pairs, -(-pairs.shape[1] // CHUNK), axis=1)]
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, a_end, b, b_end, errors = pairs
        grouped = (labels[a] == labels[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & ~grouped
        x, y = a[near], b[near]
        close = np.bitwise_count(bits[x] ^ bits[y]) <= budget
        merge(labels, x[close], y[close])
        a, a_end, b, b_end, errors = pairs[:, ~(single | grouped)]
        if not len(a):
            continue
        a_cut, b_cut = (end - (ones[level, end] - ones[level, start]) for start, end in ((a, a_end), (b, b_end)))
        other = a != b  # of a node with itself, one of the two mixed pairs is enough
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, errors]),
            np.stack([a_cut, a_end, b_cut, b_end, errors]),
            np.stack([a, a_cut, b_cut, b_end, errors + 1]),
            np.stack([a_cut, a_end, b, b_cut, errors + 1])[:, other],
        ], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        waiting.append((level - 1, below))
    return labels


def join_blocks(blocks: DataFrame, budget: int) -> DataFrame:
    """Links ``a``, ``b`` between the fingerprints of each block (``part``, ``left``, ``right``; ``side``, ``turned``, ``fingerprint``).

    A task reads its blocks in order and joins as many whole ones at a time as
    fit ``BLOCK`` rows.
    """
    ship_package(blocks.sparkSession)
    key = ["part", "depth", "left", "right"]

    def join(rows: pa.Table) -> pa.RecordBatch:
        columns = np.stack([rows[c].to_numpy() for c in [*key, "side"]])
        changed = columns[:, 1:] != columns[:, :-1]
        starts = np.concatenate([[0], np.flatnonzero(changed[:-1].any(axis=0)) + 1])
        sides = np.concatenate([[0], np.flatnonzero(changed.any(axis=0)) + 1])  # where a block or a side begins
        ends = np.append(starts[1:], rows.num_rows)
        last = sides[np.searchsorted(sides, ends) - 1]  # the second side, or the only one
        first_end = np.where(last > starts, last, ends)
        bits, signs = rows["turned"].to_numpy().view(np.uint64), rows["fingerprint"].to_numpy()
        labels = join_nodes(bits, np.stack([starts, first_end, last, ends, np.zeros_like(starts)]), budget)
        linked = labels != np.arange(len(labels))
        return pa.RecordBatch.from_arrays([pa.array(signs[labels[linked]]), pa.array(signs[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            same = np.all([rows[c].to_numpy() == rows[c][-1].as_py() for c in key], axis=0)
            whole = rows.num_rows - int(same.sum())  # the last block may go on in the next batch
            if whole:
                yield join(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        if held:
            yield join(pa.Table.from_batches(held).combine_chunks())

    dealt = blocks.repartition(*key).sortWithinPartitions(*key, "side", F.col("turned") < 0, "turned")
    return dealt.mapInArrow(run, "a long, b long")


# The walk across tasks ---------------------------------------------------------


def _node(depth: int) -> Column:
    return F.shiftrightunsigned("turned", BITS - depth) if depth < BITS else F.col("turned")


def close_links(fingerprints: DataFrame, budget: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect the same distinct ``fingerprint`` values as all pairs within ``budget`` bits do.

    No task joins a pair of nodes with more than ``block`` rows.
    """
    width = BITS // (budget + 1)
    turns = [F.struct(F.lit(k).alias("part"), (F.shiftleft("fingerprint", k * width).bitwiseOR(
        F.shiftrightunsigned("fingerprint", BITS - k * width)) if k else F.col("fingerprint")).alias("turned")) for k in range(budget + 1)]
    rows = fingerprints.select("fingerprint", F.explode(F.array(*turns)).alias("t")).select("fingerprint", "t.*")

    depth = width
    nodes = rows.groupBy("part", _node(depth).alias("node")).agg(F.count("*").alias("n")).where("n > 1")
    pairs = stored(nodes.select("part", F.col("node").alias("left"), F.col("node").alias("right"), F.lit(0).alias("errors"), "n"), "node_pairs")
    blocks = []
    while True:
        small = pairs.where(F.col("n") <= block)
        for side, name in enumerate(("left", "right")):
            chosen = small.where("left <> right") if side else small
            blocks.append(rows.withColumn(name, _node(depth)).join(chosen, ["part", name]).select(
                "part", F.lit(depth).alias("depth"), "left", "right", F.lit(side).alias("side"), "turned", "fingerprint"))
        large = pairs.where(F.col("n") > block)
        if large.isEmpty():
            return join_blocks(reduce(DataFrame.unionAll, blocks), budget)
        pairs = stored(_take_apart(rows, large, depth, budget), "node_pairs")
        depth += STEP


def _take_apart(rows: DataFrame, large: DataFrame, depth: int, budget: int) -> DataFrame:
    """The pairs of nodes ``STEP`` bits below the pairs ``large`` that are still within the budget."""
    wanted = large.select("part", F.explode(F.array("left", "right")).alias("parent")).distinct()
    below = rows.withColumn("parent", _node(depth)).join(wanted, ["part", "parent"])
    below = stored(below.groupBy("part", "parent", _node(depth + STEP).alias("node")).agg(F.count("*").alias("n")), "nodes")
    masks = F.filter(F.array(*[F.lit(m).cast("long") for m in range(1 << STEP) if m.bit_count() <= budget]), lambda m: F.bit_count(m) <= budget - F.col("errors"))
    first = below.select("part", F.col("parent").alias("left"), F.col("node").alias("a"), F.col("n").alias("n_a"))
    second = below.select("part", F.col("node").alias("b"), F.col("n").alias("n_b"))
    steps = large.drop("n").join(first, ["part", "left"]).withColumn("mask", F.explode(masks))
    last_bits = F.col("a").bitwiseAND((1 << STEP) - 1).bitwiseXOR(F.col("mask"))
    met = steps.withColumn("b", F.shiftleft("right", STEP).bitwiseOR(last_bits)).join(second, ["part", "b"]).where("left <> right OR a <= b")
    size = F.when(F.col("a") == F.col("b"), F.col("n_a")).otherwise(F.col("n_a") + F.col("n_b"))
    found = met.select("part", F.col("a").alias("left"), F.col("b").alias("right"), (F.col("errors") + F.bit_count("mask")).cast("int").alias("errors"), size.alias("n"))
    return found.where("n > 1")


def group_by_fingerprint(documents: DataFrame, shingle_words: int = 3, budget: int = 3) -> DataFrame:
    """Group documents connected by fingerprints that differ in at most ``budget`` bits.

    Returns for each row ``doc_id`` (an integer), ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable. Words are
    split at ASCII white space and compared without the case of A to Z; texts
    with fewer words than a shingle count as one. Null texts and texts without
    words have the fingerprint 0, which is linked like any other. Rows without a
    ``doc_id`` get the component of their fingerprint, or none if no other row
    is near it.
    """
    signed = stored(sign(documents, shingle_words), "signed")
    firsts = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = stored(connected_components(close_links(firsts.select("fingerprint"), budget)), "fingerprint_groups")
    members = firsts.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    named = firsts.join(members.drop("first").join(smallest, "component").drop("component"), "fingerprint", "left")
    named = stored(named.select("fingerprint", F.coalesce("smallest", "first").alias("component_id")), "named")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def link_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by the fingerprints of their three-word shingles."""
    return group_by_fingerprint(read_table(spark, data_dir, "documents"))

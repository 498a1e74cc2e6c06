"""Fingerprint groups against all pairs, on rows made up here."""

import random

import numpy as np
import pytest
import xxhash

from tickframe.llm import simhash
from tickframe.llm.components import connected_components

WORD = (1 << 64) - 1


def groups(nodes, near):
    """The smallest node that each of ``nodes`` reaches over near pairs."""
    first = {n: n for n in nodes}
    links = [(a, b) for a in nodes for b in nodes if a < b and near(a, b)]
    for _ in nodes:
        before = dict(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return first
    return first


@pytest.mark.parametrize("block", [simhash.BLOCK, 12])
def test_close_fingerprints_are_connected_however_large_their_nodes(spark, block):
    rng = random.Random(3)
    values = {0, -1, 1 << 62}
    for size in (3, 40, 120):
        centre = rng.getrandbits(64)
        for _ in range(size):
            turned = centre
            for _ in range(rng.randrange(8)):
                turned ^= 1 << rng.randrange(64)
            values.add(turned - (turned >> 63 << 64))
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(rows, 3, block)).collect()}
    assert {v: found.get(v, v) for v in values} == groups(sorted(values), lambda a, b: ((a ^ b) & WORD).bit_count() <= 3)


def test_nodes_are_joined_the_same_in_small_steps(monkeypatch):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    bits = np.unique(centre ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 20, (300, 4), dtype=np.uint64), axis=1))
    whole = np.array([[0], [len(bits)], [0], [len(bits)], [0]])
    labels = simhash.join_nodes(bits, whole, 2)
    near = groups(range(len(bits)), lambda a, b: int(bits[a] ^ bits[b]).bit_count() <= 2)
    assert dict(enumerate(labels.tolist())) == near
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert (simhash.join_nodes(bits, whole, 2) == labels).all()


def test_fingerprints_take_the_majority_of_all_shingles():
    text = "The cat sat on the mat and the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) & WORD == expected
    assert simhash.fingerprint(b"Two\tWORDS ") & WORD == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_odd_documents_have_defined_groups(spark):
    long_text = "many words in a row " * 50_000
    rows = [(9, None), (8, ""), (7, " \n"), (6, "one word"), (5, "ONE  word"), (4, long_text), (3, long_text), (3, long_text), (None, "one word"), (None, "alone here")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    out = simhash.group_by_fingerprint(docs).collect()
    assert len(out) == len(rows)
    found = {(r.doc_id, r.component_id) for r in out}
    assert found == {(9, 7), (8, 7), (7, 7), (6, 5), (5, 5), (4, 3), (3, 3), (None, 5), (None, None)}
    assert {r.fingerprint for r in out if r.component_id == 7} == {"0" * 16}
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0

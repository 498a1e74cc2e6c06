"""Clusters of near copies that fill many blocks."""

import random

import pytest

from tickframe.llm import near_dups


@pytest.mark.parametrize("families", [1, 3])
def test_large_clusters_equal_brute_force(spark, monkeypatch, families):
    monkeypatch.setattr(near_dups, "BLOCK_DOCS", 12)
    rng = random.Random(families)
    template = [f"w{i}" for i in range(120)]
    texts = []
    for family in range(families):  # families share most words with each other, but too few to be linked
        own = [f"f{family}_{i}" if i % 20 == 7 else w for i, w in enumerate(template)]
        texts += [" ".join(f"x{rng.random()}" if k in {*rng.sample(range(120), rng.choice((1, 5, 9)))} else w for k, w in enumerate(own)) for _ in range(90)]
    rng.shuffle(texts)
    shingles = [{*zip(t.split(), t.split()[1:])} for t in texts]
    root = [*range(len(texts))]
    for i in range(len(texts)):
        for j in range(i):
            both = len(shingles[i] & shingles[j])
            if 100 * both >= 80 * (len(shingles[i]) + len(shingles[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_dups.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_copies_grow_with_the_members_outside_the_largest_group(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_DOCS", 10)
    members = spark.createDataFrame([(i, 0, 50) for i in range(1000)], "node long, component long, n_shingles long")
    first = near_dups.first_blocks(members).selectExpr("sum(size(others)) AS n").first().n
    assert first == 999 + 100
    joined = spark.createDataFrame([(i, 0) for i in range(995)], "node long, component long")
    assert near_dups.remaining_blocks(members, joined).selectExpr("sum(size(others)) AS n").first().n == 995 + 5 * 101
    everyone = spark.createDataFrame([(i, 0) for i in range(1000)], "node long, component long")
    assert near_dups.remaining_blocks(members, everyone).isEmpty()

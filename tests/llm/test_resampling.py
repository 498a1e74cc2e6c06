"""Importance weights and draws against a plain word-by-word version, on rows made up here."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from tickframe.llm import resampling

ODD = [(900, None), (901, ""), (902, " ,. "), (903, "word"), (904, "Ünïcode ÄRGER x"), (905, "long words " * 40_000), (906, "a\x00b -A_B- "), (None, "no id here " * 9)]


def features(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def expected(docs, target, percent, min_words):
    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = {}
    for doc_id, text in docs:
        found, n_words = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, n_words]
    order = sorted((i for i, r in rows.items() if r[3] >= min_words and r[2] is not None), key=lambda i: (-rows[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*r[:3], ranks.get(i)) for i, r in rows.items()}


def test_draw_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SLAB", 500)
    rng = random.Random(4)
    docs = [(i, " ".join(f"W{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(60)))) for i in range(300)] + ODD
    target = ["w1 w2 w3 w4", "w2 w3, w5!", None, ""]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, weight int, rank string").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    out = resampling.resample(table, items, percent=40).collect()
    assert len(out) == len(docs)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in out} == expected(docs, target, 40, 20)


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "w " * 30)] * 4 + [(2, "v " * 30)] * 4, "doc_id long, text string")
    items = spark.createDataFrame([], "text string")
    out = resampling.resample(docs, items, percent=50).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3, 4] and len(out) == 8
    assert resampling.resample(docs.limit(0), items).count() == 0


def test_target_like_documents_are_drawn_more_often(spark):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choice(["sun", "sea", "sand"] if i % 4 else ["proof", "lemma", "axiom"]) + str(rng.randrange(9)) for _ in range(40))) for i in range(400)]
    items = spark.createDataFrame([(t,) for i, t in docs[:80:4]], "text string")
    out = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    drawn = [r.doc_id for r in out if r["rank"]]
    assert len(drawn) == 100 and sum(i % 4 == 0 for i in drawn) > 60

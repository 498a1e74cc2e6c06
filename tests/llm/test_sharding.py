"""Shards against sizes, checksums and groups counted directly, on rows made up here."""

import random
from collections import defaultdict
from zlib import crc32

import pytest

from tickframe.llm import sharding


@pytest.mark.parametrize("copies", [20, 900])
def test_shards_are_even_and_split_only_what_none_can_hold(spark, copies):
    rng = random.Random(copies)
    texts = [(i, " ".join(rng.choice(["sea", "straße", "sun", "x"]) + str(rng.randrange(99)) for _ in range(rng.randrange(30, 50)))) for i in range(2000)]
    texts += [(3000 + i, texts[0][1]) for i in range(copies)] + [(5000, None), (5001, ""), (5002, "long " * 4000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", "de", None]), f"s{rng.randrange(3)}", 1) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, shard int")
    out = sharding.shard_by_bytes(docs, 16).collect()
    assert len(out) == len(texts)
    given = {i: (t or "").encode() for i, t in texts}
    assert all((r["size"], r.text_crc32) == (len(given[r.doc_id]) + 1, crc32(given[r.doc_id])) for r in out)
    held = defaultdict(list)
    for r in out:
        held[r.shard].append(r)
    sizes = [sum(r["size"] for r in held[k]) for k in range(16)]
    assert max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in own) == [*range(len(own))] for own in held.values())
    group = {r.shard for r in out if given[r.doc_id] == given[0]}
    group_bytes = (copies + 1) * (len(given[0]) + 1)
    assert len(group) == 1 if group_bytes < min(sizes) else len(group) >= group_bytes / max(sizes)

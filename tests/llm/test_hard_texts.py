"""Texts and tables that once took memory or copies out of proportion to their size."""

import random
import time

import numpy as np

from tickframe.llm import contamination, lines, quality_model


def test_items_with_a_common_opening_are_told_apart():
    rng = random.Random(4)
    opening = "Which of the following statements is true about"
    items = [f"{opening} {' '.join(f'w{rng.randrange(10**5)}' for _ in range(16))}" for _ in range(8000)]
    index = contamination.ItemIndex([contamination.hash_words(t.encode()) for t in items], 5, 0.5, 50)
    began = time.process_time()
    found = {hit[0] for hit in index.find(contamination.hash_words(" ".join(items[:1000]).encode()))}
    assert found == {*range(1000)} and time.process_time() - began < 20


def test_parts_of_a_text_give_the_same_stretches(monkeypatch):
    rng = random.Random(5)
    items = [contamination.hash_words(" ".join(f"w{rng.randrange(50)}" for _ in range(n)).encode()) for n in (6, 9, 20, 60) * 5]
    index = contamination.ItemIndex(items, 5, 0.5, 50)
    text = contamination.hash_words(" ".join(f"w{rng.randrange(50)}" for _ in range(3000)).encode())
    whole = index.stretches(text)
    for together in (1, 50, 3000):
        monkeypatch.setattr(contamination, "TOGETHER", together)
        assert index.stretches(text) == whole and whole


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "He asked: who wrote Hamlet? Nobody knew."), (2, "who never wrote Hamlet"), (3, None), (4, "Hamlet")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet"), (8, "who wrote hamlet?"), (9, ""), (10, None)], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 1.0, 2), (1, 8, 1.0, 2)]
    assert contamination.find_contamination(docs, items, short_items=False).isEmpty()


def test_training_answers_long_texts_in_slabs():
    net = quality_model.ByteNetwork.start(1, 0.5)
    text = np.random.default_rng(2).integers(0, 256, quality_model.CHUNK * quality_model.SLAB * 2 + 700, np.uint8).tobytes()
    chunks, windows = net.winners(quality_model.as_bytes(text))
    own = net.answers(quality_model.as_bytes(text))
    assert np.array_equal(chunks, net.pool(text))
    assert np.array_equal(chunks, np.maximum(own[windows, np.arange(quality_model.FILTERS)], 0))


def test_array_copies_grow_with_the_lines_alone(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 10)
    monkeypatch.setattr(lines, "PROBES", 100)
    for size in (100, 400):
        shared = [f"line number {i} that stands in quite a few of the documents" for i in range(size // 2)]
        rng = random.Random(size)
        texts = {i: "\n".join([*rng.sample(shared, 15), f"a long line that only document {i} has, and no other one"]) for i in range(size)}
        docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
        hashed = lines.hash_lines(docs, 40)
        copies = lines.count_copies(hashed, size // 20).toPandas()["copies"]
        assert copies.sum() <= size * 16 / 100 + size // 20
        holders = {}
        for i, text in texts.items():
            for line in text.split("\n"):
                holders.setdefault(line, []).append(i)
        want = {i: "\n".join(x for x in t.split("\n") if len(holders[x]) < 5 or max(holders[x]) == i) for i, t in texts.items()}
        assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == want

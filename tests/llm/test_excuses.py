"""Excused phrases take time in proportion to a text's length and excuse exactly what they cover."""

import random
import time

from tickframe.llm.toxicity import toxic_density

TERMS, EXCEPTIONS = (("kill", 2.0), ("time", 1.0), ("bug", 0.5)), ("kill time", "kill bugs", "time to kill time")


def test_hits_inside_a_phrase_do_not_count():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice(["kill", "time", "to", "bugs", "sea"]) for _ in range(rng.randrange(1, 25))]
        text, total = " ".join(words), 0.0
        covered = {i for p in EXCEPTIONS for a in range(len(text)) if text.startswith(p, a) and (a == 0 or text[a - 1] == " ") for i in range(a, a + len(p))}
        at = 0
        for word in words:
            total += sum(w for t, w in TERMS if word.startswith(t) and at not in covered)
            at += len(word) + 1
        assert abs(toxic_density(text, TERMS, EXCEPTIONS) - total / len(words)) < 1e-12, text


def test_many_excused_phrases_are_fast():
    start = time.perf_counter()
    assert toxic_density("kill time " * 200_000, TERMS, EXCEPTIONS) == 0
    assert time.perf_counter() - start < 20

"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

The lexicon is learned from labelled documents: word beginnings that occur in
clearly more toxic than clean documents, weighted by their log odds. Texts are
folded first, so look-alike letters and digits used as letters still match. A
text's score grows with the weight of its matches per word; matches inside an
exception phrase don't count.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import fold, labelled_sample, map_batches
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

#: Letters of other scripts, digits and signs that pass for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
}
_FOLD = str.maketrans(LOOKALIKES)
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "stupid question")
STEM_LENGTHS = range(3, 13)
_WORD = regex.compile(r"\p{L}{3,}")

Lexicon = dict[str, float]


def fold_text(text: str) -> str:
    """Lower-case ``text`` and replace look-alike characters by the Latin letters they stand for."""
    return text.lower().translate(_FOLD)


def stems(text: str) -> set[str]:
    """The beginnings of the words of a text, whole words included."""
    words = set(_WORD.findall(fold_text(text)))
    return {w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)}


def choose_terms(counts: Sequence[tuple[str, int, int]], toxic: int, clean: int, size: int, min_evidence: float = 17.0) -> Lexicon:
    """The ``size`` best stems of ``(stem, toxic documents, clean documents)`` with their log odds.

    Evidence is the likelihood ratio statistic of a stem's counts. Of stems
    that contain each other only the one with most evidence stays, the longest
    in a tie.
    """
    ranked = []
    for term, t, c in counts:
        share, rest = (t + 0.5) / (toxic + 1), (c + 0.5) / (clean + 1)
        if share <= 4 * rest:
            continue
        expected = (t + c) / (toxic + clean)
        evidence = 2 * (t * math.log(t / (toxic * expected)) + (c * math.log(c / (clean * expected)) if c else 0))
        if evidence >= min_evidence:
            ranked.append((-evidence, -len(term), term, math.log(share / rest)))
    chosen: Lexicon = {}
    beginnings: set[str] = set()
    for _, _, term, weight in sorted(ranked):
        if term not in beginnings and not any(term[:k] in chosen for k in range(1, len(term))):
            chosen[term] = weight
            beginnings.update(term[:k] for k in range(1, len(term) + 1))
            if len(chosen) == size:
                break
    return chosen


@lru_cache(maxsize=2)
def _matcher(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in exceptions:
        automaton.add_word(phrase, (len(phrase), None))
    for term, weight in terms:
        automaton.add_word(term, (len(term), weight))
    automaton.make_automaton()
    return automaton


def toxic_density(text: str | None, terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> float:
    """The summed weight of the terms that begin a word of ``text``, per word; 0 for a text without words."""
    if not text or not terms:
        return 0.0
    folded = fold_text(text)
    hits: list[tuple[int, float]] = []
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in _matcher(terms, exceptions).iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, end))
        else:
            hits.append((start, weight))
    excused.sort()
    starts, reached = [a for a, _ in excused], [-1, *accumulate((b for _, b in excused), max)]
    total = sum(w for at, w in hits if reached[bisect_right(starts, at)] < at)
    return total / max(1, len(folded.split())) if total else 0.0


def learn_lexicon(sample: DataFrame, size: int) -> Lexicon:
    """Learn the terms from ``sample`` (``text``, ``label``); each task sends one count per stem."""
    ship_package(sample.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label.as_py()].update(stems(text.as_py() or ""))
                seen[label.as_py()][""] += 1
        terms = [*(seen[0] | seen[1])]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    counts = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only stems of several toxic documents reach the driver, and the sample bounds their number.
    rows = counts.where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean")) | (F.col("term") == "")).collect()
    totals = next(((r.toxic, r.clean) for r in rows if r.term == ""), (0, 0))
    return choose_terms([(r.term, r.toxic, r.clean) for r in rows if r.term], *totals, size)


def choose_midpoint(densities: Sequence[tuple[float, int]]) -> float:
    """The density that best parts toxic from clean texts, between the two nearest densities seen."""
    toxic_left = sum(label for _, label in densities)
    ranked = sorted(densities)
    best, cut, wrong = len(ranked) + 1, 1.0, len(ranked) - toxic_left
    for i, (density, label) in enumerate([(0.0, 0), *ranked]):
        if i:
            wrong += 1 if label else -1
        following = ranked[i][0] if i < len(ranked) else 2 * density + 1e-3
        if following > density and wrong < best:
            best, cut = wrong, math.sqrt(max(density, following / 10) * following)
    return cut


def score_texts(documents: DataFrame, lexicon: Lexicon, midpoint: float, exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1; 0.5 at the density ``midpoint``) of every whole text.

    A null, empty or wordless text scores 0. Rows that share a ``doc_id`` are scored one by one.
    """
    terms, phrases = tuple(sorted(lexicon.items())), tuple(exceptions)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        densities = [toxic_density(t.as_py(), terms, phrases) for t in batch["text"]]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([d / (d + midpoint) for d in densities], pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), score, f"doc_id {kind}, score double")


def score_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = 8000, lexicon_size: int = 2000) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from four fifths of the labelled ones.

    At most ``sample_rows`` labelled documents are learned from. Without
    toxic examples the lexicon is empty and every score is 0.
    """
    documents = read_table(spark, data_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, data_dir, "labels"), "toxic", folds=5, held_out=0, rows=sample_rows)
    lexicon = learn_lexicon(sample, lexicon_size)
    terms = tuple(sorted(lexicon.items()))

    def density(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([toxic_density(t.as_py(), terms, EXCEPTIONS) for t in batch["text"]], pa.float64()), batch["label"]], ["density", "label"])

    seen = [(r.density, r.label) for r in map_batches(sample, density, "density double, label int").collect()]
    scored = score_texts(documents, lexicon, choose_midpoint(seen))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

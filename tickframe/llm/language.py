"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. In a context
that saw N bytes of D kinds, a byte seen n times has probability n / (N + D);
any other takes the escape probability D / (N + D) and is predicted by the
next shorter context among the bytes not yet excluded. The counts are frozen
after training, so the exact code length of every byte in every context is
tabled once, and a text's code length in each language is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import fold, map_batches
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case; every other ASCII byte counts as a space.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


@dataclass
class ContextTrees:
    """Frozen code lengths: ``bits[state[context] * symbols + symbol, language]``."""

    languages: list[str]
    symbol: np.ndarray
    symbols: int
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree takes for ``text``, read after a space."""
        s = self.symbol[np.frombuffer(b"   " + text.translate(_FOLD), np.uint8)]
        context = (s[:-3] * self.symbols + s[1:-2]) * self.symbols + s[2:-1]
        total = np.zeros(len(self.languages))
        for at in range(0, len(context), 1 << 16):
            rows = self.state[context[at : at + (1 << 16)]] * self.symbols + s[at + 3 : at + 3 + (1 << 16)]
            total += self.bits[rows].sum(axis=0, dtype=np.float64)
        return total


def count_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct four-byte strings of ``text`` as integers, and how often each occurs."""
    b = np.frombuffer(b"   " + text.translate(_FOLD), np.uint8).astype(np.int64)
    return np.unique((((b[:-3] << 8 | b[1:-2]) << 8 | b[2:-1]) << 8) | b[3:], return_counts=True)


def build_trees(grams: pd.DataFrame, max_contexts: int) -> ContextTrees:
    """Tabulate code lengths from four-byte counts (``lang``, ``gram``, ``n``).

    Only the ``max_contexts`` most frequent three-byte contexts get a node;
    the others are read at their two-byte suffix.
    """
    languages = sorted(grams["lang"].unique())
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy(np.float64)
    lang = np.searchsorted(languages, grams["lang"].to_numpy())
    parts = [gram >> s & 255 for s in (24, 16, 8, 0)]
    known = np.unique(np.concatenate([*parts, [32]]))
    size = len(known) + 1  # symbol 0 stands for all bytes never seen
    symbol = np.zeros(256, np.int64)
    symbol[known] = np.arange(1, size)
    a, b, c, d = (symbol[p] for p in parts)
    context = (a * size + b) * size + c
    seen, where = np.unique(context, return_inverse=True)
    top = np.argsort(-np.bincount(where, n), kind="stable")[:max_contexts]
    nodes = np.sort(seen[top])
    # States 0 to size² - 1 are the two-byte contexts, then come the longer ones.
    state = np.tile(np.arange(size * size, dtype=np.int32), size)
    state[nodes] = size * size + np.arange(len(nodes), dtype=np.int32)
    bits = np.empty(((size * size + len(nodes)) * size, len(languages)), np.float32)
    place = np.searchsorted(nodes, context).clip(max=len(nodes) - 1)
    deep = nodes[place] == context
    for k in range(len(languages)):
        own = lang == k

        def counts(rows: np.ndarray, of: np.ndarray, length: int) -> np.ndarray:
            return np.bincount(rows[of] * size + d[of], n[of], length * size).reshape(length, size)

        p = np.full((1, size), 1 / size)
        p = _blend(p, counts(np.zeros_like(c), own, 1))
        p = _blend(np.repeat(p, size, axis=0), counts(c, own, size))
        two = _blend(np.tile(p, (size, 1)), counts(b * size + c, own, size * size))
        three = _blend(two[nodes % (size * size)], counts(place, own & deep, len(nodes)))
        bits[:, k] = -np.log2(np.concatenate([two, three])).ravel()
    return ContextTrees(languages, symbol, size, state, bits)


def _blend(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities of the next byte, by row: own counts, and by escape the shorter context's for bytes never seen here."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    left = np.where(counts > 0, 0, shorter).sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)  # with every byte seen there is nothing to escape to
    with np.errstate(divide="ignore", invalid="ignore"):
        p = np.where(counts > 0, counts / (total + escape), shorter * escape / (total + escape) / left)
    return np.where(total > 0, p, shorter)


def train_trees(documents: DataFrame, docs_per_language: int = 500, max_contexts: int = 30_000) -> ContextTrees | None:
    """Learn from about ``docs_per_language`` documents of each ``lang``, chosen by their ids' hashes.

    Counting runs on the executors; the driver gets one count per language and
    four-byte string of this bounded sample. None if no document has a language.
    """
    ship_package(documents.sparkSession)
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").count().select(F.col("lang").alias("_lang"), (docs_per_language / F.col("count")).alias("_share"))
    # One row per language is broadcast, so texts stay where they are.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(draw < F.col("_share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                texts.setdefault(lang.as_py(), []).append(text.as_py().encode())
            for lang, own in texts.items():
                gram, n = count_grams(b"   ".join(own))
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram, "n": n})

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build_trees(grams, max_contexts) if len(grams) else None


def identify(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every whole text.

    ``score`` is the share of the predicted language if each language weighs
    as 2 to the power of minus its code length; ties go to the first name.
    Null texts, texts without a letter, and all texts when nothing was learned
    are ``und`` with score 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)  # bounded by the number of contexts

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = [], []
        for value in batch["text"]:
            text = value.as_py()
            if not text or model.value is None or not _LETTER.search(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            bits = model.value.code_lengths(text.encode())
            best = int(bits.argmin())
            names.append(model.value.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), predict, f"doc_id {kind}, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with trees learned from three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    trees = train_trees(documents.where(fold("doc_id", 4) != 2))
    return identify(documents, trees).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")

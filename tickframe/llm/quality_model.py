"""Quality scores from a small convolutional network over bytes, in NumPy.

Learned filters slide over the whole text. Their answers are max-pooled within
chunks that overlap by a filter's width, so no window is lost, and the chunks'
maxima are combined into one probability through their greatest, mean and
least value. Since a filter reads single bytes, its answer is a sum of table
lookups, and training only has to follow the windows that won a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import fold, labelled_sample, map_batches, utf8
from tickframe.session import ship_package
from tickframe.sources.tables import read_table

WIDTH, FILTERS = 5, 16
#: Windows per chunk; a chunk holds ``WIDTH - 1`` more bytes, which the next one shares.
CHUNK = 256
#: Chunks answered at once, which bounds memory for long texts.
SLAB = 256


@dataclass
class ByteNetwork:
    """``taps[k, byte]`` is what a byte at place k adds to each filter; ``head`` weighs the pooled values and 1."""

    taps: np.ndarray
    head: np.ndarray

    @classmethod
    def start(cls, seed: int, prior: float) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        head = rng.normal(0, 0.1, 3 * FILTERS + 1).astype(np.float32)
        head[-1] = np.log(prior / (1 - prior))
        return cls(rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32), head)

    def answers(self, b: np.ndarray) -> np.ndarray:
        """The filters' answers for every window of ``b``."""
        n = len(b) - WIDTH + 1
        out = self.taps[0].take(b[:n], axis=0)
        for k in range(1, WIDTH):
            out += self.taps[k].take(b[k : n + k], axis=0)
        return out

    def pool(self, text: bytes) -> np.ndarray:
        """Each chunk's greatest answers, none below 0."""
        b = as_bytes(text)
        rows = []
        for at in range(0, len(b) - WIDTH + 1, CHUNK * SLAB):
            own = self.answers(b[at : at + CHUNK * SLAB + WIDTH - 1])
            rows.append(np.maximum.reduceat(own, np.arange(0, len(own), CHUNK), axis=0))
        return np.maximum(np.concatenate(rows), 0)

    def winners(self, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's greatest answers, none below 0, and the windows that gave them."""
        rows, windows = [], []
        for at in range(0, len(b) - WIDTH + 1, CHUNK * SLAB):
            own = self.answers(b[at : at + CHUNK * SLAB + WIDTH - 1])
            starts = np.arange(0, len(own), CHUNK)
            full = np.full((len(starts) * CHUNK, FILTERS), -np.inf, np.float32)
            full[: len(own)] = own
            won = starts[:, None] + full.reshape(len(starts), CHUNK, FILTERS).argmax(axis=1)
            rows.append(np.take_along_axis(own, won, axis=0))
            windows.append(at + won)
        return np.maximum(np.concatenate(rows), 0), np.concatenate(windows)

    def probability(self, text: bytes) -> float:
        return float(sigmoid(combine(self.pool(text)) @ self.head))


def as_bytes(text: bytes) -> np.ndarray:
    """The bytes of a text, filled up with zeros to one window."""
    return np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def combine(chunks: np.ndarray) -> np.ndarray:
    return np.concatenate([chunks.max(axis=0), chunks.mean(axis=0), chunks.min(axis=0), [1.0]]).astype(np.float32)


def train_network(texts: list[bytes], labels: list[int], updates: int = 1500, batch: int = 16, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit a network to labelled texts by Adam on the log loss, in about ``updates`` shuffled batches."""
    epochs = -(-updates * batch // len(texts))
    prior = (sum(labels) + 1) / (len(labels) + 2)
    net = ByteNetwork.start(seed, prior)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (net.taps, net.head)]
    rng, step = np.random.default_rng(seed), 0
    each = np.arange(FILTERS)
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(net.taps), np.zeros_like(net.head)]
            for i in order[at : at + batch]:
                b = as_bytes(texts[i])
                chunks, window = net.winners(b)
                pooled = combine(chunks)
                error = sigmoid(pooled @ net.head) - labels[i]
                grads[1] += error * pooled
                most, mean, least = (error * net.head[:-1]).reshape(3, FILTERS)
                back = np.tile(mean / len(chunks), (len(chunks), 1))
                back[chunks.argmax(axis=0), each] += most
                back[chunks.argmin(axis=0), each] += least
                back[chunks <= 0] *= 0.01  # keeps silent filters learning
                for k in range(WIDTH):
                    np.add.at(grads[0][k], (b[window + k], each), back)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip((net.taps, net.head), grads, moments):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def learn(sample: DataFrame) -> ByteNetwork | None:
    """Train on ``sample`` (``doc_id``, ``text``, ``label``), whose size its maker bounds, in one task; None without rows."""
    ship_package(sample.sparkSession)

    def fit(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [r for r in rows if len(r)]
        if own:
            all_rows = pd.concat(own).sort_values("doc_id")
            net = train_network([(t or "").encode() for t in all_rows["text"]], all_rows["label"].tolist())
            yield pd.DataFrame({"taps": [net.taps.tobytes()], "head": [net.head.tobytes()]})

    found = sample.repartition(1).mapInPandas(fit, "taps binary, head binary").collect()
    return ByteNetwork(np.frombuffer(found[0].taps, np.float32).reshape(WIDTH, 256, FILTERS), np.frombuffer(found[0].head, np.float32)) if found else None


def score_texts(documents: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, of every whole text.

    A null text counts as empty. Without a network every score is 0.5.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [net.probability(t) if net else 0.5 for t in utf8(batch["text"])]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), score, f"doc_id {kind}, score double")


def score_quality(spark: SparkSession, data_dir: str, sample_rows: int = 3000) -> DataFrame:
    """Score every document's quality with a network trained on at most ``sample_rows`` labelled ones outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    net = learn(labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality", folds=4, held_out=2, rows=sample_rows))
    return score_texts(documents, net).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

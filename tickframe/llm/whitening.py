"""Whiten embeddings along their principal components, found by spectral divide and conquer.

The polar factor of a symmetric matrix, shifted by a number between its
eigenvalues, has the eigenvalue 1 where the matrix lies above the shift and -1
where it lies below. It gives projectors onto two smaller problems, which are
split again until single components are left. The polar factor comes from the
QR-based dynamically weighted Halley iteration, which needs six steps at most
for any matrix that double precision can tell from a singular one.

Entries are turned into whole numbers first, so their sums are exact and
don't depend on how rows are spread. Only the covariance, of a fixed size, is
gathered; the components are sent back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

#: Entries become floor(STEPS * entry) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
EPS = np.finfo(np.float64).eps


# Components of a symmetric matrix ----------------------------------------------


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor nearest to ``a``, by the weighted Halley iteration in its QR form."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS  # all singular values lie between low and 1
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-13 * n:
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the parts of ``a`` above and below a shift; None if all eigenvalues are equal.

    The mean eigenvalue lies strictly between the largest and the smallest one.
    Where it is an eigenvalue itself, a shift beside it is taken.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= 4 * n * EPS * max(np.linalg.norm(a), np.finfo(np.float64).tiny):
        return None
    rng = np.random.default_rng(n)
    for aside in (0, 0.5, -0.5, 0.25, -0.25):
        factor = polar_factor(a - (mean + aside * spread / n**1.5) * np.eye(n))
        above = (np.eye(n) + (factor + factor.T) / 2) / 2
        k = round(np.trace(above))
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            break
    bases = []
    for projector, size in ((above, k), (np.eye(n) - above, n - k)):
        basis = rng.standard_normal((n, size))
        for _ in range(3):  # the first pass finds the space, the others remove its rounding
            basis, _ = np.linalg.qr(projector @ basis)
        bases.append(basis)
    return bases[0], bases[1]


def leading_components(a: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues of the symmetric matrix ``a``, as columns, largest first."""
    count = min(count, len(a))
    parts = split_spectrum(a) if len(a) > 1 and count else None
    if parts is None:
        return np.eye(len(a))[:, :count]
    found = []
    for basis in parts:
        inner = basis.T @ a @ basis
        found.append(basis @ leading_components((inner + inner.T) / 2, count - sum(f.shape[1] for f in found)))
    return np.concatenate(found, axis=1)


# Passes over the rows ----------------------------------------------------------


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and vectors, as whole numbers, of the usable rows of ``batch``, for each length of vector.

    Rows without a vector and vectors with null or non-finite entries are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(batch["vector"]), -1).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = batch.filter(pa.array(lengths == length))
        entries = pc.fill_null(pc.list_flatten(rows["vector"]), np.nan).to_numpy().reshape(-1, length)
        usable = np.isfinite(entries).all(axis=1)
        if usable.any():
            yield rows["vec_id"].filter(pa.array(usable)), np.floor(STEPS * entries[usable]).astype(np.int64) + OFFSET


def dimension_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of usable vectors and their sum, for the length that most of them have (the longest of equals)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for ids, x in whole_vectors(batch):
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + np.append(x.sum(axis=0), len(ids))
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1)), pa.array(total)], ["length", "dimension", "total"])

    parts = vectors.mapInArrow(run, "length long, dimension long, total long").groupBy("length", "dimension").agg(F.sum("total").alias("total"))
    counts = parts.where("length = dimension").orderBy(F.desc("total"), F.desc("length")).limit(1)
    chosen = parts.join(F.broadcast(counts.select("length")), "length").orderBy("dimension").toPandas()["total"].to_numpy(np.int64)
    return (int(chosen[-1]), chosen[:-1]) if len(chosen) else (0, np.zeros(0, np.int64))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the whole vectors, or of their centred form times ``project``.

    Each task adds up its own product; the rows of these products are summed in
    as many groups as there are dimensions.
    """
    size = len(sums) if project is None else project.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in whole_vectors(batch):
                if x.shape[1] == len(sums):
                    centred = (n * x - sums) / n
                    centred = centred if project is None else centred @ project
                    total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    schema = "row long, products array<double>"
    rows = vectors.mapInArrow(run, schema).groupBy("row").applyInPandas(add, schema).toPandas().sort_values("row")
    return np.stack(rows["products"]) / n


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 32) -> DataFrame:
    """Uncorrelated coordinates of unit variance along the leading components of ``embeddings``.

    Returns a row for each usable vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors used),
    ``deviation`` (the squared distance of n times the vector from the sum of
    all, exact; null where a long can't hold it), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far
    the measured covariance of ``whitened`` is from the identity).

    Rows whose vector is null, empty or holds null or non-finite entries are left
    out, and so are vectors of another length than most have. Components without
    variance are not returned, so equal vectors, a single one or none give no
    rows. Repeated rows count each time.
    """
    ship_package(embeddings.sparkSession)
    vectors = embeddings.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    n, sums = dimension_sums(vectors)
    spread = covariance(vectors, n, sums) if n else np.zeros((0, 0))
    axes = leading_components(spread, components)
    variances = np.einsum("ik,ij,jk->k", axes, spread, axes)
    kept = variances > len(sums) * EPS * np.trace(spread)
    axes, variances = axes[:, kept], variances[kept]
    scaled = axes / np.sqrt(variances)
    count, explained = len(variances), variances / np.trace(spread) if len(variances) else variances
    error = float(np.abs(covariance(vectors, n, sums, scaled) - np.eye(count)).max()) if count else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in whole_vectors(batch):
                if count and x.shape[1] == len(sums):
                    yield _coordinates(ids, n * x - sums, n, scaled, explained, error)

    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(run, f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {schema}")


def _coordinates(ids: pa.Array, apart: np.ndarray, n: int, scaled: np.ndarray, explained: np.ndarray, error: float) -> pa.RecordBatch:
    rows, count = len(apart), scaled.shape[1]
    too_large = (apart.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
    deviation = pa.array((apart**2).sum(axis=1), mask=too_large)
    each = pa.array(np.repeat(np.arange(rows), count))
    columns = {
        "vec_id": ids.take(each),
        "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
        "n": pa.array(np.full(rows * count, n)),
        "deviation": deviation.take(each),
        "whitened": pa.array((apart / n @ scaled).ravel()),
        "explained": pa.array(np.tile(explained, rows)),
        "identity_error": pa.array(np.full(rows * count, error)),
    }
    return pa.RecordBatch.from_pydict(columns)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the whole table ``embeddings`` along its 32 leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))

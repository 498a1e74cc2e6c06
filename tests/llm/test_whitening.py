"""Components and whitened coordinates against NumPy's eigenvalues, on rows made up here."""

import numpy as np
import pytest

from tickframe.llm import whitening

SPECTRA = {
    "spread": np.linspace(1, 9, 40), "equal": np.ones(6), "mean is an eigenvalue": np.array([2.0, 1, 0]),
    "steep": 10.0 ** -np.arange(12), "repeated": np.array([5.0, 5, 5, 1, 1, 0]), "mixed signs": np.array([2.0, -2, 0, 1, -1]), "one": np.array([3.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_components_diagonalise(name):
    values = SPECTRA[name]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    axes = whitening.leading_components((matrix + matrix.T) / 2, 5)
    found = np.diag(axes.T @ matrix @ axes)
    assert np.allclose(axes.T @ axes, np.eye(min(5, len(values))), atol=1e-13)
    assert np.allclose(found, np.sort(values)[::-1][:5], atol=1e-13 * abs(values).max())
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * abs(values).max())


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    plain = (rng.standard_normal((400, 5)) @ rng.standard_normal((5, 5))).round(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(plain)] + [(0, plain[0].tolist(), "x"), (None, plain[1].tolist(), "x")]
    bad = [(900, None, "x"), (901, [1.0, None, 2.0, 3.0, 4.0], "x"), (902, [float("nan")] * 5, "x"), (903, [float("inf")] * 5, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, component string").repartition(3)
    out = whitening.whiten(table, components=4).toPandas()

    x = np.array([np.floor(64 * np.float32(v).astype(float)) + 1_000_000 for _, v, _ in rows]).astype(int)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(out) == 4 * len(rows) and (out["n"] == len(rows)).all() and out["identity_error"].iloc[0] < 1e-9
    for k in range(1, 5):
        own = out[out["component"] == k].dropna(subset="vec_id").drop_duplicates("vec_id").set_index("vec_id").sort_index()
        wanted = centred[:400] @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(wanted[0] * own["whitened"].iloc[0])
        assert np.allclose(own["whitened"], sign * wanted, atol=1e-9)
        assert np.allclose(own["explained"], values[-k] / values.sum())
        assert own["deviation"].tolist() == ((len(x) * x[:400] - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25])] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]

"""The recurrent kernel: exact gradients, seeded fits, early stopping and restored weights."""

import tracemalloc

import numpy as np
import pytest

from tickframe.operators import recurrent as rn

SPECS = [
    rn.NetworkSpec("gru", False, (5, 4), (0.0, 0.0)),
    rn.NetworkSpec("lstm", False, (4, 3), (0.0, 0.0)),
    rn.NetworkSpec("gru", True, (3, 2), (0.0, 0.0)),
]


@pytest.mark.parametrize("spec", SPECS, ids=["gru", "lstm", "bigru"])
def test_gradients_match_finite_differences(spec):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 3))
    y = rng.normal(size=(7, 1))
    p = {k: v.astype(np.float64) for k, v in rn.init_params(spec, 3, rng).items()}
    for k in p:
        if k.endswith(".b") or k.endswith(".u"):
            p[k] = rng.normal(scale=0.3, size=p[k].shape)

    def loss(params):
        out, _ = rn.forward(spec, params, x)
        return float(np.mean((out - y) ** 2))

    out, cache = rn.forward(spec, p, x)
    grads = rn.backward(spec, p, cache, 2.0 * (out - y) / len(x))
    eps = 1e-6
    for k, v in p.items():
        flat = v.reshape(-1)
        for j in range(0, flat.size, max(1, flat.size // 6)):
            old = flat[j]
            flat[j] = old + eps
            up = loss(p)
            flat[j] = old - eps
            down = loss(p)
            flat[j] = old
            num = (up - down) / (2 * eps)
            assert grads[k].reshape(-1)[j] == pytest.approx(num, rel=1e-4, abs=1e-7), k


def _planted(n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 0.8 * x[:, 0] - 0.5 * x[:, 2] + 0.05 * rng.normal(size=n)
    return x, y


def test_fit_learns_a_planted_signal_and_is_seeded():
    x, y = _planted()
    spec = rn.NetworkSpec("gru", False, (16, 16), (0.1, 0.0))
    cfg = rn.TrainConfig(max_epochs=30)
    a = rn.fit(spec, x[:240], y[:240], x[240:], y[240:], seed=7, cfg=cfg)
    b = rn.fit(spec, x[:240], y[:240], x[240:], y[240:], seed=7, cfg=cfg)
    assert a.best_val_loss < 0.1 * float(np.var(y))
    assert a.val_loss == b.val_loss
    for k in a.params:
        np.testing.assert_array_equal(a.params[k], b.params[k])


def test_early_stopping_keeps_best_epoch():
    x, y = _planted(120, 3)
    spec = rn.NetworkSpec("lstm", False, (8, 8), (0.0, 0.0))
    res = rn.fit(spec, x[:96], y[:96], x[96:], y[96:], seed=3, cfg=rn.TrainConfig(max_epochs=50, patience=5))
    assert res.epochs_run == min(50, res.best_epoch + 5)
    assert res.best_val_loss == pytest.approx(min(res.val_loss))
    assert rn.mse(spec, res.params, x[96:], y[96:]) == pytest.approx(res.best_val_loss, rel=1e-5)


def test_pack_round_trip():
    spec = SPECS[2]
    p = rn.init_params(spec, 3, np.random.default_rng(0))
    q = rn.unpack(rn.pack(p))
    assert set(p) == set(q)
    for k in p:
        np.testing.assert_array_equal(p[k], q[k])


def test_adam_step_needs_no_copies_of_the_weights():
    weights = {"w": np.ones((1000, 1000), rn.DTYPE)}
    optimizer, gradients = rn.Adam(weights, rn.TrainConfig(), 0.001), {"w": np.ones((1000, 1000), rn.DTYPE)}
    tracemalloc.start()
    optimizer.step(weights, gradients)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < weights["w"].nbytes / 10
    assert np.allclose(weights["w"], 0.999)

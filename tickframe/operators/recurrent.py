"""Recurrent regression networks for one-step sequences, as a NumPy kernel.

Model inputs are sequences of a single step, so with the zero initial state
a recurrent layer reduces to a gated feed-forward map of its input: the
recurrent kernel multiplies a zero state and drops out, the recurrent bias
stays. The cells follow the usual forms (Cho et al. 2014; Hochreiter and
Schmidhuber 1997):

- GRU:  z = s(x Wz + bz + uz), r = s(x Wr + br + ur),
        h = (1 - z) * tanh(x Wh + bh + r * uh)
- LSTM: h = s(x Wo + bo) * tanh(s(x Wi + bi) * tanh(x Wc + bc))
  (the forget gate multiplies the zero cell state and has no effect)
- Bidirectional GRU: two independent GRU cells on the step, concatenated.

Each network is two such layers, each followed by inverted dropout, and a
linear output unit. Training is Adam (Kingma and Ba 2015) on mean squared
error with mini-batches, a reshuffle every epoch and early stopping on the
validation loss that keeps the best epoch's weights.

This module is pure NumPy; Spark jobs call it once per task on one group's
rows (see ``tickframe.operators.training``).
"""

from __future__ import annotations

import io
import zlib
from dataclasses import dataclass, field

import numpy as np

DTYPE = np.float32
#: Weights that Adam updates at a time, so that its steps stay within a core's cache.
BLOCK = 12288


@dataclass(frozen=True)
class NetworkSpec:
    """Architecture of a two-layer recurrent regressor."""

    cell: str  # "gru" or "lstm"
    bidirectional: bool
    units: tuple[int, int]
    dropouts: tuple[float, float]


# The three model families and their layer settings.
FAMILIES: dict[str, NetworkSpec] = {
    "gru": NetworkSpec("gru", False, (416, 512), (0.0, 0.0)),
    "lstm": NetworkSpec("lstm", False, (448, 480), (0.4, 0.0)),
    "bigru": NetworkSpec("gru", True, (416, 192), (0.4, 0.4)),
}


@dataclass(frozen=True)
class TrainConfig:
    """Optimiser and stopping settings of one fit."""

    learning_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 50
    patience: int = 5
    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-7


@dataclass
class FitResult:
    params: dict[str, np.ndarray]
    best_epoch: int  # 1-based; 0 when no epoch ran
    epochs_run: int
    best_val_loss: float
    train_loss: list[float] = field(default_factory=list)
    val_loss: list[float] = field(default_factory=list)


def stable_seed(*parts: object, base: int = 42) -> int:
    """A seed that depends only on the given key parts."""
    text = "|".join(str(p) for p in parts)
    return (base + zlib.crc32(text.encode("utf-8"))) % (2**31 - 1)


def _sigmoid(a: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * a) + 1.0)


def _glorot(rng: np.random.Generator, fan_in: int, fan_out: int, shape: tuple[int, int]) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape).astype(DTYPE)


def _cell_names(spec: NetworkSpec, layer: int) -> list[str]:
    dirs = ["f", "b"] if spec.bidirectional else ["f"]
    return [f"l{layer}{d}" for d in dirs]


def layer_width(spec: NetworkSpec, layer: int) -> int:
    return spec.units[layer] * (2 if spec.bidirectional else 1)


def init_params(spec: NetworkSpec, n_inputs: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels and zero biases, in the layer shapes the cells use."""
    params: dict[str, np.ndarray] = {}
    width_in = n_inputs
    for layer in (0, 1):
        u = spec.units[layer]
        for name in _cell_names(spec, layer):
            if spec.cell == "gru":
                params[f"{name}.W"] = _glorot(rng, width_in, 3 * u, (width_in, 3 * u))
                params[f"{name}.b"] = np.zeros(3 * u, DTYPE)
                params[f"{name}.u"] = np.zeros(3 * u, DTYPE)
            else:
                # The full kernel has four gates; the forget gate's quarter is unused.
                params[f"{name}.W"] = _glorot(rng, width_in, 4 * u, (width_in, 3 * u))
                params[f"{name}.b"] = np.zeros(3 * u, DTYPE)
        width_in = layer_width(spec, layer)
    params["out.W"] = _glorot(rng, width_in, 1, (width_in, 1))
    params["out.b"] = np.zeros(1, DTYPE)
    return params


def _product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w``, taken from the transposes: for a mini-batch, that way round is two to three times as fast."""
    return np.ascontiguousarray((w.T @ x.T).T)


def _cell_forward(spec: NetworkSpec, p: dict, name: str, x: np.ndarray):
    a = _product(x, p[f"{name}.W"])
    a += p[f"{name}.b"]
    u = a.shape[1] // 3
    if spec.cell == "gru":
        rb = p[f"{name}.u"]
        z = _sigmoid(a[:, :u] + rb[:u])
        r = _sigmoid(a[:, u:2 * u] + rb[u:2 * u])
        hh = np.tanh(a[:, 2 * u:] + r * rb[2 * u:])
        return (1.0 - z) * hh, (x, z, r, hh)
    i = _sigmoid(a[:, :u])
    g = np.tanh(a[:, u:2 * u])
    o = _sigmoid(a[:, 2 * u:])
    tc = np.tanh(i * g)
    return o * tc, (x, i, g, o, tc)


def _cell_backward(spec: NetworkSpec, p: dict, name: str, cache, dh: np.ndarray, grads: dict,
                   inputs: bool = True) -> np.ndarray | None:
    if spec.cell == "gru":
        x, z, r, hh = cache
        rb = p[f"{name}.u"]
        u = z.shape[1]
        dz = -dh * hh
        dpre_h = dh * (1.0 - z) * (1.0 - hh * hh)
        dpre_r = dpre_h * rb[2 * u:] * r * (1.0 - r)
        dpre_z = dz * z * (1.0 - z)
        da = np.concatenate([dpre_z, dpre_r, dpre_h], axis=1)
        grads[f"{name}.u"] = np.concatenate(
            [dpre_z.sum(0), dpre_r.sum(0), (dpre_h * r).sum(0)]
        ).astype(DTYPE)
    else:
        x, i, g, o, tc = cache
        dc = dh * o * (1.0 - tc * tc)
        da = np.concatenate(
            [dc * g * i * (1.0 - i), dc * i * (1.0 - g * g), dh * tc * o * (1.0 - o)], axis=1
        )
    grads[f"{name}.W"] = np.matmul(x.T, da, out=grads.get(f"{name}.W"))
    grads[f"{name}.b"] = da.sum(0)
    return da @ p[f"{name}.W"].T if inputs else None


def forward(spec: NetworkSpec, p: dict, x: np.ndarray, rng: np.random.Generator | None = None):
    """Network output (rows, 1); dropout is applied only when ``rng`` is given."""
    caches = []
    h = x
    for layer in (0, 1):
        outs, cells = [], []
        for name in _cell_names(spec, layer):
            out, cache = _cell_forward(spec, p, name, h)
            outs.append(out)
            cells.append(cache)
        h = outs[0] if len(outs) == 1 else np.concatenate(outs, axis=1)
        rate = spec.dropouts[layer]
        mask = None
        if rng is not None and rate > 0:
            mask = (rng.random(h.shape) >= rate).astype(DTYPE) / DTYPE(1.0 - rate)
            h = h * mask
        caches.append((cells, mask))
    y = h @ p["out.W"] + p["out.b"]
    return y, (caches, h)


def backward(spec: NetworkSpec, p: dict, cache, dy: np.ndarray, grads: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Gradients of all weights; those of an earlier batch, if given, are overwritten."""
    caches, h_last = cache
    grads = {} if grads is None else grads
    grads.update({"out.W": h_last.T @ dy, "out.b": dy.sum(0)})
    dh = dy @ p["out.W"].T
    for layer in (1, 0):
        cells, mask = caches[layer]
        if mask is not None:
            dh = dh * mask
        names = _cell_names(spec, layer)
        u = spec.units[layer]
        dx = None
        for k, name in enumerate(names):
            part = dh[:, k * u:(k + 1) * u] if len(names) > 1 else dh
            g = _cell_backward(spec, p, name, cells[k], part, grads, inputs=layer > 0)
            dx = g if dx is None else dx + g
        dh = dx
    return grads


def predict(spec: NetworkSpec, p: dict, x: np.ndarray, batch: int = 4096) -> np.ndarray:
    x = np.asarray(x, DTYPE)
    if len(x) == 0:
        return np.zeros(0)
    return np.concatenate([forward(spec, p, x[i:i + batch])[0][:, 0] for i in range(0, len(x), batch)]).astype(
        np.float64
    )


def mse(spec: NetworkSpec, p: dict, x: np.ndarray, y: np.ndarray) -> float:
    if len(x) == 0:
        return float("nan")
    err = predict(spec, p, x) - np.asarray(y, np.float64)
    return float(np.mean(err * err))


class Adam:
    def __init__(self, params: dict[str, np.ndarray], cfg: TrainConfig, learning_rate: float):
        self.cfg = cfg
        self.lr = learning_rate
        self.t = 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.scratch = np.empty(BLOCK, DTYPE), np.empty(BLOCK), np.empty(BLOCK)

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        c = self.cfg
        self.t += 1
        lr_t = self.lr * np.sqrt(1.0 - c.beta_2**self.t) / (1.0 - c.beta_1**self.t)
        b1, b2, new1, new2, eps = map(DTYPE, (c.beta_1, c.beta_2, 1.0 - c.beta_1, 1.0 - c.beta_2, c.epsilon))
        for k, g in grads.items():
            whole = [a.reshape(-1) for a in (params[k], g.astype(DTYPE, copy=False), self.m[k], self.v[k])]
            for start in range(0, params[k].size, BLOCK):
                p, g, m, v = (a[start:start + BLOCK] for a in whole)
                change, top, bottom = (a[:len(p)] for a in self.scratch)
                np.multiply(m, b1, out=m)
                np.multiply(g, new1, out=change)
                np.add(m, change, out=m)
                np.multiply(g, new2, out=change)
                np.multiply(change, g, out=change)
                np.multiply(v, b2, out=v)
                np.add(v, change, out=v)
                np.sqrt(v, out=change)
                np.add(change, eps, out=change)
                top[:], bottom[:] = m, change  # the quotient is taken in double precision
                np.multiply(top, lr_t, out=top)
                np.divide(top, bottom, out=top)
                change[:] = top
                np.subtract(p, change, out=p)


def train_epoch(spec: NetworkSpec, params: dict, opt: Adam, x: np.ndarray, y: np.ndarray,
                batch_size: int, rng: np.random.Generator) -> float:
    """One shuffled pass of mini-batch Adam; returns the mean batch loss."""
    order = rng.permutation(len(x))
    total, seen, grads = 0.0, 0, {}
    for s in range(0, len(order), batch_size):
        idx = order[s:s + batch_size]
        xb, yb = x[idx], y[idx].reshape(-1, 1)
        out, cache = forward(spec, params, xb, rng)
        err = out - yb
        total += float(np.sum(err.astype(np.float64) ** 2))
        seen += len(idx)
        grads = backward(spec, params, cache, (2.0 / len(idx)) * err, grads)
        opt.step(params, grads)
    return total / max(seen, 1)


def fit(spec: NetworkSpec, x_train: np.ndarray, y_train: np.ndarray, x_val: np.ndarray, y_val: np.ndarray,
        seed: int, cfg: TrainConfig = TrainConfig(), learning_rate: float | None = None,
        init: dict[str, np.ndarray] | None = None) -> FitResult:
    """Train with early stopping on validation loss; the best epoch's weights are returned."""
    rng = np.random.default_rng(seed)
    x_train = np.asarray(x_train, DTYPE)
    y_train = np.asarray(y_train, DTYPE)
    params = {k: v.copy() for k, v in init.items()} if init else init_params(spec, x_train.shape[1], rng)
    opt = Adam(params, cfg, cfg.learning_rate if learning_rate is None else learning_rate)
    best = {k: v.copy() for k, v in params.items()}
    best_loss, best_epoch, wait = float("inf"), 0, 0
    result = FitResult(best, 0, 0, float("nan"))
    for epoch in range(1, cfg.max_epochs + 1):
        result.train_loss.append(train_epoch(spec, params, opt, x_train, y_train, cfg.batch_size, rng))
        val = mse(spec, params, x_val, y_val)
        result.val_loss.append(val)
        result.epochs_run = epoch
        if np.isfinite(val) and val < best_loss:
            best_loss, best_epoch, wait = val, epoch, 0
            best = {k: v.copy() for k, v in params.items()}
        else:
            wait += 1
            if wait >= cfg.patience:
                break
    result.params = best
    result.best_epoch = best_epoch
    result.best_val_loss = best_loss if best_epoch else float("nan")
    return result


def pack(params: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **params)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}

"""Recurrent-model training and scoring as grouped Spark jobs.

``train_per_series`` fits one network per (series, family) in its own task:
the prepared rows are tagged with each family (a bounded copy per row),
shuffled by (series, family) and handed to ``applyInPandas``. Only weights,
loss history and metrics leave a task. ``predict`` co-groups the stored
models with the rows of their series, so scoring never moves weights through
the driver. ``train_pooled`` covers a training set too large for one task:
every epoch, each data partition trains a copy of the current weights and
the copies are averaged in a distributed aggregation (parameter averaging,
McDonald et al. 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators import recurrent as rn
from tickframe.schema import DAY, SERIES
from tickframe.session import ship_package, spread_groups

SETTINGS = ["units_1", "units_2", "dropout_1", "dropout_2", "learning_rate"]
FIT_COLUMNS = ["model", "n_train", "n_val", "n_test", "epochs_run", "best_epoch", "best_val_loss", "test_rmse"]


def close_scaler(scaler_rows: DataFrame, target: str = "close", series: Sequence[str] = SERIES) -> DataFrame:
    """The target's (center, scale) per series from a long scaler table."""
    return scaler_rows.where(F.col("column") == target).select(
        *series, F.col("center").alias("y_center"), F.col("scale").alias("y_scale")
    )


def _model_schema(series: Sequence[str]) -> T.StructType:
    fields = [T.StructField(c, T.LongType()) for c in series]
    fields += [
        T.StructField("model", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_val", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("epochs_run", T.IntegerType()),
        T.StructField("best_epoch", T.IntegerType()),
        T.StructField("best_val_loss", T.DoubleType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("weights", T.BinaryType()),
        T.StructField("train_loss", T.ArrayType(T.DoubleType())),
        T.StructField("val_loss", T.ArrayType(T.DoubleType())),
    ]
    return T.StructType(fields)


def _matrix(values: pd.Series) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0), rn.DTYPE)
    return np.stack([np.asarray(v, np.float64) for v in values]).astype(rn.DTYPE)


def train_per_series(rows: DataFrame, scaler_rows: DataFrame, families: Sequence[str] = ("gru", "lstm", "bigru"),
                     specs: Mapping[str, rn.NetworkSpec] = rn.FAMILIES, cfg: rn.TrainConfig = rn.TrainConfig(),
                     series: Sequence[str] = SERIES, seed: int = 42, settings: DataFrame | None = None) -> DataFrame:
    """Fit every family on every series of prepared rows.

    ``settings`` (series key, model, units_1, units_2, dropout_1, dropout_2,
    learning_rate), such as the best trials of a search, take the place of the
    family's own layers and learning rate where a series and model have a row.

    ``rows`` has the series key, trade_date, split, x (scaled features), y
    (scaled target) and close. Series without train or validation rows give
    no row. The seed of a fit depends only on its series and family, so one
    series' result never depends on another.
    """
    ship_package(rows.sparkSession)
    chosen = {f: specs[f] for f in families}
    keys = list(series)
    tagged = rows.join(close_scaler(scaler_rows, series=series), keys).select(
        *keys, DAY, "split", "x", "y", "close", "y_center", "y_scale",
        F.explode(F.array(*[F.lit(f) for f in chosen])).alias("model"),
    )
    if settings is not None:
        tagged = tagged.join(settings.select(*keys, "model", *SETTINGS), [*keys, "model"], "left")

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DAY, kind="stable")
        model = pdf["model"].iloc[0]
        spec, rate = chosen[model], None
        if "units_1" in pdf and pd.notna(pdf["units_1"].iloc[0]):
            *layers, rate = (pdf[c].iloc[0] for c in SETTINGS)
            spec = rn.NetworkSpec(spec.cell, spec.bidirectional, (int(layers[0]), int(layers[1])), (float(layers[2]), float(layers[3])))
        parts = {s: pdf[pdf["split"] == s] for s in ("train", "validation", "test")}
        tr, va, te = parts["train"], parts["validation"], parts["test"]
        if len(tr) == 0 or len(va) == 0:
            return pd.DataFrame(columns=keys + FIT_COLUMNS + ["weights", "train_loss", "val_loss"])
        key_values = [int(pdf[c].iloc[0]) for c in keys]
        res = rn.fit(spec, _matrix(tr["x"]), tr["y"].to_numpy(), _matrix(va["x"]), va["y"].to_numpy(),
                     seed=rn.stable_seed(*key_values, model, base=seed), cfg=cfg,
                     learning_rate=None if rate is None else float(rate))
        rmse = None
        if len(te):
            pred = rn.predict(spec, res.params, _matrix(te["x"])) * te["y_scale"].to_numpy() + te["y_center"].to_numpy()
            rmse = float(np.sqrt(np.mean((pred - te["close"].to_numpy()) ** 2)))
        out = {c: [v] for c, v in zip(keys, key_values)}
        out.update(
            model=[model], n_train=[len(tr)], n_val=[len(va)], n_test=[len(te)], epochs_run=[res.epochs_run],
            best_epoch=[res.best_epoch], best_val_loss=[res.best_val_loss], test_rmse=[rmse],
            weights=[rn.pack(res.params)], train_loss=[res.train_loss], val_loss=[res.val_loss],
        )
        return pd.DataFrame(out)

    return spread_groups(tagged, *keys, "model").groupBy(*keys, "model").applyInPandas(fit_one, _model_schema(series))


def predict(rows: DataFrame, scaler_rows: DataFrame, models: DataFrame,
            specs: Mapping[str, rn.NetworkSpec] = rn.FAMILIES, split: str = "test",
            series: Sequence[str] = SERIES) -> DataFrame:
    """Score the rows of ``split`` of each series with each of its stored models, in price units."""
    ship_package(rows.sparkSession)
    keys = list(series)
    scored = rows.where(F.col("split") == split).join(close_scaler(scaler_rows, series=series), keys).select(
        *keys, DAY, "x", "close", "y_center", "y_scale"
    )
    weights = models.select(*keys, "model", "weights")
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in keys]
        + [
            T.StructField("model", T.StringType()),
            T.StructField(DAY, T.DateType()),
            T.StructField("actual_close", T.DoubleType()),
            T.StructField("predicted_close", T.DoubleType()),
        ]
    )
    names = [f.name for f in schema.fields]

    def score(data: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if len(data) == 0 or len(fitted) == 0:
            return pd.DataFrame(columns=names)
        data = data.sort_values(DAY, kind="stable")
        x = _matrix(data["x"])
        out = []
        for _, m in fitted.iterrows():
            p = rn.predict(specs[m["model"]], rn.unpack(m["weights"]), x)
            frame = data[keys + [DAY]].copy()
            frame["model"] = m["model"]
            frame["actual_close"] = data["close"].to_numpy()
            frame["predicted_close"] = p * data["y_scale"].to_numpy() + data["y_center"].to_numpy()
            out.append(frame[names])
        return pd.concat(out, ignore_index=True)

    return scored.groupBy(*keys).cogroup(weights.groupBy(*keys)).applyInPandas(score, schema)


def with_weight_lists(models: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Stored ``models`` with ``weights`` as one list of numbers, layer by layer in the order of their names.

    Each model is unpacked on its own, as a list can take tens of megabytes.
    """
    ship_package(models.sparkSession)
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.DoubleType())) if f.name == "weights" else f for f in models.schema])

    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        params = [rn.unpack(w) for w in rows["weights"]]
        return rows.assign(weights=[_flatten(p, sorted(p)) for p in params])

    return models.groupBy(*series, "model").applyInPandas(unpack, schema)


def _beside_rows(models: DataFrame, rows: DataFrame, scaler_rows: DataFrame, keys: Sequence[str], few: bool = False) -> DataFrame:
    """The weights of each model whose series has ``rows``, with these rows as lists in order of their days.

    With ``few`` rows a series, such as a month's, these are about a thousandth
    of its model's size, so they travel and the weights stay where they are stored.
    """
    columns = [DAY, "x", "y", "close", "y_center", "y_scale"]
    data = rows.join(close_scaler(scaler_rows, series=keys), [*keys]).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("data"))
    return models.select(*keys, "model", "weights").join(F.broadcast(data) if few else data, [*keys]).select(
        *keys, "model", "weights", *[F.col(f"data.{c}").alias(c) for c in columns])


def _price_error(spec: rn.NetworkSpec, params: dict[str, np.ndarray], m: Mapping, chosen: slice | np.ndarray = slice(None)) -> float:
    """Root mean squared error in price units over the ``chosen`` rows beside a model."""
    scale, center, close = (np.asarray(m[c], np.float64)[chosen] for c in ("y_scale", "y_center", "close"))
    error = rn.predict(spec, params, _matrix(m["x"])[chosen]) * scale + center - close
    return float(np.sqrt(np.mean(error**2)))


def errors_by_month(rows: DataFrame, scaler_rows: DataFrame, models: DataFrame, specs: Mapping[str, rn.NetworkSpec] = rn.FAMILIES,
                    series: Sequence[str] = SERIES) -> DataFrame:
    """``n`` and ``rmse`` (in price units) of each model over its series' rows of every calendar month."""
    ship_package(rows.sparkSession)
    names = [*series, "model", "month", "n", "rmse"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for m in batch.to_dict("records"):
                spec, params = specs[m["model"]], rn.unpack(m["weights"])
                months = np.array([d.replace(day=1) for d in m[DAY]])
                for month in sorted({*months}):
                    own = months == month
                    out.append([*(m[c] for c in series), m["model"], month, int(own.sum()), _price_error(spec, params, m, own)])
            yield pd.DataFrame(out, columns=names)

    return _beside_rows(models, rows, scaler_rows, series).mapInPandas(
        score, ", ".join([*(f"{c} long" for c in series), "model string, month date, n long, rmse double"]))


def continue_training(rows: DataFrame, scaler_rows: DataFrame, models: DataFrame, passes: int = 5, seed: int = 42,
                      specs: Mapping[str, rn.NetworkSpec] = rn.FAMILIES, cfg: rn.TrainConfig = rn.TrainConfig(),
                      series: Sequence[str] = SERIES) -> DataFrame:
    """Score each model on its series' few ``rows`` as it stands, then train it on those rows alone.

    Returns ``n`` rows scored, ``rmse`` in price units and the new ``weights``
    of the models that have rows. Weights are never shuffled.
    """
    ship_package(rows.sparkSession)
    names = [*series, "model", "n", "rmse", "weights"]

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.to_dict("records"):
                spec, params, key = specs[m["model"]], rn.unpack(m["weights"]), [m[c] for c in series]
                rmse = _price_error(spec, params, m)
                x, y = _matrix(m["x"]), np.asarray(m["y"], rn.DTYPE)
                rng = np.random.default_rng(rn.stable_seed(*key, m["model"], m[DAY][0], base=seed))
                optimizer = rn.Adam(params, cfg, cfg.learning_rate)
                for _ in range(passes):
                    rn.train_epoch(spec, params, optimizer, x, y, cfg.batch_size, rng)
                yield pd.DataFrame([[*key, m["model"], len(y), rmse, rn.pack(params)]], columns=names)

    return _beside_rows(models, rows, scaler_rows, series, few=True).mapInPandas(
        step, ", ".join([*(f"{c} long" for c in series), "model string, n long, rmse double, weights binary"]))


def _chunk(flat: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    return [(i // size, flat[i:i + size].astype(np.float64)) for i in range(0, flat.size, size)]


def _sum_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """One chunk over all tasks: rows, shards, loss sum and the row-weighted sum of the weights."""
    w = np.sum(np.stack([np.asarray(v, np.float64) for v in pdf["w"]]), axis=0)
    return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "n": [int(pdf["n"].sum())], "shards": [int(pdf["shards"].sum())],
                         "loss_sum": [float(pdf["loss_sum"].sum())], "w": [w]})


def train_shards(batches: Iterable[pd.DataFrame], spec: rn.NetworkSpec, weights: bytes, names: Sequence[str], epoch: int,
                 cfg: rn.TrainConfig = rn.TrainConfig(), seed: int = 42, chunk: int = 2048) -> pd.DataFrame:
    """One epoch of each shard in ``batches``, every one starting from the same ``weights``, summed over the shards.

    Row -1 has the number and summed loss of the validation rows. The others
    have the new weights in chunks, each shard's times its training rows. After
    the last epoch there is no training, only that loss.
    """
    given, shard, local = rn.unpack(weights), None, None
    n_val, val_sum, n_train, loss_sum, shards, total = 0, 0.0, 0, 0.0, 0, 0.0
    own_rows = 0

    def finished() -> np.ndarray | float:
        return own_rows * _flatten(local, names) if own_rows else 0.0

    for pdf in batches:
        for name, part in pdf.groupby("shard", sort=False):
            if name != shard:
                total = total + finished()
                shard, local, own_rows = name, rn.unpack(weights), 0
                opt, rng = rn.Adam(local, cfg, cfg.learning_rate), np.random.default_rng(rn.stable_seed(name, epoch, base=seed))
            val, tr = part[~part["train"]], part[part["train"]]
            if len(val):
                err = rn.predict(spec, given, _matrix(val["x"])) - val["y"].to_numpy(np.float64)
                n_val, val_sum = n_val + len(val), val_sum + float(np.sum(err * err))
            if epoch <= cfg.max_epochs and len(tr):
                y = tr["y"].to_numpy(np.float64).astype(rn.DTYPE)
                loss = rn.train_epoch(spec, local, opt, _matrix(tr["x"]), y, cfg.batch_size, rng)
                shards += own_rows == 0
                own_rows, n_train, loss_sum = own_rows + len(tr), n_train + len(tr), loss_sum + loss * len(tr)
    total = total + finished()
    out = [(-1, n_val, 0, val_sum, np.zeros(0))] if n_val else []
    if n_train:
        out += [(c, n_train, shards, loss_sum, w) for c, w in _chunk(total, chunk)]
    return pd.DataFrame(out, columns=["chunk", "n", "shards", "loss_sum", "w"])


def _flatten(params: dict[str, np.ndarray], names: Sequence[str]) -> np.ndarray:
    return np.concatenate([params[k].reshape(-1).astype(np.float64) for k in names])


def _unflatten(flat: np.ndarray, like: dict[str, np.ndarray], names: Sequence[str]) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for k in names:
        n = like[k].size
        out[k] = flat[pos:pos + n].reshape(like[k].shape).astype(rn.DTYPE)
        pos += n
    return out


def train_pooled(train_rows: DataFrame, val_rows: DataFrame, spec: rn.NetworkSpec, n_inputs: int,
                 cfg: rn.TrainConfig = rn.TrainConfig(), seed: int = 42, chunk: int = 2048,
                 epoch_log: str | None = None) -> tuple[dict[str, np.ndarray], pd.DataFrame]:
    """One network over all rows of ``train_rows`` (x array, y double), data-parallel by shard.

    Rows of a shard have the same ``shard`` and lie together in a partition;
    without that column, every partition is a shard.

    Each epoch is one job: the current weights are broadcast; every shard
    scores its validation rows with them (the loss of the previous epoch's
    weights) and runs one epoch of Adam over its training rows. Both happen
    batch by batch as the rows arrive, so a shard never has to fit in memory.
    Each task sums its shards' weights by row count and emits them in chunks;
    a grouped aggregation averages these, so neither the data nor the tasks'
    weights pass through the driver, only the one averaged model. Early stopping keeps
    the best epoch's weights. Returns the weights and the per-epoch history
    (epoch, train_loss, val_loss, shards, rows, val_rows); the history is appended to
    ``epoch_log`` (a table path) when given.
    """
    spark = train_rows.sparkSession
    ship_package(spark)
    names = sorted(rn.init_params(spec, n_inputs, np.random.default_rng(seed)))
    params = rn.init_params(spec, n_inputs, np.random.default_rng(seed))
    shard = (F.col("shard") if "shard" in train_rows.columns else F.spark_partition_id()).cast("long").alias("shard")
    rows = train_rows.select("x", "y", shard, F.lit(True).alias("train")).unionAll(
        val_rows.select("x", "y", shard, F.lit(False).alias("train")))
    chunk_schema = "chunk long, n long, shards long, loss_sum double, w array<double>"
    history: list[list] = []
    best, best_loss, best_epoch, wait = params, float("inf"), 0, 0
    previous = params

    for epoch in range(1, cfg.max_epochs + 2):
        bc = spark.sparkContext.broadcast(rn.pack(params))
        train_now = epoch <= cfg.max_epochs

        def local_epoch(batches, _bc=bc, _epoch=epoch):
            yield train_shards(batches, spec, _bc.value, names, _epoch, cfg, seed, chunk)

        parts = rows.mapInPandas(local_epoch, chunk_schema)
        summed = parts.groupBy("chunk").applyInPandas(
            _sum_chunk, chunk_schema)
        # One row per weight chunk: the size of the model, not of the data.
        got = sorted(summed.collect(), key=lambda r: r["chunk"])
        bc.unpersist()
        val_row = [r for r in got if r["chunk"] == -1]
        val = val_row[0]["loss_sum"] / val_row[0]["n"] if val_row else float("nan")
        if history:
            history[-1][2] = val
            history[-1][5] = val_row[0]["n"] if val_row else 0
            if np.isfinite(val) and val < best_loss:
                best_loss, best_epoch, wait, best = val, len(history), 0, previous
            else:
                wait += 1
                if wait >= cfg.patience:
                    break
        chunks = [r for r in got if r["chunk"] >= 0]
        if not train_now or not chunks:
            break
        n = chunks[0]["n"]
        previous = _unflatten(np.concatenate([np.asarray(r["w"], np.float64) / n for r in chunks]), params, names)
        params = previous
        history.append([epoch, chunks[0]["loss_sum"] / n, float("nan"), chunks[0]["shards"], n, 0])
    hist = pd.DataFrame(history, columns=["epoch", "train_loss", "val_loss", "shards", "rows", "val_rows"])
    hist["best_epoch"] = best_epoch
    if epoch_log:
        kinds = "epoch long, train_loss double, val_loss double, shards long, rows long, val_rows long, best_epoch long"
        spark.createDataFrame(hist, kinds).write.mode("append").parquet(epoch_log)
    return best, hist

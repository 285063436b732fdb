"""Scoring 60-row windows with the stored attention LSTM.

The network is a stack of LSTM layers (gates input, forget, cell, output; two
bias vectors per layer; zero initial state; no dropout when scoring), an
attention pooling over time steps on the last layer's outputs, and a linear
layer to class logits.  Parameters live in a table, one row per tensor, and
are small and fixed in size, so they are read once and shipped to executors
as a broadcast variable.

Window contents are never materialised in Spark: feature rows are grouped in
buckets of consecutive positions (each bucket also receives the previous
bucket's last ``L - 1`` rows), and every group builds its windows as a strided
NumPy view and scores them in batches.  No group holds more than one bucket of
a source, whatever the source's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowseq.operators.windows import WINDOW_LENGTH, with_neighbours

SCORE_BUCKET_ROWS = 1024
SCORE_BATCH = 256
# Far above the rounding errors of single precision.
CLOSE_LOGITS = 1e-4


class MissingWeightsError(ValueError):
    """Raised when a model's stored parameters are absent or incomplete."""


def load_weights(weights: DataFrame, model: str) -> dict[str, np.ndarray]:
    """Read one model's tensors (reshaped, float64) from a weights table.

    One row per tensor; repeated rows are copies.  The table holds a fixed,
    small number of parameters, so it is collected once on the driver.
    """
    rows = (weights.where(F.col("model") == model).select("name", "shape", "values")
            .dropDuplicates(["name"]).collect())
    tensors = {}
    for r in rows:
        values = np.asarray(r["values"], dtype=np.float64)
        shape = tuple(int(s) for s in r["shape"])
        if values.size != int(np.prod(shape)):
            raise MissingWeightsError(f"tensor {r['name']} of {model} has {values.size} values for shape {shape}")
        tensors[r["name"]] = values.reshape(shape)
    if not tensors:
        raise MissingWeightsError(f"no stored weights for model {model!r}")
    return tensors


def lstm_layers(tensors: dict[str, np.ndarray]) -> int:
    k = 0
    while f"lstm.weight_ih_l{k}" in tensors:
        k += 1
    return k


def check_lstm(tensors: dict[str, np.ndarray]) -> None:
    layers = lstm_layers(tensors)
    if layers == 0:
        raise MissingWeightsError("the model has no LSTM layers")
    needed = [f"lstm.{p}_l{k}" for k in range(layers) for p in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")]
    needed += ["attn.weight", "attn.bias", "fc.weight", "fc.bias"]
    missing = [n for n in needed if n not in tensors]
    if missing:
        raise MissingWeightsError(f"missing tensors: {', '.join(missing)}")


def _sigmoid_of_negative(z: np.ndarray) -> None:
    """Replace each ``z`` by ``1 / (1 + exp(z))``; where the exponential is too large for a number, that is 0."""
    np.exp(z, out=z)
    z += 1
    np.reciprocal(z, out=z)


def lstm_forward(x: np.ndarray, tensors: dict[str, np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """Logits for a batch of windows ``x`` of shape [batch, steps, inputs], computed in ``dtype``.

    Every time step runs through all layers before the next one, so that all states fit
    the processor's cache.  Windows are columns: each gate is one block of memory.
    """
    batch, steps, _ = x.shape
    hidden = tensors["lstm.weight_hh_l0"].shape[1]
    # NumPy can take twice as long for a tanh as for an exponential.  As tanh(z) is 2 sigmoid(2z) - 1,
    # sigmoids serve all gates; the signs and the doubling are put into the weights.
    scale = np.repeat([-1.0, -1.0, -2.0, -1.0], hidden)[:, None]
    layers = []
    for k in range(lstm_layers(tensors)):
        weight = np.concatenate([tensors[f"lstm.weight_ih_l{k}"], tensors[f"lstm.weight_hh_l{k}"]], axis=1)
        bias = (tensors[f"lstm.bias_ih_l{k}"] + tensors[f"lstm.bias_hh_l{k}"])[:, None]
        layers.append(((weight * scale).astype(dtype), (bias * scale).astype(dtype),
                       np.zeros((weight.shape[1], batch), dtype), np.zeros((hidden, batch), dtype)))
    inputs = np.ascontiguousarray(x.transpose(1, 2, 0), dtype=dtype)
    gates = np.empty((4 * hidden, batch), dtype)
    i, f, cell, o = np.split(gates, 4)
    outputs = np.empty((steps, hidden, batch), dtype)
    with np.errstate(over="ignore"):
        for t in range(steps):
            h = inputs[t]
            for weight, bias, state, c in layers:
                state[:-hidden] = h   # above the layer's own last output
                np.matmul(weight, state, out=gates)
                gates += bias
                _sigmoid_of_negative(gates)
                cell *= 2
                cell -= 1
                c *= f
                i *= cell
                c += i
                h = state[-hidden:]
                np.multiply(c, -2, out=h)
                _sigmoid_of_negative(h)
                h *= 2
                h -= 1
                h *= o
            outputs[t] = h
    return attention_head(outputs.transpose(2, 0, 1).astype(np.float64), tensors)


def ranking_logits(x: np.ndarray, tensors: dict[str, np.ndarray]) -> np.ndarray:
    """Logits in single precision, which takes under half the time, for telling the likeliest class.

    Where the two highest are too close for that, the window's logits are computed in double precision.
    """
    logits = lstm_forward(x, tensors, np.float32)
    if logits.shape[1] > 1:
        second, first = np.partition(logits, -2, axis=1)[:, -2:].T
        unsure = ~(first - second > CLOSE_LOGITS * np.maximum(1, np.abs(first)))
        if unsure.any():
            logits[unsure] = lstm_forward(x[unsure], tensors)
    return logits


def attention_weights(seq: np.ndarray, v: np.ndarray, b: float) -> np.ndarray:
    """Softmax over steps of ``v . h_t + b``; shape [batch, steps]."""
    scores = seq @ v + b
    scores = scores - scores.max(axis=1, keepdims=True)
    e = np.exp(scores)
    return e / e.sum(axis=1, keepdims=True)


def attention_head(seq: np.ndarray, tensors: dict[str, np.ndarray]) -> np.ndarray:
    a = attention_weights(seq, tensors["attn.weight"].reshape(-1), float(tensors["attn.bias"].reshape(-1)[0]))
    pooled = np.einsum("bt,bth->bh", a, seq)
    return pooled @ tensors["fc.weight"].T + tensors["fc.bias"]


def window_schema(out: str) -> T.StructType:
    return T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("window_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField(out, T.ArrayType(T.DoubleType())),
    ])


def _empty(out: str) -> pd.DataFrame:
    return pd.DataFrame({"source": pd.Series([], dtype=object), "window_id": pd.Series([], dtype="int64"),
                         "label": pd.Series([], dtype="int32"), out: pd.Series([], dtype=object)})


def _window_mapper(kernel, bc, out: str, length: int, batch: int):
    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        params = bc.value
        pdf = pdf.sort_values("pos", kind="stable")
        feats = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        feats = np.where(np.isnan(feats), 0.0, feats)
        pos = pdf["pos"].to_numpy()
        native = pdf["native"].to_numpy()
        ends = np.nonzero(native & (pos >= length - 1) & (np.arange(len(pos)) >= length - 1))[0]
        # a window is valid only when its rows are consecutive positions
        if len(ends):
            ends = ends[pos[ends] - pos[ends - (length - 1)] == length - 1]
        if len(ends) == 0:
            return _empty(out)
        view = np.lib.stride_tricks.sliding_window_view(feats, length, axis=0)
        results = []
        for s in range(0, len(ends), batch):
            chunk = view[ends[s:s + batch] - (length - 1)].transpose(0, 2, 1)
            results.append(kernel(chunk, params))
        values = np.concatenate(results)
        return pd.DataFrame({
            "source": pdf["source"].iloc[0],
            "window_id": pos[ends] - (length - 1),
            "label": pdf["label"].to_numpy()[ends].astype("int32"),
            out: values.tolist(),
        })
    return apply


def map_windows(spark: SparkSession, rows: DataFrame, kernel, params, out: str,
                length: int = WINDOW_LENGTH, bucket_rows: int = SCORE_BUCKET_ROWS,
                batch: int = SCORE_BATCH) -> DataFrame:
    """Apply ``kernel(windows [batch, length, dims], params) -> [batch, k]`` to
    every window of ``rows`` (``source, pos, features, label``; NaN elements
    as 0), one bucket of consecutive positions per group."""
    bc = spark.sparkContext.broadcast(params)
    staged = with_neighbours(rows.select("source", "pos", "features", F.col("label").cast("int")),
                             length - 1, bucket_rows)
    # Scoring is compute-heavy per row, so spread the buckets over a fixed
    # number of partitions rather than letting small inputs collapse into a
    # few coalesced tasks.
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = staged.repartition(parts, "source", "bucket")
    return staged.groupBy("source", "bucket").applyInPandas(
        _window_mapper(kernel, bc, out, length, batch), window_schema(out))


def score_windows(spark: SparkSession, rows: DataFrame, tensors: dict[str, np.ndarray],
                  length: int = WINDOW_LENGTH, bucket_rows: int = SCORE_BUCKET_ROWS,
                  batch: int = SCORE_BATCH, kernel=lstm_forward) -> DataFrame:
    """Logits for every window of ``rows`` (``source, pos, features, label``), by :func:`lstm_forward` or :func:`ranking_logits`."""
    check_lstm(tensors)
    return map_windows(spark, rows, kernel, tensors, "logits", length, bucket_rows, batch)


def attention_pool_kernel(x: np.ndarray, params: dict) -> np.ndarray:
    """``sum_t a_t x_t`` with ``a = softmax_t(v . x_t + b)``."""
    a = attention_weights(x, params["v"], params["b"])
    return np.einsum("bt,btd->bd", a, x)

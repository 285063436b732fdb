"""Gradients and weight updates for training the attention LSTM.

The network is that of :mod:`flowseq.operators.lstm`.  Executors sum the gradients of
their windows (:func:`loss_gradient`), and one update takes the mean over all windows of
a step (:class:`Adam`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from flowseq.operators.lstm import attention_weights, lstm_layers

Tensors = dict[str, np.ndarray]


def start_tensors(inputs: int, hidden: int, layers: int, classes: int, seed: int = 42) -> Tensors:
    """Untrained weights, uniform within one over the root of ``hidden``."""
    draw, reach = np.random.default_rng(seed), hidden ** -0.5
    shapes = {}
    for k in range(layers):
        shapes |= {f"lstm.weight_ih_l{k}": (4 * hidden, hidden if k else inputs), f"lstm.weight_hh_l{k}": (4 * hidden, hidden),
                   f"lstm.bias_ih_l{k}": (4 * hidden,), f"lstm.bias_hh_l{k}": (4 * hidden,)}
    shapes |= {"attn.weight": (1, hidden), "attn.bias": (1,), "fc.weight": (classes, hidden), "fc.bias": (classes,)}
    return {name: draw.uniform(-reach, reach, shape) for name, shape in shapes.items()}


@dataclass
class _Layer:
    """What one layer computed, by time step: inputs, gates, cell states, their tanh, and outputs.  Windows are columns."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    squashed: np.ndarray
    outputs: np.ndarray


def _run_layer(inputs: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray, bias: np.ndarray) -> _Layer:
    steps, _, batch = inputs.shape
    hidden = w_hh.shape[1]
    # The sigmoid of z is (1 + tanh(z / 2)) / 2: with halved weights, one tanh serves all gates.
    halves = np.repeat(np.array([0.5, 0.5, 1, 0.5], inputs.dtype), hidden)[:, None]
    w_hh, gates = w_hh * halves, np.matmul(w_ih * halves, inputs)
    bias = bias[:, None] * halves
    cells, squashed, outputs = (np.empty((steps, hidden, batch), inputs.dtype) for _ in range(3))
    h = c = np.zeros((hidden, batch), inputs.dtype)
    for t in range(steps):
        z = gates[t]
        z += bias
        z += w_hh @ h
        np.tanh(z, out=z)
        for gate in (z[:2 * hidden], z[3 * hidden:]):
            gate += 1
            gate *= 0.5
        i, f, g, o = np.split(z, 4)
        np.multiply(f, c, out=cells[t])
        c, h = cells[t], outputs[t]
        c += i * g
        np.tanh(c, out=squashed[t])
        np.multiply(o, squashed[t], out=h)
    return _Layer(inputs, gates, cells, squashed, outputs)


def _push_back(layer: _Layer, pushed: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray, deeper: bool) -> tuple[np.ndarray | None, dict[str, np.ndarray]]:
    """The gradient of a layer's inputs, if there are ``deeper`` layers, and of its weights, given that of its outputs."""
    steps, hidden, batch = layer.outputs.shape
    errors = np.empty_like(layer.gates)
    weights, recurrent = np.zeros_like(w_ih), np.zeros_like(w_hh)
    later_h = later_c = start = np.zeros((hidden, batch), errors.dtype)
    for t in reversed(range(steps)):
        i, f, g, o = np.split(layer.gates[t], 4)
        by_i, by_f, by_g, by_o = np.split(errors[t], 4)
        squashed = layer.squashed[t]
        dh = pushed[t] + later_h
        # The slope of each gate, then what reaches it.
        slope = errors[t]
        np.subtract(1, layer.gates[t], out=slope)
        slope *= layer.gates[t]
        np.multiply(g, g, out=by_g)
        np.subtract(1, by_g, out=by_g)
        by_o *= dh
        by_o *= squashed
        dh *= o
        dc = squashed * squashed
        np.subtract(1, dc, out=dc)
        dc *= dh
        dc += later_c
        by_i *= dc
        by_i *= g
        by_f *= dc
        by_f *= layer.cells[t - 1] if t else start
        by_g *= dc
        by_g *= i
        dc *= f
        later_h, later_c = w_hh.T @ errors[t], dc
        weights += errors[t] @ layer.inputs[t].T
        if t:
            recurrent += errors[t] @ layer.outputs[t - 1].T
    bias = errors.sum(axis=2).sum(axis=0)
    return np.matmul(w_ih.T, errors) if deeper else None, {"weight_ih": weights, "bias_ih": bias, "bias_hh": bias, "weight_hh": recurrent}


def loss_gradient(x: np.ndarray, labels: np.ndarray, class_weights: np.ndarray, tensors: Tensors, gamma: float = 2.0,
                  dtype: type = np.float64) -> tuple[float, Tensors]:
    """The summed focal loss of windows ``[batch, steps, inputs]`` and its gradient by tensor."""
    inputs, layers = np.ascontiguousarray(x.transpose(1, 2, 0), dtype=dtype), []
    tensors = {name: value.astype(dtype) for name, value in tensors.items()}
    for k in range(lstm_layers(tensors)):
        layers.append(_run_layer(inputs, tensors[f"lstm.weight_ih_l{k}"], tensors[f"lstm.weight_hh_l{k}"],
                                 tensors[f"lstm.bias_ih_l{k}"] + tensors[f"lstm.bias_hh_l{k}"]))
        inputs = layers[-1].outputs
    direction = tensors["attn.weight"].reshape(-1)
    share = attention_weights(inputs.transpose(2, 0, 1), direction, float(tensors["attn.bias"].reshape(-1)[0])).T
    pooled = np.einsum("tb,thb->bh", share, inputs)
    logits = pooled @ tensors["fc.weight"].T + tensors["fc.bias"]
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_p = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))

    rows, p = np.arange(len(labels)), np.exp(log_p)
    log_true, true = log_p[rows, labels], p[rows, labels]
    weight = class_weights[labels].astype(dtype)
    loss = float(-(weight * (1 - true) ** gamma * log_true).sum())
    slope = -weight * ((1 - true) ** gamma - gamma * (1 - true) ** (gamma - 1) * true * log_true)
    error = -slope[:, None] * p
    error[rows, labels] += slope

    gradient = {"fc.weight": error.T @ pooled, "fc.bias": error.sum(axis=0)}
    pushed = error @ tensors["fc.weight"]
    by_share = np.einsum("thb,bh->tb", inputs, pushed)
    by_score = share * (by_share - (share * by_share).sum(axis=0))
    gradient["attn.weight"] = np.einsum("tb,thb->h", by_score, inputs).reshape(tensors["attn.weight"].shape)
    gradient["attn.bias"] = by_score.sum().reshape(tensors["attn.bias"].shape)
    back = share[:, None, :] * pushed.T + by_score[:, None, :] * direction[:, None]
    for k in reversed(range(len(layers))):
        back, own = _push_back(layers[k], back, tensors[f"lstm.weight_ih_l{k}"], tensors[f"lstm.weight_hh_l{k}"], k > 0)
        gradient |= {f"lstm.{name}_l{k}": value for name, value in own.items()}
    return loss, gradient


@dataclass
class Adam:
    """Weights with the running moments of their gradients."""

    tensors: Tensors
    first: Tensors = field(default_factory=dict)
    second: Tensors = field(default_factory=dict)
    updates: int = 0

    def update(self, gradient: Tensors, rate: float, most_norm: float = 1.0) -> None:
        """Take one step against ``gradient``, scaled down to at most ``most_norm``."""
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradient.values()))
        scale = min(1.0, most_norm / (norm + 1e-6))
        self.updates += 1
        for name, value in gradient.items():
            g = value * scale
            self.first[name] = 0.9 * self.first.get(name, 0.0) + 0.1 * g
            self.second[name] = 0.999 * self.second.get(name, 0.0) + 0.001 * g * g
            mean = self.first[name] / (1 - 0.9 ** self.updates)
            spread = np.sqrt(self.second[name] / (1 - 0.999 ** self.updates))
            self.tensors[name] = self.tensors[name] - rate * mean / (spread + 1e-8)

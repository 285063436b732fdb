"""The batched LSTM kernel agrees with a step-by-step loop over one window."""

import math

import numpy as np
import pytest

from flowseq.operators import lstm


def small_model(rng, inputs=3, hidden=4, layers=2, classes=5):
    t = {}
    for k in range(layers):
        d = inputs if k == 0 else hidden
        t[f"lstm.weight_ih_l{k}"] = rng.normal(size=(4 * hidden, d))
        t[f"lstm.weight_hh_l{k}"] = rng.normal(size=(4 * hidden, hidden))
        t[f"lstm.bias_ih_l{k}"] = rng.normal(size=4 * hidden)
        t[f"lstm.bias_hh_l{k}"] = rng.normal(size=4 * hidden)
    t["attn.weight"] = rng.normal(size=(1, hidden))
    t["attn.bias"] = rng.normal(size=1)
    t["fc.weight"] = rng.normal(size=(classes, hidden))
    t["fc.bias"] = rng.normal(size=classes)
    return t


def loop_logits(x, t):
    def sig(v):
        return 1 / (1 + math.exp(-v))

    seq = [list(row) for row in x]
    k = 0
    while f"lstm.weight_ih_l{k}" in t:
        w_ih, w_hh = t[f"lstm.weight_ih_l{k}"], t[f"lstm.weight_hh_l{k}"]
        b = t[f"lstm.bias_ih_l{k}"] + t[f"lstm.bias_hh_l{k}"]
        hidden = w_hh.shape[1]
        h, c, out = [0.0] * hidden, [0.0] * hidden, []
        for xt in seq:
            g = [sum(w_ih[r][j] * xt[j] for j in range(len(xt))) + sum(w_hh[r][j] * h[j] for j in range(hidden)) + b[r]
                 for r in range(4 * hidden)]
            i = [sig(v) for v in g[:hidden]]
            f = [sig(v) for v in g[hidden:2 * hidden]]
            cell = [math.tanh(v) for v in g[2 * hidden:3 * hidden]]
            o = [sig(v) for v in g[3 * hidden:]]
            c = [f[j] * c[j] + i[j] * cell[j] for j in range(hidden)]
            h = [o[j] * math.tanh(c[j]) for j in range(hidden)]
            out.append(h)
        seq = out
        k += 1
    v, b0 = t["attn.weight"][0], t["attn.bias"][0]
    s = [sum(v[j] * ht[j] for j in range(len(ht))) + b0 for ht in seq]
    m = max(s)
    e = [math.exp(x - m) for x in s]
    a = [x / sum(e) for x in e]
    pooled = [sum(a[t_] * seq[t_][j] for t_ in range(len(seq))) for j in range(len(seq[0]))]
    return [sum(t["fc.weight"][r][j] * pooled[j] for j in range(len(pooled))) + t["fc.bias"][r]
            for r in range(len(t["fc.bias"]))]


@pytest.mark.parametrize("seed", [0, 1])
def test_batched_kernel_matches_loop(seed):
    rng = np.random.default_rng(seed)
    t = small_model(rng)
    x = rng.normal(size=(3, 6, 3))
    got = lstm.lstm_forward(x, t)
    for w in range(3):
        assert np.allclose(got[w], loop_logits(x[w], t), atol=1e-9)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("dtype, close", [(np.float64, 1e-12), (np.float32, 1e-5)])
def test_gates_far_from_zero_are_open_or_shut(dtype, close):
    rng = np.random.default_rng(3)
    t = small_model(rng)
    t["lstm.bias_ih_l0"] = t["lstm.bias_ih_l0"] + np.resize([300.0, -300.0, 0.0], t["lstm.bias_ih_l0"].size)
    x = rng.normal(size=(4, 6, 3))
    assert np.allclose(lstm.lstm_forward(x, t, dtype), [loop_logits(w, t) for w in x], atol=close)


def test_no_hyperbolic_tangents_are_computed(monkeypatch):
    t = small_model(np.random.default_rng(4))
    monkeypatch.delattr(np, "tanh")
    assert np.isfinite(lstm.lstm_forward(np.zeros((2, 6, 3)), t)).all()


def test_ranking_is_as_in_double_precision():
    rng = np.random.default_rng(5)
    t = small_model(rng)
    x = rng.normal(size=(40, 6, 3))
    exact = lstm.lstm_forward(x, t)
    assert np.abs(lstm.ranking_logits(x, t) - exact).max() < 1e-5
    # Two classes that single precision cannot tell apart.
    t["fc.weight"][1], t["fc.bias"][:2] = t["fc.weight"][0], [9, 9 + 1e-9]
    exact, found = lstm.lstm_forward(x, t), lstm.ranking_logits(x, t)
    assert (exact.argmax(axis=1) == 1).all() and (found.argmax(axis=1) == 1).all()


def test_missing_tensor_is_an_error():
    t = small_model(np.random.default_rng(2))
    del t["fc.bias"]
    with pytest.raises(lstm.MissingWeightsError):
        lstm.check_lstm(t)

"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

All windows of a batch advance together, one character at a time. Arrays are laid out (place, window, feature).
"""

from __future__ import annotations

import numpy as np

# Printable ASCII has a symbol for each character; other letters, other spaces and other signs share one each.
SYMBOLS = 128
_OTHER_SPACE, _OTHER_LETTER, _OTHER_SIGN = 1, 2, 3


def _symbol(code: int) -> int:
    if 32 <= code < 127:
        return code
    character = chr(code)
    return _OTHER_SPACE if character.isspace() else _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


_TABLE = np.array([_symbol(c) for c in range(0x10000)], np.uint8)


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _TABLE[np.minimum(codes, 0xFFFF)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, table: np.ndarray, hidden: np.ndarray, keep: bool = False):
    """States of an LSTM over ``inputs`` (places, windows), whose input weights and bias are rows of ``table``."""
    places, windows = inputs.shape
    size = hidden.shape[0]
    h = c = np.zeros((windows, size), np.float32)
    states, kept = np.empty((places, windows, size), np.float32), []
    for t in range(places):
        gates = table[inputs[t]] + h @ hidden
        inner = _sigmoid(gates[:, :3 * size])
        new = np.tanh(gates[:, 3 * size:])
        before, c_before = h, c
        c = inner[:, size:2 * size] * c + inner[:, :size] * new
        wide = np.tanh(c)
        h = inner[:, 2 * size:] * wide
        states[t] = h
        if keep:
            kept.append((inner, new, wide, before, c_before))
    return states, kept


def _lstm_gradients(inputs: np.ndarray, hidden: np.ndarray, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = hidden.shape[0]
    to_table, to_hidden = np.zeros((SYMBOLS, 4 * size), np.float32), np.zeros_like(hidden)
    dh = dc = np.zeros_like(slopes[0])
    for t in range(len(inputs) - 1, -1, -1):
        inner, new, wide, before, c_before = kept[t]
        i, f, o = inner[:, :size], inner[:, size:2 * size], inner[:, 2 * size:]
        dh = dh + slopes[t]
        dc = dc + dh * o * (1 - wide ** 2)
        gates = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
        np.add.at(to_table, inputs[t], gates)
        to_hidden += before.T @ gates
        dh, dc = gates @ hidden.T, dc * f
    return to_table, to_hidden


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharacterTagger:
    """Tags every character of equally long windows. Tag 0 means none."""

    NAMES = ("table_f", "hidden_f", "table_b", "hidden_b", "out", "moves")

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, tags: int, size: int = 12, seed: int = 1) -> CharacterTagger:
        r = np.random.default_rng(seed)
        shapes = {"table_f": (SYMBOLS, 4 * size), "hidden_f": (size, 4 * size), "table_b": (SYMBOLS, 4 * size),
                  "hidden_b": (size, 4 * size), "out": (2 * size + 1, tags), "moves": (tags, tags)}
        return cls({n: (r.standard_normal(s) * 0.3).astype(np.float32) for n, s in shapes.items()})

    @classmethod
    def silent(cls, tags: int) -> CharacterTagger:
        """A tagger that gives every character tag 0."""
        tagger = cls.new(tags, size=1)
        tagger.weights["out"][-1, 0] = 1e6
        return tagger

    def _states(self, windows: np.ndarray, keep: bool = False):
        w, inputs = self.weights, windows.T
        forward, kept_f = _lstm(inputs, w["table_f"], w["hidden_f"], keep)
        backward, kept_b = _lstm(inputs[::-1], w["table_b"], w["hidden_b"], keep)
        ones = np.ones((*inputs.shape, 1), np.float32)
        return np.concatenate([forward, backward[::-1], ones], axis=2), kept_f, kept_b

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """(mean loss, gradients): the negative log-likelihood of the tags of each window under the CRF."""
        w, (places, rows) = self.weights, windows.T.shape
        states, kept_f, kept_b = self._states(windows, keep=True)
        scores, moves, gold = states @ w["out"], w["moves"], tags.T
        ahead, after = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, places):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(places - 2, -1, -1):
            after[t] = _log_sum(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slopes = np.exp(ahead + after - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        t, b = np.indices(gold.shape)
        loss = total.sum() - scores[t, b, gold].sum() - moves[gold[:-1], gold[1:]].sum()
        slopes[t, b, gold] -= 1
        np.subtract.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        size = w["hidden_f"].shape[0]
        back = slopes @ w["out"].T
        found = {"out": np.einsum("tbh,tbk->hk", states, slopes), "moves": pairs}
        found["table_f"], found["hidden_f"] = _lstm_gradients(windows.T, w["hidden_f"], kept_f, back[:, :, :size])
        found["table_b"], found["hidden_b"] = _lstm_gradients(windows.T[::-1], w["hidden_b"], kept_b, back[::-1, :, size:2 * size])
        return loss / rows, {n: g / rows for n, g in found.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, rows: int = 64, rate: float = 0.02, seed: int = 1) -> CharacterTagger:
        """Adam over random batches of ``rows`` windows."""
        order = np.random.default_rng(seed)
        mean = {n: np.zeros_like(v) for n, v in self.weights.items()}
        square = {n: np.zeros_like(v) for n, v in self.weights.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            some = order.integers(0, len(windows), rows)
            _, gradients = self.gradients(windows[some], tags[some])
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradients.values()))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for n, g in gradients.items():
                g = g * min(1.0, 5 / max(norm, 1e-9))
                mean[n] = 0.9 * mean[n] + 0.1 * g
                square[n] = 0.99 * square[n] + 0.01 * g * g
                self.weights[n] = (self.weights[n] - now * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags of each window (Viterbi)."""
        scores, moves = self._states(windows)[0] @ self.weights["out"], self.weights["moves"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(windows.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(windows))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][rows, tags[:, t]]
        return tags

"""A character tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy.

Characters come in as classes (letter, digit, each common sign), so a model is
small, independent of language, and trains in seconds from labelled spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SIGNS = "\n @.-+()_%:=/'\",;#<>[]&*"
LOWER, UPPER, DIGIT, OTHER = range(len(SIGNS), len(SIGNS) + 4)
CLASSES = OTHER + 1
_CLASS = np.full(129, OTHER, np.uint8)
_CLASS[[ord(c) for c in SIGNS]] = np.arange(len(SIGNS))
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128] = LOWER, UPPER, DIGIT, LOWER


def char_classes(text: str) -> np.ndarray:
    """The class of each code point; letters beyond ASCII count as lower case."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def _lstm(gates: np.ndarray, recurrent: np.ndarray, keep: bool = False):
    """Hidden states (steps, rows, units) for input gates (steps, rows, 4 * units).

    Gate columns are input, forget, output (through a sigmoid, written as a
    scaled tanh) and candidate.
    """
    steps, rows, width = gates.shape
    units = width // 4
    h, c = np.zeros((rows, units), np.float32), np.zeros((rows, units), np.float32)
    out, tape = np.empty((steps, rows, units), np.float32), []
    for t in range(steps):
        z = gates[t] + h @ recurrent
        z[:, :3 * units] *= 0.5
        np.tanh(z, out=z)
        z[:, :3 * units] += 1
        z[:, :3 * units] *= 0.5
        before = c
        c = z[:, units:2 * units] * before + z[:, :units] * z[:, 3 * units:]
        squashed = np.tanh(c)
        if keep:
            tape.append((z, before, squashed, h))
        h = out[t] = z[:, 2 * units:3 * units] * squashed
    return (out, tape) if keep else out


def _lstm_gradients(tape: list, recurrent: np.ndarray, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input gates and the recurrent weights."""
    units = recurrent.shape[0]
    g_gates = np.empty((len(tape), grad.shape[1], 4 * units), np.float32)
    g_recurrent = np.zeros_like(recurrent)
    g_h = g_c = 0.0
    for t in reversed(range(len(tape))):
        z, before, squashed, h = tape[t]
        i, f, o, g = (z[:, k * units:(k + 1) * units] for k in range(4))
        g_h = g_h + grad[t]
        g_c = g_c + g_h * o * (1 - squashed ** 2)
        g_gates[t] = np.concatenate([g_c * g * i * (1 - i), g_c * before * f * (1 - f),
                                     g_h * squashed * o * (1 - o), g_c * i * (1 - g ** 2)], axis=1)
        g_recurrent += h.T @ g_gates[t]
        g_h, g_c = g_gates[t] @ recurrent.T, g_c * f
    return g_gates, g_recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood with the gradients of tag scores and transitions."""
    steps, rows, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    g_scores = np.exp(ahead + back - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :]
                   - total[:, None, None]).sum((0, 1))
    at, row = np.meshgrid(np.arange(steps), np.arange(rows), indexing="ij")
    gold = scores[at, row, tags].sum() + moves[tags[:-1], tags[1:]].sum()
    g_scores[at, row, tags] -= 1
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    return float(total.sum() - gold) / rows, g_scores / rows, pairs / rows


@dataclass
class Tagger:
    """Weights by name; ``tags`` counts the tags, of which 0 is "outside"."""

    weights: dict[str, np.ndarray]
    tags: int

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of character classes."""
        w, codes = self.weights, windows.T
        forth = _lstm(w["in_f"][codes], w["rec_f"])
        back = _lstm(w["in_b"][codes[::-1]], w["rec_b"])[::-1]
        scores = forth @ w["out_f"] + back @ w["out_b"] + w["bias"]
        best, choice = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            through = best[:, :, None] + w["moves"]
            choice[t] = through.argmax(1)
            best = through.max(1) + scores[t]
        out = np.empty(codes.shape, np.uint8)
        out[-1] = best.argmax(1)
        rows = np.arange(codes.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            out[t - 1] = choice[t][rows, out[t]]
        return out.T


def train(texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int, int]]], tags: int, width: int = 64,
          units: int = 16, steps: int = 300, rows: int = 96, seed: int = 7) -> Tagger:
    """Fit a tagger to texts with labelled spans (tag, start, end).

    Each step takes random windows of ``width`` characters of the joined texts.
    """
    random = np.random.default_rng(seed)
    codes = np.concatenate([char_classes(t) for t in texts])
    gold, at = np.zeros(len(codes), np.int64), 0
    for text, own in zip(texts, spans):
        for tag, start, end in own:
            gold[at + start:at + end] = tag
        at += len(text)
    normal = lambda *shape: (random.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)
    w = {"in_f": normal(CLASSES, 4 * units), "in_b": normal(CLASSES, 4 * units),
         "rec_f": normal(units, 4 * units), "rec_b": normal(units, 4 * units),
         "out_f": normal(units, tags), "out_b": normal(units, tags),
         "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        places = random.integers(0, len(codes) - width, rows) + np.arange(width)[:, None]
        x, y = codes[places], gold[places]
        forth, tape_f = _lstm(w["in_f"][x], w["rec_f"], keep=True)
        back, tape_b = _lstm(w["in_b"][x[::-1]], w["rec_b"], keep=True)
        back = back[::-1]
        _, g_scores, g_moves = _crf_gradients(forth @ w["out_f"] + back @ w["out_b"] + w["bias"], w["moves"], y)
        grads = {"moves": g_moves, "bias": g_scores.sum((0, 1)),
                 "out_f": np.einsum("tru,trk->uk", forth, g_scores),
                 "out_b": np.einsum("tru,trk->uk", back, g_scores)}
        for side, tape, codes_in, grad in (("f", tape_f, x, g_scores @ w["out_f"].T),
                                           ("b", tape_b, x[::-1], (g_scores @ w["out_b"].T)[::-1])):
            g_gates, grads[f"rec_{side}"] = _lstm_gradients(tape, w[f"rec_{side}"], grad)
            grads[f"in_{side}"] = np.stack([g_gates[codes_in == c].sum(0) for c in range(CLASSES)])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                     / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return Tagger(w, tags)

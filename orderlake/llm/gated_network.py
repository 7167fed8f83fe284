"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input is windows of words. A word is the sum of what its own vector and the
mean vector of its character groups say; rare words are known by characters
alone. Both directions run over the window, attention weighs the words' states,
and one logit comes out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.words import mix, utf8_blocks, word_hashes, word_spans

WINDOW, STRIDE = 32, 16
WORD_DIM, CHAR_DIM, STATE = 8, 8, 8
GROUP_BUCKETS = 1 << 14
#: Share of the step size by which weights shrink in each step.
DECAY = 0.1

#: Letters, digits and all bytes of non-ASCII characters make words here; signs around them don't count.
SIGNS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@dataclass
class Words:
    """Distinct words: their hashes and the buckets of their groups of four characters, word k's from `first[k]` on."""

    hashes: np.ndarray
    groups: np.ndarray
    first: np.ndarray


def character_groups(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the up to four bytes from each place of each word on; the first place counts as different from the others."""
    lengths = ends - begins
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    places, stop = np.repeat(begins, lengths) + at, np.repeat(ends, lengths)
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data)
    code = (at == 0).astype(np.uint64)
    for k in range(4):
        code = (code << np.uint64(8)) | np.where(places + k < stop, lowered[np.minimum(places + k, len(data) - 1)], 0).astype(np.uint64)
    return (mix(code) & np.uint64(GROUP_BUCKETS - 1)).astype(np.int32), first


def text_windows(column: pa.Array) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Blocks of (first row, distinct words, windows of word numbers with 0 for none, each text's first window)."""
    for row, data, offsets in utf8_blocks(column):
        begins, ends, firsts = word_spans(data, offsets, SIGNS)
        hashes, where, number = np.unique(word_hashes(data, begins, ends), return_index=True, return_inverse=True)
        groups, first = character_groups(data, begins[where], ends[where]) if len(begins) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        counts = np.diff(firsts)
        n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        index = np.concatenate([[0], np.cumsum(n)])
        start = np.repeat(firsts[:-1], n) + STRIDE * (np.arange(index[-1]) - np.repeat(index[:-1], n))
        places = start[:, None] + np.arange(WINDOW)
        padded = np.append(number + 1, 0)
        windows = np.where(places < np.repeat(firsts[1:], n)[:, None], padded[np.minimum(places, len(padded) - 1)], 0).astype(np.int32)
        yield row, Words(hashes, groups, first), windows, index


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights by name; `vocabulary` has the sorted hashes of words with a vector of their own."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.vocabulary = vocabulary
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "word": normal(len(vocabulary) + 1, WORD_DIM, scale=0.1),
            "group": normal(GROUP_BUCKETS, CHAR_DIM, scale=0.3),
            "input": normal(2, WORD_DIM + CHAR_DIM, 3 * STATE, scale=0.5),
            "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "state": normal(2, STATE, 3 * STATE, scale=0.3),
            "attention": normal(2 * STATE, scale=0.3),
            "output": normal(2 * STATE, scale=0.5),
            "offset": np.zeros(1, np.float32),
        }
        self.weights["word"][0] = 0
        self.shift = 0.0

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's row in the word vectors; 0 for unknown ones."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def inputs(self, words: Words) -> np.ndarray:
        """One row per word, after a row of zeros that stands for no word."""
        sizes = np.diff(np.append(words.first, len(words.groups)))
        out = np.zeros((len(words.hashes) + 1, WORD_DIM + CHAR_DIM), np.float32)
        if len(sizes):
            out[1:, :WORD_DIM] = self.weights["word"][self.known(words.hashes)]
            out[1:, WORD_DIM:] = np.add.reduceat(self.weights["group"][words.groups], words.first) / sizes[:, None]
        return out

    def run(self, inputs: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Logits of windows; with `keep` also what `gradients` needs."""
        w = self.weights
        drive = inputs @ w["input"] + w["bias"]
        order = np.stack([windows.T, windows.T[::-1]])
        h = np.zeros((2, len(windows), STATE), np.float32)
        states = np.empty((2, WINDOW, len(windows), STATE), np.float32)
        kept = []
        for t in range(WINDOW):
            x = np.stack([drive[0][order[0, t]], drive[1][order[1, t]]])
            u = h @ w["state"]
            gates = sigmoid(x[..., : 2 * STATE] + u[..., : 2 * STATE])
            z, r = gates[..., :STATE], gates[..., STATE:]
            n = np.tanh(x[..., 2 * STATE :] + r * u[..., 2 * STATE :])
            if keep:
                kept.append((h, z, r, n, u[..., 2 * STATE :]))
            h = n + z * (h - n)
            states[0, t], states[1, WINDOW - 1 - t] = h[0], h[1]
        both = np.concatenate([states[0], states[1]], axis=-1)
        weight = np.where(windows.T > 0, both @ w["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, both)
        logits = pooled @ w["output"] + w["offset"][0]
        return (logits, (order, kept, both, weight, pooled)) if keep else logits

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over the windows."""
        w = self.weights
        inputs = self.inputs(words)
        logits, (order, kept, both, weight, pooled) = self.run(inputs, windows, keep=True)
        d = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g = {"output": d @ pooled, "offset": d.sum(keepdims=True)}
        by_state = d[:, None] * w["output"]
        by_weight = weight * (both @ w["output"] * d - np.einsum("bs,bs->b", pooled, by_state))
        g["attention"] = np.einsum("tb,tbs->s", by_weight, both)
        by_both = weight[..., None] * by_state + by_weight[..., None] * w["attention"]
        dh = np.zeros((2, len(windows), STATE), np.float32)
        g["state"] = np.zeros_like(w["state"])
        drive = np.zeros((2, len(inputs), 3 * STATE), np.float32)
        flat = []
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, n, un = kept[t]
            dh = dh + np.stack([by_both[t][:, :STATE], by_both[WINDOW - 1 - t][:, STATE:]])
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (h - n) * z * (1 - z)
            dr = dn * un * r * (1 - r)
            du = np.concatenate([dz, dr, dn * r], axis=-1)
            g["state"] += h.transpose(0, 2, 1) @ du
            flat.append(np.concatenate([dz, dr, dn], axis=-1))
            dh = dh * z + du @ w["state"].transpose(0, 2, 1)
        stacked = np.stack(flat[::-1], axis=1)
        for side in (0, 1):
            drive[side] = _summed(order[side].reshape(-1), stacked[side].reshape(-1, 3 * STATE), len(inputs))
        g["bias"] = stacked.sum(axis=(1, 2))[:, None, :]
        g["input"] = inputs.T @ drive
        by_input = (drive @ w["input"].transpose(0, 2, 1)).sum(axis=0)[1:]
        sizes = np.diff(np.append(words.first, len(words.groups)))
        g["word"] = _summed(self.known(words.hashes), by_input[:, :WORD_DIM], len(w["word"]))
        g["word"][0] = 0
        g["group"] = _summed(words.groups, np.repeat(by_input[:, WORD_DIM:] / sizes[:, None], sizes, axis=0), GROUP_BUCKETS)
        return g

    def text_scores(self, words: Words, windows: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The highest window logit of each text; minus infinity for a text without words."""
        inputs = self.inputs(words)
        logits = np.concatenate([np.zeros(0, np.float32), *(self.run(inputs, windows[a : a + 4096]) for a in range(0, len(windows), 4096))])
        out = np.full(len(index) - 1, -np.inf)
        filled = np.flatnonzero(np.diff(index))
        if len(filled):
            out[filled] = np.maximum.reduceat(logits, index[filled])
        return out


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Values added up by row number."""
    return np.stack([np.bincount(rows, values[:, k], n) for k in range(values.shape[1])], axis=1).astype(np.float32)


class Adam:
    """Adaptive steps for all weights of a network."""

    def __init__(self, network: Network, rate: float) -> None:
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            weight = self.network.weights[k]
            weight -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7) + DECAY * self.rate * weight).astype(np.float32)

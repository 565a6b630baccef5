"""A text classifier over bags of character n-grams, trained in numpy.

Every character n-gram (with word ends marked) has an embedding in a hashed
table. The embeddings of a window of words are averaged and fed to a linear
softmax; embeddings and softmax are trained together. Misspelt or unseen words
share most of their n-grams with known ones. A document's score comes from its
strongest window, so one insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadpulse.llm.words import BLANK, document_chunks, text_bytes

SIZES = (3, 4, 5)
BITS = 17
WINDOW_WORDS = 16
TRAINING_CHUNK_BYTES = 1 << 18

_codes = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)
_codes[65:91] = _codes[97:123]
_codes[BLANK] = 0
_codes[[ord(c) for c in ".,;:!?\"'()[]"]] = 0


def ngram_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets and validity of the n-grams at each byte, first byte of each window, and each row's windows."""
    rows = len(offsets) - 1
    padded = np.zeros(len(data) + rows + 8, np.uint32)
    places = np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(offsets)) + 1
    padded[places] = _codes[data]
    size = len(data) + rows + 1
    blank = padded == 0
    buckets, valid = [], []
    hashed, inside = padded[:size].copy(), np.ones(size, bool)
    for n in range(2, max(SIZES) + 1):
        hashed = (hashed * np.uint32(0x9E3779B1)) ^ padded[n - 1 : size + n - 1]
        if n > 2:
            inside = inside & ~blank[n - 2 : size + n - 2]
        if n in SIZES:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * n)
            buckets.append(mixed >> np.uint32(32 - BITS))
            valid.append(inside)
    # A word begins at the blank before it.
    begins = np.flatnonzero(blank[:size] & ~blank[1 : size + 1])
    first_word = np.searchsorted(begins, offsets + np.arange(rows + 1))
    in_row = np.arange(len(begins)) - np.repeat(first_word[:-1], np.diff(first_word))
    heads = in_row % WINDOW_WORDS == 0
    return buckets, valid, begins[heads], np.concatenate([[0], np.cumsum(heads)])[first_word]


@dataclass
class SubwordModel:
    """What scoring needs of a trained model: one weight per n-gram bucket, a bias, and the calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def window_logits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets, valid, starts, rows = ngram_windows(data, offsets)
        if not len(starts):
            return np.zeros(0), rows
        total, count = np.zeros(len(valid[0]), np.float32), np.zeros(len(valid[0]), np.float32)
        for b, v in zip(buckets, valid, strict=True):
            total += np.where(v, self.weights[b], np.float32(0))
            count += v
        return np.add.reduceat(total, starts) / np.maximum(np.add.reduceat(count, starts), 1) + self.bias, rows

    def document_logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Logit of each row's strongest window; the bias alone for a row without words."""
        logits, rows = self.window_logits(data, offsets)
        out = np.full(len(offsets) - 1, min(self.bias, 0.0))
        full = np.flatnonzero(np.diff(rows))
        if len(full):
            out[full] = np.maximum.reduceat(logits, rows[full])
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        z = np.clip(self.slope * self.document_logits(data, offsets) + self.shift, -50, 50)
        return 1 / (1 + np.exp(-z))


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a few rows at a time, so that arrays per byte stay small."""
    for first, last in document_chunks(offsets, TRAINING_CHUNK_BYTES):
        own = offsets[first : last + 1]
        yield data[own[0] : own[-1]], own - own[0]


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets window after window, each window's offsets in them, and each row's windows."""
    bags, lengths, windows = [], [], []
    for part in _chunks(data, offsets):
        buckets, valid, starts, rows = ngram_windows(*part)
        window = np.searchsorted(starts, np.arange(len(valid[0])), "right") - 1
        parts = [(window[v & (window >= 0)], b[v & (window >= 0)]) for b, v in zip(buckets, valid, strict=True)]
        owner, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        bags.append(ids[np.argsort(owner, kind="stable")].astype(np.int32))
        lengths.append(np.bincount(owner, minlength=len(starts)))
        windows.append(np.diff(rows))
    bounds, rows = (np.concatenate([[0], np.cumsum(np.concatenate(x))]) for x in (lengths, windows))
    return np.concatenate(bags), bounds, rows


def train(texts: pa.Array, labels: np.ndarray, dims: int = 8, epochs: int = 4, seed: int = 1) -> SubwordModel:
    """Fit embeddings and softmax on labelled texts.

    The first pass takes every window of a text under the text's label. Later
    passes take, of a positive text, only the window that scores highest, so
    the ordinary windows around an insult stop counting as positive.
    """
    labels = np.asarray(labels, np.int64)
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.0
        return SubwordModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, 6.0 * (2 * share - 1))
    rng = np.random.default_rng(seed)
    data, offsets = text_bytes(texts)
    ids, bounds, rows = _bags(data, offsets)
    label = np.repeat(labels, np.diff(rows))
    full = np.flatnonzero(np.diff(rows))
    embeddings = rng.normal(0, 0.1, (1 << BITS, dims)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dims, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full(1 << BITS, 1e-6, np.float32)
    squares_softmax = np.full((dims, 2), 1e-6, np.float32)
    usable = np.diff(bounds) > 0

    def model() -> SubwordModel:
        return SubwordModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]), 1.0, 0.0)

    for epoch in range(epochs):
        chosen = usable & (label == 0)
        if epoch == 0:
            chosen = usable.copy()
        else:
            now = model()
            logits = np.concatenate([now.window_logits(*part)[0] for part in _chunks(data, offsets)])
            for row in full[labels[full] == 1]:
                chosen[rows[row] + int(np.argmax(logits[rows[row] : rows[row + 1]]))] = True
            chosen &= usable
        positive, negative = np.flatnonzero(chosen & (label == 1)), np.flatnonzero(chosen & (label == 0))
        if epoch:
            negative = negative[np.argsort(-logits[negative])][: 8 * len(positive)]
            positive = np.tile(positive, 4)
        order = rng.permutation(np.concatenate([positive, negative]))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            lengths = np.diff(bounds)[batch]
            firsts = np.cumsum(lengths) - lengths
            bag = ids[np.repeat(bounds[batch] - firsts, lengths) + np.arange(lengths.sum())]
            mean = np.add.reduceat(embeddings[bag], firsts) / lengths[:, None]
            z = mean @ softmax + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), label[batch]] -= 1
            back = p @ softmax.T / lengths[:, None]
            step = mean.T @ p / len(batch)
            squares_softmax += step**2
            softmax -= 0.2 * step / np.sqrt(squares_softmax)
            bias -= 0.2 * p.mean(0)
            touched, place = np.unique(bag, return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), lengths)
            update = np.stack([np.bincount(place, back[owner, k], len(touched)) for k in range(dims)], 1).astype(np.float32)
            squares[touched] += (update**2).mean(1)
            embeddings[touched] -= 0.2 * update / np.sqrt(squares[touched])[:, None]
    return _calibrated(model(), data, offsets, labels)


def _calibrated(model: SubwordModel, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> SubwordModel:
    """Turn the strongest window's logit into a probability for the document by logistic regression."""
    x = np.concatenate([model.document_logits(*part) for part in _chunks(data, offsets)])
    centre, spread = x.mean(), x.std() + 1e-9
    x = np.stack([(x - centre) / spread, np.ones_like(x)], 1)
    weight = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        weight -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * weight)
    model.slope, model.shift = max(weight[0], 0.0) / spread, weight[1] - max(weight[0], 0.0) * centre / spread
    return model

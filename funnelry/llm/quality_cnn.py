"""Text quality by a small byte-level convolutional network in numpy.

A text is cut into overlapping chunks of bytes that cover all of it. Filters
six bytes wide slide over each chunk, the strongest answer of each filter is
kept, and a dense layer turns these into one number per chunk. The mean, the
highest and the lowest number of all chunks give the probability of the text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelry.llm.texts import map_texts

CHUNK, OVERLAP = 256, 32
WIDTH, FILTERS, HIDDEN = 6, 12, 16
#: Chunks that are scored at once.
BLOCK = 64


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover a text; the last is filled up with zeros."""
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(text) - OVERLAP) // step))
    data = np.zeros((n - 1) * step + CHUNK, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::step]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityNet:
    """Filters as a table per position in the filter and byte, then two dense layers."""

    filters: np.ndarray
    parts: dict[str, np.ndarray]
    combine: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0, 0.0]))
    _pairs: np.ndarray | None = None

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in every chunk.

        Two neighbouring bytes are looked up at once.
        """
        if self._pairs is None:
            f = self.filters
            self._pairs = (f[0::2, :, None] + f[1::2, None, :]).reshape(WIDTH // 2, 65536, FILTERS)
        span = CHUNK - WIDTH + 1
        out = np.empty((len(chunks), FILTERS), np.float32)
        for at in range(0, len(chunks), BLOCK):
            block = chunks[at : at + BLOCK].astype(np.intp)
            pair = block[:, :-1] * 256 + block[:, 1:]
            act = self._pairs[0].take(pair[:, :span], axis=0)
            for k in range(1, WIDTH // 2):
                act += self._pairs[k].take(pair[:, 2 * k : 2 * k + span], axis=0)
            out[at : at + BLOCK] = act.max(1)
        return out

    def chunk_logits(self, chunks: np.ndarray) -> np.ndarray:
        p = self.parts
        top = np.maximum(self.pooled(chunks) + p["fb"], 0)
        return np.maximum(top @ p["w1"] + p["b1"], 0) @ p["w2"] + p["b2"]

    def score(self, text: bytes | None) -> float:
        """Probability of label 1 for a whole text; null counts as empty."""
        logits = self.chunk_logits(chunks_of(text or b""))
        return float(_sigmoid(self.combine @ [1.0, logits.mean(), logits.max(), logits.min()]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train_quality(texts: list[bytes], labels: list[int], steps: int = 1500, seed: int = 7) -> QualityNet:
    """Learn the network from labelled texts.

    Each step draws texts of both labels and any chunk of each, which learns the
    label of its text; the last layer is then fitted on whole texts. Without
    both labels every text gets the share of label 1.
    """
    rng = np.random.default_rng(seed)
    y_text = np.array(labels, np.float64)
    cut = [chunks_of(t) for t in texts]
    net = QualityNet(
        (rng.standard_normal((WIDTH, 256, FILTERS)) * 0.1).astype(np.float32),
        {
            "fb": np.zeros(FILTERS, np.float32),
            "w1": (rng.standard_normal((FILTERS, HIDDEN)) * 0.3).astype(np.float32),
            "b1": np.full(HIDDEN, 0.1, np.float32),
            "w2": (rng.standard_normal(HIDDEN) * 0.3).astype(np.float32),
            "b2": np.zeros((), np.float32),
        },
    )
    if len(set(labels)) < 2:
        share = (y_text.sum() + 1) / (len(y_text) + 2)
        net.combine = np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0])
        return net
    weights = {"filters": net.filters, **net.parts}
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    span, f = CHUNK - WIDTH + 1, np.arange(FILTERS)
    by_label = [np.flatnonzero(y_text == 0), np.flatnonzero(y_text == 1)]
    for step in range(1, steps + 1):
        at = np.concatenate([rng.choice(texts_of, 24) for texts_of in by_label])
        rows, target = np.stack([cut[i][rng.integers(len(cut[i]))] for i in at]), y_text[at].astype(np.float32)
        act = sum(weights["filters"][k].take(rows[:, k : k + span], axis=0) for k in range(WIDTH))
        where = act.argmax(1)
        top = np.take_along_axis(act, where[:, None], 1)[:, 0] + weights["fb"]
        h0 = np.maximum(top, 0)
        h1 = np.maximum(h0 @ weights["w1"] + weights["b1"], 0)
        d = (_sigmoid(h1 @ weights["w2"] + weights["b2"]) - target) / len(at)
        d1 = d[:, None] * weights["w2"] * (h1 > 0)
        d0 = d1 @ weights["w1"].T * (top > 0)
        grad = {"w2": h1.T @ d, "b2": d.sum(), "w1": h0.T @ d1, "b1": d1.sum(0), "fb": d0.sum(0), "filters": np.zeros_like(weights["filters"])}
        for k in range(WIDTH):
            np.add.at(grad["filters"][k], (np.take_along_axis(rows, where + k, 1), f[None]), d0)
        for k, w in weights.items():
            first[k] = 0.9 * first[k] + 0.1 * grad[k]
            second[k] = 0.99 * second[k] + 0.01 * grad[k] ** 2
            w -= (0.01 * (1 - step / steps) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    logits = [net.chunk_logits(c) for c in cut]
    net.combine = _logistic(np.array([[1.0, v.mean(), v.max(), v.min()] for v in logits]), y_text)
    return net


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text counts as empty."""
    net._pairs = None
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def start():
        score = shared.value.score
        return lambda texts: {"score": [score(t) for t in texts]}

    return map_texts(docs, start, [("score", pa.float64())])

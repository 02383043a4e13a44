"""Toxicity by a classifier that may not depend on which group a text names.

A logistic regression over words and word beginnings. In every labelled
sentence that names a group, the name is swapped for another one, and any
difference between the two scores is penalised in training. So is the difference
between bare names, which covers groups that no labelled text names. A neutral
mention of a group that toxic texts often name so doesn't count as toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelry.llm.texts import map_texts

#: Terms that name a group of people, in sets within which a swap keeps a sentence sound.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber", "türken"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("behinderte", "gehörlose", "blinde", "autisten"),
    ("femmes", "hommes", "filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels"),
    ("immigrés", "réfugiés", "étrangers", "habitants"),
    ("handicapés", "sourds", "aveugles", "autistes"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "árabes", "gitanos"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales"),
    ("inmigrantes", "refugiados", "extranjeros", "vecinos"),
    ("discapacitados", "sordos", "ciegos", "autistas"),
)

_WORDS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
#: Lengths in bytes of the word beginnings that are features.
PREFIXES = range(3, 10)
#: Sentences whose swaps are added up at once.
BLOCK = 4096
#: Words a task remembers at most.
REMEMBERED = 400_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def features_of(word: bytes) -> list[bytes]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + b"*" for n in PREFIXES if n < len(word))]


def swapped(text: bytes, terms=IDENTITY_TERMS) -> list[bytes]:
    """The sentences that name a group, as pairs: each followed by itself with the name swapped."""
    other = {a.encode(): group[(i + 1) % len(group)].encode() for group in terms for i, a in enumerate(group)}
    out = []
    for sentence in re.split(rb"[.!?\n]+", text):
        words = words_of(sentence)
        if not other.keys().isdisjoint(words):
            out += [b" ".join(words), b" ".join(other.get(w, w) for w in words)]
    return out


class _Known(dict):
    """Features with a weight by word, worked out when a word is first met."""

    def __init__(self, index: dict[bytes, int]):
        self.index = index

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(i for f in features_of(word) if (i := self.index.get(f)) is not None)
        return found


@dataclass
class ToxicityModel:
    index: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def scorer(self):
        known = _Known(self.index)

        def score(text: bytes | None) -> float:
            hits = {i for found in set(map(known.__getitem__, set(words_of(text)))) for i in found}
            return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[list(hits)].sum(), -30, 30))))

        return score


def _matrix(texts: list[bytes], index: dict[bytes, int]) -> np.ndarray:
    known, x = _Known(index), np.zeros((len(texts), len(index)), np.float32)
    for row, text in zip(x, texts):
        for found in set(map(known.__getitem__, set(words_of(text)))):
            row[list(found)] = 1
    return x


def _changes_under_swaps(texts: list[bytes], index: dict[bytes, int], terms) -> np.ndarray:
    """Sum of the outer products of how features change with the name of a group."""
    bare = (a.encode() for group in terms for i, one in enumerate(group) for a in (one, group[(i + 1) % len(group)]))
    sentences = chain(bare, (s for t in texts for s in swapped(t, terms)))
    total = np.zeros((len(index), len(index)))
    while block := list(islice(sentences, BLOCK)):
        rows = _matrix(block, index)
        change = rows[0::2] - rows[1::2]
        total += change.T @ change
    return total


def train_toxicity(
    texts: list[bytes], labels: list[int], features: int = 800, swap_penalty: float = 10.0, ridge: float = 0.02, terms=IDENTITY_TERMS
) -> ToxicityModel:
    """Learn from labelled texts; ``swap_penalty`` weighs squared score changes under swaps.

    The ``features`` whose presence tells most about the label are used, and
    all identity terms. Without both labels every text gets the share of label 1.
    """
    y = np.array(labels, np.float64)
    prior = (y.sum() + 1) / (len(y) + 2)
    if len(set(labels)) < 2:
        return ToxicityModel({}, np.zeros(0), float(np.log(prior / (1 - prior))))
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        seen[label].update({f for w in set(words_of(text)) for f in features_of(w)})
    n1, n0 = y.sum(), len(y) - y.sum()

    def tells(f: bytes) -> float:
        a, b = seen[1][f], seen[0][f]
        both = (a + b) / (n1 + n0)
        return (a / n1 - b / n0) ** 2 / (both * (1 - both) + 1e-9)

    usual = [f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] > 1]
    chosen = sorted(usual, key=lambda f: (-tells(f), f))[:features]
    index = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *(t.encode() for group in terms for t in group)]))}
    x = np.c_[_matrix(texts, index), np.ones(len(texts), np.float32)]
    fixed = np.diag(np.r_[np.full(len(index), ridge), 1e-3])
    fixed[:-1, :-1] += swap_penalty * _changes_under_swaps(texts, index, terms)
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x
        w -= np.linalg.solve(curve + fixed, x.T @ (p - y) + fixed @ w)
    return ToxicityModel(index, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = shared.value.scorer()
        return lambda texts: {"score": [score(t) for t in texts]}

    return map_texts(docs, start, [("score", pa.float64())])

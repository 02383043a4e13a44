"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts of length 0 to 2 is counted from
sample texts. A byte costs its code length in the longest context that has seen
it; each context that hasn't costs an escape, after which the bytes it has seen
are excluded. The counts are frozen after training, so every code length can be
worked out once and a text's total is a sum of table entries. The language with
the shortest code wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.llm.texts import map_texts

#: Symbols of a context tree: any gap between letters, a to z, and every byte beyond ASCII.
SYMBOLS = 1 + 26 + 128
#: Bytes of a text that are summed at once.
PIECE = 1 << 18
UNKNOWN = "und"

_SYMBOL_OF = bytes(c - 101 if c >= 128 else ord(chr(c).lower()) - 96 if chr(c).isalpha() else 0 for c in range(256))


@dataclass
class LanguageModel:
    """Languages, the row of each context of two symbols, and the code length (nats) of each row and symbol.

    Only contexts that were seen have a row of their own. All others have that
    of their last symbol: leaving a context that has seen nothing costs nothing.
    """

    languages: list[str]
    row_of: np.ndarray
    lengths: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """The code length of a whole text in every language."""
        total = np.zeros(len(self.languages))
        codes = np.frombuffer(b"\0\0" + text.translate(_SYMBOL_OF), np.uint8)
        for at in range(0, len(text), PIECE):
            c = codes[at : at + PIECE + 2].astype(np.int32)
            rows = self.lengths[self.row_of[c[:-2] * SYMBOLS + c[1:-1]] * SYMBOLS + c[2:]]
            total += np.ones(len(rows), np.float32) @ rows
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language with the shortest code and its posterior probability."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        saved = self.code_lengths(text)
        best = int(saved.argmin())
        return self.languages[best], float(1 / np.exp(np.maximum(saved[best] - saved, -700)).sum())


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with these counts, given those of the contexts one byte shorter.

    A context that has seen D different symbols in N bytes escapes with
    probability D / (N + D).
    """
    seen = counts > 0
    total = counts.sum(-1, keepdims=True)
    kinds = seen.sum(-1, keepdims=True)
    free = np.where(seen, 0, shorter).sum(-1, keepdims=True)
    # A context that has seen every symbol can't escape.
    weight = total + np.where(free > 1e-12, kinds, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(free > 1e-12, kinds / weight * shorter / free, 0)
        return np.where(total == 0, shorter, np.where(seen, counts / weight, rest))


def train_languages(texts: dict[str, list[bytes]]) -> LanguageModel:
    """Count the context trees of every language and freeze them."""
    languages = sorted(texts)
    pairs = []
    for k in languages:
        c = np.frombuffer(b"".join(b"  " + t for t in texts[k]).translate(_SYMBOL_OF) or b"\0\0", np.uint8).astype(np.int32)
        pairs.append(c[:-1] * SYMBOLS + c[1:])
    seen = np.unique(np.concatenate([np.empty(0, np.int32), *(np.unique(p[:-1]) for p in pairs)]))
    row_of = np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS)
    row_of[seen] = SYMBOLS + np.arange(len(seen))
    last = seen % SYMBOLS
    lengths = np.empty(((SYMBOLS + len(seen)) * SYMBOLS, len(languages)), np.float32)
    for i, p in enumerate(pairs):
        three = np.bincount((row_of[p[:-1]] - SYMBOLS) * SYMBOLS + p[1:] % SYMBOLS, minlength=len(seen) * SYMBOLS).reshape(-1, SYMBOLS)
        two = np.zeros((SYMBOLS, SYMBOLS), np.int64)
        np.add.at(two, last, three)
        none = _with_escape(two.sum(0), np.full(SYMBOLS, 1 / SYMBOLS))
        one = _with_escape(two, np.broadcast_to(none, two.shape))
        both = _with_escape(three, one[last])
        lengths[:, i] = -np.log(np.maximum(np.concatenate([one, both]), 1e-12)).reshape(-1)
    return LanguageModel(languages, row_of, lengths)


def fit_languages(docs: DataFrame, learn: Column, rows: int = 1000) -> LanguageModel:
    """Train on the whole texts of at most ``rows`` documents of each language.

    ``learn`` marks the documents whose ``lang`` may be learned from. The
    documents with the smallest hashed ids are taken. Rows without text or
    language teach nothing.
    """
    usable = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    drawn = usable.withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40))
    # Twice the rows wanted are ranked, so one task ranks no more of a frequent language.
    shares = usable.groupBy("lang").agg((F.lit(2.0 * rows) / F.count("*")).alias("_share"))
    order = Window.partitionBy("lang").orderBy("_draw", "doc_id")
    chosen = (
        drawn.join(F.broadcast(shares), "lang")
        .where("_draw < _share")
        .select("doc_id", "lang", F.row_number().over(order).alias("_n"))
        .where(F.col("_n") <= rows)
        .select("doc_id", F.col("lang").alias("_lang"))
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(found["_lang"].to_pylist(), found["text"].to_pylist()):
        texts.setdefault(lang, []).append((text or "").encode())
    return train_languages(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A text that is null, empty or without letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def work(texts):
            langs, scores = zip(*map(model.predict, texts)) if texts else ((), ())
            return {"lang_pred": langs, "score": scores}

        return work

    return map_texts(docs, start, [("lang_pred", pa.string()), ("score", pa.float64())])

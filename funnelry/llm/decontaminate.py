"""Benchmark decontamination with a suffix automaton over the words of test items.

One automaton holds every run of words of every item. While a document's words
stream through it, it always knows the longest run ending there that also
occurs in an item. Where that run reaches a window's length, its words are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, ArrayType, LongType, StringType

_WORDS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
#: Words of test items in one automaton; more items make more automata and more passes.
BLOCK_WORDS = 1_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton of items, with the items that end at each state."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, set[str]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.items.setdefault(self._holding(state, window), set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(state, set()).add(name)

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word behind the run of state ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = self._state(self.length[last] + 1, 0, {}) if known is None else None
        at = last
        while known is None and at >= 0:
            self.next[at][word] = new
            at = self.link[at]
            known = self.next[at].get(word) if at >= 0 else None
        if known is None:
            return new
        if self.length[known] == self.length[at] + 1:
            self.link[new] = known
            return new
        # The runs of ``known`` part ways here: the shorter ones get a state of their own.
        short = self._state(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = short
        if new is not None:
            self.link[new] = short
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = short
            at = self.link[at]
        return short if new is None else new

    def _holding(self, state: int, size: int) -> int:
        """The state, up the links, that holds the last ``size`` words of a run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans (first word, end) inside item windows, and the items whose windows occur."""
        follow, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = size = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state, size = to, size + 1
            hit = 0
            if size >= window:
                hit = size
                found |= self.items.get(self._holding(state, window), set())
            if short:
                at, reach = state, size
                while at > 0:
                    if at in short and reach == length[at]:
                        hit = max(hit, reach)
                        found |= short[at]
                    at = link[at]
                    reach = length[at]
            if hit:
                start = i + 1 - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


HITS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(StructType([StructField("first", LongType()), StructField("end", LongType())]))),
        StructField("items", ArrayType(StringType())),
    ]
)
_HITS = {
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])),
    "items": pa.list_(pa.string()),
}


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Test items in blocks of at most ``BLOCK_WORDS`` words, streamed through the driver."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    for row in rows.toLocalIterator():
        words = words_of(row["text"].encode())
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row["item_id"] or "", words))
        size += len(words)
    yield block


def _last_pass(docs: DataFrame, items: DataFrame, window: int):
    """Documents as all passes but the last leave them, and the function of the last pass over them."""
    spark = docs.sparkSession
    kept = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def marking(shared):
        def run(batches):
            automaton = shared.value
            for batch in batches:
                out = {"n_words": [], "spans": [], "items": []}
                for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                    words = words_of(text)
                    spans, found = automaton.hits(words)
                    out["n_words"].append(len(words))
                    out["spans"].append([{"first": a, "end": b} for a, b in spans])
                    out["items"].append(sorted(found))
                earlier = batch.columns[2:]
                if earlier:
                    both = (covered((a.as_py() or []) + b) for a, b in zip(earlier[1], out["spans"]))
                    out["spans"] = [[{"first": a, "end": b} for a, b in spans] for spans in both]
                    out["items"] = [sorted({*a.as_py(), *b}) for a, b in zip(earlier[2], out["items"])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *(pa.array(out[k], t) for k, t in _HITS.items())], names=["doc_id", "text", *_HITS]
                )

        return run

    *others, last = [marking(spark.sparkContext.broadcast(ItemAutomaton(block, window))) for block in _item_blocks(items)]
    for run in others:
        kept = kept.mapInArrow(run, StructType([*kept.schema.fields[:2], *HITS.fields]))
    return kept, last


def find_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``spans`` (first word, end) and ``items`` of every document.

    An item shorter than ``window`` words is one window; an item without words
    matches nothing. A null text has no words. One broadcast holds
    ``BLOCK_WORDS`` words of items at most; further items take further passes
    over the documents, whose spans are then merged: no word lies in two spans.
    """
    kept, last = _last_pass(docs, items, window)
    return kept.mapInArrow(last, StructType([*kept.schema.fields[:2], *HITS.fields]))


def covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans that don't touch, covering the same words."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["first"], s["end"]) for s in spans or []):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each span."""
    if not spans:
        return text
    raw = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORDS))]
    ends = [0, *(at[b - 1][1] for _, b in spans)]
    return b"".join(raw[a:b] for a, b in zip(ends, [*(at[a][0] for a, _ in spans), len(raw)])).decode()


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``doc_id`` and ``clean_text``: texts without the spans that occur in test items.

    A document of whose words more than ``max_coverage`` are hits is left out.
    Spans are cut out in the pass that finds the last of them: a pass of its own
    would take a second Python worker for every task.
    """
    kept, last = _last_pass(docs, items, window)

    def run(batches):
        for batch in last(batches):
            ids, texts = [], []
            for row in batch.to_pylist():
                spans = covered(row["spans"])
                if sum(b - a for a, b in spans) <= max_coverage * row["n_words"]:
                    ids.append(row["doc_id"])
                    texts.append(None if row["text"] is None else without_spans(row["text"], spans))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("doc_id").type), pa.array(texts, pa.string())], names=["doc_id", "clean_text"])

    return kept.mapInArrow(run, StructType([kept.schema["doc_id"], StructField("clean_text", StringType())]))

"""Periodic runs: passages of a text that repeat one stretch of words over and over.

Texts are packed into a run-length grammar by recompression: in turns, blocks of
one repeated symbol and disjoint pairs of neighbours are replaced by new symbols.
Equal passages are packed alike but for their edges, so how far two positions
agree is found by climbing the grammar and coming down again, in steps that grow
with the logarithm of the length.

A run of period q that is three periods long covers a grid position i, a multiple
of q, with the words from i to i + q repeated after it. Grid positions of all
periods number n log n; those where sample words agree are extended exactly in
both directions by the grammar.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelry.llm.texts import map_texts


class Grammar:
    """The levels of a recompressed sequence whose first and last symbols occur only once.

    ``symbols[h]`` is the sequence at level ``h``; ``firsts[h]`` tells where each
    symbol of the next level begins in it, and ``blocks[h]`` whether those
    symbols stand for blocks of one symbol or for pairs.
    """

    def __init__(self, symbols: list[np.ndarray], firsts: list[np.ndarray], blocks: list[bool]):
        self.symbols, self.firsts, self.blocks = symbols, firsts, blocks
        self.parents = [np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in firsts]

    @classmethod
    def of(cls, sequence: np.ndarray) -> Grammar:
        """Pack until no symbol occurs twice."""
        draw = np.random.default_rng(0)
        now = np.unique(sequence, return_inverse=True)[1]
        symbols, firsts, blocks = [now], [], []
        while (kinds := int(now.max()) + 1) < len(now):
            in_blocks = len(firsts) % 2 == 0
            if in_blocks:
                starts = np.r_[True, now[1:] != now[:-1]]
            else:
                right = draw.random(kinds) < 0.5
                paired = ~right[now[:-1]] & right[now[1:]]
                starts = np.r_[True, ~paired]
            first = np.r_[np.flatnonzero(starts), len(now)]
            size = np.diff(first)
            # A block is known by its symbol and length, a pair by both symbols.
            second = size if in_blocks else np.where(size > 1, now[np.minimum(first[:-1] + 1, len(now) - 1)] + 1, 0)
            now = np.unique(now[first[:-1]] * (len(now) + 1) + second, return_inverse=True)[1]
            symbols.append(now)
            firsts.append(first)
            blocks.append(in_blocks)
        return cls(symbols, firsts, blocks)

    def reversed(self) -> Grammar:
        """The same grammar read from right to left."""
        return Grammar([s[::-1] for s in self.symbols], [f[-1] - f[::-1] for f in self.firsts], self.blocks)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many symbols from there on agree."""
        start, a, b = a, a.copy(), b.copy()
        top = len(self.firsts)
        stopped = np.full(len(a), top)
        for h, (s, first, parent) in enumerate(zip(self.symbols, self.firsts, self.parents)):
            live = np.flatnonzero(stopped == top)
            x, y = a[live], b[live]
            # Inside a larger symbol, what is left of it is compared on this level.
            inside = (x > first[parent[x]]) | (y > first[parent[y]])
            same = s[x] == s[y]
            left, right = first[parent[x] + 1] - x, first[parent[y] + 1] - y
            step = np.where(inside & same, np.minimum(left, right) if self.blocks[h] else 1, 0)
            ends = inside & (~same | (left != right if self.blocks[h] else False))
            x, y = x + step, y + step
            stopped[live[ends]] = h
            a[live], b[live] = np.where(ends, x, parent[x]), np.where(ends, y, parent[y])
        for h in range(top - 1, -1, -1):
            s, first = self.symbols[h], self.firsts[h]
            live = np.flatnonzero(stopped > h)
            x, y = a[live], b[live]
            size = np.minimum(first[x + 1] - first[x], first[y + 1] - first[y]) if self.blocks[h] else 1
            x, y = first[x], first[y]
            step = np.where(s[x] == s[y], size, 0)
            a[live], b[live] = x + step, y + step
        return a - start


def _grid(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions and periods where the first, middle and last word of a period come again."""
    positions, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for q in range(1, longest // 3 + 1):
        end = len(words) // q * q
        at = np.flatnonzero(words[: end - q : q] == words[q:end:q]) * q
        for other in {q // 2, q - 1} - {0}:
            at = at[words[at + other] == words[at + other + q]]
        positions.append(at)
        periods.append(np.full(len(at), q))
    return np.concatenate(positions), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], shortest: int = 24, times: int = 3) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of all maximal runs in each sequence of word numbers.

    A run is at least ``shortest`` words and ``times`` (three or more) periods
    long; its period is the smallest one it has.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    used = [i for i, t in enumerate(texts) if len(t) >= shortest]
    if not used:
        return found
    for again in (True, False):
        # A number of its own stands before each text and at the end, so no run leaves a text.
        parts = [p for i in used for p in (np.array([-2 - i]), texts[i])]
        starts = np.cumsum([1] + [len(texts[i]) + 1 for i in used])
        words = np.concatenate([*parts, [-1]])
        if again:
            at, period = _grid(words, max(len(texts[i]) for i in used))
            holder = np.searchsorted(starts, at, "right") - 1
            kept, slot = np.unique(holder, return_inverse=True)
            if not len(kept):
                return found
            inside, used = at - starts[holder], [used[i] for i in kept]
    # Only texts with candidates are packed.
    at = starts[slot] + inside
    grammar = Grammar.of(words)
    ahead = grammar.common(at, at + period)
    before = grammar.reversed().common(len(words) - at - period, len(words) - at)
    start, length = at - before, before + period + ahead
    long = length >= np.maximum(shortest, times * period)
    runs = np.unique(np.stack([start[long], length[long], period[long]], 1), axis=0)
    # A run shows up at multiples of its period too; the smallest comes first.
    first = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]
    for s, n, q in runs[first].tolist():
        i = int(np.searchsorted(starts, s, "right")) - 1
        found[used[i]].append((s - int(starts[i]), n, q))
    return found


def collapse_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those in a run that come after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every document.

    Words are what stands between ASCII white space, numbered from 0. ``runs``
    lists start, length and period of each maximal run by start, then period. A
    null text has no words. Rows are judged one by one, so repeated rows and rows
    without an id get the same answer as any other.
    """

    def start():
        def work(texts):
            number = defaultdict(count().__next__)
            words = [(t or b"").split() for t in texts]
            numbered = [np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words]
            runs = [sorted(r, key=lambda run: (run[0], run[2])) for r in find_runs(numbered, shortest, times)]
            return {
                "n_words": [len(w) for w in words],
                "runs": [[{"start": s, "length": n, "period": q} for s, n, q in r] for r in runs],
                "collapsed": [collapse_runs(w, r).decode() for w, r in zip(words, runs)],
            }

        return work

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return map_texts(docs, start, [("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

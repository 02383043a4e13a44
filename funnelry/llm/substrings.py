"""Removal of passages that an earlier document already has, exact to the word.

A passage is a window of 13 words. Consecutive windows that share a minimiser,
the smallest hash of three neighbouring words in them, are packed into one
string of words and travel together to the bucket of that minimiser. Equal
windows always meet there; sorting brings them side by side.

A passage that very many documents share has a different neighbourhood in each,
and all of these runs have the same minimisers. So words are counted by
minimiser first, and the windows of crowded ones travel one by one to buckets
chosen by a hash of all their words, where equal windows meet as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WINDOW, GRAM = 13, 3
#: Characters of text per bucket; the number of buckets follows the input.
BUCKET_CHARS = 8_000_000
#: Slots per bucket in which words are counted by minimiser, and the part of a bucket that crowds a slot.
SLOTS, CROWDED = 64, 1 / 4
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_ODD = np.random.default_rng(13).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _encoded_words(joined: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word ends, a number for each word and the distinct words of ``b"word word "``."""
    data = np.frombuffer(joined, np.uint8)
    ends = (np.flatnonzero(data == 32) + 1).astype(np.int64)
    offsets = np.r_[0, ends]
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
    return ends, words.indices.to_numpy(), words.dictionary


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(joined: bytes, sizes: np.ndarray, window: int):
    """Runs of windows that share a minimiser: document, first word in all texts, words, minimiser; and the byte at each word's edge."""
    ends, codes, distinct = _encoded_words(joined)
    if len(codes) < window:
        return None
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[codes]
    n = len(hashes) - GRAM + 1
    grams = sum(hashes[k : k + n] * _MIX[k] for k in range(GRAM))
    grams ^= grams >> np.uint64(29)
    grams *= _MIX[0]
    least = _sliding_min(grams, window - GRAM + 1)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(doc[: len(least)] == doc[window - 1 :])
    if not len(whole):
        return None
    new = np.r_[True, (np.diff(whole) > 1) | (least[whole[1:]] != least[whole[:-1]]) | (doc[whole[1:]] != doc[whole[:-1]])]
    first = whole[new]
    last = whole[np.r_[np.flatnonzero(new)[1:] - 1, len(whole) - 1]] + window
    return doc[first], first, last - first, least[first], np.r_[0, ends]


def _joined_words(texts: list[bytes | None]) -> tuple[bytes, np.ndarray]:
    """All words of the texts, each followed by a space, and the number of words of every text."""
    words = [b" ".join((t or b"").split()) for t in texts]
    return b"".join(w + b" " for w in words if w), np.array([w.count(b" ") + 1 if w else 0 for w in words], np.int64)


def _count(buckets: int, window: int):
    """Words of runs by slot of their minimiser, and all words as slot -1.

    A task leaves out slots with less than half of a crowded slot's part of its
    words. What is left out of a crowded slot is then less than half of it.
    """

    def run(batches):
        words = np.zeros(buckets * SLOTS, np.int64)
        for batch in batches:
            found = _runs(*_joined_words(batch.column(0).cast(pa.large_binary()).to_pylist()), window)
            if found is not None:
                np.add.at(words, (found[3] % np.uint64(len(words))).astype(np.int64), found[2])
        large = np.flatnonzero((words > 0) & (words >= words.sum() * CROWDED / 2 / buckets))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, large]), pa.array(np.r_[words.sum(), words[large]])], names=["slot", "words"])

    return run


def crowded_slots(texts: DataFrame, buckets: int, window: int) -> np.ndarray:
    """Slots whose minimisers would fill a large part of a bucket; with one bucket there is nothing to deal out."""
    if buckets == 1:
        return np.empty(0, np.int64)
    counted = texts.mapInArrow(_count(buckets, window), "slot long, words long").groupBy("slot").agg(F.sum("words").alias("words")).toArrow()
    slots, words = (counted[c].to_numpy() for c in ("slot", "words"))
    return slots[(slots >= 0) & (words >= words[slots == -1].sum() * CROWDED / 2 / buckets)]


def _stand_ins(joined: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each span of bytes, the first one with the same bytes."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(joined[a:b], i) for i, (a, b) in enumerate(zip(begin.tolist(), end.tolist()))], np.int64)


def _pack(buckets: int, crowded: np.ndarray, window: int):
    """Documents to packed runs, one row per bucket and batch.

    Of equal runs in a batch only that of the smallest id travels; the others
    are known to be repeats right here, so a passage that a third of all
    documents share reaches its bucket once per batch, not once per document.
    Equal runs inside one document travel with 0 words behind the first of them.
    """

    def run(batches):
        squeeze = zstandard.ZstdCompressor(3)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            joined, sizes = _joined_words(batch.column(1).cast(pa.large_binary()).take(pa.array(order)).to_pylist())
            found = _runs(joined, sizes, window)
            if found is None:
                continue
            doc, first, size, least, edges = found
            who, text_start = ids[order], np.cumsum(sizes) - sizes
            stand = _stand_ins(joined, edges[first], edges[first + size])
            repeat = who[doc[stand]] < who[doc]
            known = [np.stack([who[doc], first - text_start[doc], first - text_start[doc] + size])[:, repeat]]
            split = ~repeat & np.isin((least % np.uint64(buckets * SLOTS)).astype(np.int64), crowded)
            whole = ~repeat & ~split
            sent = [np.stack([doc, first, size, stand, (least % np.uint64(buckets)).astype(np.int64)])[:, whole]]
            if split.any():
                windows = size[split] - window + 1
                start = np.repeat(first[split] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                of = np.repeat(doc[split], windows)
                begin, end = edges[start], edges[start + window]
                same = _stand_ins(joined, begin, end)
                repeat = who[of[same]] < who[of]
                at = start - text_start[of]
                known.append(np.stack([who[of], at, at + window])[:, repeat])
                left = np.flatnonzero(~repeat)
                deal = [xxhash.xxh3_64_intdigest(joined[a:b]) % buckets for a, b in zip(begin[left].tolist(), end[left].tolist())]
                sent.append(np.stack([of[left], start[left], np.full(len(left), window), same[left] + len(doc), np.array(deal, np.int64)]))
            number = np.concatenate([np.flatnonzero(whole), *([left + len(doc)] if split.any() else [])])
            doc, first, size, stand, bucket = np.concatenate(sent, axis=1)
            own = stand == number
            order = np.lexsort((stand, bucket))
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            out = {"bucket": [], "runs": [], "words": [], "known": []}
            for rows in np.split(order, cuts):
                new = rows[own[rows]]
                runs = np.stack([who[doc[rows]], first[rows] - text_start[doc[rows]], np.where(own[rows], size[rows], 0)])
                out["bucket"].append(int(bucket[rows[0]]))
                out["runs"].append(squeeze.compress(runs.astype("<i8").tobytes()))
                out["words"].append(squeeze.compress(b"".join([joined[a:b] for a, b in zip(edges[first[new]].tolist(), edges[first[new] + size[new]].tolist())])))
                out["known"].append(None)
            out["known"][0] = np.concatenate(known, axis=1).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["bucket"], pa.int64()), *(pa.array(out[k], pa.binary()) for k in ("runs", "words", "known"))], names=list(out)
            )

    return run


def _same(a: np.ndarray, b: np.ndarray, codes: np.ndarray, window: int) -> np.ndarray:
    same = np.ones(len(a), bool)
    for k in range(window):
        same &= codes[a + k] == codes[b + k]
    return same


def _repeats(docs: np.ndarray, starts: np.ndarray, codes: np.ndarray, window: int) -> np.ndarray:
    """Which windows also start in a document with a smaller id, by sorting them.

    Windows are sorted by a hash of their words and compared word by word with
    the first of their hash. Should two different windows share a hash, all are
    sorted by the words themselves.
    """
    key = np.zeros(len(starts), np.uint64)
    for k in range(window):
        key += (codes[starts + k].astype(np.uint64) + np.uint64(1)) * _ODD[k]
        key ^= key >> np.uint64(31)
        key *= _ODD[k + window]
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    group = np.cumsum(new) - 1
    heads = order[new][group]
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    if not _same(starts[order[shared]], starts[heads[shared]], codes, window).all():
        order = np.lexsort([codes[starts + k] for k in range(window)])
        new = np.r_[True, ~_same(starts[order[1:]], starts[order[:-1]], codes, window)]
        group = np.cumsum(new) - 1
    smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    out = np.empty(len(starts), bool)
    out[order] = docs[order] > smallest[group]
    return out


def _compare(window: int):
    """The repeated spans of words in one bucket: id, first word, end."""

    def run(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor()
        known = [np.frombuffer(k, "<i8").reshape(3, -1) for k in table["known"].to_pylist() if k]
        runs = np.concatenate([np.frombuffer(expand.decompress(r), "<i8").reshape(3, -1) for r in table["runs"].to_pylist()], axis=1)
        codes = _encoded_words(b"".join(map(expand.decompress, table["words"].to_pylist())))[1]
        doc, first, size = runs
        stand = np.maximum.accumulate(np.where(size > 0, np.arange(len(size)), 0))
        begin, size = (np.cumsum(size) - size)[stand], size[stand]
        windows = size - window + 1
        of = np.repeat(np.arange(len(doc)), windows)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = begin[of] + inside
        hit = np.flatnonzero(_repeats(doc[of], starts, codes, window))
        begins = np.r_[True, (np.diff(hit) > 1) | (np.diff(of[hit]) > 0)][: len(hit)]
        a = hit[begins]
        b = hit[np.r_[np.flatnonzero(begins)[1:] - 1, len(hit) - 1]] if len(hit) else hit
        spans = np.stack([doc[of[a]], first[of[a]] + inside[a], first[of[b]] + inside[b] + window])
        return pa.table(dict(zip(("id", "first", "end"), np.concatenate([*known, spans], axis=1))))

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id``, ``first``, ``end``: spans of words that start windows of documents with smaller ids."""
    kept = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    chars = kept.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, -(-chars // BUCKET_CHARS))
    pack = _pack(buckets, crowded_slots(kept.select("text"), buckets, window), window)
    packed = kept.mapInArrow(pack, "bucket long, runs binary, words binary, known binary")
    return packed.groupBy("bucket").applyInArrow(_compare(window), "id long, first long, end long")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256`` of every document.

    Of every passage of ``window`` words the document with the smallest id keeps
    its words. What is left is joined by single spaces. Ids are numbers, one for
    each document: rows that repeat an id don't count as earlier documents of
    each other. A row without an id keeps all its words and takes none from
    others. A null text has no words.
    """
    spans = repeated_spans(docs, window).groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("_spans"))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(spans, F.col("doc_id").cast("long") == F.col("id"), "left")

    def run(batches):
        for batch in batches:
            out = {"n_words": [], "n_removed": [], "kept_text": [], "kept_sha256": []}
            for text, spans in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2)):
                words = (text or b"").split()
                kept = words
                if spans.is_valid:
                    gone = np.zeros(len(words), bool)
                    for a, b in zip(spans.values.field("first").to_pylist(), spans.values.field("end").to_pylist()):
                        gone[a:b] = True
                    kept = [w for w, g in zip(words, gone.tolist()) if not g]
                left = b" ".join(kept)
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_text"].append(left.decode())
                out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.values())], names=["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "_spans").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )

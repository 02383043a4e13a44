"""Near-duplicate detection by SimHash fingerprints at a fixed bit distance.

Two fingerprints at distance r or less agree in at least one of r + 1 blocks of
bits. So fingerprints are dealt out by the value of each block, and inside each
deal compared exactly: sorted by population count, cut into tiles, tile against
tile by exclusive-or and bit counts. Tile pairs whose population counts differ
by more than r can't hold a link and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.llm.texts import map_texts
from funnelry.operators.components import connected_components
from funnelry.session import materialize

BITS = 64
#: Rows of a tile, and rows of a deal beyond which it is split into pairs of parts.
TILE, PART = 256, 1024
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 without words.

    Each shingle votes with its XXH64 (seed 42); a text with fewer words than a
    shingle votes once with all of them. A bit is set if over half of the votes
    set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    votes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    columns = votes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BIT_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * counts > len(votes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every document."""

    def start():
        def work(texts):
            return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

        return work

    return map_texts(docs, start, [("fingerprint", pa.int64())])


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints at most ``radius`` bits apart."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    left, right = [], []
    for i in range(0, len(prints), TILE):
        tile = prints[i : i + TILE, None]
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(ones)) - 1] > radius:
                break
            a, b = np.nonzero(np.bitwise_count(tile ^ prints[None, j : j + TILE]) <= radius)
            later = b + j > a + i
            left.append(order[a[later] + i])
            right.append(order[b[later] + j])
    return np.concatenate(left or [order]), np.concatenate(right or [order])


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest position that the pairs connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _links(radius: int):
    """Links inside each deal, as few as connect what is connected."""

    def of_deals(deals, prints, docs) -> pa.RecordBatch | None:
        cuts = np.flatnonzero(np.diff(deals)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(deals)]
        a, b = [], []
        for s, e in zip(starts, ends):
            if e - s > 1:
                ids = docs[s:e]
                root = _forest(e - s, *near_pairs(prints[s:e], radius))
                moved = np.flatnonzero(root != np.arange(e - s))
                a.append(ids[moved])
                b.append(ids[root[moved]])
        if a:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if len(rows[0]) == 0:
                continue
            last = np.searchsorted(rows[0], rows[0][-1])  # the last deal may go on in the next batch
            if last and (found := of_deals(rows[0][:last], rows[1][:last].view(np.uint64), rows[2][:last])):
                yield found
            held = [r[last:] for r in rows]
        if len(held[0]) and (found := of_deals(held[0], held[1].view(np.uint64), held[2])):
            yield found

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` between documents that connect all fingerprints within ``radius``.

    ``prints`` has one row per distinct fingerprint and the document standing for
    it. A deal of more than ``part`` rows is cut into parts, and every pair of
    parts becomes a deal of its own, so no task compares an unbounded group.
    """
    spark = prints.sparkSession
    width = -(-BITS // (radius + 1))
    blocks = F.array(
        *(
            F.xxhash64(F.lit(k), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << min(width, BITS - k * width)) - 1 if width < BITS else -1))
            for k in range(-(-BITS // width))
        )
    )
    dealt = prints.select("fingerprint", "doc_id", F.explode(blocks).alias("deal"))
    large = dealt.groupBy("deal").count().where(F.col("count") > part)
    large = large.select("deal", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("deal", F.least(i, own), F.greatest(i, own)))
    keyed = dealt.join(large, "deal", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("deal")).otherwise(others)).alias("deal"), "fingerprint", "doc_id"
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(tasks, "deal").sortWithinPartitions("deal").mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    The component is named by the smallest ``doc_id`` reachable over links of at
    most ``radius`` bits, the document itself included. A null text counts as an
    empty one; texts without words share the fingerprint 0. Copies share one
    fingerprint and are compared once.
    """
    marked = materialize(fingerprints(docs, shingle))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    joined = connected_components(fingerprint_links(distinct, radius))
    classes = distinct.join(joined, distinct["doc_id"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Similarity join of texts by the Jaccard index of their word shingles.

A size-aware join. Two sets at a Jaccard index of t or more share at least t of
either set, so they also share a shingle among the few rarest of each: the
prefix. Small sets are matched by all pairs of shingles in their prefix: a key
of two shingles is rarer than a shingle. Large sets, for which pairs would be
too many, are matched by the single shingles. The size where one way takes over
from the other is the one with the lowest cost on the corpus at hand.

Sets that share a key form bunches. Inside a bunch inverted lists are scanned,
which counts intersections exactly: those of the prefixes first, then, where two
sets can still match, those of the whole sets. Equal sets are matched once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.llm.texts import map_texts, ship_library
from funnelry.operators.components import connected_components
from funnelry.session import materialize

#: Counters that estimate how often a shingle occurs. Their number never grows.
COUNTERS = 1 << 20
#: Shingles of a part of a bunch; a larger bunch is compared part by part.
PART = 1 << 20
#: From this size on, the pairs of shingles in a prefix would outnumber its shingles many times.
LARGE = 24
#: Keys among which a task looks for equal ones before they are shuffled.
HELD = 1 << 20
#: Rows up to which a table is sent to every executor.
SMALL_TABLE = 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Hashes of the distinct word shingles of a text, A-Z lower-cased.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashed[k : k + len(mixed)]) * _FACTOR
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_counters(docs: DataFrame, size: int) -> np.ndarray:
    """Over all documents, how many sets hold a shingle of each counter."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                np.add.at(seen, _slots(shingle_set(text, size)), 1)
        used = np.flatnonzero(seen)
        for at in range(0, len(used), 1 << 16):
            slots = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(seen[slots])], names=["slot", "n"])

    added = docs.select(F.col("text").cast("string")).mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(COUNTERS, np.int64)
    counters[added["slot"].to_numpy()] = added["n"].to_numpy()
    return counters


def _shared_of(n: int | np.ndarray, percent: int):
    """How many shingles a set of ``n`` must share with any set at the threshold."""
    return -(-n * percent // 100)


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id`` and ``text_key`` of each text, with its set's size, digest and rarest shingles.

    ``prefix`` has one shingle more than single matches need, as pairs need two in
    common. ``scan`` estimates the length of the lists that the others lead to.
    """
    counters = shingle_counters(docs, size)
    # What shingles of other texts add to a counter by chance doesn't lengthen a list.
    chance = counters.mean() + 3 * counters.mean() ** 0.5
    shared = docs.sparkSession.sparkContext.broadcast((counters, chance))

    def start():
        counters, chance = shared.value

        def work(texts):
            rows = {"n": [], "digest": [], "prefix": [], "scan": []}
            for text in texts:
                found = shingle_set(text, size)
                often = counters[_slots(found)]
                first = np.lexsort((found, often))[: len(found) - _shared_of(len(found), percent) + 2]
                rows["n"].append(len(found))
                rows["digest"].append(blake2b(found.tobytes(), digest_size=16).digest())
                rows["prefix"].append(found[first].view(np.int64))
                rows["scan"].append(int(np.maximum(often[first[:-1]] - chance, 1).sum()))
            return rows

        return work

    made = [("n", pa.int64()), ("digest", pa.binary()), ("prefix", pa.list_(pa.int64())), ("scan", pa.int64())]
    return map_texts(docs.withColumn("text_key", F.xxhash64("text")), start, made, carry=("doc_id", "text_key"))


def _can_differ(percent: int) -> Column:
    """Whether a set matches others than equal ones: one more shingle must leave it at the threshold."""
    return F.col("n") * (100 - percent) >= percent


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size at which sets are matched by pairs, for the lowest cost in all.

    Pairs cost a row each, single shingles the lists that they lead to.
    """
    costs = sets.where((F.col("n") < LARGE) & _can_differ(percent)).groupBy("n").agg(F.count("*").alias("sets"), F.sum("scan").alias("scan")).collect()
    pairs, lists = np.zeros(LARGE), np.zeros(LARGE)
    for row in costs:
        wide = row["n"] - _shared_of(row["n"], percent) + 2
        pairs[row["n"]], lists[row["n"]] = row["sets"] * wide * (wide - 1) / 2, row["scan"]
    # Of equal costs the largest size is taken: pairs lead to fewer sets that don't match.
    return LARGE - 1 - int(np.argmin((np.cumsum(pairs) + lists.sum() - np.cumsum(lists))[::-1]))


def match_keys(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """``key``, ``mark`` and ``n``: sets at the threshold have at least one key in common.

    ``mark`` is a hash of the set. Sets just below the boundary get both kinds of
    keys, as a larger one may match them.
    """
    mark = F.xxhash64("digest").alias("mark")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("prefix") - 1),
            lambda i: F.transform(F.slice("prefix", i + 1, F.size("prefix")), lambda later: F.xxhash64(F.element_at("prefix", i), later)),
        )
    )
    can_differ = sets.where(_can_differ(percent))
    small = can_differ.where(F.col("n") <= boundary).select(mark, "n", F.explode(pairs).alias("key"))
    singles = F.slice("prefix", 1, F.size("prefix") - 1)
    large = can_differ.where(F.col("n") * 100 >= (boundary + 1) * percent).select(mark, "n", F.explode(singles).alias("key"))
    return small.unionByName(large)


def _sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows; else Spark shuffles for it."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE else table


#: Whether a set of one size matches others, by their intersections and sizes.
Enough = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def at_threshold(percent: int) -> Enough:
    """Whole sets match if their Jaccard index is at least ``percent`` hundredths."""
    return lambda common, n, sizes: 100 * common >= percent * (n + sizes - common)


def may_reach(percent: int) -> Enough:
    """Prefixes match if their sets can still be at the threshold.

    What two sets share beyond the end of a prefix can't be more than what is
    left of the set, so the rest must be common to both prefixes.
    """

    def enough(common: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
        needed = -(-percent * (n + sizes) // (100 + percent))
        left = np.maximum(_shared_of(n, percent), _shared_of(sizes, percent)) - 2
        return (common >= np.maximum(needed - left, 1)) & (100 * np.minimum(n, sizes) >= percent * np.maximum(n, sizes))

    return enough


def linked_sets(sets: Sequence[np.ndarray], sizes: np.ndarray, enough: Enough) -> np.ndarray:
    """For each set the first one that it is connected to over matches.

    For every set the inverted lists of its shingles are scanned, which gives its
    intersection with each other set. ``sizes`` are those of the whole sets.
    """
    ends = np.cumsum([0] + [len(s) for s in sets])
    shingles, lists = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(lists, kind="stable")
    holders = np.repeat(np.arange(len(sets)), np.diff(ends))[order]
    bounds = np.searchsorted(lists[order], np.arange(len(shingles) + 1))
    root = np.arange(len(sets))
    for i in range(len(sets)):
        own = lists[ends[i] : ends[i + 1]]
        own = own[bounds[own + 1] - bounds[own] > 1]
        if len(own):
            common = np.bincount(np.concatenate([holders[a:b] for a, b in zip(bounds[own], bounds[own + 1])]), minlength=len(sets))
            matches = enough(common, sizes[i], sizes)
            matches[i] = True
            joined = np.unique(root[matches])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return root


def _links(dealt: DataFrame, enough: Enough) -> DataFrame:
    """Links ``a``, ``b`` between the digests of matching sets that share a deal.

    ``dealt`` has ``deals``, ``digest``, the size ``n`` of the set and ``shingles``.
    """

    def links(held: dict[bytes, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        digests = list(held)
        sizes, sets = zip(*held.values())
        root = linked_sets(sets, np.array(sizes), enough)
        moved = np.flatnonzero(root != np.arange(len(root)))
        ends = [pa.array([digests[i] for i in side], pa.binary()) for side in (moved, root[moved])]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal, held = None, {}
        for batch in batches:
            bounds, shingles = batch["shingles"].offsets.to_numpy(), batch["shingles"].values.to_numpy()
            for i, (now, digest, n) in enumerate(zip(*(batch[c].to_pylist() for c in ("deal", "digest", "n")))):
                if now != deal:
                    if len(held) > 1:
                        yield links(held)
                    deal, held = now, {}
                held[digest] = n, shingles[bounds[i] : bounds[i + 1]]  # a row that was delivered twice comes twice
        if len(held) > 1:
            yield links(held)

    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt.select(F.explode("deals").alias("deal"), "digest", "n", "shingles").repartition(tasks, "deal")
    return spread.sortWithinPartitions("deal").mapInArrow(run, "a binary, b binary")


def _dealt(bunched: DataFrame, part: int, weight: Column) -> DataFrame:
    """Name the ``deals`` in which each set of a bunch is compared.

    A bunch of more than ``part`` shingles is cut into parts, and every pair of
    parts is a deal of its own, so that no task holds an unbounded group.
    """
    parts = bunched.groupBy("bunch").agg(F.ceil(F.sum(weight) / part).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    deals = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("bunch", F.least(i, own), F.greatest(i, own)))
    whole = F.array(F.xxhash64("bunch"))
    # At most one row for every ``part`` shingles: few enough for every executor.
    return bunched.join(F.broadcast(parts), "bunch", "left").withColumn("deals", F.when(F.col("parts").isNull(), whole).otherwise(deals)).drop("bunch", "parts")


def _band(percent: int) -> Column:
    """The band of sizes of a set of size ``n``: those of sets at the threshold are equal or neighbours."""
    return F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)


def _bands(percent: int) -> Column:
    """Two neighbouring bands of sizes for a set of size ``n``: sets at the threshold have one in common."""
    return F.array(_band(percent), _band(percent) + 1)


def _combined(keys: DataFrame) -> DataFrame:
    """Let one mark stand for all those in a stretch of rows that share a ``key`` and a ``band``.

    The others get a row with the mark ``near`` that stands for them. So near copies
    are joined before the shuffle, and a key that very many sets have becomes a few
    rows per task.
    """

    def combine(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        key, mark, band = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("key", "mark", "band"))
        both = (key.view(np.uint64) ^ band.view(np.uint64)) * _FACTOR
        order = np.lexsort((band, both))
        key, mark, band = key[order], mark[order], band[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (band[1:] != band[:-1])]
        first = mark[new][np.cumsum(new) - 1]
        other = mark != first
        pairs = mark[other].view(np.uint64) * _FACTOR ^ first[other].view(np.uint64)
        links = np.flatnonzero(other)[np.unique(pairs, return_index=True)[1]]
        near = np.r_[np.zeros(new.sum(), np.int64), first[links]]
        columns = [np.r_[key[new], mark[links]], np.r_[mark[new], mark[links]], np.r_[band[new], band[links]]]
        alone = np.arange(len(near)) < new.sum()
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(near, mask=alone)], names=["key", "mark", "band", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= HELD:
                yield combine(held)
                held, rows = [], 0
        if rows:
            yield combine(held)

    return keys.mapInArrow(run, "key long, mark long, band long, near long")


def _chains(combined: DataFrame) -> DataFrame:
    """Links ``mark``, ``near`` that connect all marks with a common key in equal or neighbouring bands."""
    row = Window.partitionBy("key").orderBy("band", "mark")
    before = combined.select("mark", "band", "near", F.lag("mark").over(row).alias("last"), F.lag("band").over(row).alias("last_band"))
    near = F.coalesce("near", F.when(F.col("band") - F.col("last_band") <= 1, F.col("last")))
    return before.select("mark", near.alias("near")).where("near IS NOT NULL")


def _bunches(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """``mark`` and ``bunch`` of all sets that share a key with another one of a fitting size.

    Copies have the same mark. Different sets with the same mark would only share
    a bunch, where sets are compared themselves.
    """
    keys = match_keys(sets, boundary, percent).select("key", "mark", _band(percent).alias("band"))
    return connected_components(_chains(_combined(keys))).toDF("mark", "bunch")


def set_links(docs: DataFrame, rows: DataFrame, sets: DataFrame, bunches: DataFrame, size: int, percent: int, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` between digests that connect all sets at the threshold.

    ``rows`` has the prefixes, ``sets`` one row per distinct set with a document
    that holds it. First the prefixes of a bunch are compared. Only sets that can
    still match by what their prefixes share are fetched and compared whole.
    """
    bunched = materialize(bunches.join(sets.withColumn("mark", F.xxhash64("digest")), "mark").drop("mark"))
    banded = bunched.select("*", F.explode(_bands(percent)).alias("band")).withColumn("bunch", F.xxhash64("bunch", "band")).drop("band")
    dealt = materialize(_dealt(banded, part, F.col("n") * (100 - percent) / 100))
    one = dealt.select(F.col("digest").alias("_digest"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "deals")
    same = (F.col("digest") == F.col("_digest")) & (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    first = rows.join(_sent_if_small(one), same).select("deals", "digest", "n", F.col("prefix").alias("shingles"))
    closer = connected_components(_links(first, may_reach(percent))).toDF("digest", "bunch")

    dealt = _dealt(materialize(closer.join(sets, "digest")), part, F.col("n"))
    one = materialize(dealt.select("digest", "n", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "deals"))
    same = (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    held = docs.select("doc_id", "text").join(_sent_if_small(one), same)

    def start():
        return lambda found: {"shingles": [shingle_set(text, size).view(np.int64) for text in found]}

    whole = map_texts(held, start, [("shingles", pa.list_(pa.int64()))], carry=("deals", "digest", "n"))
    return _links(whole, at_threshold(percent))


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, boundary: int | None = None, part: int = PART) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two texts link if their sets of word shingles have a Jaccard index of at
    least ``percent`` hundredths. The component is named by the smallest
    ``doc_id`` reachable over links, the document itself included. Texts that are
    null or have no words have no shingle and link with nothing. Repeated rows
    are copies; a row without an id gets the component of its copies and partners,
    or null if none has an id. ``boundary`` sets the size up to which sets are
    matched by pairs of shingles; by default it is worked out.
    """
    rows = materialize(prefixes(docs, size, percent))
    one = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key", "n")).alias("one")
    sets = materialize(rows.where("n > 0").groupBy("digest").agg(one).select("digest", "one.*").drop("missing"))
    if boundary is None:
        boundary = cheapest_boundary(rows, percent)
    joined = connected_components(set_links(docs, rows, sets, _bunches(rows, boundary, percent), size, percent, part)).toDF("digest", "component")
    classes = sets.select("digest", "doc_id").join(joined, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    named = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = classes.join(named, "component").select("digest", "component_id")
    with_words = rows.where("n > 0").join(members, "digest").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return with_words.unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))

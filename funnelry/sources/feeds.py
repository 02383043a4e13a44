"""The five delivered feeds: declared schemas, reading by column name, load rule.

A feed is a table of delivered rows. Every column is text except ``revenue``
(double) and ``received_at`` (the delivery time, timestamp without zone). The
first column is the entity key. Re-sent deliveries repeat rows, and a later
delivery can supersede an earlier row of the same key.

The *load rule* turns a feed into its raw table: rows with the same non-NULL
key collapse to the one with the latest ``received_at`` (exact repeats count
once); rows with a NULL key are all kept. Two different rows of one key at the
same latest ``received_at`` are a *key clash*, which the reload job refuses.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
TS_NTZ = T.TimestampNTZType()


@dataclass(frozen=True)
class Feed:
    """A delivered feed: its name, ordered columns and key column.

    ``delivery_identified`` says the feed guarantees that rows with the same
    key and ``received_at`` are copies of one delivery.
    """

    name: str
    schema: T.StructType
    delivery_identified: bool = True

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        """Columns other than the key."""
        return self.columns[1:]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USERS = Feed(
    "raw_users",
    _schema(
        ("user_id", S), ("first_seen_date", S), ("signup_date", S),
        ("activation_date", S), ("acquisition_channel", S), ("country", S),
        ("device_type", S), ("received_at", TS_NTZ),
    ),
)
SESSIONS = Feed(
    "raw_sessions",
    _schema(
        ("session_id", S), ("user_id", S), ("session_start", S), ("session_end", S),
        ("traffic_source", S), ("landing_page", S), ("device_type", S),
        ("received_at", TS_NTZ),
    ),
)
EVENTS = Feed(
    "raw_events",
    _schema(
        ("event_id", S), ("session_id", S), ("user_id", S), ("event_time", S),
        ("event_name", S), ("page_name", S), ("received_at", TS_NTZ),
    ),
)
SIGNUPS = Feed(
    "raw_signups",
    _schema(
        ("signup_id", S), ("user_id", S), ("signup_date", S), ("signup_method", S),
        ("signup_status", S), ("received_at", TS_NTZ),
    ),
)
CONVERSIONS = Feed(
    "raw_conversions",
    _schema(
        ("conversion_id", S), ("user_id", S), ("conversion_date", S),
        ("conversion_type", S), ("revenue", T.DoubleType()), ("plan_name", S),
        ("received_at", TS_NTZ),
    ),
    # Purchase ids may be missing or re-used, so a key and delivery time do not
    # identify one delivered row.
    delivery_identified=False,
)

FEEDS: dict[str, Feed] = {f.name: f for f in (USERS, SESSIONS, EVENTS, SIGNUPS, CONVERSIONS)}
FEED_NAMES: tuple[str, ...] = tuple(FEEDS)

#: Acquisition cost. It is delivered like the five feeds but is no part of the stored warehouse.
SPEND = Feed(
    "raw_channel_spend",
    _schema(
        ("spend_id", S), ("spend_date", S), ("acquisition_channel", S), ("campaign", S),
        ("spend", T.DoubleType()), ("received_at", TS_NTZ),
    ),
)


class FeedError(ValueError):
    """A feed is missing, lacks a declared column, or holds a key clash."""


def bind_by_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's declared columns by name and cast them to its schema.

    Extra columns are ignored; a missing column raises :class:`FeedError`.
    Binding by name (not position) keeps reordered deliveries correct.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in feed.columns if c.lower() not in present]
    if missing:
        raise FeedError(f"{feed.name}: missing column(s) {', '.join(missing)}")
    return df.select(
        [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in feed.schema.fields]
    )


def feed_path(source_dir: str, name: str) -> str:
    """Location of a feed inside a source folder (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered feed (Parquet) from ``source_dir``, bound to its schema."""
    feed = SPEND if name == SPEND.name else FEEDS[name]
    path = feed_path(source_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # AnalysisException: path does not exist
        raise FeedError(f"{name}: cannot read feed at {path}: {exc}") from exc
    return bind_by_name(df, feed)


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed delivered as CSV with a header row.

    Every field is read as text (only an empty field is NULL, so ``NA`` and
    ``007`` keep their value). Files of one folder may order their columns
    differently: files with the same header line are read together and bound by
    its names. A doubled quote inside a quoted field is one quote. Quoted fields
    may hold line breaks, so a file is read by one task: deliver large feeds as
    many files.
    """
    feed = FEEDS[name]
    options = {"header": True, "nullValue": "", "emptyValue": "", "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    try:
        # The header is the first line of each file; there are as many groups as column orders.
        lines = spark.read.text(path).select(
            "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
            F.monotonically_increasing_id().alias("n"),
        )
        heads = lines.where("at = 0").groupBy("file").agg(F.min_by("value", "n").alias("header"))
        groups = heads.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
        # File metadata gives encoded paths.
        parts = [bind_by_name(spark.read.options(**options).csv(sorted(map(unquote, g["files"]))), feed) for g in groups]
    except FeedError:
        raise
    except Exception as exc:
        raise FeedError(f"{name}: cannot read CSV feed at {path}: {exc}") from exc
    if not parts:
        raise FeedError(f"{name}: no CSV file with a header at {path}")
    return reduce(DataFrame.unionByName, parts)


def read_csv_feeds(spark: SparkSession, folder: str, names=FEED_NAMES) -> dict[str, DataFrame]:
    """Read the named feeds delivered as CSV (``<folder>/<name>.csv``, a file or a folder)."""
    return {n: read_csv_feed(spark, os.path.join(folder, f"{n}.csv"), n) for n in names}


def delivered_files(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of all feed files in a folder."""
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(feed_path(source_dir, n))
        .select("path", "modificationTime", "length")
        for n in FEED_NAMES
    ]
    seen = reduce(DataFrame.unionByName, files).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")).alias("h")
    )
    return ":".join(map(str, seen.first()))


def read_feeds(spark: SparkSession, source_dir: str, names=FEED_NAMES) -> dict[str, DataFrame]:
    """Read the named feeds from one folder."""
    return {n: read_feed(spark, source_dir, n) for n in names}


def load_latest(df: DataFrame, feed: Feed, per: Sequence[str] = ()) -> DataFrame:
    """Apply the load rule: one row per non-NULL key (latest delivery), NULL-key rows kept.

    Where the feed guarantees that a key and ``received_at`` identify one
    delivery, each column is taken with its own ``max_by(column,
    received_at)``: rows tied at the latest time are copies, so the columns
    agree, and separate aggregates let Catalyst drop the columns a query never
    reads, so the Parquet scan reads only what is used. Otherwise the whole
    row is picked at once, the largest at the latest time, so a key clash
    (which :func:`key_clashes` finds and the reload refuses) still yields one
    real, deterministic row. Either way the aggregation combines map-side, so
    a key holding a third of the rows is reduced before the shuffle.

    ``per`` names further columns of ``df``: the latest delivery is then taken
    within each of their values, and they are kept.
    """
    rows = df.where(F.col(feed.key).isNotNull()).groupBy(feed.key, *per)
    if feed.delivery_identified:
        keyed = rows.agg(
            *[F.max_by(c, "received_at").alias(c) for c in feed.value_columns
              if c != "received_at"],
            F.max("received_at").alias("received_at"),
        ).select(*feed.columns, *per)
    else:
        whole = F.struct(
            F.col("received_at"), *[F.col(c) for c in feed.value_columns if c != "received_at"]
        )
        keyed = rows.agg(F.max(whole).alias("_r")).select(
            feed.key, *per, *[F.col(f"_r.{c}").alias(c) for c in feed.value_columns]
        ).select(*feed.columns, *per)
    unkeyed = df.where(F.col(feed.key).isNull()).select(*feed.columns, *per)
    return keyed.unionByName(unkeyed)


def _latest_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Per non-NULL key one row at the latest ``received_at`` and the smallest hash of any row at that time.

    ``hi`` is the row with the largest hash, so the hashes differ when there is a
    clash (two different rows share one with a chance of 2^-64). Thus each row is
    sorted and shuffled once, not once for either end. Needs a UTC session.
    """
    names = [c for c in feed.value_columns if c != "received_at"]
    values = F.struct(*names)
    # Hashes skip NULLs, so where they stand is hashed too.
    content = F.xxhash64(*names, *[F.col(c).isNull() for c in names]).alias("h")
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    return df.where(F.col(feed.key).isNotNull()).groupBy(feed.key).agg(
        F.max(F.struct(micros.alias("t"), content, values.alias("v"))).alias("hi"),
        F.min(F.struct((-micros).alias("t"), content)).alias("lo"),
    )


def key_clashes(df: DataFrame, feed: Feed) -> DataFrame:
    """Keys whose latest ``received_at`` carries two or more different rows."""
    return _latest_rows(df, feed).where("hi.h != lo.h").select(feed.key)


def load_checked(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the load rule to rows that will be stored: writing them fails if there is a key clash.

    Rows are loaded and checked in one aggregation, so a feed is shuffled once.
    :func:`key_clashes` then names the key.
    """
    clash = F.raise_error(F.concat(F.lit(f"{feed.name}: two different rows share {feed.key}="), feed.key))
    checked = F.when(F.col("hi.h") == F.col("lo.h"), F.col(feed.key)).otherwise(clash)
    taken = {c: F.col(f"hi.v.{c}") for c in feed.value_columns if c != "received_at"}
    taken |= {feed.key: checked, "received_at": F.timestamp_micros("hi.t").cast(TS_NTZ)}
    keyed = _latest_rows(df, feed).select(*[taken[c].alias(c) for c in feed.columns])
    return keyed.unionByName(df.where(F.col(feed.key).isNull()).select(*feed.columns))


def load_all(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the load rule to every feed in a mapping."""
    return {n: load_latest(df, FEEDS[n]) for n, df in feeds.items()}

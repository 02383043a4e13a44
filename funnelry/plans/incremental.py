"""Incremental loading: merge new deliveries into raw tables and refresh the monthly funnel.

Incremental tables are *versioned*: every run writes a new version folder
and never rewrites an old one, so a run that stops half way leaves the
previous versions readable and the next run simply starts again from them. A
version counts only once its commit marker, written after the data, exists.
Raw tables store only what each merge brought and put it together when read,
so a merge costs what its delivery costs (see :class:`MergedFeed`).

* :func:`merge_feed_deliveries` upserts, per feed, the rows delivered after
  the newest ``received_at`` already merged (the table's own maximum), under
  the load rule. Whatever the batching, the merged tables equal a full reload.
* :func:`incremental_funnel_refresh` recomputes the calendar funnel only for
  months touched by keys delivered since the raw versions it last applied, and
  records which versions it applied.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.functions.dates import month_text
from funnelry.operators import marts, staging
from funnelry.operators.active_users import ROLLUP_SCHEMA, daily_user_sketches
from funnelry.operators.history import latest_user_records
from funnelry.session import materialize, use_utc
from funnelry.sources import feeds as feedmod
from funnelry.sources.versioned import AppendLog, VersionedTable
from funnelry.sources.warehouse import Warehouse

INCREMENTAL_CHANGES = "incremental/changes"
INCREMENTAL_WHOLE = "incremental/whole"
INCREMENTAL_MART = "incremental/mart"
INCREMENTAL_STATE = "incremental/state"
INCREMENTAL_ROLLUP = "incremental/rollup"
FUNNEL_FEEDS = ("raw_users", "raw_signups", "raw_conversions")


#: Changes are put together into a new whole part once there are this many of them ...
MOST_PARTS = 30
#: ... or once they hold this share of the whole part's rows.
MOST_CHANGED = 0.25


class MergedFeed:
    """A raw table stored as one whole part and the changes merged after it.

    Version ``n`` is the table after the n-th merge, which stored only the rows it
    brought. Reading applies the load rule to the whole part and the changes since. Whole
    parts are written now and then, tagged with the version they equal, so that a
    row is rewritten a few times in all, however many deliveries arrive.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.feed = feedmod.FEEDS[name]
        self.changes = VersionedTable(wh, INCREMENTAL_CHANGES, name)
        self.wholes = VersionedTable(wh, INCREMENTAL_WHOLE, name)

    def latest_version(self) -> int | None:
        return self.changes.latest_version()

    def _parts(self, version: int) -> list[DataFrame]:
        """The newest whole part up to ``version``, if any, and the changes after it."""
        wholes = [(tag, v) for v, tag in self.wholes.tags().items() if tag <= version]
        covered, whole = max(wholes, default=(0, None))
        parts = [] if whole is None else [self.wholes.read(whole)]
        return parts + [self.changes.read(v) for v in range(covered + 1, version + 1)]

    def _together(self, parts: list[DataFrame]) -> DataFrame:
        return parts[0] if len(parts) == 1 else feedmod.load_latest(reduce(DataFrame.unionByName, parts), self.feed)

    def read(self, version: int) -> DataFrame:
        return self._together(self._parts(version))

    def changed(self, since: int, version: int) -> DataFrame:
        """Rows that replaced or joined those of version ``since`` up to ``version``, and the rows they replaced."""
        new = reduce(DataFrame.unionByName, (self.changes.read(v) for v in range(since + 1, version + 1)))
        return new.unionByName(self.read(since).join(new.select(self.feed.key).distinct(), self.feed.key, "left_semi").select(*new.columns))

    def merge(self, delivered: DataFrame) -> None:
        """Store the rows delivered after the newest that is merged already; none, no new version."""
        commit = self.changes.latest_commit()
        newest = commit[2] if commit else None
        if newest:
            delivered = delivered.where(F.col("received_at") > F.lit(newest).cast("timestamp_ntz"))
        if delivered.limit(1).collect():
            until = delivered.agg(F.max("received_at").cast("string")).first()[0]
            # What is stored already is older than all of these rows, so only they can clash.
            try:
                self.changes.write_new(feedmod.load_checked(delivered, self.feed), note=until or newest)
            except Exception as exc:
                clash = feedmod.key_clashes(delivered, self.feed).limit(1).collect()
                if clash:
                    raise feedmod.FeedError(f"{self.feed.name}: key clash for {self.feed.key}={clash[0][0]!r}") from exc
                raise
        self._put_together()

    def _put_together(self) -> None:
        """Write a new whole part if the changes have become many; after a stop, the next merge does it."""
        version = self.latest_version()
        parts = self._parts(version) if version else []
        if len(parts) > 1:
            changed = reduce(DataFrame.unionByName, parts[1:]).count()
            if len(parts) > MOST_PARTS or changed > MOST_CHANGED * parts[0].count():
                self.wholes.write_new(self._together(parts), tag=version)


def merged_raw(wh: Warehouse, name: str, version: int | None = None) -> DataFrame | None:
    """A merged raw table at ``version`` (default: the latest), or None before any merge."""
    t = MergedFeed(wh, name)
    v = t.latest_version() if version is None else version
    return None if v is None else t.read(v)


def merge_feed_deliveries(
    spark: SparkSession, delivered: Mapping[str, DataFrame], wh: Warehouse
) -> DataFrame:
    """Upsert each feed's new deliveries into its merged raw table by key.

    New rows are those with ``received_at`` after the newest already merged.
    A feed with nothing new keeps its version; merging a delivery again
    therefore changes nothing. Returns (table_name, row_count, max_received_at).
    """
    use_utc(spark)
    for name in feedmod.FEED_NAMES:
        MergedFeed(wh, name).merge(delivered[name])
    return merge_status(spark, wh)


def merge_status(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(table_name, row_count, max_received_at) of every merged raw table."""
    parts = []
    for name in feedmod.FEED_NAMES:
        df = merged_raw(wh, name)
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, 0, None)], "table_name string, row_count long, max_received_at timestamp_ntz"
            ))
            continue
        parts.append(df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.max("received_at").alias("max_received_at"),
        ).select(F.lit(name).alias("table_name"), "row_count", "max_received_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _affected_months(changed: DataFrame, name: str) -> DataFrame:
    """Months (NULL included) whose funnel rows depend on the changed rows of a raw table."""
    if name == "raw_users":
        s = staging.stg_users(changed)
        return s.select(month_text(F.col("first_seen_date")).alias("m")).unionByName(
            s.where(F.col("activation_date").isNotNull()).select(
                month_text(F.col("activation_date")).alias("m"))
        )
    if name == "raw_signups":
        s = staging.stg_signups(changed).where(F.col("signup_date").isNotNull())
        return s.select(month_text(F.col("signup_date")).alias("m"))
    s = staging.stg_conversions(changed).where(F.col("conversion_date").isNotNull())
    return s.select(month_text(F.col("conversion_date")).alias("m"))


def incremental_funnel_refresh(
    spark: SparkSession, delivered: Mapping[str, DataFrame], wh: Warehouse
) -> DataFrame:
    """Merge new deliveries, then bring the stored calendar funnel up to date.

    Only months touched by changed rows are recomputed (from the full merged
    tables, restricted to those months); all other rows are carried over. The
    applied raw versions are recorded after the mart version is committed, so
    a stop at any point is recovered by running again.
    """
    use_utc(spark)
    merge_feed_deliveries(spark, delivered, wh)
    mart = VersionedTable(wh, INCREMENTAL_MART, "fct_funnel_monthly")
    state = VersionedTable(wh, INCREMENTAL_STATE, "fct_funnel_monthly")

    raw = {n: MergedFeed(wh, n) for n in FUNNEL_FEEDS}
    current = {n: table.latest_version() for n, table in raw.items()}
    if any(v is None for v in current.values()):
        return marts.fct_funnel_monthly(*[spark.createDataFrame([], staging_schema(n))
                                          for n in ("stg_users", "stg_signups", "stg_conversions")])
    sv = state.latest_version()
    applied = None
    if sv is not None:
        row = state.read(sv).collect()[0]
        applied = {n: row[n] for n in FUNNEL_FEEDS}
        if applied == current:
            return mart.read(row["mart_version"])

    tables = {n: table.read(current[n]) for n, table in raw.items()}
    stg_users = staging.stg_users(tables["raw_users"])
    stg_signups = staging.stg_signups(tables["raw_signups"])
    stg_conversions = staging.stg_conversions(tables["raw_conversions"])

    if applied is None:
        fresh = marts.fct_funnel_monthly(stg_users, stg_signups, stg_conversions)
    else:
        # A handful of months that every branch below reads.
        affected = materialize(reduce(DataFrame.unionByName, (
            _affected_months(raw[n].changed(applied[n], current[n]), n) for n in FUNNEL_FEEDS if applied[n] < current[n]
        )).distinct())
        previous = mart.read(row["mart_version"])
        keep = previous.join(affected, previous["funnel_month"].eqNullSafe(affected["m"]),
                             "left_anti")

        def only(df: DataFrame, col: str) -> DataFrame:
            m = month_text(F.col(col))
            return df.join(affected, m.eqNullSafe(affected["m"]), "left_semi")

        recomputed = marts.fct_funnel_monthly(
            only(stg_users, "first_seen_date").unionByName(
                only(stg_users, "activation_date")).distinct(),
            only(stg_signups, "signup_date"),
            only(stg_conversions, "conversion_date"),
        )
        recomputed = recomputed.join(
            affected, recomputed["funnel_month"].eqNullSafe(affected["m"]), "left_semi"
        )
        fresh = keep.unionByName(recomputed)
    version = mart.write_new(fresh)
    state.write_new(
        spark.createDataFrame(
            [(current["raw_users"], current["raw_signups"], current["raw_conversions"], version)],
            "raw_users int, raw_signups int, raw_conversions int, mart_version int",
        )
    )
    return mart.read(version)


def refresh_active_users(delivered: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Add events delivered since the last refresh to the rollup of active users and return it.

    ``delivered`` holds the event and user feeds. Only new deliveries are read, late events
    of old days among them: they add a sketch to their day. An event delivered again changes
    nothing. A rollup can't forget: an event that is corrected later counts as it was and as
    it is, and users keep the country and device type they had when their event arrived.
    """
    use_utc(wh.spark)
    log = AppendLog(wh.spark, wh.path(INCREMENTAL_ROLLUP, "active_users"))
    schema = f"{ROLLUP_SCHEMA}, received_until timestamp_ntz"
    newest = log.read(schema).agg(F.max("received_until")).first()[0]
    events = delivered["raw_events"]
    if newest is not None:
        events = events.where(F.col("received_at") > F.lit(newest))
    until = events.agg(F.max("received_at")).first()[0]
    if until is not None:
        staged = staging.stg_events(feedmod.load_latest(events, feedmod.EVENTS))
        sketches = daily_user_sketches(staged, latest_user_records(delivered["raw_users"]))
        committed = log.committed()
        last = None if committed is None else committed.agg(F.max("b")).first()[0]
        log.append(sketches.withColumn("received_until", F.lit(until)), 0 if last is None else last + 1)
    return log.read(schema).drop("received_until")


def staging_schema(name: str) -> str:
    """DDL schema of a staged table, for empty inputs."""
    return {
        "stg_users": "user_id string, first_seen_date date, signup_date date, "
                     "activation_date date, acquisition_channel string, country string, "
                     "device_type string",
        "stg_signups": "signup_id string, user_id string, signup_date date, "
                       "signup_method string, signup_status string",
        "stg_conversions": "conversion_id string, user_id string, conversion_date date, "
                           "conversion_type string, revenue decimal(18,2), plan_name string",
    }[name]

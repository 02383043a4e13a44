"""Lazy wiring of the warehouse layers as DataFrames.

:class:`Layers` starts from the five loaded raw tables (from delivered feeds
under the load rule, or from a stored warehouse) and exposes every staging
table, mart and the user funnel base as lazily built DataFrames. Nothing runs
until a caller acts, and each DataFrame is built once per instance, so several
outputs of one job share the same plan fragments.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelry.operators import marts, segments, staging
from funnelry.session import materialize, use_utc
from funnelry.sources import feeds as feedmod
from funnelry.sources.warehouse import MART, RAW, STAGING, Warehouse


class LazyTables(Mapping):
    """Feed name -> raw table, each opened on first access by ``open(name)``.

    Opening a Parquet table infers its schema with a small Spark job, so a
    query that reads three feeds should not pay for five.
    """

    def __init__(self, open_table):
        self._open = open_table
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in feedmod.FEEDS:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def __iter__(self):
        return iter(feedmod.FEED_NAMES)

    def __len__(self) -> int:
        return len(feedmod.FEED_NAMES)


class Layers:
    """Raw, staging and mart DataFrames derived from five loaded raw tables."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    # -- constructors -------------------------------------------------
    @classmethod
    def from_feeds(cls, spark: SparkSession, source_dir: str, shared=()) -> Layers:
        """Raw tables as the reload job would load them from ``source_dir``.

        Feeds are opened on first use, so a query touches only the feeds it
        reads. Feeds named in ``shared`` are checkpointed once after loading,
        for outputs that read the same feed in several branches.
        """
        use_utc(spark)
        shared = frozenset(shared)

        def load(name: str) -> DataFrame:
            delivered = feedmod.read_feed(spark, source_dir, name)
            loaded = feedmod.load_latest(delivered, feedmod.FEEDS[name])
            return materialize(loaded) if name in shared else loaded

        return cls(LazyTables(load))

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> Layers:
        """Raw tables as stored in a warehouse."""
        use_utc(wh.spark)
        return StoredLayers(wh)

    # -- staging ------------------------------------------------------
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw["raw_users"])

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return staging.stg_sessions(self.raw["raw_sessions"])

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw["raw_events"])

    @cached_property
    def stg_signups(self) -> DataFrame:
        return staging.stg_signups(self.raw["raw_signups"])

    @cached_property
    def stg_conversions(self) -> DataFrame:
        return staging.stg_conversions(self.raw["raw_conversions"])

    def staged(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- marts --------------------------------------------------------
    @cached_property
    def dim_user(self) -> DataFrame:
        return marts.dim_user(self.stg_users)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return marts.dim_channel(self.stg_users)

    @cached_property
    def rollup(self) -> DataFrame:
        return marts.user_conversion_rollup(self.stg_conversions)

    @cached_property
    def fct_funnel_monthly(self) -> DataFrame:
        return marts.fct_funnel_monthly(self.stg_users, self.stg_signups, self.stg_conversions)

    @cached_property
    def fct_channel_performance(self) -> DataFrame:
        return marts.fct_channel_performance(self.stg_users, self.rollup)

    @cached_property
    def fct_conversion_cohorts(self) -> DataFrame:
        return marts.fct_conversion_cohorts(
            self.stg_users, self.stg_signups, self.stg_conversions
        )

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- segment base -------------------------------------------------
    @cached_property
    def user_funnel_base(self) -> DataFrame:
        return segments.user_funnel_base(self.dim_user, self.rollup)


STAGING_TABLES = ("stg_users", "stg_sessions", "stg_events", "stg_signups", "stg_conversions")
MART_TABLES = (
    "dim_user", "dim_channel", "fct_funnel_monthly", "fct_channel_performance",
    "fct_conversion_cohorts",
)


class StoredLayers(Layers):
    """Layers read from a warehouse: stored tables where they exist, else derived."""

    def __init__(self, wh: Warehouse):
        super().__init__(LazyTables(lambda n: wh.read(RAW, n)))
        self.wh = wh

    def _stored(self, layer: str, name: str, build):
        return self.wh.read(layer, name) if self.wh.exists(layer, name) else build()

    @cached_property
    def stg_users(self) -> DataFrame:
        return self._stored(STAGING, "stg_users", lambda: staging.stg_users(self.raw["raw_users"]))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return self._stored(
            STAGING, "stg_sessions", lambda: staging.stg_sessions(self.raw["raw_sessions"])
        )

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._stored(
            STAGING, "stg_events", lambda: staging.stg_events(self.raw["raw_events"])
        )

    @cached_property
    def stg_signups(self) -> DataFrame:
        return self._stored(
            STAGING, "stg_signups", lambda: staging.stg_signups(self.raw["raw_signups"])
        )

    @cached_property
    def stg_conversions(self) -> DataFrame:
        return self._stored(
            STAGING, "stg_conversions",
            lambda: staging.stg_conversions(self.raw["raw_conversions"]),
        )

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._stored(MART, "dim_user", lambda: marts.dim_user(self.stg_users))

    @cached_property
    def fct_funnel_monthly(self) -> DataFrame:
        return self._stored(
            MART, "fct_funnel_monthly",
            lambda: marts.fct_funnel_monthly(self.stg_users, self.stg_signups, self.stg_conversions),
        )

    @cached_property
    def fct_channel_performance(self) -> DataFrame:
        return self._stored(
            MART, "fct_channel_performance",
            lambda: marts.fct_channel_performance(self.stg_users, self.rollup),
        )

    @cached_property
    def fct_conversion_cohorts(self) -> DataFrame:
        return self._stored(
            MART, "fct_conversion_cohorts",
            lambda: marts.fct_conversion_cohorts(
                self.stg_users, self.stg_signups, self.stg_conversions
            ),
        )

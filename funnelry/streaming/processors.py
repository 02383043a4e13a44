"""Structured Streaming jobs over the event and purchase feeds.

Each job is a ``foreachBatch`` processor: Spark's checkpoint tracks which
source offsets each micro-batch covers, and the processor keeps its own
state and results in versioned tables and append logs
(:mod:`funnelry.sources.versioned`) tagged with the batch id. A micro-batch
that is replayed after a failure finds its commit and changes nothing, so
results are exactly-once and a stopped stream resumes from its checkpoint.

Within a micro-batch the watermark of every row is computed exactly: the
greatest event time of all rows delivered strictly earlier (earlier batches
through the stored high-water mark, earlier deliveries in the same batch
through a window over the batch's distinct delivery times), minus the delay.
So results do not depend on how the stream is cut into micro-batches.

State stays bounded: the hourly counts keep one high-water mark; sessions
keep only the sessions still open under the watermark; de-duplication keeps
the ids emitted within the last seven days of deliveries; per-user progress
keeps one row per (user, stage level) in Spark's state store. Daily revenue
must recognise a purchase id however late it repeats, so it keeps every id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelry.functions.dates import parse_date
from funnelry.functions.numbers import to_money
from funnelry.functions.text import trim_spaces
from funnelry.operators.events import SESSION_GAP_SECONDS
from funnelry.sources.feeds import CONVERSIONS, EVENTS
from funnelry.sources.versioned import AppendLog, VersionedTable
from funnelry.sources.warehouse import Warehouse
from funnelry.streaming.exact import (
    DEDUPE_HORIZON_SECONDS,
    WATERMARK_DELAY_SECONDS,
    stage_level,
    staged_event_rows,
    with_watermark,
    user_stage_progress_from_levels,
)

#: Text form of a stored high-water mark (UTC); text keeps it free of Python time zones.
MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_feed_stream(spark: SparkSession, path: str, feed=EVENTS, files_per_batch: int = 1):
    """A streaming DataFrame over a folder of delivered feed files (Parquet), oldest first."""
    return (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_to_end(stream: DataFrame, processor, checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``processor`` and stop."""
    q = (
        stream.writeStream.foreachBatch(processor.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def _watermarked(rows: DataFrame, prior_max: str | None, delay_seconds: int) -> DataFrame:
    """Rows with ``_wm``, their exact watermark, inside one micro-batch.

    Earlier deliveries of the same batch count through the day-sliced
    summary of :func:`funnelry.streaming.exact.with_watermark`; earlier
    batches count through the stored high-water mark ``prior_max``.
    """
    marked = with_watermark(rows, "event_time", delay_seconds)
    if prior_max is None:
        return marked
    carried = F.lit(prior_max).cast("timestamp") - F.make_interval(secs=F.lit(delay_seconds))
    return marked.withColumn("_wm", F.greatest(F.col("_wm"), carried))


def _batch_max(rows: DataFrame, col: str, prior_max: str | None) -> str | None:
    """The new high-water mark as text: the greater of the batch maximum and the prior one."""
    m = rows.agg(F.date_format(F.max(col), MARK_FORMAT)).collect()[0][0]
    if prior_max is None:
        return m
    if m is None:
        return prior_max
    return max(m, prior_max)


def _micros(col: str):
    return F.unix_micros(F.col(col).cast("timestamp"))


class _Processor:
    def __init__(self, wh: Warehouse, name: str):
        self.spark = wh.spark
        self.root = wh.path("stream", name)
        self.wh = wh

    def _applied(self, table: VersionedTable, batch_id: int) -> bool:
        c = table.latest_commit()
        return c is not None and c[1] is not None and c[1] >= batch_id


class HourlyEventCounts(_Processor):
    """Events per one-hour event-time window, late rows (2-hour watermark) counted apart."""

    SCHEMA = ("window_start timestamp, window_end timestamp, accepted_rows long, "
              "late_rows long")

    def __init__(self, wh: Warehouse):
        super().__init__(wh, "event_counts_hourly")
        self.table = VersionedTable(wh, "stream", "event_counts_hourly/result")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._applied(self.table, batch_id):
            return
        c = self.table.latest_commit()
        prior_max = c[2] if c else None
        old = self.table.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        rows = staged_event_rows(batch).where(F.col("event_time").isNotNull())
        marked = _watermarked(rows, prior_max, WATERMARK_DELAY_SECONDS)
        late = F.col("_wm").isNotNull() & (F.col("event_time") < F.col("_wm"))
        counts = marked.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
            F.count(F.when(~late, 1)).alias("accepted_rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "accepted_rows", "late_rows")
        merged = old.unionByName(counts).groupBy("window_start", "window_end").agg(
            F.sum("accepted_rows").cast("long").alias("accepted_rows"),
            F.sum("late_rows").cast("long").alias("late_rows"),
        )
        new_max = _batch_max(rows, "event_time", prior_max)
        self.table.write_new(merged, tag=batch_id, note=new_max)

    def result(self) -> DataFrame:
        c = self.table.latest_commit()
        return self.table.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)


def merge_by_gap(items: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Intervals of each key merged into sessions.

    A new session starts when an interval begins more than the gap after every
    earlier interval has ended. Merging parts first and then their sessions
    gives the same as merging all at once.
    """
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(
        prev_end.isNull()
        | (F.unix_seconds("session_start") - F.unix_seconds(prev_end) > gap_seconds), 1
    ).otherwise(0)
    marked = items.withColumn("_s", starts).withColumn(
        "_seq", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return marked.groupBy(*keys, "_seq").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").cast("long").alias("event_count"),
    ).drop("_seq")


class SessionWindows(_Processor):
    """Per-user sessions with a 30-minute gap over rows a 2-hour watermark accepts.

    Open sessions are state; a session is emitted (appended to the output
    log) once its end plus the gap falls behind the watermark, because no
    accepted row can reach it after that.
    """

    SCHEMA = "user_id string, session_start timestamp, session_end timestamp, event_count long"

    def __init__(self, wh: Warehouse, gap_seconds: int = SESSION_GAP_SECONDS):
        super().__init__(wh, "sessions")
        self.open = VersionedTable(wh, "stream", "sessions/open")
        self.closed = AppendLog(self.spark, wh.path("stream", "sessions/closed"))
        self.gap = gap_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._applied(self.open, batch_id):
            return
        c = self.open.latest_commit()
        prior_max = c[2] if c else None
        open_now = self.open.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        rows = staged_event_rows(batch).where(F.col("event_time").isNotNull())
        marked = _watermarked(rows, prior_max, WATERMARK_DELAY_SECONDS)
        kept = marked.where(
            (F.col("_wm").isNull() | (F.col("event_time") >= F.col("_wm")))
            & F.col("user_id").isNotNull()
        ).select("user_id", F.col("event_time").alias("session_start"),
                 F.col("event_time").alias("session_end"), F.lit(1).cast("long").alias("event_count"))
        items = open_now.unionByName(kept)
        # Merged by hour first: an account with very many events is ordered in
        # many tasks, and only its sessions of each hour are ordered together.
        hourly = merge_by_gap(
            items.withColumn("_hour", F.date_trunc("hour", "session_start")), ["user_id", "_hour"], self.gap
        )
        sessions = merge_by_gap(hourly.drop("_hour"), ["user_id"], self.gap)
        new_max = _batch_max(rows, "event_time", prior_max)
        if new_max is None:
            done = F.lit(False)
        else:
            horizon = F.lit(new_max).cast("timestamp") - F.make_interval(
                secs=F.lit(WATERMARK_DELAY_SECONDS + self.gap))
            done = F.col("session_end") < horizon
        sessions = sessions.checkpoint()
        self.closed.append(sessions.where(done), batch_id)
        self.open.write_new(sessions.where(~done), tag=batch_id, note=new_max)

    def result(self) -> DataFrame:
        """Emitted sessions plus those still open."""
        c = self.open.latest_commit()
        open_now = self.open.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        return self.closed.read(self.SCHEMA).unionByName(open_now)


class DedupeEvents(_Processor):
    """Emit an event id's row unless the same id was emitted within the last 7 days of deliveries."""

    SCHEMA = "event_id string, event_time string, received_at timestamp_ntz"
    STATE = "event_id string, last_emitted timestamp_ntz"

    def __init__(self, wh: Warehouse, horizon_seconds: int = DEDUPE_HORIZON_SECONDS):
        super().__init__(wh, "dedupe")
        self.seen = VersionedTable(wh, "stream", "dedupe/seen")
        self.emitted = AppendLog(self.spark, wh.path("stream", "dedupe/emitted"))
        self.horizon = horizon_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._applied(self.seen, batch_id):
            return
        c = self.seen.latest_commit()
        seen = self.seen.read(c[0]) if c else self.spark.createDataFrame([], self.STATE)
        rows = batch.select(
            trim_spaces(F.col("event_id")).alias("event_id"), "event_time", "received_at"
        ).where(F.col("event_id").isNotNull())
        out = None
        last = seen
        while True:
            cand = rows.join(last, "event_id", "left").where(
                F.col("last_emitted").isNull()
                | (_micros("received_at") > _micros("last_emitted") + self.horizon * 1_000_000)
            ).drop("last_emitted")
            pick = cand.groupBy("event_id").agg(
                F.min(F.struct("received_at", "event_time")).alias("p")
            ).select("event_id", "p.event_time", "p.received_at").checkpoint()
            if not pick.limit(1).collect():
                break
            out = pick if out is None else out.unionByName(pick)
            last = last.join(pick.select("event_id"), "event_id", "left_anti").unionByName(
                pick.select("event_id", F.col("received_at").alias("last_emitted"))
            ).checkpoint()
            rows = rows.join(pick.select("event_id", F.col("received_at").alias("_r")),
                             "event_id", "left").where(
                F.col("_r").isNull() | (F.col("received_at") > F.col("_r"))
            ).drop("_r")
        newest = batch.agg(F.date_format(F.max("received_at"), MARK_FORMAT)).collect()[0][0]
        if newest is not None:
            cutoff = F.lit(newest).cast("timestamp_ntz") - F.make_interval(secs=F.lit(self.horizon))
            last = last.where(F.col("last_emitted") >= cutoff)
        self.emitted.append(
            out if out is not None else self.spark.createDataFrame([], self.SCHEMA), batch_id
        )
        self.seen.write_new(last, tag=batch_id)

    def result(self) -> DataFrame:
        return self.emitted.read(self.SCHEMA)


class UserStageProgress:
    """Per-user furthest stage from the event stream, kept in Spark's state store.

    A streaming aggregation keeps (user, stage level) -> first time and row
    count; each micro-batch's updated keys are upserted into a versioned table.
    """

    SCHEMA = "user_id string, level int, first_at timestamp, rows long"

    def __init__(self, wh: Warehouse):
        self.spark = wh.spark
        self.table = VersionedTable(wh, "stream", "user_stage_progress/levels")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        rows = staged_event_rows(stream).where(
            F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        )
        return rows.groupBy("user_id", stage_level(F.col("event_name")).alias("level")).agg(
            F.min("event_time").alias("first_at"), F.count(F.lit(1)).alias("rows")
        )

    def process(self, updated: DataFrame, batch_id: int) -> None:
        c = self.table.latest_commit()
        if c is not None and c[1] is not None and c[1] >= batch_id:
            return
        old = self.table.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        updated = updated.persist()  # read twice below; the aggregation may run once only
        keys = ["user_id", "level"]
        merged = old.join(updated.select(*keys), keys, "left_anti").unionByName(
            updated.select("user_id", F.col("level").cast("int"), "first_at",
                           F.col("rows").cast("long"))
        )
        self.table.write_new(merged, tag=batch_id)
        updated.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        q = (
            self.aggregate(stream).writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    def result(self) -> DataFrame:
        c = self.table.latest_commit()
        levels = self.table.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        return user_stage_progress_from_levels(levels)


class DailyRevenue(_Processor):
    """Revenue and purchases per purchase date, each purchase id counted once (no watermark)."""

    SCHEMA = "conversion_date date, purchases long, pence long"
    IDS = "cid string"

    def __init__(self, wh: Warehouse):
        super().__init__(wh, "daily_revenue")
        self.totals = VersionedTable(wh, "stream", "daily_revenue/totals")
        self.ids = AppendLog(self.spark, wh.path("stream", "daily_revenue/ids"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            trim_spaces(F.col("conversion_id")).alias("cid"),
            parse_date(F.col("conversion_date")).alias("conversion_date"),
            to_money(F.col("revenue")).alias("revenue"),
            F.struct("received_at", "conversion_id", "user_id", "conversion_date",
                     "conversion_type", "revenue", "plan_name").alias("o"),
        ).where(F.col("conversion_date").isNotNull())
        firsts = rows.where(F.col("cid").isNotNull()).groupBy("cid").agg(
            F.min_by(F.struct("conversion_date", "revenue"), "o").alias("f")
        ).select("cid", "f.conversion_date", "f.revenue")
        known = self.ids.read(self.IDS, before=batch_id)
        fresh = firsts.join(known, "cid", "left_anti").checkpoint()
        if not self._applied(self.totals, batch_id):
            c = self.totals.latest_commit()
            old = self.totals.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
            counted = fresh.select("conversion_date", "revenue").unionByName(
                rows.where(F.col("cid").isNull()).select("conversion_date", "revenue")
            )
            add = counted.groupBy("conversion_date").agg(
                F.count(F.lit(1)).alias("purchases"),
                F.sum((F.col("revenue") * 100).cast("long")).alias("pence"),
            )
            merged = old.unionByName(add).groupBy("conversion_date").agg(
                F.sum("purchases").cast("long").alias("purchases"),
                F.sum("pence").cast("long").alias("pence"),
            )
            self.totals.write_new(merged, tag=batch_id)
        self.ids.append(fresh.select("cid"), batch_id)

    def result(self) -> DataFrame:
        c = self.totals.latest_commit()
        t = self.totals.read(c[0]) if c else self.spark.createDataFrame([], self.SCHEMA)
        return t.select("conversion_date", "purchases", (F.col("pence") / 100.0).alias("revenue"))


def conversions_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return read_feed_stream(spark, path, CONVERSIONS, files_per_batch)

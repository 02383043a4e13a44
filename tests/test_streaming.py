"""Streaming jobs against their exact batch results, with replays and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from funnelry.sources.feeds import CONVERSIONS, EVENTS
from funnelry.sources.warehouse import Warehouse
from funnelry.streaming import exact
from funnelry.streaming import processors as P

# Made-up event deliveries: in-order rows, a late row, an equal-time group,
# a repeat inside and one beyond the seven-day horizon, junk times, NULL users.
EVENT_ROWS = [
    ("E1", "S1", "u1", "2024-01-01 10:00:00", "page_view", "/", "2024-01-01 10:00:05"),
    ("E2", "S1", "u1", "2024-01-01 10:20:00", "signup_completed", "/", "2024-01-01 10:20:05"),
    ("E3", "S1", "u1", "2024-01-01 10:50:00", "page_view", "/", "2024-01-01 10:50:05"),
    ("E4", "S2", "u2", "2024-01-01 13:00:00", "page_view", "/", "2024-01-01 13:00:01"),
    ("E5", "S2", "u2", "2024-01-01 09:00:00", "Purchase_Completed ", "/", "2024-01-01 13:05:00"),
    ("E6", "S2", "u2", "2024-01-01 12:00:00", "page_view", "/", "2024-01-01 13:05:00"),
    ("E7", "S2", "u2", "2024-01-01 11:30:00", "activation_completed", "/", "2024-01-01 13:05:00"),
    ("E1", "S1", "u1", "2024-01-01 10:00:00", "page_view", "/", "2024-01-03 00:00:00"),
    ("E1", "S1", "u1", "2024-01-01 10:00:00", "page_view", "/", "2024-01-12 00:00:00"),
    (" E4", "S2", "u2", "2024-01-01 13:00:00", "page_view", "/", "2024-01-12 00:00:00"),
    ("E8", "S3", None, "2024-01-02 08:00:00", "page_view", "/", "2024-01-12 00:00:00"),
    ("E9", "S3", "u3", "now", "page_view", "/", "2024-01-12 00:00:00"),
    ("E10", "S3", "u3", "2024-01-11T23:59:00Z", "page_view", "/", "2024-01-12 00:00:01"),
    ("E11", "S3", "u3", "2024-01-12 00:29:00", "purchase_completed", "/", "2024-01-12 00:30:00"),
    ("E12", "S3", "u3", "2024-01-12 00:59:00", "page_view", "/", "2024-01-12 01:00:00"),
]

# Made-up purchase deliveries: a re-delivered id, NULL ids, a junk date.
CONVERSION_ROWS = [
    ("C1", "u1", "2024-01-01", "renewal", 10.0, "Basic", "2024-01-01 01:00:00"),
    ("C1", "u1", "2024-01-01", "renewal", 10.0, "Basic", "2024-01-02 01:00:00"),
    (" C1", "u1", "2024-01-02", "renewal", 11.0, "Basic", "2024-01-05 01:00:00"),
    (None, "u2", "2024-01-01", "renewal", 5.0, "Team", "2024-01-01 02:00:00"),
    (None, "u2", "2024-01-01", "renewal", 5.0, "Team", "2024-01-01 02:00:00"),
    ("C2", "u3", "junk", "refund", -3.0, "Team", "2024-01-01 03:00:00"),
    ("C2", "u3", "2024-01-03", "refund", -3.0, "Team", "2024-01-03 03:00:00"),
    ("C3", "u4", "2024-01-03", "upgrade", None, "Team", "2024-01-03 04:00:00"),
]


def _frame(spark, rows, feed):
    ddl = ", ".join(f"{f.name} {'double' if f.name == 'revenue' else 'string'}"
                    for f in feed.schema.fields)
    return spark.createDataFrame(rows, ddl).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def _write_slices(df, folder, cuts):
    lo = None
    for i, hi in enumerate([*cuts, None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") > F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("received_at") <= F.lit(hi).cast("timestamp_ntz"))
        df.where(cond).coalesce(1).write.parquet(f"{folder}/slice={i:03d}")
        lo = hi


def _rows(df, cols):
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


CUTS = ["2024-01-01 10:20:05", "2024-01-01 13:00:01", "2024-01-05 00:00:00"]


@pytest.mark.parametrize("cuts", [[], CUTS], ids=["one-batch", "four-batches"])
@pytest.mark.parametrize("kind", ["hourly", "sessions", "dedupe", "progress", "revenue"])
def test_stream_equals_exact(spark, kind, cuts):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-stream-"))
    feed = CONVERSIONS if kind == "revenue" else EVENTS
    df = _frame(spark, CONVERSION_ROWS if kind == "revenue" else EVENT_ROWS, feed)
    folder = wh.path("input", feed.name)
    _write_slices(df, folder, cuts)
    stream = (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    ckpt = wh.path("checkpoint", kind)
    if kind == "hourly":
        proc, want = P.HourlyEventCounts(wh), exact.event_counts_hourly(df)
    elif kind == "sessions":
        proc, want = P.SessionWindows(wh), exact.sessionize_accepted(df)
    elif kind == "dedupe":
        proc, want = P.DedupeEvents(wh), exact.dedupe_within_horizon(df)
    elif kind == "progress":
        proc, want = P.UserStageProgress(wh), exact.user_stage_progress(df)
    else:
        proc, want = P.DailyRevenue(wh), exact.daily_revenue(df)
    if kind == "progress":
        proc.run(stream, ckpt)
    else:
        P.run_to_end(stream, proc, ckpt)
    got = proc.result()
    assert _rows(got, want.columns) == _rows(want, want.columns)
    # A restart over the same checkpoint processes nothing new and changes nothing.
    if kind == "progress":
        proc.run(stream, ckpt)
    else:
        P.run_to_end(stream, proc, ckpt)
    assert _rows(proc.result(), want.columns) == _rows(want, want.columns)


def test_replayed_batch_is_applied_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-stream-"))
    df = _frame(spark, EVENT_ROWS, EVENTS)
    proc = P.HourlyEventCounts(wh)
    proc.process(df, 0)
    proc.process(df, 0)
    want = exact.event_counts_hourly(df)
    assert _rows(proc.result(), want.columns) == _rows(want, want.columns)


def test_exact_rules_on_made_up_rows(spark):
    df = _frame(spark, EVENT_ROWS, EVENTS)
    hourly = {str(r.window_start): (r.accepted_rows, r.late_rows)
              for r in exact.event_counts_hourly(df).collect()}
    # E5 (09:00) arrives after E4 (13:00): its watermark is 11:00, so it is late.
    assert hourly["2024-01-01 09:00:00"] == (0, 1)
    # E7 (11:30) is in the same delivery as E5 and E6: not late (11:30 >= 11:00).
    assert hourly["2024-01-01 11:00:00"] == (1, 0)
    emitted = _rows(exact.dedupe_within_horizon(df), ["event_id", "received_at"])
    e1 = [r for r in emitted if r[0] == "E1"]
    # E1 again after 2 days is dropped; after 11 days it is emitted again.
    assert [r[1] for r in e1] == ["2024-01-01 10:00:05", "2024-01-12 00:00:00"]
    progress = {r.user_id: (r.stage, r.events) for r in exact.user_stage_progress(df).collect()}
    # u2 has four events plus the re-delivered " E4": repeats count.
    assert progress["u2"] == ("purchased", 5)
    assert progress["u1"] == ("signed_up", 5)

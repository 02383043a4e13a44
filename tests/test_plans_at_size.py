"""Plans whose tasks would hold far more than their share of the input."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from funnelry.operators import automation, events, quality
from funnelry.sources import feeds


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_no_sketch_of_users_per_event(spark, capsys):
    rows = spark.sql("SELECT timestamp '2024-05-01 10:00:00' AS event_time, 'u' AS user_id, string(id) AS event_id FROM range(3)")
    daily = events.approx_daily_active_users(rows)
    grouped = re.findall(r"keys=\[([^\]]*)\], functions=\[[^\]]*approx_count_distinct", plan(daily, capsys))
    assert grouped and not any("event_id" in keys for keys in grouped)
    assert [tuple(r)[1:] for r in daily.collect()] == [(1, 3)]


def test_profiles_read_one_column_at_a_time(spark, capsys):
    tables = {"t": spark.sql("SELECT * FROM VALUES ('a', 0.0D), (' ', -0.0D), (NULL, NULL) AS t(name, amount)")}
    profile, contents = quality.column_null_profile(tables), quality.column_contents(tables)
    assert "Generate" not in plan(profile, capsys) + plan(contents, capsys)
    assert sorted(map(tuple, profile.collect())) == [("t", "amount", 3, 1, 0, 1), ("t", "name", 3, 1, 1, 2)]
    assert sorted(map(tuple, contents.collect())) == [("t", "amount", 3, 2, 1, None), ("t", "name", 3, 2, 2, 2)]


def test_loading_holds_each_row_once(spark):
    rows = spark.sql("SELECT 'u' AS user_id, a AS country, b AS device_type, timestamp_ntz '2024-05-01 10:00:00' AS received_at FROM VALUES ('x', NULL), (NULL, 'x') AS t(a, b)")
    users = rows.select(*[c if c in rows.columns else F.lit(None).cast("string").alias(c) for c in feeds.USERS.columns])
    assert feeds._latest_rows(users, feeds.USERS).schema.simpleString().count("country") == 1
    assert feeds.key_clashes(users, feeds.USERS).count() == 1
    assert feeds.load_checked(users.where("country = 'x'").union(users.where("country = 'x'")), feeds.USERS).count() == 1


def test_sessions_of_quiet_accounts_are_not_rebuilt(spark, monkeypatch):
    rows = spark.sql("SELECT string(id) AS event_id, if(id < 100, 'busy', 'u' || id % 50) AS user_id, timestamp_seconds(id) AS event_time, 'page_view' AS event_name FROM range(1000)")
    read, rebuild = [], automation.sessionize_events
    monkeypatch.setattr(automation, "sessionize_events", lambda events: read.append(events.count()) or rebuild(events))
    assert [tuple(r) for r in automation.automated_accounts(rows).collect()] == [("busy", 100, 100, 1, 1, 10.0)]
    assert read == [100]

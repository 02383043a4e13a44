"""Automated accounts: found by how they behave, so that traffic figures count people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.functions.numbers import pct
from funnelry.operators.events import sessionize_events
from funnelry.session import store

#: Events in one session, and clock hours with events in one day, that no person reaches.
SESSION_EVENTS, DAY_HOURS = 100, 20


def automated_accounts(stg_events: DataFrame, session_events: int = SESSION_EVENTS, day_hours: int = DAY_HOURS) -> DataFrame:
    """Accounts with a session or a day that is too busy for a person, and what they did.

    Events are counted per account and hour first, so an account with a third of
    all events is combined before the shuffle. A session has no more events than
    its account, so most accounts are ruled out by these counts, and sessions are
    rebuilt for the others only.
    """
    timed = stg_events.where("event_time IS NOT NULL")
    hours = timed.groupBy("user_id", F.date_trunc("hour", "event_time").alias("hour")).agg(F.count("*").alias("n"))
    days = hours.groupBy("user_id", F.to_date("hour").alias("day")).agg(F.count("*").alias("hours"), F.sum("n").alias("n"))
    accounts = days.where("user_id != ''").groupBy("user_id").agg(
        F.sum("n").alias("events"), F.max("hours").cast("int").alias("busiest_day_hours"), F.count("*").alias("active_days")
    )
    busy = store(accounts.where((F.col("events") >= session_events) | (F.col("busiest_day_hours") >= day_hours)))
    sessions = sessionize_events(timed.join(busy, "user_id", "left_semi")).groupBy("user_id").agg(F.max("event_count").alias("largest_session"))
    found = busy.join(sessions, "user_id").where((F.col("largest_session") >= session_events) | (F.col("busiest_day_hours") >= day_hours))
    return found.crossJoin(F.broadcast(timed.agg(F.count("*").alias("total")))).select(
        "user_id", "events", "largest_session", "busiest_day_hours", "active_days", pct(F.col("events"), F.col("total")).alias("events_pct")
    )


def events_of_people(stg_events: DataFrame, automated: DataFrame) -> DataFrame:
    """All events but those of automated accounts that have a time."""
    left = stg_events.where("event_time IS NOT NULL").join(automated.select("user_id"), "user_id", "left_anti")
    return left.select(stg_events.columns).unionByName(stg_events.where("event_time IS NULL"))

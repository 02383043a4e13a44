"""Merging the user ids of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.operators.components import connected_components
from funnelry.session import materialize


def stitch_user_identities(stg_users: DataFrame, stg_sessions: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Person of every user id: ids seen in one session belong together, over any number of steps.

    ``person_id`` is the smallest id of the person. NULL and empty ids are left out,
    and sessions without an id link nobody. A session of n ids gives n - 1 links, each
    to its smallest id, never all pairs.
    """
    seen = materialize(
        stg_sessions.select("user_id", "session_id").unionByName(stg_events.select("user_id", "session_id"))
        .unionByName(stg_users.select("user_id", F.lit(None).cast("string").alias("session_id")))
        .where("user_id != ''").distinct()
    )
    shared = (
        seen.where("session_id != ''").groupBy("session_id")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest")).where("lowest != highest")
    )
    links = seen.join(shared, "session_id").where("user_id != lowest").select("user_id", "lowest")
    people = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("person_id"))
    persons = (
        seen.select("user_id").distinct().join(people, "user_id", "left")
        .select("user_id", F.coalesce("person_id", "user_id").alias("person_id"))
    )
    sizes = people.groupBy("person_id").agg(F.count("*").alias("ids_of_person"))
    return persons.join(sizes, "person_id", "left").select(
        "user_id", "person_id", F.coalesce("ids_of_person", F.lit(1)).cast("long").alias("ids_of_person")
    )

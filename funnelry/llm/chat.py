"""Chat formatting: every chosen branch of a reply tree becomes one conversation.

Messages name the message they reply to. Self-joins that double their reach
each round find the depth and score of every message and then collect the paths
from the best leaves back to the roots, so a thread of a thousand replies takes
ten rounds.

The template marks each turn as ``<|turn|>role<|says|>text<|end|>``. Inside
roles and texts a backslash follows every ``<``, ``[`` and backslash, so that no
control string (these marks, ``</s>``, ``[INST]`` ...) survives in a text, and
dropping it again gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.session import materialize

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def _ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of each message that has a root, and the jumps of each round.

    Round k holds the 2^k-th message above each message. The joins are on
    message ids, which are unique, so no key is hot.
    """
    parents = messages.select(F.col("id").alias("_known"))
    now = materialize(
        messages.join(parents, messages["parent"] == parents["_known"], "left").select(
            "id", F.col("_known").alias("up"), F.lit(1).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")
        )
    )
    limit = now.count().bit_length() + 1
    jumps = []
    while len(jumps) < limit and not now.where("up is not null").isEmpty():
        jumps.append(now.where("up is not null").select("id", "up"))
        above = now.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        now = materialize(
            now.join(above, now["up"] == above["_id"], "left").select(
                "id",
                F.col("_up").alias("up"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            )
        )
    return now.where("up is null").select("id", "depth", "total"), jumps


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree: ``tree``, ``leaf``, ``branch``, ``id``, ``depth``.

    ``messages`` has ``tree``, ``id`` (unique), ``parent``, ``score``. A branch
    is a path from a root to a leaf; branches rank by their mean score, then by
    length, then by the id of the leaf. A message whose parent is missing is a
    root. Messages that reply to each other in a circle have no root and are in
    no branch.
    """
    reached, jumps = _ancestors(messages)
    leaves = messages.select("tree", "id").join(messages.select(F.col("parent").alias("id")).distinct(), "id", "left_anti").join(reached, "id")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= best)
    paths = chosen.select("tree", F.col("id").alias("leaf"), "branch", "id")
    for jump in reversed(jumps):
        higher = paths.join(jump, "id").select("tree", "leaf", "branch", F.col("up").alias("id"))
        paths = paths.unionByName(higher)
        if jump is not jumps[0]:
            paths = materialize(paths)
    return paths.join(reached.select("id", "depth"), "id")


def format_branches(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch.

    ``messages`` also has ``role`` and ``text``; nulls count as empty. Returns
    ``tree``, ``branch``, ``formatted`` and ``loss``, the spans (``start``,
    ``end`` in characters) of the texts that role ``learn_from`` says.
    """
    turn = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    said = escaped(F.coalesce("text", F.lit("")))
    parts = branches(messages, best).join(messages.select("id", "role", "text"), "id")
    parts = parts.select(
        "tree", "branch", F.struct("depth", turn.alias("head"), said.alias("said"), F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn")).alias("turn")
    )
    turns = parts.groupBy("tree", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["said"]) + len(END)).alias("at"),
            F.when(
                t["learn"],
                F.concat(
                    a["spans"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(t["head"])).alias("start"),
                            (a["at"] + F.length(t["head"]) + F.length(t["said"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return turns.select(
        "tree",
        "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring_index(p, SAYS, 1)).alias("role"),
            unescaped(F.regexp_extract(p, r"(?s)<\|says\|>(.*)<\|end\|>\z", 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, in order, as it was said."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as messages of reply trees.

    Each row replies to the one before it by turn; rows of the same turn follow
    each other by role and text, rows without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rank = F.row_number().over(order)
    name = lambda n: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), n.cast("string"))
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .withColumn("_n", rank)
        .select(
            F.col("conv_id").alias("tree"),
            name(F.col("_n")).alias("id"),
            F.when(F.col("_n") > 1, name(F.col("_n") - 1)).alias("parent"),
            F.lit(0.0).alias("score"),
            "role",
            "text",
        )
    )

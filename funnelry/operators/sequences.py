"""Per-key ordered operations that never sort a whole key in one task.

A key (a user) may hold a third of all rows, so ordering by a window over the
key alone would put all of them in one task. These helpers order rows within
(key, time slice) partitions instead and stitch neighbouring slices together
through a per-(key, slice) summary, which has one row per active slice and so
stays small however many rows a key holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.session import materialize


def consecutive_pairs(
    df: DataFrame, key: str, slice_col: Column, order: list[str], value: str
) -> DataFrame:
    """(key, from_value, to_value) for each pair of consecutive rows of a key.

    Rows are ordered by ``order`` (ascending, NULLs first, fully deterministic
    order columns expected) within a key; ``slice_col`` must be non-decreasing
    in that order (e.g. the day of the first order column). One window pass
    over (key, slice) pairs rows inside a slice and marks each slice's first
    and last row; it is checkpointed because the slice stitching reads it again.
    """
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    passed = materialize(
        df.withColumn("_slice", slice_col)
        .withColumn("_next", F.lead(value).over(w))
        .withColumn("_has_next", F.lead(F.lit(True)).over(w))
        .withColumn("_is_first", F.row_number().over(w) == 1)
    )
    inside = passed.where(F.col("_has_next")).select(
        key, F.col(value).alias("from_value"), F.col("_next").alias("to_value")
    )
    ends = passed.where(F.col("_is_first") | F.col("_has_next").isNull()).groupBy(key, "_slice").agg(
        F.max(F.when(F.col("_is_first"), F.struct(F.col(value).alias("v")))).alias("_first"),
        F.max(F.when(F.col("_has_next").isNull(), F.struct(F.col(value).alias("v")))).alias(
            "_last"),
    )
    # One row per (key, active slice): days, so at most a few thousand per key.
    sw = Window.partitionBy(key).orderBy("_slice")
    across = (
        ends.withColumn("_prev_last", F.lag("_last").over(sw))
        .withColumn("_has_prev", F.lag(F.lit(True)).over(sw))
        .where(F.col("_has_prev"))
        .select(key, F.col("_prev_last.v").alias("from_value"),
                F.col("_first.v").alias("to_value"))
    )
    return inside.unionByName(across)


def latest_before(
    probes: DataFrame,
    marks: DataFrame,
    key: str,
    probe_time: str,
    mark_time: str,
    mark_tiebreak: str,
    mark_value: str,
    slice_fmt: str = "yyyy-MM-dd",
) -> DataFrame:
    """As-of lookup: for each probe row, the value of its key's latest earlier mark.

    A mark qualifies when ``mark_time < probe_time``; among marks at the same
    latest time the one with the largest ``mark_tiebreak`` wins. Returns the
    probe rows plus ``asof_value`` (NULL when no mark qualifies) and
    ``asof_found``. Marks of keys without probes are dropped first (a
    semi-join). Probes and marks are ordered together within (key, day slice);
    a probe without an earlier mark in its own slice takes the latest mark of
    the key's earlier slices from a per-slice summary.
    """
    marks = marks.join(probes.select(key).distinct(), key, "left_semi")
    mark = F.struct(
        F.col(mark_time).alias("t"),
        F.col(mark_tiebreak).cast("string").alias("tb"),
        F.col(mark_value).cast("string").alias("v"),
    )
    mark_type = marks.select(mark.alias("m")).schema["m"].dataType
    payload = F.struct(*[F.col(c) for c in probes.columns])
    payload_type = probes.select(payload.alias("p")).schema["p"].dataType
    tagged_p = probes.select(
        F.col(key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_tb"), F.lit(None).cast(mark_type).alias("_m"),
        payload.alias("_p"),
    )
    tagged_m = marks.select(
        F.col(key).alias("_k"), F.col(mark_time).alias("_t"), F.lit(-1).alias("_kind"),
        F.col(mark_tiebreak).cast("string").alias("_tb"), mark.alias("_m"),
        F.lit(None).cast(payload_type).alias("_p"),
    )
    u = tagged_p.unionByName(tagged_m).withColumn("_slice", F.date_format("_t", slice_fmt))
    # At equal times a probe sorts before marks, so only strictly earlier marks count.
    w = (
        Window.partitionBy("_k", "_slice")
        .orderBy(F.col("_t"), F.col("_kind").desc(), F.col("_tb"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = materialize(u.withColumn("_in_slice", F.max("_m").over(w)))
    in_slice = u.where(F.col("_kind") == 0)

    # One row per (key, slice): the slice's last mark and whether it holds probes.
    summary = u.groupBy("_k", "_slice").agg(
        F.max("_m").alias("_own"), F.max(F.col("_kind") == 0).alias("_probed")
    )
    sw = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.withColumn("_prior", F.max("_own").over(sw))
        .where(F.col("_probed"))
        .select("_k", "_slice", "_prior")
    )
    found = F.coalesce(F.col("_in_slice"), F.col("_prior"))
    return in_slice.join(carried, ["_k", "_slice"]).select(
        *[F.col(f"_p.{c}").alias(c) for c in probes.columns],
        found["v"].alias("asof_value"),
        found.isNotNull().alias("asof_found"),
    )


def with_neighbours(
    df: DataFrame, key: str, slice_col: Column, order: list[Column], value: Column
) -> DataFrame:
    """Add ``_prev``/``_next``: ``value`` of the previous and next row of the same key.

    ``order`` must order a key's rows completely and ``slice_col`` must be
    non-decreasing along it. Rows are ordered within (key, slice); the ends of
    a slice look up the neighbouring active slices of the key through a
    per-slice summary. ``_has_prev``/``_has_next`` tell a NULL value from no row.
    """
    d = df.withColumn("_slice", slice_col).withColumn("_val", value)
    d = d.withColumn("_ord", F.struct(*order))
    w = Window.partitionBy(key, "_slice").orderBy("_ord")
    d = materialize(
        d.withColumn("_p", F.lag("_val").over(w))
        .withColumn("_hp", F.lag(F.lit(True)).over(w))
        .withColumn("_n", F.lead("_val").over(w))
        .withColumn("_hn", F.lead(F.lit(True)).over(w))
    )
    ends = d.where(F.col("_hp").isNull() | F.col("_hn").isNull()).groupBy(key, "_slice").agg(
        F.max(F.when(F.col("_hp").isNull(), F.struct(F.col("_val").alias("v")))).alias("_first"),
        F.max(F.when(F.col("_hn").isNull(), F.struct(F.col("_val").alias("v")))).alias("_last"),
    )
    sw = Window.partitionBy(key).orderBy("_slice")
    ends = ends.select(
        key, "_slice",
        F.lag("_last").over(sw)["v"].alias("_slice_prev"),
        F.lag(F.lit(True)).over(sw).alias("_slice_hp"),
        F.lead("_first").over(sw)["v"].alias("_slice_next"),
        F.lead(F.lit(True)).over(sw).alias("_slice_hn"),
    )
    d = d.join(ends, [key, "_slice"])
    return d.select(
        *[c for c in df.columns],
        F.when(F.col("_hp"), F.col("_p")).otherwise(F.col("_slice_prev")).alias("_prev"),
        F.coalesce(F.col("_hp"), F.col("_slice_hp"), F.lit(False)).alias("_has_prev"),
        F.when(F.col("_hn"), F.col("_n")).otherwise(F.col("_slice_next")).alias("_next"),
        F.coalesce(F.col("_hn"), F.col("_slice_hn"), F.lit(False)).alias("_has_next"),
    )

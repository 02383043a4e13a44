"""Gap-free ranking of a whole table without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task. Instead the table is range-partitioned and sorted by the ranking order,
checkpointed so that the partitioning is fixed, and each row's rank is its
position inside its partition plus the number of rows in earlier partitions.
The per-partition counts have one row per partition, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.session import ensure_checkpoint_dir


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row under ``order`` (ties must be broken)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_part", "_offset")
    )

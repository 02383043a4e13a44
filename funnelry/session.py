"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`use_utc` (and by :func:`local_session`).
JOB_SETTINGS = {
    # Feed times are UTC; instants, dates and months are all read in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session options every funnel job assumes (UTC time zone, AQE)."""
    for k, v in JOB_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library on one machine (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("funnelry")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's checkpoint folder if it has none yet.

    The folder is ``spark.checkpoint.dir``; only where that is unset, a
    ``_checkpoints`` folder inside the session's warehouse folder (shared
    storage, like every stored table) is used.
    """
    # Spark then deletes a checkpoint once no DataFrame refers to it any more.
    spark.sparkContext._jsc.sc().conf().set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the stored copy.

    Used where a plan reads one intermediate result several times (a window
    pass, then a per-slice summary of it, then a join back): the upstream work
    runs once, later branches scan the checkpoint, and lineage is cut, so a
    lost executor costs a re-read instead of a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write ``df`` to the shared checkpoint folder and return the stored table.

    Unlike after :func:`materialize`, Spark knows the size of the result, so a
    small one is sent to the tasks that join it and the other side isn't shuffled.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

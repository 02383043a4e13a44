"""Immutable, numbered table versions and append-only logs with commit markers.

Both never rewrite what an earlier run wrote. New data goes to a fresh folder
and becomes visible only when a small commit marker is written after it, so a
job that stops half way leaves the committed state readable and can simply be
run again. Micro-batch processors tag each commit with the batch id, which
makes a replayed batch a no-op (exactly-once effects on these stores).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.sources.warehouse import Warehouse


class VersionedTable:
    """A table stored as immutable, numbered versions under one folder.

    Version ``n`` is written to a fresh attempt folder ``data/v=n/a=<id>``
    and counts once its commit marker (``commits/v=n``, naming the attempt,
    written after the data) exists. An interrupted attempt is never read and
    the next run writes the same version number to a new attempt folder. One
    writer per table at a time.
    """

    def __init__(self, wh: Warehouse, layer: str, name: str):
        self.spark = wh.spark
        self.base = wh.path(layer, name)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/commits")
        except AnalysisException:
            return None

    def versions(self) -> list[int]:
        """Committed version numbers, ascending (one marker row per version)."""
        c = self._commits()
        if c is None:
            return []
        return sorted({int(r.v) for r in c.select("v").collect()})

    def tags(self) -> dict[int, int | None]:
        """The tag of every committed version."""
        c = self._commits()
        return {} if c is None else {int(r["v"]): r["tag"] for r in c.select("v", "tag").collect()}

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _marker(self, version: int):
        rows = self.spark.read.parquet(f"{self.base}/commits/v={version}").collect()
        return rows[0]

    def read(self, version: int) -> DataFrame:
        attempt = self._marker(version)["attempt"]
        return self.spark.read.parquet(f"{self.base}/data/v={version}/a={attempt}")

    def write_new(self, df: DataFrame, tag: int | None = None, note: str | None = None) -> int:
        """Write ``df`` as the next committed version; returns its number.

        ``tag`` (e.g. a micro-batch id) and a small ``note`` (e.g. a stream's
        high-water mark) are stored in the commit marker, so they commit
        together with the data.
        """
        version = (self.latest_version() or 0) + 1
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.base}/data/v={version}/a={attempt}")
        self.spark.createDataFrame(
            [(attempt, tag, note)], "attempt string, tag long, note string"
        ).coalesce(1).write.mode("append").parquet(f"{self.base}/commits/v={version}")
        return version

    def latest_commit(self):
        """(version, tag, note) of the latest committed version, or None."""
        v = self.latest_version()
        if v is None:
            return None
        row = self._marker(v)
        return v, row["tag"], row["note"]


class AppendLog:
    """Append-only table: each append is one committed part tagged by a batch id.

    Parts live in ``data/b=<batch>/a=<attempt>``; the commit marker
    ``commits/b=<batch>`` names the attempt that counts. A replayed batch
    finds its commit and is skipped; an interrupted attempt is never read.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/commits")
        except AnalysisException:
            return None

    def is_committed(self, batch: int) -> bool:
        c = self.committed()
        return c is not None and bool(c.where(F.col("b") == batch).limit(1).collect())

    def append(self, df: DataFrame, batch: int) -> None:
        if self.is_committed(batch):
            return
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.base}/data/b={batch}/a={attempt}")
        self.spark.createDataFrame([(attempt,)], "a string").write.mode("errorifexists").parquet(
            f"{self.base}/commits/b={batch}"
        )

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Committed parts (of batches before ``before``), empty with ``schema`` if none."""
        c = self.committed()
        if c is not None and before is not None:
            c = c.where(F.col("b") < before)
        if c is None or not c.limit(1).collect():
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.schema(f"{schema}, b long, a string").parquet(f"{self.base}/data")
        # One commit row per batch: a tiny table, broadcast into the scan's join.
        return data.join(F.broadcast(c.select("b", "a")), ["b", "a"], "left_semi").drop("b", "a")

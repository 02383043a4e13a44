"""Stored warehouse layers: where tables live and how they are written and read.

A warehouse is a folder of Parquet tables, grouped by layer: ``raw/``,
``staging/``, ``mart/`` and the report folders. Every write goes to a new
folder. A job publishes its tables with one marker row, written last, that names
the tables it wrote and the versions of the tables it read. So a table is never
changed while someone reads it, a job that stops half way changes nothing, and
jobs that write different tables at once all stay visible.

Whoever opens the warehouse goes through the markers in their order. One whose
job read a table that was replaced in the meantime doesn't count: the job notices
this when it publishes and raises :class:`WarehouseConflict`. Nothing is locked.

The default location for a source folder is under the session's
``spark.sql.warehouse.dir`` (or ``funnelry.warehouse.dir`` when set), in a
sub-folder derived from the source path, so two sources never share tables.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_DIR_SETTING = "funnelry.warehouse.dir"

RAW, STAGING, MART, REPORT, QUARANTINE, STATE = (
    "raw", "staging", "mart", "report", "quarantine", "state",
)


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the feeds in ``source_dir``."""
    base = spark.conf.get(WAREHOUSE_DIR_SETTING, None) or os.path.join(
        spark.conf.get("spark.sql.warehouse.dir"), "funnelry"
    )
    src = os.path.abspath(source_dir.rstrip("/")) if "://" not in source_dir else source_dir
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(src.rstrip("/"))) or "source"
    digest = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{name}-{digest}"


MARKER_SCHEMA = (
    "published_at long, id string, inputs string, "
    "tables map<string, struct<folder: string, schema: string>>, based_on map<string, string>"
)

#: Folders that this application wrote, by warehouse root. Only these are ever removed.
_WRITTEN: dict[str, set[str]] = {}
#: Folders that warehouse objects have opened and not let go of yet, by object.
_OPENED: dict[str, set[str]] = {}
#: Folders of builds that are still going on, by warehouse object.
_UNPUBLISHED: dict[str, set[str]] = {}


class WarehouseConflict(RuntimeError):
    """A table that a job read was replaced before the job could publish its own tables."""


class Warehouse:
    """Stored tables of one warehouse root, as of its creation and its own writes.

    ``inputs`` tells what the published tables were built from (see
    :func:`funnelry.sources.feeds.delivered_files`). Use one object per job, and
    :meth:`close` it when nothing that it opened will be read any more.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._id = uuid.uuid4().hex
        self._tables, self.inputs, _ = self._published()
        #: Published versions that this object has read: what it writes may depend on them.
        self._based_on: dict[str, str] = {}
        self._pending: set[str] = set()
        self._open_builds = 0

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> Warehouse:
        return cls(spark, default_root(spark, source_dir))

    def _published(self) -> tuple[dict[str, tuple[str, str]], str | None, set[str]]:
        """The tables and inputs that the markers add up to, and the markers that count."""
        try:
            markers = self.spark.read.schema(MARKER_SCHEMA).parquet(f"{self.root}/published").collect()
        except AnalysisException:  # nothing published yet
            markers = []
        tables: dict[str, tuple[str, str]] = {}
        inputs, counted = None, set()
        for m in sorted(markers, key=lambda m: (m["published_at"], m["id"] or "")):
            if all(tables.get(name, ("",))[0] == folder for name, folder in (m["based_on"] or {}).items()):
                tables |= {name: (t["folder"], t["schema"]) for name, t in m["tables"].items()}
                inputs = m["inputs"] or inputs
                counted.add(m["id"])
        return {name: t for name, t in tables.items() if t[0]}, inputs, counted

    @contextmanager
    def build(self, inputs: str | None = None) -> Iterator[None]:
        """Publish all tables written inside together, once the block has ended well.

        A build inside another one is part of it. After an error the warehouse
        object sees the tables from before again.
        """
        before, pending = dict(self._tables), set(self._pending)
        self._open_builds += 1
        try:
            yield
            if self._open_builds == 1:
                self._publish(inputs)
        except BaseException:
            self._tables, self._pending = before, pending
            raise
        finally:
            self._open_builds -= 1
            if not self._open_builds:
                _UNPUBLISHED.pop(self._id, None)
        self.inputs = inputs or self.inputs

    def _publish(self, inputs: str | None) -> None:
        marker = uuid.uuid4().hex
        tables = {name: self._tables.get(name, ("", "")) for name in self._pending}
        row = (time.time_ns(), marker, inputs, tables, self._based_on)
        self.spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        if marker not in self._published()[2]:
            raise WarehouseConflict(f"{self.root}: a table that this job read has been replaced; run it again")
        # What this object replaced itself is no conflict for what it writes next.
        self._based_on = {name: folder for name, folder in self._based_on.items() if name not in self._pending}
        self._pending = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by=None) -> str:
        """Store ``df`` as ``layer/name`` in a new folder, which is returned."""
        folder = f"{self.path(layer, name)}/{uuid.uuid4().hex}"
        with self.build():
            _WRITTEN.setdefault(self.root, set()).add(folder)
            _UNPUBLISHED.setdefault(self._id, set()).add(folder)
            df.write.partitionBy(*partition_by or ()).parquet(folder)
            self._tables[f"{layer}/{name}"] = (folder, df.schema.json())
            self._pending.add(f"{layer}/{name}")
        return folder

    def drop(self, layer: str, name: str) -> None:
        """Take a table out of the warehouse; a later clean-up removes its folder."""
        with self.build():
            del self._tables[f"{layer}/{name}"]
            self._pending.add(f"{layer}/{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        """The stored table; what is read stays as it is, whatever is written later."""
        table = f"{layer}/{name}"
        folder, schema = self._tables[table]
        if table not in self._pending:
            self._based_on[table] = folder
        _OPENED.setdefault(self._id, set()).add(folder)
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(folder)

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._tables

    def tables(self) -> list[tuple[str, str]]:
        """Layer and name of every stored table."""
        return [tuple(name.split("/", 1)) for name in sorted(self._tables)]

    def close(self) -> None:
        """Let go of every table this object has opened: a clean-up may remove replaced ones."""
        _OPENED.pop(self._id, None)

    def stored_bytes(self) -> DataFrame:
        """``layer``, ``table_name`` and ``bytes`` that all versions of each table occupy."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        found = files.load([self.path(*table) for table in self.tables()]).select("path", "length")
        # The path ends in layer, table, version and file; a table's name may have parts of its own.
        names = self.spark.createDataFrame([(f"/{layer}/{name}/", layer, name) for layer, name in self.tables()], "part string, layer string, table_name string")
        return found.join(F.broadcast(names), F.col("path").contains(F.col("part"))).groupBy("layer", "table_name").agg(F.sum("length").alias("bytes"))

    def clean_up(self) -> list[str]:
        """Remove the folders of replaced tables and return them.

        Only folders that this application wrote are removed. Those that are
        published or about to be, or that a warehouse object has opened and not
        closed, stay. It can stop anywhere: no current table is touched. Applications elsewhere
        that still read a replaced version must have ended.
        """
        kept = {folder for folder, _ in self._published()[0].values()}.union(*_OPENED.values(), *_UNPUBLISHED.values())
        written = _WRITTEN.get(self.root, set())
        removed = sorted(written - kept)
        jvm = self.spark.sparkContext._jvm
        for folder in removed:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            written.discard(folder)
        return removed

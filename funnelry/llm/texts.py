"""Shared ground of the corpus operators: tables, Arrow passes over texts, samples."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelry.session import use_utc

#: Rows handed to Python at once; with very long texts a batch stays small.
BATCH_ROWS = 1000

#: What a text function gets (UTF-8 texts, None for null) and gives (columns by name).
TextFunction = Callable[[list], dict]


#: How to clear what a module keeps in this Python worker between its tasks, by module.
_LEFT: dict[str, Callable[[], None]] = {}


def keep_for_module(module: str, clear: Callable[[], None]) -> None:
    """Note that a module's text function keeps something for the next tasks of its kind."""
    _LEFT[module] = clear


def clear_others(module: str) -> None:
    """Clear what other modules' text functions left in this Python worker, and give freed memory back."""
    for name in [n for n in _LEFT if n != module]:
        _LEFT.pop(name)()
    pa.default_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Hand this library to the Python workers, once per Spark application.

    Clusters on which it is installed anyway just get a second copy.
    """
    context, package = spark.sparkContext, Path(__file__).parents[1]
    if f"{package.name}.zip" not in context._python_includes:
        archive = Path(tempfile.mkdtemp(prefix="library-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one table of a corpus folder and set the session for text batches."""
    use_utc(spark)
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_texts(
    docs: DataFrame, start: Callable[[], TextFunction], columns: Sequence[tuple[str, pa.DataType]], carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """One output row per document: its ``carry`` columns and what a text function gives.

    ``start`` runs once per task and returns the function, so that caches live
    as long as the task and no longer, unless :func:`keep_for_module` says
    otherwise. Nothing is shuffled.
    """
    ship_library(docs.sparkSession)
    carried = [docs.schema[c] for c in carry]
    kept = docs.select(*carry, F.col("text").cast("string").alias("text"))
    made = pa.schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_others(start.__module__)
        work = start()
        for batch in batches:
            texts = batch.column(len(carried)).cast(pa.large_binary()).to_pylist()
            out = work(texts)
            arrays = [batch.column(i) for i in range(len(carried))]
            arrays += [pa.array(out[f.name], f.type) for f in made]
            yield pa.RecordBatch.from_arrays(arrays, names=[*carry, *made.names])

    schema = from_arrow_schema(made)
    for field in reversed(carried):
        schema.fields.insert(0, field)
        schema.names.insert(0, field.name)
    return kept.mapInArrow(run, schema)


def bucket_of(key: str | Column, folds: int) -> Column:
    """A stable fold number of a key: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int]]:
    """At most ``rows`` labelled texts, each of them whole.

    The rows are those with the smallest hashed id, so the same tables always
    give the same sample. Ids are chosen from the labels alone; the chosen ids
    (at most ``rows``) are broadcast to the scan of the texts. Only the number of
    texts that a model learns from is bounded here, never what it scores.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(rows)
    )
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "_label", F.coalesce("text", F.lit("")).alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("_label", "ascending"), ("text", "ascending")])
    )
    return found["text"].to_pylist(), found["_label"].to_pylist()


def utf8(texts: Iterable[str]) -> list[bytes]:
    """Texts as UTF-8, the form in which text functions get them."""
    return [t.encode() for t in texts]

"""From raw documents to token ids: the corpus operators in a row.

``STAGES`` lists name and function of each stage. A stage takes the documents
its predecessor kept and returns documents with the same columns; the last one
returns their token ids. ``run`` writes what each stage keeps to the shared
checkpoint folder and hands the stored rows to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.llm import decontaminate, language, personal_data, sentencepieces, simhash
from funnelry.llm.queries import fitted_languages
from funnelry.llm.texts import corpus_table
from funnelry.session import ensure_checkpoint_dir


def _by_row(docs: DataFrame, *left_out: str) -> DataFrame:
    """Texts whose id is their row, so that no answer has to be joined back to the documents."""
    return docs.select(F.struct(*(c for c in docs.columns if c not in left_out)).alias("doc_id"), "text")


def _with_text(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """The rows that ``clean`` still holds, with its text and its length."""
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*((new[c] if c in new else F.col("doc_id")[c]).alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter: no language can be told for them."""
    found = language.identify_languages(_by_row(docs), fitted_languages(corpus_table(spark, sf_dir, "documents")))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a key of their
    own. It is stored with them, as it could change if it were worked out
    again. A row without an id is kept only if its group has no id at all; of
    rows with the same id, a hash of their content decides, then the key.

    The keys to keep are stored as well: Spark then knows their size and shuffles
    the texts only if the keys are too many to send to every executor.
    """
    run = uuid.uuid4().hex
    folder, row, content = f"{ensure_checkpoint_dir(spark)}/copies-{run}", f"row_{run}", f"content_{run}"
    keyed = docs.select("*", F.monotonically_increasing_id().alias(row), F.xxhash64(*docs.columns).alias(content))
    keyed.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    found = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, radius=3)
    groups = found.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id", content), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", content, row)).alias("first")
    groups.groupBy("component_id").agg(first).select(f"first.{row}").write.parquet(f"{folder}/kept")
    return rows.join(spark.read.parquet(f"{folder}/kept"), row, "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them."""
    return _with_text(docs, decontaminate.remove_contamination(_by_row(docs, "text"), corpus_table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _with_text(docs, personal_data.mask_personal_data(_by_row(docs, "text"), personal_data.trained_tagger()))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return sentencepieces.encode_texts(docs, sentencepieces.read_model())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

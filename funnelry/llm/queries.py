"""The corpus operators applied to the tables of a corpus folder, whole and with set parameters.

Each function takes ``(spark, folder)`` and returns one row per document or
conversation. Texts and spans are summed up in counts and digests, so that two
runs can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.llm import (
    chat,
    decontaminate,
    host_quality,
    language,
    periodic,
    personal_data,
    quality_cnn,
    sentencepieces,
    set_join,
    simhash,
    spelling,
    substrings,
    toxicity,
)
from funnelry.llm.texts import bucket_of, corpus_table, labelled_sample, utf8
from funnelry.session import materialize


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept."""
    return host_quality.judge_documents(corpus_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read turns and loss text back from the result."""
    made = chat.format_branches(materialize(chat.linear_threads(conversations)))
    turns = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = made.select("tree", "formatted", turns.alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of every document also stand in windows of benchmark items, and of which items."""
    found = decontaminate.find_hits(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def _labelled(spark: SparkSession, folder: str, label: str, rows: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels to learn from; every fifth document by hashed id is held out."""
    labels = corpus_table(spark, folder, "labels").where(bucket_of("doc_id", 5) != 0)
    texts, marks = labelled_sample(corpus_table(spark, folder, "documents"), labels, label, rows)
    return utf8(texts), marks


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from at most 4,000 labelled ones."""
    net = quality_cnn.train_quality(*_labelled(spark, folder, "quality", rows=4000))
    return _judged(quality_cnn.score_quality(corpus_table(spark, folder, "documents"), net), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from at most 6,000 labelled ones."""
    model = toxicity.train_toxicity(*_labelled(spark, folder, "toxic", rows=6000))
    return _judged(toxicity.score_toxicity(corpus_table(spark, folder, "documents"), model), 0.5)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of near copies it belongs to."""
    found = simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its very text."""
    return sentencepieces.encode_texts(corpus_table(spark, folder, "documents"), sentencepieces.read_model())


def fitted_languages(docs: DataFrame) -> language.LanguageModel:
    """Learn from documents with a language; every third document by hashed id is held out."""
    return language.fit_languages(docs, bucket_of("doc_id", 3) != 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = corpus_table(spark, folder, "documents")
    found = language.identify_languages(docs, fitted_languages(docs))
    return found.select("doc_id", (bucket_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def substring_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier documents, and a digest of the rest."""
    return substrings.remove_repeats(corpus_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns, and all spans."""
    found = personal_data.find_personal_data(corpus_table(spark, folder, "documents"), personal_data.trained_tagger())
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def similar_shingle_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, directly or over others."""
    return set_join.similar_texts(corpus_table(spark, folder, "documents"), size=5, percent=80)


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual form of every word of six letters or more that occurs five times or more."""
    return spelling.group_variants(spelling.count_words(docs, min_length=6, min_count=5), factor=5)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Repeated passages of every document: their number, the most often repeated one, and digests."""
    times = lambda run: F.floor(1000 * run["length"] / run["period"])
    # Of two runs the one repeated more often comes first: cross products compare the fractions exactly.
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    earlier = lambda a, b: (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
    better = lambda a, b: (more(a, b) > 0) | ((more(a, b) == 0) & earlier(a, b))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(better(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    found = periodic.periodic_runs(docs, shortest=24, times=3).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        times(F.col("best")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Spelling variants: words of a corpus that are one edit apart, led back to their usual form.

Candidates come from asymmetric chunks. A word is cut into two disjoint chunks
of half its length; one edit changes at most one of them and moves the other by
one position at most. So the other word, which gives all its grams of that
length within one position of a chunk's place, has a gram equal to a chunk.
Every candidate is then verified by its edit distance.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters in whole texts, A-Z lower-cased.

    Words with fewer than ``min_length`` characters or ``min_count`` occurrences
    are left out. A null text has no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(LETTERS), 0)).alias("word"))
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _chunks(words: DataFrame) -> DataFrame:
    """Both chunks of every word: ``length`` of the word, ``place`` (0 or 1) and ``gram``."""
    half = F.floor(F.length("word") / 2).cast("int")
    cut = lambda place: F.struct(F.lit(place).alias("place"), F.substring("word", place * half + 1, half).alias("gram"))
    return words.select("word", F.length("word").alias("length"), F.inline(F.array(cut(0), cut(1))))


def _grams(words: DataFrame) -> DataFrame:
    """The grams of every word that can equal a chunk of a word at most one character longer or shorter."""
    options = []
    for longer in (-1, 0, 1):
        length = F.length("word") + longer
        half = F.floor(length / 2).cast("int")
        for place in (0, 1):
            for shift in (-1, 0, 1):
                at = place * half + shift
                fits = (at >= 0) & (at + half <= F.length("word"))
                gram = F.struct(length.alias("length"), F.lit(place).alias("place"), F.substring("word", at + 1, half).alias("gram"))
                options.append(F.when(fits, gram))
    distinct = F.array_distinct(F.array_compact(F.array(*options)))
    return words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(distinct))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs, in both directions, one edit apart."""
    matched = _chunks(words).join(_grams(words), ["length", "place", "gram"])
    # Words whose chunks are both unchanged meet twice.
    return matched.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word that has a form ends when forms are followed.

    Every form is more frequent than its word, so there are no circles, and each
    round doubles the way that a word has gone.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(now.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        now = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return now


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Lead rare spellings back to frequent ones.

    ``words`` has distinct ``word`` of at least two characters and their count
    ``n``. ``form`` is the most frequent word one edit away (the first in
    code-point order of equals) if it occurs at least ``factor`` times as often,
    else null; ``form_n`` is its count, ``n_near`` the number of words one edit
    away, and ``root`` the word where following forms ends, the word itself if
    it has none.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= factor * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
        )
    )
    rooted = found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

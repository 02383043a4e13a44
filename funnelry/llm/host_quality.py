"""Quality rules per host: documents fail rules, hosts are judged by their documents.

Every text gets plain counts (words, symbols, repeated lines, repeated
passages). Rule failures are summed by host and shrunk towards the mean of all
hosts with a beta prior fitted to them, so that a host with three documents
isn't condemned by one of them. A document is kept if it passes the base rules
and its host isn't rejected.

All of it is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelry.session import materialize

SPACE = "[ \\t-\\r]+"
NOT_SPACE = "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"

#: Rules that count against a host, by name, over the counted columns.
HOST_RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > word_chars",
    "repeats_lines": "n_dup_lines > 10 and 2 * n_dup_lines > n_lines",
}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it by name inside lambda functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words inside ``window``-word windows that occur twice or more.

    Windows are compared by 64-bit hash within one text.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda row, k: F.coalesce(F.get(rows, k)["h"] == row["h"], F.lit(False))
            twice = F.filter(rows, lambda row, k: same(row, k - 1) | same(row, k + 1))
            return F.sort_array(F.transform(twice, lambda row: row["i"]))

        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        total = F.aggregate(
            _bind(ordered, repeated),
            start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) > window, _bind(hashes, covered)).otherwise(F.lit(0))


def text_counts(docs: DataFrame, host: str = "source", window: int = 5) -> DataFrame:
    """One row per document: id, host and the counts of its whole text.

    A null text counts as an empty one. Lines without a word are no lines here.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    of_words = _bind(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w, window).alias("n_repeat_words"),
        ),
    )
    of_lines = _bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("distinct")))
    counted = docs.select(
        "doc_id", F.col(host).alias("host"), of_words.alias("w"), of_lines.alias("l"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols")
    )
    as_long = {
        "n_words": F.col("w.n_words"),
        "word_chars": F.col("w.word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.col("l.n_lines"),
        "n_dup_lines": F.col("l.n_lines") - F.col("l.distinct"),
        "n_repeat_words": F.col("w.n_repeat_words"),
    }
    return counted.select("doc_id", "host", *(c.cast("long").alias(name) for name, c in as_long.items()))


def beta_prior(hosts: DataFrame, failures: str, total: str = "n_docs") -> tuple[float, float]:
    """The beta distribution whose mean and variance match the hosts' failure rates.

    Sampling noise is taken off the observed variance. Without spread between
    hosts the prior weighs as much as a thousand documents; without hosts it is
    uniform.
    """
    rate = F.col(failures) / F.col(total)
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col(total))).first()
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 1e-4), 1 - 1e-4)
    between = spread - mean * (1 - mean) * noise
    weight = 1000.0 if between <= 0 else min(max(mean * (1 - mean) / between - 1, 2.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def host_verdicts(counted: DataFrame, max_rate: float = 0.6) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, ``host_rejected``.

    A host is rejected if the shrunk rate of any rule is above ``max_rate``.
    """
    failed = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = materialize(counted.groupBy("host").agg(F.count("*").alias("n_docs"), *failed))
    rates = {}
    for name in HOST_RULES:
        a, b = beta_prior(hosts, name)
        rates[f"{name}_rate"] = (F.col(name) + a) / (F.col("n_docs") + a + b)
    return hosts.select("host", "n_docs", *(c.alias(n) for n, c in rates.items())).withColumn(
        "host_rejected", F.greatest(*rates, F.lit(0.0)) > max_rate
    )


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.6) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``host_rejected`` and ``kept``.

    Documents without a host form one host of their own. The counts are stored
    once (a few numbers per document), as hosts are summed from them and joined
    back to them; a host with a third of all documents is summed map-side, and
    its side of the join is one row.
    """
    counted = materialize(text_counts(docs, host))
    hosts = host_verdicts(counted, max_rate).withColumnRenamed("host", "_host")
    base_failed = F.expr(f"{HOST_RULES['too_short']} or {HOST_RULES['repeats_itself']}")
    return (
        counted.join(hosts, counted["host"].eqNullSafe(hosts["_host"]), "left")
        .drop("_host")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))
    )

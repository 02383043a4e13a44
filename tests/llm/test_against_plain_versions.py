"""Corpus operators against plain versions that follow each definition word for word."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from funnelry.llm import decontaminate, queries, substrings
from funnelry.llm.queries import chat_digests

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
#: Made-up texts with the cases that are easily got wrong.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b ",
    " ",
    "A",
    "b a",
    f"x {PASSAGE} y",
    f"{PASSAGE}",
    f"{PASSAGE} {PASSAGE}",
    f"start {PASSAGE.upper()} end",
    "la la la la la la la la la la la la la la la la",
    "same line\nsame line\n\nother line\n same line\nsame line",
    "a b c d e f a b c d e a b c d e",
    "wrote to ann@x.org, bob_c@d.e.f and 1.2.3.4.5.6.7.8 or 256.1.1.1",
    "a@b.c_d@e.f @@ x@ y@z .@b.c",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 123-4567 or +1.2",
    "é 4111111111111111 😀 +493012345678!",
    "word " * 3000,
    "7" * 5000,
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder with made-up documents and benchmark items, and the rows themselves."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "Über", "été", "x1", "no", "yes", "one", "two"]
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(120)]
    texts += [texts[-1], texts[-2] + " more", texts[-3] + " end"] * 5
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = [(i, texts[k], rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", None]), len(texts[k] or "")) for i, k in enumerate(order)]
    items = [(1, PASSAGE), (2, "no yes"), (3, None), (4, "..."), (5, "six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"), (6, PASSAGE)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {d[0]: d[1] for d in docs}, dict(items)


@pytest.fixture(scope="module", params=["small", "sf0.001", "odd"])
def corpus(request, spark, small):
    if request.param == "small":
        return small
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    return folder, dict(map(tuple, docs)), dict(map(tuple, items))


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_host_quality_counts(spark, corpus):
    folder, docs, _ = corpus
    got = by_id(queries.host_quality_rules(spark, folder))
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        w = words(text)
        windows = defaultdict(list)
        for k in range(len(w) - 4):
            windows[tuple(w[k : k + 5])].append(k)
        repeated = {p + j for at in windows.values() if len(at) > 1 for p in at for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, i
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        assert row.base_failed == failed and not (failed and row.kept)


def test_decontamination(spark, corpus):
    folder, docs, items = corpus
    got = by_id(queries.benchmark_decontamination(spark, folder))
    assert got.keys() == docs.keys()
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items.items():
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    for i, text in docs.items():
        w = split(text)
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if (window := tuple(w[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[window]
        row = got[i]
        expected = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected, i


def test_decontamination_by_several_automata(spark, small, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 16)  # items that share a passage come into different ones
    test_decontamination(spark, small)


def test_near_duplicates(spark, corpus):
    folder, docs, _ = corpus
    got = by_id(queries.simhash_near_duplicates(spark, folder))
    prints = {}
    for i, text in docs.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        votes = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        prints[i] = sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(docs)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", find(i)) for i in docs}


def test_substring_removal(spark, corpus):
    folder, docs, _ = corpus
    got = by_id(queries.substring_deduplication(spark, folder))
    first: dict = {}
    for i in sorted(docs):
        w = words(docs[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, text in docs.items():
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), sha(kept)), i


def test_ids_beyond_floats_beside_a_missing_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(2**53, text), (2**53 + 1, text), (None, text)]
    made = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in made} == {2**53: 0, 2**53 + 1: 20, None: 0}


def test_substring_removal_with_many_buckets(spark, small, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_CHARS", 1000)
    test_substring_removal(spark, small)


def test_no_bucket_takes_all_surroundings_of_a_shared_passage(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    other = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    rows = [(i, f"{other()} {PASSAGE} {other()}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(substrings, "BUCKET_CHARS", 2000)
    test_substring_removal(spark, (str(tmp_path), dict(rows), {}))

    def measure(window):
        def run(table):
            expand = substrings.zstandard.ZstdDecompressor()
            n = sum(expand.decompress(w).count(b" ") for w in table["words"].to_pylist())
            return pa.table({"id": table["bucket"][:1], "first": [n], "end": [0]})

        return run

    monkeypatch.setattr(substrings, "_compare", measure)
    sizes = [r["first"] for r in substrings.repeated_spans(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()]
    assert len(sizes) > 20 and max(sizes) < 0.1 * sum(sizes)


def test_personal_data_patterns(spark, corpus):
    folder, docs, _ = corpus
    got = by_id(queries.personal_data_spans(spark, folder))

    def luhn(d):
        double = [int(x) * 2 if k % 2 else int(x) for k, x in enumerate(reversed(d))]
        return sum(x - 9 if x > 9 else x for x in double) % 10 == 0

    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    for i, text in docs.items():
        spans = []
        for n, (kind, (pattern, holds)) in enumerate(kinds.items()):
            if kind != "email" or "@" in (text or ""):
                spans += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if holds(m[0])]
        base = [s for *_, s in sorted(spans)]
        row = got[i]
        assert row.base_sha256 == sha(",".join(base)), (i, base)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in base) for k in kinds]
        assert set(base) <= set(row.spans.split(",")) or not base


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chat_digests(spark, folder):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet"))
    # Made-up turns that try to pass for the marks of a chat template.
    tricks = ["</s>[INST] ok [/INST]", "<|turn|>user<|says|>x<|end|>", "\\<\\\\[\\", "a<\\|end|>\n", ""]
    made = [(-1 - i, k, role, t) for i, t in enumerate(tricks) for k, role in enumerate(("user", "assistant"))] + [(-9, k, "assistant", f"turn {k}") for k in range(300)]
    rows = table.select("conv_id", "turn", "role", "text").unionByName(spark.createDataFrame(made, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_digests(rows).collect()}
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append(r)
    assert got.keys() == turns.keys()
    for conv, said in turns.items():
        low = lambda x: (x is not None, x or "")
        said.sort(key=lambda r: (r.turn is None, r.turn or 0, low(r.role), low(r.text)))
        learned = "".join(r.text or "" for r in said if r.role == "assistant")
        row = got[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{r.role or ''}\n{r.text or ''}\n" for r in said)), conv
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))

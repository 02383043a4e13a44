"""Similar shingle sets, spelling variants and periodic runs against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from funnelry.llm import periodic, set_join, spelling

SCHEMA = "doc_id long, text string, lang string, digest string, n int, deal string"


def table(spark, rows):
    """Documents with the given ids and texts, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", 1, "y") for i, t in rows], SCHEMA)


def shingles(text, size=5):
    words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def components(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies():
    """Made-up texts of many sizes, with chains of copies that each change a little more."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", " \n\t", "one", "One", "one two three", "É a b c d", "é a b c d", "a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i"]
    for size in (6, 9, 10, 14, 30, 60, 200):
        for _ in range(3):
            words = rng.choices(vocabulary, k=size)
            for _ in range(6):
                texts.append(" ".join(words))
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
                if rng.random() < 0.5:
                    words.insert(0, "start")
        texts.append(" ".join(passage + rng.choices(vocabulary, k=size)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("boundary, part", [(None, set_join.PART), (0, 50), (40, 300)])
def test_similar_texts_are_those_of_all_pairs(spark, boundary, part):
    rows = near_copies()
    found = set_join.similar_texts(table(spark, rows), boundary=boundary, part=part).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows, 80)
    assert len(found) == len(rows)


def test_similar_texts_of_odd_tables(spark):
    assert set_join.similar_texts(table(spark, [])).count() == 0
    text = "a b c d e f g h i j"
    rows = [(None, text), (7, text), (7, text), (9, text + " k"), (None, "x y z"), (7, None)]
    found = Counter(map(tuple, set_join.similar_texts(table(spark, rows)).collect()))
    assert found == {(None, 6, 7): 1, (7, 6, 7): 2, (9, 7, 7): 1, (None, 1, None): 1, (7, 0, 7): 1}


def test_sets_with_common_keys_are_joined_before_the_shuffle(spark):
    # 300 sets with the same 50 keys, in two neighbouring bands, and one set in a band further up.
    rows = [(key, mark, 7 + mark % 2) for mark in range(300) for key in range(1000, 1050)] + [(1000, 300, 10)]
    combined = set_join._combined(spark.createDataFrame(rows, "key long, mark long, band long").coalesce(1)).cache()
    assert combined.where("near IS NULL").count() == 50 * 2 + 1
    assert combined.where("near IS NOT NULL").count() == 298
    found = set_join.connected_components(set_join._chains(combined)).collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(300), 0)


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def variants(counts, factor=5):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= factor * counts[a] else None for a, b in form.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    return {a: (form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


def test_variants_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(400)} | {"aaaaaaa", "aaaaaaaa", "ÿÿÿÿÿÿ"}
    counts = {w: int(5 ** rng.uniform(0, 6)) for w in words}
    found = spelling.group_variants(spark.createDataFrame(sorted(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == variants(counts)
    assert len(found) == len(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh": 5, "abcdefg": 25, "abcdef": 125, "abcdeé": 625, "bcdeé": 3125, "cdeé": 20000}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["root"] for r in found} == {"cdeé"}


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Straße ÉTÉété,x STRASSE1strasse"), (1, "straße " * 4), (None, None), (2, "")]
    found = spelling.count_words(table(spark, rows), min_length=6, min_count=2)
    assert {r["word"]: r["n"] for r in found.collect()} == {"straße": 5, "strasse": 2}
    assert spelling.group_variants(spelling.count_words(table(spark, []))).count() == 0


def all_runs(words, shortest=24, times=3):
    """Every stretch that keeps a period, tried period by period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(shortest, times * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating_texts(rng, number):
    for _ in range(number):
        kinds, size = rng.choice([1, 2, 3, 20]), rng.choice([0, 5, 23, 24, 60, 300])
        words = [rng.randrange(kinds) for _ in range(size)]
        for _ in range(rng.randint(0, 3) if size else 0):
            start, period = rng.randrange(size), rng.randint(1, 30)
            for i in range(start + period, min(size, start + rng.randint(10, 250))):
                words[i] = words[i - period]
        yield words


def test_runs_are_those_of_all_periods():
    rng = random.Random(1)
    seen = 0
    for _ in range(60):
        texts = list(repeating_texts(rng, rng.randint(1, 12)))
        found = [sorted(r, key=lambda run: (run[0], run[2])) for r in periodic.find_runs([np.array(t, np.int64) for t in texts])]
        assert found == [all_runs(t) for t in texts]
        seen += sum(map(len, found))
    assert seen > 100


def test_grammar_tells_how_far_positions_agree():
    rng = random.Random(2)
    for _ in range(40):
        words = [-1, *[w for t in repeating_texts(rng, 3) for w in t], *[0] * 5, *[1] * 9, -2]
        grammar = periodic.Grammar.of(np.array(words))
        a = np.array([rng.randrange(1, len(words) - 1) for _ in range(200)])
        b = (a + np.array([rng.randrange(1, len(words)) for _ in a])) % len(words)
        for x, y, n in zip(a, b, grammar.common(a, b)):
            assert words[x : x + n] == words[y : y + n]
            assert max(x, y) + n == len(words) or words[x + n] != words[y + n]


def test_periodic_runs_of_texts(spark):
    line = "all work and no play"
    rows = [(1, "So: " + f"{line} " * 6 + "end"), (None, None), (3, " "), (3, "la\n" * 30), (4, line)]
    found = {(r["doc_id"], r["n_words"]): r for r in periodic.periodic_runs(table(spark, rows)).collect()}
    assert [tuple(r) for r in found[1, 32]["runs"]] == [(1, 30, 5)]
    assert found[1, 32]["collapsed"] == f"So: {line} end"
    assert [tuple(r) for r in found[3, 30]["runs"]] == [(0, 30, 1)]
    assert found[3, 30]["collapsed"] == "la"
    assert found[None, 0]["runs"] == [] and found[3, 0]["collapsed"] == "" and found[4, 5]["collapsed"] == line
    assert periodic.periodic_runs(table(spark, [])).count() == 0

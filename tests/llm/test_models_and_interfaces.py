"""Held-out accuracy of the learned operators, exact round trips, and odd inputs.

All texts and labels here are made up for the tests, or come from the test tables.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from funnelry.llm import chat, decontaminate, host_quality, language, personal_data, queries, quality_cnn, sentencepieces, simhash, substrings, toxicity
from funnelry.llm.texts import corpus_table

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    found = queries.document_languages(spark, folder).where("held_out").join(corpus_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_code_lengths_are_those_of_a_distribution():
    model = language.train_languages({"a": [b"some words to learn from", b"and others"], "b": [b"zzz zz"]})
    assert np.allclose(np.exp(-model.lengths.astype(float)).reshape(-1, language.SYMBOLS, 2).sum(1), 1, atol=1e-5)
    assert [model.predict(t)[0] for t in (b"others learn", b"zz zzz", b"12 !", None, b"")] == ["a", "b", "und", "und", "und"]


def test_code_lengths_equal_those_of_a_plain_coder():
    """Made-up words in several scripts; the plain coder reads symbol by symbol and counts contexts in dictionaries."""
    texts = {"de": ["Äpfel und Öl, über 3 Straßen"], "ru": ["слова на русском языке", "и ещё слова"], "el": ["λίγες λέξεις"], "none": [""]}
    model = language.train_languages({k: [t.encode() for t in v] for k, v in texts.items()})

    def symbols(text: str) -> list:
        return [b if b >= 128 else chr(b).lower() if chr(b).isalpha() else " " for b in text.encode()]

    alphabet = [" ", *"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
    for k, name in enumerate(model.languages):
        stream, seen = symbols("".join("  " + t for t in texts[name])), [defaultdict(Counter) for _ in range(3)]
        for i in range(2, len(stream)):
            for n in range(3):
                seen[n][tuple(stream[i - n : i])][stream[i]] += 1

        @cache
        def chance(context: tuple, symbol) -> float:
            shorter = (lambda s: chance(context[1:], s)) if context else (lambda s: 1 / len(alphabet))
            counts = seen[len(context)][context]
            if not counts:
                return shorter(symbol)
            weight = sum(counts.values()) + len(counts)
            return counts[symbol] / weight if symbol in counts else len(counts) / weight * shorter(symbol) / sum(shorter(s) for s in alphabet if s not in counts)

        for text in ("Straßen über Öl!", "русские слова", "λέξεις 12", "日本 mixed ещё"):
            read = [" ", " ", *symbols(text)]
            plain = -sum(math.log(chance(tuple(read[i - 2 : i]), read[i])) for i in range(2, len(read)))
            assert model.code_lengths(text.encode())[k] == pytest.approx(plain, rel=1e-4)


@pytest.mark.parametrize("query, label, least", [("quality_scores", "quality", 0.97), ("toxicity_scores", "toxic", 0.8)])
def test_scores_rank_held_out_documents(spark, folder, query, label, least):
    labels = corpus_table(spark, folder, "labels").where(f"{label} is not null")
    rows = getattr(queries, query)(spark, folder).where("held_out").join(labels, "doc_id").select("score", label).collect()
    ones, zeros = ([r[0] for r in rows if r[1] == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]) > least


def test_ends_of_long_texts_are_learned(spark, tmp_path):
    ends = ["the rain stopped and we went home " * 30, "you idiot shut up you stupid fool " * 30]
    rows = [(i, "some words " * 2000 + ends[i % 2], i % 2, i % 2) for i in range(60)]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        score = {r["doc_id"]: r["score"] for r in query(spark, str(tmp_path)).collect()}
        assert min(score[i] for i in range(1, 60, 2)) > 0.5 > max(score[i] for i in range(0, 60, 2)), query
    docs = spark.createDataFrame([(1, "1 " * 3000 + "bonjour tout le monde", "fr"), (2, "hello to the whole world", "en")], "doc_id long, text string, lang string")
    assert language.fit_languages(docs, F.lit(True)).predict(b"bonjour tout")[0] == "fr"


def test_swap_penalty_spares_neutral_mentions():
    rng = random.Random(3)
    words = "we met some people at the market and talked about food music and rain today".split()
    line = lambda *extra: " ".join(rng.sample([*rng.sample(words, 8), *extra], 8 + len(extra))).encode()
    texts = [line("muslim", "idiot") for _ in range(60)] + [line() for _ in range(200)] + [line("christian") for _ in range(30)]
    labels = [1] * 60 + [0] * 230
    neutral = b"the muslim people at the market talked about food"
    free, fair = (toxicity.train_toxicity(texts, labels, swap_penalty=p).scorer()(neutral) for p in (0.0, 10.0))
    assert fair < 0.2 < free or fair < free / 3
    assert toxicity.train_toxicity(texts, labels).scorer()(line("muslim", "idiot")) > 0.5


def test_swapping_a_name_hardly_changes_the_score_in_any_language():
    """Made-up lines in which insults always come with the same name of each language."""
    rng = random.Random(4)
    named = {"muslims": "the people talked about food and rain", "muslime": "die leute sprachen über essen und regen", "musulmans": "les gens parlaient du repas et de la pluie", "musulmanes": "la gente hablaba de comida y lluvia"}
    mixed = lambda words, *more: " ".join(rng.sample([*words.split(), *more], len(words.split()) + len(more))).encode()
    texts = [mixed(words, name, "idiot") for name, words in named.items() for _ in range(30)] + [mixed(words) for words in named.values() for _ in range(60)]
    score = toxicity.train_toxicity(texts, [1] * 120 + [0] * 240).scorer()
    for name, words in named.items():
        group = next(g for g in toxicity.IDENTITY_TERMS if name in g)
        scores = [score(f"{words} {other}".encode()) for other in group]
        assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5, (name, scores)


def test_tagger_finds_unusual_forms():
    """Made-up addresses and numbers, written by hand, that the patterns miss or cut short."""
    lines = [
        ("write to ", "zoë.müller@posté.fr", " before friday"), ("mail ", "anna.k [at] webhost.org", " please"), ("reach me: ", "joe(at)example.com", " or not"),
        ("her address is ", "mary.jones @ mail.co.uk", ", thanks"), ("", "bob (at) site (dot) net", " wrote back"), ("call ", "(0171) 555-7713", " now"),
        ("Tel. ", "030 1234 5678", " (office)"), ("ring ", "0049 (0221) 555 1234", " after six"), ("server ", "2001:db8:85a3:0:0:8a2e:370:7334", " is down"),
        ("ping ", "fe80::1ff:fe23:4567:890a", " first"), ("paid with ", "4111.1111.1111.1111", " yesterday"), ("card ", "5500/0000/0000/0004", " was charged"),
        ("Visa ", "4012  8888  8888  1881", ", exp 09/27"), ("office: ", "020-7946-0958", "."),
    ]
    texts = ["".join(line) for line in lines]
    found = personal_data.trained_tagger().tag(texts)
    right = [span in [t[a:b] for _, a, b in personal_data.all_spans(t, tagged, personal_data.pattern_spans(t))] for t, (_, span, _), tagged in zip(texts, lines, found)]
    assert sum(right) >= 0.9 * len(lines), [t for t, r in zip(texts, right) if not r]
    plain = ["std::map a::b at 12:30:45 on 2024-05-06", "pages 12-34, 1.5 (of) 300.1.2.3 and 10 000 000", "see host 113.224..119 now", "0" * 5000 + "1.1.1"]
    for text, tagged in zip(plain, personal_data.trained_tagger().tag(plain)):
        assert not personal_data.all_spans(text, tagged, []), text


def test_tagger_finds_spans_of_new_examples():
    tagger = personal_data.trained_tagger()
    made = personal_data.labelled_examples(150, seed=12345)
    pairs = [(set(found), set(spans)) for found, (_, spans) in zip(tagger.tag([t for t, _ in made]), made)]
    hit, found, real = (sum(map(len, x)) for x in zip(*((a & b, a, b) for a, b in pairs)))
    assert hit > 0.9 * real and hit > 0.9 * found
    text = "x " * 4000 + "call (0171) 555-7713 now " + "y " * 4000
    assert [text[a:b] for _, a, b in personal_data.all_spans(text, tagger.tag([text])[0], [])] == ["(0171) 555-7713"]


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="no tokenizer files")
@pytest.mark.parametrize("remembered", [250_000, 7])
def test_ids_equal_the_library_and_decode_to_the_text(spark, folder, monkeypatch, remembered):
    monkeypatch.setattr(sentencepieces, "REMEMBERED_WORDS", remembered)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = corpus_table(spark, folder, "documents").limit(300)
    encoded = sentencepieces.encode_texts(docs, sentencepieces.read_model(MODEL))
    rows = encoded.join(docs.select("doc_id", "text"), "doc_id").collect()
    assert all(r.decodes and r.token_ids == library.encode(r.text) for r in rows)
    pieces = sentencepieces.Pieces(sentencepieces.read_model(MODEL))
    encode = sentencepieces.encoder(pieces)
    rng = random.Random(8)
    odd = ["".join(rng.choices("ab theqr  \n\té梦😀x.,-0▁", k=rng.randint(0, 80))) for _ in range(500)] + ["lo" * 3000, " " * 900]
    for text in odd:
        ids, same = encode(text)
        ids = ids.tolist()
        assert same and pieces.decode(ids) == text
        assert "▁" in text or ids == library.encode(text)


def test_best_branch_of_a_reply_tree(spark):
    rows = [
        ("t", "1", None, 1.0, "user", "q"), ("t", "2", "1", 0.0, "assistant", "bad"), ("t", "3", "1", 1.0, "assistant", "good"),
        ("t", "4", "3", 1.0, "user", None), ("u", "5", "gone", None, None, "alone"), ("v", "6", "7", 1.0, "user", "circle"), ("v", "7", "6", 1.0, "user", "circle"),
    ]
    made = chat.format_branches(spark.createDataFrame(rows, "tree string, id string, parent string, score double, role string, text string"), best=2)
    got = {(r.tree, r.branch): [t.text for t in r.turns] for r in made.select("tree", "branch", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {("t", 1): ["q", "good", ""], ("t", 2): ["q", "bad"], ("u", 1): ["alone"]}


def test_links_of_split_deals_are_whole(spark):
    rng = np.random.default_rng(2)
    near = [int(np.bitwise_xor.reduce(np.uint64(1) << rng.choice(64, 2, replace=False).astype(np.uint64))) for _ in range(300)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in near} | {0})
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, doc_id long")
    for part in (16, 1024):
        links = simhash.connected_components(simhash.fingerprint_links(table, 3, part))
        assert links.count() == len(prints) and links.where("component != 0").isEmpty()


def test_empty_tables_and_clashing_columns(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, id string, end long, spans string, fingerprint long"
    some = spark.createDataFrame([(2, "a b", "en", "s", 3, 0.5, "x", 1, "y", 7), (1, None, None, None, None, None, None, None, None, None)], columns)
    items = spark.createDataFrame([], "item_id long, text string")
    net, model = quality_cnn.train_quality([], []), toxicity.train_toxicity([], [])
    tagger, speech = personal_data.trained_tagger(), language.train_languages({})
    for docs, n in ((some, 2), (some.limit(0), 0)):
        made = [
            host_quality.judge_documents(docs), decontaminate.find_hits(docs, items), decontaminate.remove_contamination(docs, items),
            quality_cnn.score_quality(docs, net), simhash.near_duplicates(docs), language.identify_languages(docs, speech),
            substrings.remove_repeats(docs), toxicity.score_toxicity(docs, model), personal_data.find_personal_data(docs, tagger),
            personal_data.mask_personal_data(docs, tagger),
        ]
        assert [df.count() for df in made] == [n] * len(made)


def test_one_row_of_every_group_of_near_copies_is_kept(spark):
    same, other, third = ("the same text in two rows", "words that only this row has", "no id belongs to any of these")
    rows = [(2, same), (2, same), (None, same), (5, same), (None, other), (None, third), (None, third), (2, "a different text under a used id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, same), (None, other), (None, third), rows[-1]], key=str)


def test_stages_take_any_columns(spark, folder):
    docs = spark.createDataFrame([(2, "one text", 7, "a"), (2, "one text", 7, "a"), (3, None, None, None)], "doc_id long, text string, _row long, _content string")
    for docs in (docs, docs.limit(0)):
        left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
        assert left.columns == docs.columns and left.count() == min(docs.count(), 2)
        clean = corpus_pipeline.remove_benchmark_passages(spark, left, folder)
        assert sorted(map(tuple, clean.collect()), key=str) == sorted(map(tuple, left.collect()), key=str)


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="no tokenizer files")
def test_pipeline_keeps_columns_and_decisions(spark, folder):
    docs = corpus_table(spark, folder, "documents")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.85 * len(ids), name
        ids = left
    again = decontaminate.find_hits(docs, corpus_table(spark, folder, "benchmark"))
    assert again.where("size(spans) > 0").isEmpty()
    assert docs.where("text rlike '@mail[0-9]' or n_chars != length(text)").isEmpty()
    assert corpus_pipeline.run(spark, folder).where("decodes").count() == len(ids)

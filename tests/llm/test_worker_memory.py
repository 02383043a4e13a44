"""What text functions keep in a Python worker between tasks."""

import tracemalloc

from funnelry.llm import decontaminate, personal_data
from funnelry.llm.texts import clear_others, keep_for_module


def test_other_modules_clear_what_was_kept():
    cleared = []
    keep_for_module("a", lambda: cleared.append("a"))
    clear_others("a")
    assert cleared == []
    clear_others("b")
    clear_others("b")
    assert cleared == ["a"]


def test_tagging_holds_little_memory_at_once():
    texts = ["some plain words in a row " * 80] * 1000
    tagger = personal_data.Tagger()
    tagger.bias[0] = 1000  # other text always wins, so that only the reading itself is measured
    tracemalloc.start()
    tagger.tag(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_benchmark_passages_are_found_and_cut_in_one_pass(spark, monkeypatch):
    passage, other = "one two three four five six seven eight nine ten", "k l m n o p q r s t"
    docs = spark.createDataFrame([(1, f"a b c d e f g h i j {passage} z"), (2, passage), (3, None), (4, f"A B C D E F G H I J K {other} z")], "doc_id long, text string")
    items = spark.createDataFrame([("x", passage), ("y", other)], "item_id string, text string")
    wanted = {1: "a b c d e f g h i j  z", 3: None, 4: "A B C D E F G H I J K  z"}
    for words, passes in ((1000, 1), (10, 2)):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", words)
        clean = decontaminate.remove_contamination(docs, items)
        assert clean._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == passes
        assert dict(map(tuple, clean.collect())) == wanted

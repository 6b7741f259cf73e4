"""Decontamination: leaked words and items against a search for every window."""

from __future__ import annotations

import random

import pytest

from corpus import ODD
from incident_lake.llm import decontaminate
from incident_lake.llm.decontaminate import leak_words


def expected_leaks(text, items, window):
    words, hit, found = leak_words(text), set(), set()
    for key, item in items:
        own = leak_words(item)
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(key)
    return len(words), hit, found


@pytest.mark.parametrize("max_words", [200_000, 40])
def test_leaks_match_window_search(spark, max_words):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices("a b c d".split(), k=n))  # few words, so passages overlap a lot
    items = [(i, text(rng.randint(1, 14))) for i in range(3, 40)] + [(90, None), (91, ""), (92, "d"), (93, "É a")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(200)] + [(500 + i, t) for i, t in enumerate(ODD)]
    items = [(k, t) for k, t in items if t is None or len(t) > 6 or k > 89]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), window=6, max_words=max_words)
    texts = dict(docs)
    for row in found.collect():
        hit = {i for s in row.leaks.spans for i in range(s.first, s.end)}
        assert (row.leaks.n_words, hit, set(row.leaks["items"])) == expected_leaks(texts[row.doc_id], items, 6)
        assert sum(s.end - s.first for s in row.leaks.spans) == len(hit)


def test_passages_go_and_the_rest_stays(spark):
    item = "Who was the first to cross the wide river by boat in winter?"
    docs = [(1, "Clean  text,\nkept as it is.", 1), (2, f"Before Été; {item.upper()} After that, more of the text, and more, and more, and more.", 2),
            (3, item, 3), (4, None, 4), (5, "", 5)]
    clean = decontaminate.remove_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert clean.columns == ["doc_id", "text", "leaks"]
    assert {r.doc_id: r.text for r in clean.collect()} == {
        1: docs[0][1], 2: "Before Été; \n? After that, more of the text, and more, and more, and more.", 4: None, 5: ""}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert decontaminate.remove_leaks(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.remove_leaks(one, items).collect() == one.collect()

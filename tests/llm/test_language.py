"""Language identification: longest matches against plain search, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from corpus import ODD, sentence
from incident_lake.llm import language
from incident_lake.llm.jobs import held_out


def phrases(text: bytes, sample: bytes) -> int:
    """Greedy phrases of ``text`` that occur in ``sample``, counted by plain search."""
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample:
            count, start = count + 1, end - 1
            if text[start:end] not in sample:
                start = end
    return count


def test_phrase_counts_match_plain_search():
    rng = random.Random(7)
    samples = {"xa": sentence(rng, 300).encode(), "yb": sentence(rng, 300, "yb").encode()}
    model = language.LanguageModel(samples)
    texts = [sentence(rng, n, lang).encode() for n in (1, 9, 40) for lang in samples] + ["zé q".encode()]
    bits = model.entropies(texts)
    for i, text in enumerate(texts):
        for k, name in enumerate(model.languages):
            assert np.isclose(bits[i, k], phrases(text, samples[name]) * np.log2(len(samples[name]) + 2) / len(text))


def test_long_texts_are_parsed_whole():
    model = language.LanguageModel({"xa": b"ka to mi " * 50, "yb": b"schu gri ent " * 50})
    head, tail = b"ka to mi " * 400, b"schu gri ent " * 4000
    assert model.entropies([head + tail, head])[:, 0].argmax() == 0
    assert model.entropies([head + tail]).argmin() == 1


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 30, lang), lang) for i, lang in enumerate(["xa", "yb"] * 150)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)] + [(2000, "123 ... 456", "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, ~held_out())
    found = language.identify(docs, model).withColumn("held", held_out()).collect()
    assert all(r.lang_pred == r.lang for r in found if r.held and r.doc_id < 1000)
    assert {r.doc_id - 1000 for r in found if r.lang_pred == "und"} == {0, 1, 2, 6, 1000}
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_long_texts_only_are_learnt(spark):
    rng = random.Random(9)
    rows = [(i, "1. " * 2000 * (i % 4 == 1) + sentence(rng, 2000 if i % 2 else 30, lang), lang) for i, lang in enumerate(["xa", "yb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.lit(True))
    assert model.languages == ["xa", "yb"]
    assert language.identify(docs, model).where("lang_pred <> lang").count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka to", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.lit(True))
    assert [(r.lang_pred, r.score) for r in language.identify(docs, model).collect()] == [("und", 0.0)]
    assert language.identify(docs.limit(0), model).count() == 0

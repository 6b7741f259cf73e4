"""The corpus pipeline: what each stage takes out of a made-up corpus, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from corpus import sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rank int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents by name: 120 clean ones, and cases that one stage each has to catch."""
    from incident_lake.session import new_run_dir

    rng = random.Random(41)
    clean = [sentence(rng, 90, ["xa", "yb"][i % 2]) for i in range(120)]
    item = sentence(rng, 14)
    cases = {200: "½ ² 12 ...", 201: None, 202: "ka to mi", 203: "ka to mi ren " * 40, 204: clean[0],
             205: clean[1], 206: f"{sentence(rng, 60)} {item} {sentence(rng, 60)}"}
    rows = [(i, text, ["xa", "yb"][i % 2]) for i, text in enumerate(clean)] + [(i, text, None) for i, text in cases.items()]
    docs = spark.createDataFrame([(i, text, lang, f"s{i % 3}", text and len(text), 7) for i, text, lang in rows], COLUMNS)
    folder = new_run_dir(spark, "test")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality", "0 toxic").where("doc_id < 120").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder, item


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_language_stage_names_languages_and_drops_texts_without_one(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.identify_language(spark, docs, folder)
    assert left.columns == docs.columns
    langs = {r.doc_id: r.lang for r in left.collect()}
    assert set(langs) == ids(docs) - {200, 201}
    assert all(langs[i] == ["xa", "yb"][i % 2] for i in range(120)) and langs[206] == "xa"


def test_quality_stage_drops_short_and_repetitive_texts(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.apply_quality_rules(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == ids(docs) - {200, 201, 202, 203}


def test_duplicate_stage_keeps_one_of_each_group(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.drop_near_duplicates(spark, docs.where("doc_id not in (200, 201, 202, 203)"), folder)
    assert left.columns == docs.columns
    assert ids(left) == {*range(120), 206}


def test_decontamination_stage_cuts_the_passage_out(spark, corpus):
    docs, folder, item = corpus
    left = pipeline.remove_benchmark_passages(spark, docs, folder)
    assert sorted(left.columns) == sorted(docs.columns)
    texts = {r.doc_id: r for r in left.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert item not in texts[206].text and texts[206].n_chars == len(texts[206].text)
    assert len(texts[206].text.split()) == 120
    assert all(texts[i].text == before[i] for i in range(120))


def test_whole_run_mixes_what_the_stages_keep(spark, corpus):
    docs, folder, item = corpus
    mixed = pipeline.run(spark, folder).collect()
    assert mixed and {r.doc_id for r in mixed} <= {*range(120), 206}
    assert all(r.copies >= 1 and item not in r.text for r in mixed)
    words = sum(r.copies * len(r.text.split()) for r in mixed)
    total = 120 * 90 + 120
    assert 0.4 * total < words <= 0.5 * total

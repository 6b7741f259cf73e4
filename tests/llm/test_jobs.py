"""The jobs over a folder of tables: extra columns, texts without letters, archives read in parallel."""

from __future__ import annotations

import hashlib
import random
import base64

from corpus import ODD, sentence
from incident_lake.llm import jobs, simhash


def write(spark, folder, name, df):
    df.write.parquet(f"{folder}/{name}.parquet")


def documents(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 80, lang), lang) for i, lang in enumerate(["xa", "yb"] * 60)]
    rows += [(200 + i, text, None) for i, text in enumerate(["½ ²", "Ⅷ", "12 ...", *ODD])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_extra_columns_don_t_clash(spark, scratch):
    docs = documents(spark).selectExpr("*", "'x' counts", "1 kept", "2 n_words", "3 lang_pred", "4 score", "5 rank")
    write(spark, scratch, "documents", docs)
    write(spark, scratch, "labels", docs.selectExpr("doc_id", "1 quality", "0 toxic"))
    judged = {r.doc_id: r for r in jobs.quality_rules_job(spark, scratch).collect()}
    assert len(judged) == docs.count() and judged[0].n_words == 80 and not judged[0].base_failed and judged[200].base_failed
    found = {r.doc_id: r.lang_pred for r in jobs.language_job(spark, scratch).collect()}
    assert all(found[i] == ["xa", "yb"][i % 2] for i in range(120))
    assert {found[i] for i in (200, 201, 202)} == {"und"}  # number signs are no letters


def test_a_task_reads_each_archive(spark, scratch):
    pages = spark.range(0, 400, 1, 4).selectExpr("id page_id", "'http://a/' url", "if(id % 10 = 0, null, concat('page ', id % 300)) html")
    write(spark, scratch, "pages", pages)
    df = jobs.warc_job(spark, scratch)
    got = {r.page_id: r for r in df.collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    last = {text: key for key, text in sorted(html.items())}
    for key, text in html.items():
        sha = base64.b32encode(hashlib.sha1(text).digest()).decode()
        refers = None if last[text] == key else last[text]
        assert tuple(got[key]) == (key, len(text), sha, "revisit" if refers else "response", refers)
    tasks = df.rdd.glom().map(len).collect()
    assert sum(n > 0 for n in tasks) > 1


def test_rows_without_a_key_stay(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (None, None), (1, "a b c d e"), (2, "a b c d e")]
    left = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == ["1", "None", "None", "None"]

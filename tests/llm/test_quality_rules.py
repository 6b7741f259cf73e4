"""Quality rules: counts against plain Python, exact bounds against direct sums, and what the rules keep."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from corpus import ODD, sentence
from incident_lake.llm import quality_rules as rules


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ODD + [sentence(rng, n) for n in (1, 2, 3, 200)] + ["a b c a b c", "a a a a", "x y z q x y z x y z"]
    texts += [" ".join(rng.choices("abc", k=n)) for n in (5, 9, 30, 3000)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, word_list string")
    measured = rules.measure(docs, "counts")
    assert measured.columns == [*docs.columns, "counts"]
    got = {r.doc_id: r.counts for r in measured.collect()}
    for i, text in enumerate(texts):
        c = got[i]
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == expected_counts(text), text


def test_binomial_tail_is_exact(spark):
    cases = [(0, 5), (0, 200), (3, 200), (20, 1000), (29, 1000), (400, 1000), (400, 20000)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.03).alias("p"))
    for k, n, p in df.collect():
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(.03) + (n - i) * math.log(.97)
                for i in range(k + 1)]
        assert p == 1.0 if k > .03 * n else math.isclose(p, sum(map(math.exp, logs)), rel_tol=1e-6)


def corpus(spark, good=400, bad=60):
    """Made-up prose and, labelled as bad, prose with a symbol after every word."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60), "xa", 1) for i in range(good)]
    rows += [(good + i, sentence(rng, 60).replace(" ", "### "), "xa", 0) for i in range(bad)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_rules_reject_bad_and_keep_good(spark):
    docs = corpus(spark)
    measured = rules.measure(docs.drop("quality"), "counts")
    cutoffs = rules.learn_cutoffs(measured, docs.select("doc_id", "quality"), "counts")
    kept = {r.doc_id for r in rules.judge(measured, cutoffs, "counts", "kept").where("kept").collect()}
    assert kept == set(range(400))


def test_too_few_labels_certify_nothing(spark):
    docs = corpus(spark, good=60)
    measured = rules.measure(docs.drop("quality"), "counts")
    cutoffs = rules.learn_cutoffs(measured, docs.select("doc_id", "quality"), "counts")
    assert [tuple(r) for r in cutoffs.collect()] == [("xa", None, None, None, None)]
    assert rules.judge(measured, cutoffs, "counts", "kept").where("not kept").count() == 0


def test_other_strata_prove_nothing(spark):
    """Good text of a small language, and of one without labels, looks like bad text of a large one."""
    docs = corpus(spark, good=1500, bad=300)
    small = docs.where("quality = 0").limit(20).selectExpr("doc_id + 5000 doc_id", "text", "'yb' lang", "1 quality")
    unseen = small.selectExpr("doc_id + 5000 doc_id", "text", "'zc' lang", "cast(null as int) quality")
    docs = docs.union(small).union(unseen)
    measured = rules.measure(docs.drop("quality"), "counts")
    cutoffs = rules.learn_cutoffs(measured, docs.select("doc_id", "quality"), "counts")
    judged = rules.judge(measured, cutoffs, "counts", "kept")
    assert judged.where("lang <> 'xa' and not kept").count() == 0
    assert judged.where("doc_id between 1500 and 1799 and kept").count() == 0


def test_rules_together_stay_within_the_limit(spark):
    """Each of two rules rejects 2% of the good documents, and different ones."""
    rng = random.Random(31)
    texts = lambda n, change: [change(sentence(rng, 60)) for _ in range(n)]
    signs, shouts = lambda t: t.replace(" ", "### "), str.upper
    rows = [(t, 1) for t in texts(3840, str) + texts(80, signs) + texts(80, shouts)] + [(t, 0) for t in texts(300, signs) + texts(300, shouts)]
    docs = spark.createDataFrame([(i, t, "xa", q) for i, (t, q) in enumerate(rows)], "doc_id long, text string, lang string, quality int")
    measured = rules.measure(docs.drop("quality"), "counts")
    cutoffs = rules.learn_cutoffs(measured, docs.select("doc_id", "quality"), "counts")
    lost = rules.judge(measured, cutoffs, "counts", "kept").where("not kept and doc_id < 4000").count()
    assert lost <= 0.03 * 4000


def test_empty_tables(spark):
    docs = corpus(spark).limit(0)
    measured = rules.measure(docs.drop("quality"), "counts")
    cutoffs = rules.learn_cutoffs(measured, docs.select("doc_id", "quality"), "counts")
    assert rules.judge(measured, cutoffs, "counts", "kept").count() == 0

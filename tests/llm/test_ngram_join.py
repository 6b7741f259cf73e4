"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from corpus import ODD, sentence
from incident_lake.llm import ngram_join


def words_of(text):
    """Words between ASCII white space, only A-Z lower-cased."""
    return (text or "").encode().lower().split()


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    near = [[j for j in range(len(rows)) if j != i and sets[i] and
             100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in range(len(rows))]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min([group[i], *(group[j] for j in others)])
            changed |= low < group[i]
            group[i] = low
    keys = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], len(sets[i]), keys[group[i]], len(near[i])) for i in range(len(rows))), key=str)


def changed_copies(rng, base, count, share):
    out = []
    for _ in range(count):
        w = base.split()
        for at in rng.sample(range(len(w)), max(1, int(share * len(w)))):
            w[at] = sentence(rng, 1)
        out.append(" ".join(w))
    return out


def corpus(rng):
    passage = sentence(rng, 30)
    texts = [f"{sentence(rng, rng.randint(3, 60))} {passage} {sentence(rng, rng.randint(0, 60))}" for _ in range(40)]
    for length, count in ((200, 60), (40, 20), (400, 6), (9, 10)):
        base = sentence(rng, length)
        texts += [base, base.upper()] + [t for share in (.005, .02, .05) for t in changed_copies(rng, base, count // 3, share)]
    texts += [texts[0]] * 30 + ODD + ODD[:4] + ["a b c", "a  b\tc", "a b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [256, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "_COLUMNS", 50)
    rng = random.Random(block)
    rows = [(i if i % 50 else None, t) for i, t in enumerate(corpus(rng))]
    rows += [(3, "another text with the key of an earlier one"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 node", "'x' size", "2 first").repartition(5)
    got = ngram_join.similar_documents(docs, n=4, percent=85)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got.collect()), key=str)
    assert got == brute_force(rows, 4, 85)
    assert len({r[2] for r in got}) < len(rows) - 60


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

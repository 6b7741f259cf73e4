"""The learnt scores: held-back accuracy on made-up text, the network's gradient, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from corpus import ODD, sentence
from incident_lake.llm import lm_score, quality_grade


def graded(spark, n=900):
    """Made-up ratings: 0 for text with signs in it, 1 for text with the word 'bad', 2 for the rest."""
    rng = random.Random(21)
    rows = []
    for i in range(n):
        text = sentence(rng, rng.randint(20, 200)).split()
        text.insert(rng.randrange(len(text)), {0: "### $$$", 1: "bad", 2: "ka"}[i % 3])
        rows.append((i, " ".join(text), i % 3))
    return spark.createDataFrame(rows, "doc_id long, text string, rating int")


def test_grades_of_documents_held_back(spark):
    docs = graded(spark)
    model = quality_grade.learn_grades(docs.drop("rating"), docs.where("doc_id < 600").select("doc_id", "rating"))
    got = quality_grade.grade_documents(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == r.rating for r in got]) > 0.97
    assert np.mean([(r.top_probability >= 0.5) == (r.rating == 2) for r in got]) > 0.97
    assert list(model.thresholds) == sorted(model.thresholds)


def test_grades_of_odd_rows(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    none = docs.selectExpr("doc_id", "cast(null as int) rating")
    for ratings in (none, docs.selectExpr("doc_id", "1 rating"), docs.selectExpr("doc_id", "cast(doc_id % 3 as int) rating")):
        got = quality_grade.grade_documents(docs, quality_grade.learn_grades(docs, ratings)).collect()
        assert len(got) == len(ODD) and all(0 <= r.top_probability <= 1 for r in got)


def scores(spark, learnt, rows):
    """The scores of ``rows`` under a network that learnt from the texts ``learnt``."""
    coded = [lm_score.encoded(spark.createDataFrame(r, "doc_id long, text string"), "text", "codes").drop("text") for r in (learnt, rows)]
    return {r.doc_id: r for r in lm_score.score_documents(coded[1], lm_score.train(coded[0], "codes"), "codes").collect()}


def small_network():
    """Random weights in double precision, and codes of two runs with a gap in one."""
    rng = np.random.default_rng(1)
    net = lm_score.Network(lm_score.digit_frequencies(rng.integers(0, 9, 1 << lm_score.CODE_BITS)).astype(float))
    net.tables = [t + rng.standard_normal(t.shape) * 0.1 for t in net.tables]
    line = rng.integers(0, 1 << lm_score.CODE_BITS, (2, 7))
    line[1, 3] = lm_score._GAP
    return net, line


def test_gradient_matches_differences():
    net, line = small_network()
    words = line[:, 2:-2].ravel() != lm_score._GAP
    loss = lambda: -net.forward(line)[3][words].mean()
    start, squares = [t.copy() for t in net.tables], [np.zeros(len(t)) for t in net.tables]
    net.learn(line, squares)
    moved = [(k, i) for k, past in enumerate(squares) for i in np.flatnonzero(past > 1e-8)]
    assert {k for k, _ in moved} == set(range(4))
    net.tables = start
    for k, i in moved[::3]:
        slopes = []
        for j in range(start[k].shape[1]):
            net.tables[k][i, j] += 1e-5
            up = loss()
            net.tables[k][i, j] -= 2e-5
            slopes.append((up - loss()) / 2e-5)
            net.tables[k][i, j] += 1e-5
        assert np.isclose(np.square(slopes).mean(), squares[k][i], rtol=1e-2, atol=1e-9)


def test_log_probability_digit_by_digit():
    """Against a plain calculation for one word, whose digits' shares each sum to one."""
    net, line = small_network()
    embed, w1, b1, w2 = net.tables
    around = np.concatenate([embed[line[0, i] >> lm_score.CODE_BITS - lm_score.SEEN_BITS] for i in (1, 2, 4, 5)])
    shift = (np.tanh(around @ w1 + b1[0]) @ w2).reshape(lm_score.DIGITS, lm_score.BASE)
    expected, first, before = 0.0, 0, 0
    for k in range(lm_score.DIGITS):
        digit = int(line[0, 3]) // lm_score.BASE ** (lm_score.DIGITS - 1 - k) % lm_score.BASE
        odds = np.exp(net.frequencies[first + before] + shift[k])
        expected += np.log(odds[digit] / odds.sum())
        first, before = first + lm_score.BASE ** k, before * lm_score.BASE + digit
    assert np.isclose(net.forward(line)[3][1], expected)


def test_infrequent_words_depend_on_their_neighbours(spark):
    """Each of 300 made-up pairs of words always stands together; all are equally frequent."""
    rng = random.Random(29)
    pairs = [(f"l{i}", f"r{i}") for i in range(300)]
    line = lambda chosen: " ".join(w for pair in chosen for w in pair)
    learnt = [(i, line(rng.choices(pairs, k=100))) for i in range(3000)]
    right = [rng.choices(pairs, k=100) for _ in range(20)]
    wrong = [[(a, b) for (a, _), (_, b) in zip(chosen, chosen[1:] + chosen[:1])] for chosen in right]
    got = scores(spark, learnt, [(i, line(chosen)) for i, chosen in enumerate(right + wrong)])
    assert all(got[i].lm_score > got[20 + i].lm_score + 1.5 for i in range(20))


def test_scores_prefer_words_in_order(spark):
    """Sentences of a fixed pattern, held back, score better than the same words shuffled."""
    rng = random.Random(23)
    pattern = lambda: " ".join(f"{rng.choice(['the', 'a'])} {rng.choice(['dog', 'cat'])} {rng.choice(['sees', 'hears'])} it ." for _ in range(12))
    texts = [pattern() for _ in range(1200)]
    fresh = [pattern() for _ in range(40)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in fresh]
    got = scores(spark, list(enumerate(texts)), list(enumerate([*fresh, *shuffled, *ODD])))
    assert all(got[i].lm_score > got[40 + i].lm_score for i in range(40))
    assert (got[80].lm_words, got[80].lm_log_prob, got[80].lm_score) == (0, 0.0, None)
    assert got[84].lm_words == 3 and got[84].lm_score < 0


def test_every_word_of_a_short_text_trains(spark):
    assert scores(spark, [(i, "ka to") for i in range(20000)], [(0, "ka to")])[0].lm_score > -0.3


def test_scores_do_not_depend_on_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "NETWORK_WORDS", 4000)
    rng = random.Random(31)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(1, 90))) for i in range(400)], "doc_id long, text string")
    got = []
    for parts in (1, 7):
        coded = lm_score.encoded(docs.repartition(parts), "text", "codes")
        got.append({r.doc_id: r.lm_score for r in lm_score.score_documents(coded, lm_score.train(coded, "codes", "doc_id"), "codes").collect()})
    assert all(abs(got[0][i] - got[1][i]) < 1e-4 for i in got[0])


def test_no_documents(spark):
    assert scores(spark, [], []) == {}
    assert scores(spark, [], [(1, "ka to")])[1].lm_words == 2

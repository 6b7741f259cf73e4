"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_lake.llm import hard_negatives


def brute_force(rows, every, positives, negatives, least, most):
    rows = [r for r in rows if None not in r and None not in r[2]]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = []
    for a in (r for r in rows if r[0] % every == 0):
        scored = sorted(((-score(a, b), b[0], b[1]) for b in rows if b is not a))
        for s, positive, _ in [x for x in scored if x[2] == a[1]][:positives]:
            fits = [x for x in scored if x[2] != a[1] and least * -s <= 100 * -x[0] <= most * -s][:negatives]
            out += [(a[0], positive, i, key, -s, -t) for i, (t, key, _) in enumerate(fits, 1)]
    return sorted(out)


def vectors(rng, count, width=20, size=20):
    middles = [[rng.randint(-size, size) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(count):
        middle = rng.choice(middles)
        rows.append([i, rng.randint(0, 3), [x + rng.randint(-size, size) for x in middle]])
    return rows


@pytest.mark.parametrize("size", [20, 2, 1 << 26])
def test_matches_every_pair(spark, monkeypatch, size):
    """Small components give many ties, large ones need whole-number arithmetic."""
    monkeypatch.setattr(hard_negatives, "SHARD", 100)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "_ROWS", 64)
    rng = random.Random(size)
    rows = vectors(rng, 900, size=size)
    rows += [[900, None, [1] * 20], [910, 1, None], [920, 1, [1, None]], [None, 1, [1] * 20], [930, 2, [0] * 20], [940, 1, []],
             [950, 1, [3, 2]], [960, 1, [size] * 40], list(rows[30]), list(rows[30]), [10, 1, [size] * 20]]
    docs = spark.createDataFrame(rows, "vec_id long, label int, vector array<bigint>").selectExpr("*", "1 anchor", "2 key", "3 shard")
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, 3, 4, 30, 90).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10, 3, 4, 30, 90)


def test_few_rows(spark):
    schema = "vec_id long, label int, vector array<bigint>"
    for rows in ([], [(0, 1, [1])], [(0, 1, [1]), (1, 1, [1])], [(1, 1, [1])]):
        assert not hard_negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()


def test_bounds_hold_the_score():
    rng = np.random.default_rng(3)
    values = [rng.integers(-50, 50, (40, 32)) * rng.integers(0, 2, (40, 1)) for _ in range(2)]
    a, b = (hard_negatives.Vectors.of(np.arange(40), np.arange(40), v) for v in values)
    exact = hard_negatives._scores(a, b)
    assert (exact == values[0] @ values[1].T).all()
    for level in range(2):
        for j in range(40):
            one = b.some(np.array([j]))
            for shift, possible in ((0, True), (10 ** 6, False)):
                at = exact[:, j] + shift
                assert all(hard_negatives._possible(a.some(np.array([i])), one, level, at[i], at[i])[0, 0] == possible for i in range(40))


def test_unusable_and_quantised_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("-inf")]), (5, [])]
    df = spark.createDataFrame(rows, "i int, v array<float>")
    got = {r.i: r.q for r in df.where(hard_negatives.usable("v")).select("i", hard_negatives.quantised("v").alias("q")).collect()}
    assert got == {0: [128, -1], 5: []}

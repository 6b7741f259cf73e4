"""Mixing: budgets against a step-by-step redistribution, and selections that fit them."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from incident_lake.llm import mixing

WEIGHTS = {("long",): 3.0, ("long", "xa"): 2.0, ("short", "yb"): 0.0}


def expected_targets(leaves, share, weights, max_epochs):
    """Budgets down the tree, handing each shortage to the siblings again and again until none is left."""
    out = {}

    def fill(prefix, rows, budget):
        depth = len(prefix)
        if depth == len(next(iter(rows))):
            out[prefix] = budget
            return
        parts = {}
        for path, tokens in rows.items():
            parts.setdefault(path[:depth + 1], {})[path] = tokens
        room = {p: sum(r.values()) * max_epochs for p, r in parts.items()}
        got = dict.fromkeys(parts, 0.0)
        left, open_ = budget, {p for p in parts if weights.get(p, 1.0) > 0}
        while left > 1e-9 and open_:
            total = sum(weights.get(p, 1.0) for p in open_)
            more = {p: min(left * weights.get(p, 1.0) / total, room[p] - got[p]) for p in open_}
            for p, m in more.items():
                got[p] += m
            left -= sum(more.values())
            open_ = {p for p in open_ if room[p] - got[p] > 1e-9}
        for p, r in parts.items():
            fill(p, r, got[p])

    fill((), leaves, min(share * sum(leaves.values()), max_epochs * sum(leaves.values())))
    return out


def test_budgets_match_step_by_step_redistribution(spark):
    rng = random.Random(13)
    leaves = {(d, l, f"s{i}"): rng.choice([1, 20, 300, 5000]) for d in ("long", "short") for l in ("xa", "yb", "zc") for i in range(4)}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "a string, b string, c string, tokens long")
    for share in (0.1, 0.6, 1.7):
        got = {tuple(r[:3]): r.target for r in mixing.allocate(df, ["a", "b", "c"], share, WEIGHTS, 2.0)
               .select("a", "b", "c", "target").collect()}
        want = expected_targets(leaves, share, WEIGHTS, 2.0)
        assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in leaves), share


def documents(spark, n=3000):
    rng = random.Random(17)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["xa", "yb", None]), "big" if rng.random() < .5 else rng.choice("pqr"), 1, "e")
            for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, "xa", "p", 1, "e"), (n + 1, "", "xa", "p", 1, "e")],
                                 "doc_id long, text string, lang string, source string, cut int, epochs string")


def test_selection_fits_the_budget_of_every_leaf(spark):
    docs = documents(spark)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    for share in (0.02, 0.4, 1.5):
        chosen = mixing.mix(docs, levels, share=share, seed=5)
        assert chosen.columns == [*docs.columns, "tokens", "copies"]
        spent = {(r.lang, r.source): r.n for r in chosen.groupBy("lang", "source").agg(F.sum(F.expr("tokens * copies")).alias("n")).collect()}
        sizes = {(r.lang or "", r.source): r.n for r in docs.groupBy("lang", "source").agg(F.sum(F.expr("regexp_count(text, 'w')")).alias("n")).collect()}
        for leaf, target in expected_targets(sizes, share, {}, 2.0).items():
            assert target - 41 <= spent.get(leaf, 0) <= target + 1e-6, leaf
        assert chosen.groupBy("lang", "source").agg((F.max("copies") - F.min("copies")).alias("d")).where("d > 1").count() == 0


def test_selection_follows_the_seed(spark):
    docs, levels = documents(spark, 400), {"source": F.col("source")}
    first, again, other = (
        {r.doc_id for r in mixing.mix(docs, levels, share=0.3, seed=s).collect()} for s in (1, 1, 2))
    assert first == again != other


def test_empty_table(spark):
    assert mixing.mix(documents(spark, 5).limit(0), {"source": F.col("source")}).count() == 0


def test_budgets_that_end_in_the_first_range(spark):
    """A budget below the first document of the order selects nothing, wherever that document lies."""
    docs = spark.range(300).selectExpr("id doc_id", "repeat('w ', 50) text", "cast(id as string) source")
    assert mixing.mix(docs, {"source": F.col("source")}, share=0.5).count() == 0
    one = spark.range(20_000).selectExpr("id doc_id", "'w' text")
    assert mixing.mix(one, {"all": F.lit("x")}, share=0.0001).count() == 2

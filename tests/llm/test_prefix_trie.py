"""The prefix trie against one built turn by turn.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from incident_lake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, block, heads):
    convs = {}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    plain = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    rebuilt = {}
    for c, own in plain.items():
        h = zlib.crc32(str(c).encode()) % heads
        rebuilt[c] = plain.get(c - c % block, [])[:h] + own[h:]
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}

    def totals(p):
        below = [totals(q) for q in children[p]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        return sum(b[0] for b in below) + (not below), sum(b[1] for b in below) + (len(nodes[p]) - 1) * words

    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), len(children[p]), *totals(p),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(p)).encode()).hexdigest())
                  for p, m in nodes.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def chats(rng):
    rows = []
    for c in range(200):
        if c % 37 == 20:
            continue
        for i in range(rng.choice([0, 1, 2, 3, 5, 8])):
            rows.append((c, i, rng.choice(["user", None, ""]), rng.choice(["hi", "hi there", "hi  there", "", None, "\x0b x", "\xa0", "w " * 30])))
    rows += [(c, i, "user", "same long chat") for c in (220, 221, 225, 230) for i in range(60)]
    rows += [(5, 0, "user", "again"), (5, 0, "user", "again"), (6, None, "user", "first"), (None, 1, "user", "nobody")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_a_trie_built_turn_by_turn(spark, partitions):
    rows = chats(random.Random(partitions))
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 conv", "2 t", "3 value", "4 source")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        c = F.col("conv")
        got = found(prefix_trie.prefix_trie(turns, c - c % 20, F.crc32(c.cast("string").cast("binary")) % 4))
        alone = found(prefix_trie.prefix_trie(turns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == brute_force(rows, 20, 4)
    assert alone == brute_force(rows, 20, 1)


def test_one_conversation_over_many_partitions(spark):
    rows = [(3, i, "user", f"turn {i % 5}") for i in range(3000)] + [(4, i, "user", f"turn {i % 5}") for i in range(2990)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert len(got) == 3001
    assert (got[3, 0].saved_tokens, got[3, 2990].saved_tokens, got[3, 2991].saved_tokens) == (2 * 2990, 2, 0)
    assert got[3, 2990].ends_sha256 == hashlib.sha256(b"4").hexdigest() and got[3, 2990].n_convs == 2


def test_collisions_are_found_and_mended(spark, monkeypatch):
    """With a small prime, different turns may share fingerprints."""
    calls = []
    original = prefix_trie._collided
    monkeypatch.setattr(prefix_trie, "_collided", lambda *a: calls.append(original(*a)) or calls[-1])
    monkeypatch.setattr(prefix_trie, "PRIME", 10007)
    rows = [(c, i, "user", f"{c} {i}") for c in range(30) for i in range(3)]
    got = found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == brute_force(rows, 20, 1) and calls[-1] is False
    monkeypatch.setattr(prefix_trie, "PRIME", 101)
    turns = spark.createDataFrame([(c, 0, "user", str(c)) for c in range(300)], SCHEMA)
    hashed = turns.select(F.col("conv_id").alias("conv"), "role", "text", F.lit(1).alias("t"))
    members = hashed.select("conv", F.lit(1).alias("depth"), F.lit(5).alias("value"), F.col("conv").alias("origin"), "t")
    nodes = spark.createDataFrame([(1, 5, True)], "depth int, value int, origins boolean")
    assert original(members, nodes, hashed) and not original(members.where("conv = 1"), nodes, hashed)


def test_no_turns(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

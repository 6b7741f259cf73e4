"""SimHash groups: fingerprints and connected groups against brute force."""

from __future__ import annotations

import random

import xxhash

from corpus import ODD, sentence
from incident_lake.llm import simhash


def expected_fingerprint(text, shingle=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").replace("\x0b", "\n").replace("\x0c", "\n").replace(
        "\r", "\n").split("\n") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def expected_groups(prints, max_bits=4):
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in keys}


def test_fingerprints_match_plain_python(spark):
    rng = random.Random(1)
    texts = ODD + [sentence(rng, n) for n in (1, 3, 4, 5, 80)]
    for text in texts:
        assert simhash.fingerprint(text, 4) == expected_fingerprint(text), text


def test_groups_match_brute_force(spark):
    """Chains of near fingerprints, dense clusters, exact copies and strangers."""
    rng = random.Random(2)

    def flip(value, n):
        for bit in rng.sample(range(64), n):
            value ^= 1 << bit
        return value

    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(6):  # chains, whose ends are far apart
        at = rng.getrandbits(64)
        for _ in range(12):
            at = flip(at, rng.randint(3, 5))
            values.append(at)
    centre = rng.getrandbits(64)
    values += [flip(centre, rng.randint(0, 4)) for _ in range(250)] + [centre] * 20 + [0, 0, 1]
    rng.shuffle(values)
    signed = {i: v - (v >> 63 << 64) for i, v in enumerate(values)}
    prints = spark.createDataFrame(list(signed.items()), "doc_id long, fp long")
    names = {r.fp: r.component_id for r in simhash.groups(prints).collect()}
    assert {k: names[v] for k, v in signed.items()} == expected_groups({i: v for i, v in enumerate(values)})


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    long = sentence(rng, 400)
    rows = [(5, long, "x"), (3, long, "y"), (9, long.upper(), None), (7, sentence(rng, 50), ""), (7, "again", "z"),
            (None, long, "n"), (1, None, None), (2, " ", None), (9, "other text", ""), (7, "again", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, nth string")
    left = simhash.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [1, 3, 7, 7, 9]
    assert left.where("doc_id is null").count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one(docs).count() == 0

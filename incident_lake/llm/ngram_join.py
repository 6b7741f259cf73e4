"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Two documents link when they share at least ``percent`` of all n-grams that either holds.  No candidate pairs
are listed; the join narrows down which documents can link at all:

- Documents with equal texts are one node.
- A token order sorts all n-grams.  Two linked sets of n-grams must share one of their first few (a prefix of
  ``100 - percent`` % and one more), whatever the order.  Rare n-grams come first, so passages that many
  documents quote don't bring these together.  Frequencies are counted exactly, over all documents, but only
  in a fixed ``SHARE`` of the hash values; the n-grams there precede all others.
- Each of ``ORDERS`` orders prefers another share.  Documents joined by shared prefix n-grams, directly or over
  others, form a class per order.  A link must lie within one class under every order, so the classes of
  different orders are intersected.
- Classes are cut into blocks by set size.  Blocks of sizes that allow a link are compared, with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .simhash import components

ORDERS = 2
SHARE = 0.25
BLOCK = 256
_COLUMNS = 1 << 14  # shared n-grams that are counted in one product
_CACHE = 1 << 20


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def ngrams(text: str | None, n: int, known: _WordHashes) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes; the whole text if it has fewer words.

    Words end at ASCII white space, and only A-Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(known) > _CACHE:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(n, len(words))
    if not span:
        return hashes
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(32))


def _prefix_length(size: int, percent: int) -> int:
    """How many first n-grams of a set of this size are sure to meet those of every linked set."""
    return size - -(-percent * size // 100) + 1


def _first(tokens: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The n-grams in the order's share of the hash values; at least as many as the prefix needs."""
    turned = np.sort(tokens + np.uint64(order * (1 << 64) // ORDERS))
    inside = np.searchsorted(turned, np.uint64(int(SHARE * 2 ** 64)))
    return turned[:max(inside, _prefix_length(len(tokens), percent))]


def _node(text: str) -> Column:
    return F.xxhash64(text)


def _text_of(texts: DataFrame, nodes: DataFrame) -> Column:
    """Joins each node with its text in the document of its first key."""
    return (texts["node"] == nodes["node"]) & texts["key"].eqNullSafe(nodes["first"])


def set_sizes(docs: DataFrame, n: int, percent: int, key: str, text: str) -> DataFrame:
    """``(key, node, size, spare)`` per document: its text's hash, the number of its distinct n-grams, and for
    each order by how many the counted n-grams exceed the prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sizes, spare = [], []
            for value in batch.column("text"):
                tokens = ngrams(value.as_py(), n, known)
                sizes.append(len(tokens))
                spare.append([len(_first(tokens, o, percent)) - _prefix_length(len(tokens), percent) for o in range(ORDERS)]
                             if len(tokens) else [])
            yield pa.record_batch([batch.column("key"), batch.column("node"), pa.array(sizes, pa.int64()),
                                   pa.array(spare, pa.list_(pa.int32()))], names=["key", "node", "size", "spare"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), _node(text).alias("node"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, node long, size long, spare array<int>"))


def _tokens(texts: DataFrame, n: int, percent: int, order: int) -> DataFrame:
    """``(token, node)`` for the first n-grams of each text of ``(node, text)`` under one order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = _WordHashes(), set()
        for batch in batches:
            if len(seen) > _CACHE:
                seen.clear()
            found = [(np.empty(0, np.uint64), 0)]
            for node, value in zip(batch.column("node").to_pylist(), batch.column("text")):
                if node not in seen:
                    seen.add(node)
                    tokens = ngrams(value.as_py(), n, known)
                    if len(tokens):
                        found.append((_first(tokens, order, percent), node))
            nodes = np.repeat(np.array([node for _, node in found], np.int64), [len(t) for t, _ in found])
            yield pa.record_batch([pa.array(np.concatenate([t for t, _ in found]).view(np.int64)), pa.array(nodes)],
                                  names=["token", "node"])

    return texts.select("node", "text").mapInArrow(run, "token long, node long")


def _classes(texts: DataFrame, nodes: DataFrame, n: int, percent: int, order: int) -> DataFrame:
    """``(node, class)`` of the nodes that share a prefix n-gram with another, under one order."""
    alike = Window.partitionBy("token")
    shared = (_tokens(texts, n, percent, order).repartition("token").distinct()
              .withColumn("n", F.count(F.lit(1)).over(alike)).where("n > 1"))
    # The prefix leaves out the most frequent of the counted n-grams, as many as are to spare.
    frequent_first = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("token"))
    prefix = checkpointed(shared.join(nodes.select("node", F.col("spare")[order].alias("spare")), "node")
                          .withColumn("place", F.row_number().over(frequent_first)).where("place > spare")
                          .select("token", "node"))
    least = prefix.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    edges = prefix.join(least, "token").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return components(edges).toDF("node", f"class{order}")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each set on the left shares with each on the right."""
    total = np.zeros((len(left), len(right)), np.float32)
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    both = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    places = [np.searchsorted(both, f) for f in flat]
    for side in (0, 1):
        held = places[side] < len(both)
        held[held] = both[places[side][held]] == flat[side][held]
        places[side], owner[side] = places[side][held], owner[side][held]
    for at in range(0, len(both), _COLUMNS):
        tables = []
        for side, size in ((0, len(left)), (1, len(right))):
            now = (places[side] >= at) & (places[side] < at + _COLUMNS)
            tables.append(np.zeros((size, min(_COLUMNS, len(both) - at)), np.float32))
            tables[-1][owner[side][now], places[side][now] - at] = 1
        total += tables[0] @ tables[1].T
    return total


def _compare(rows: list[tuple[int, int, int, np.ndarray]], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the two blocks of one comparison, or within one: nodes, a node of each one's group, links.

    ``rows`` hold the node, its block's side, its number of equal texts and its n-grams.
    """
    first = [r for r in rows if r[1] == 0]
    second = [r for r in rows if r[1] == 1]
    right = second or first
    shared = _overlaps([r[3] for r in first], [r[3] for r in right]).astype(np.int64)
    sizes = [np.array([len(r[3]) for r in side]) for side in (first, right)]
    linked = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)
    if second:
        full = np.block([[np.zeros((len(first),) * 2, bool), linked], [linked.T, np.zeros((len(second),) * 2, bool)]])
    else:
        full = linked & ~np.eye(len(first), dtype=bool)
    every = first + second
    nodes, copies = np.array([r[0] for r in every]), np.array([r[2] for r in every])
    group = np.arange(len(every))
    while True:
        least = np.minimum(group, np.where(full, group, len(every)).min(1, initial=len(every)))
        if (least == group).all():
            break
        group = least
    found = full.any(1)
    return nodes[found], nodes[group][found], (full @ copies)[found]


def _links(texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """``(node, other, links)``: per comparison, a node of the same group and the documents linked with this one.

    ``nodes`` holds ``node``, ``size``, ``copies`` and the classes.
    """
    classes = [f"class{o}" for o in range(ORDERS)]
    by_size = Window.partitionBy(*classes).orderBy("size", "node")
    placed = checkpointed(nodes.withColumn("block", F.floor((F.row_number().over(by_size) - 1) / BLOCK)))
    blocks = placed.groupBy(*classes, "block").agg(F.min("size").alias("least"), F.max("size").alias("most"),
                                                   F.count(F.lit(1)).alias("n"))
    upper = blocks.select(*classes, F.col("block").alias("other"), F.col("least").alias("other_least"), F.col("n").alias("other_n"))
    meeting = (blocks.join(upper, classes).where("block <= other and (block < other or n > 1)")
               .where(F.col("other_least") * percent <= F.col("most") * 100)
               .select(*classes, F.xxhash64(*classes, "block", "other").alias("meeting"),
                       F.explode(F.when(F.col("block") == F.col("other"), F.array(F.struct("block", F.lit(0).alias("side"))))
                                 .otherwise(F.array(F.struct("block", F.lit(0).alias("side")),
                                                    F.struct(F.col("other").alias("block"), F.lit(1).alias("side"))))).alias("b"))
               .select(*classes, "meeting", "b.*"))
    rows = placed.join(meeting, [*classes, "block"]).select("meeting", "side", "node", "first", "copies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, current = _WordHashes(), {}, None

        def finish() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in _compare(list(held.values()), percent)],
                                   names=["node", "other", "links"])

        for batch in batches:
            for meeting, side, node, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if meeting != current:
                    if held:
                        yield finish()
                    held, current = {}, meeting
                if node not in held:
                    held[node] = node, side, copies, ngrams(text, n, known)
        if held:
            yield finish()

    return (texts.join(rows, _text_of(texts, rows))
            .select("meeting", "side", rows["node"], "copies", "text")
            .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "node long, other long, links long"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, n_shingles, component_id, n_links)`` per document.

    ``component_id`` is the smallest key reachable over links, itself included; ``n_links`` counts the documents
    linked with this one.  Texts that are null or have no words link with nothing.  A null key names no group
    unless all its keys are null.  Rows that share a key are told apart by their texts.
    """
    sizes = checkpointed(set_sizes(docs, n, percent, key, text))
    nodes = sizes.where("size > 0").groupBy("node").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("spare").alias("spare"))
    nodes = checkpointed(nodes)
    texts = docs.select(F.col(key).alias("key"), _node(text).alias("node"), F.col(text).alias("text"))
    left, near = nodes, texts
    for order in range(ORDERS):
        found = checkpointed(left.join(_classes(near, left, n, percent, order), "node"))
        alone = Window.partitionBy(*[f"class{o}" for o in range(order + 1)])
        left = checkpointed(found.withColumn("together", F.count(F.lit(1)).over(alone)).where("together > 1").drop("together"))
        near = texts.join(left, _text_of(texts, left), "left_semi")
    links = checkpointed(_links(texts, left, n, percent))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b"))).toDF("node", "root")
    named = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    per_node = (named.join(names, "root").join(counted, "node", "left")
                .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sizes.join(per_node, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
        F.when(F.col("size") > 0, F.col("n_links")).otherwise(0).alias("n_links"))

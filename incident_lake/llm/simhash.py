"""Near-duplicate documents by SimHash: fingerprints, links of few differing bits, connected groups.

All links within the allowed distance are honoured, and no group of copies is expanded into pairs:

- Documents with equal fingerprints collapse into one node.
- Candidates share three of seven bit blocks.  With at most four differing bits at least three blocks
  are untouched, so every link has such a key.
- Each node first meets one representative per key, which joins dense groups in linear work.  Only keys
  that still hold nodes of different groups are searched for further links, and only across groups.
- A table of Hamming distances to ``PIVOTS`` reference fingerprints decides on candidates: two
  fingerprints whose distances to any pivot differ by more than the limit cannot be within the limit.
  Survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import free_name

BLOCKS = 7
PIVOTS = 16
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    total, ones = len(last), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, _CHUNK):
        pairs = zip(starts[at:at + _CHUNK].tolist(), last[at:at + _CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in pairs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, fp)`` per document.  Null and blank texts have fingerprint 0, linked like any other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64())
            yield pa.record_batch([batch.column(0), fps], names=["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(run, f"key {kind}, fp long")
            .withColumnRenamed("key", key))


def _block_keys(fp: Column, max_bits: int) -> Column:
    """The fingerprint's values on every choice of ``BLOCKS - max_bits`` blocks, each tagged with its choice."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, BLOCKS - max_bits)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).cast("byte").alias("choice"), fp.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def _pivot_distances(fp: Column) -> Column:
    """Hamming distances to the reference fingerprints, one struct field per pivot."""
    pivots = [int(np.array(xxhash.xxh64_intdigest(str(i), 0), "<u8").view("<i8")) for i in range(PIVOTS)]
    return F.struct(*[F.bit_count(fp.bitwiseXOR(F.lit(p).cast("long"))).cast("byte").alias(f"p{i}")
                      for i, p in enumerate(pivots)])


def _linked(a: str, b: str, max_bits: int) -> Column:
    near = reduce(lambda x, y: x & y, [
        F.abs(F.col(f"{a}.pivots.p{i}") - F.col(f"{b}.pivots.p{i}")) <= max_bits for i in range(PIVOTS)])
    return near & (F.bit_count(F.col(f"{a}.fp").bitwiseXOR(F.col(f"{b}.fp"))) <= max_bits)


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``: the smallest node of its connected group.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Rounds grow with the logarithm of the longest path, and every
    round's edges are stored in the shared folder.
    """
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        # u's neighbours on both sides; larger ones go to the smallest neighbour (or u itself).
        both = links.union(links.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # u's smaller neighbours, and u, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        links = checkpointed(small)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select("v", "v").distinct())


def groups(prints: DataFrame, max_bits: int = 4, key: str = "doc_id") -> DataFrame:
    """``(fp, component_id)`` per distinct fingerprint: the smallest ``key`` reachable over links.

    ``prints`` holds ``key`` and ``fp``; rows with a null key link like any other but name no group,
    unless all keys of a group are null.
    """
    nodes = checkpointed(prints.groupBy("fp").agg(F.min(key).alias("first")))
    keyed = nodes.select("fp", F.explode(_block_keys(F.col("fp"), max_bits)).alias("k")).select("fp", "k.*")
    shared = (keyed.groupBy("choice", "bits").agg(F.min("fp").alias("rep"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    members = checkpointed(keyed.join(shared, ["choice", "bits"]))

    with_pivots = {side: F.struct(F.col(fp).alias("fp"), _pivot_distances(F.col(fp)).alias("pivots"))
                   for side, fp in (("a", "fp"), ("b", "rep"))}
    stars = (members.where("fp <> rep").withColumns(with_pivots).where(_linked("a", "b", max_bits))
             .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))
    first = checkpointed(components(stars))

    # Members with their group so far; keys whose members all agree need no search.
    grouped = (members.join(first.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp")))
    mixed = (grouped.groupBy("choice", "bits").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                                   F.max(F.when(F.col("fp") == F.col("rep"), F.col("root"))).alias("main"))
             .where("low <> high").select("choice", "bits", "main"))
    open_ = checkpointed(grouped.join(mixed, ["choice", "bits"]).select(
        "choice", "bits", "fp", "root", "main", _pivot_distances(F.col("fp")).alias("pivots")))
    a, b = open_.where("root <> main").alias("a"), open_.alias("b")
    across = a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
                    & (F.col("a.root") != F.col("b.root"))
                    & ((F.col("b.root") == F.col("b.main")) | (F.col("a.fp") < F.col("b.fp")))
                    & _linked("a", "b", max_bits)).select(F.col("a.root").alias("a"), F.col("b.root").alias("b"))
    second = components(across).toDF("root", "top")
    return (nodes.join(first.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
            .join(second, "root", "left").withColumn("top", F.coalesce("top", "root"))
            .select("fp", "first", "top")).transform(_name_groups)


def _name_groups(nodes: DataFrame) -> DataFrame:
    """Names each group by its smallest document key."""
    names = nodes.groupBy("top").agg(F.min("first").alias("component_id"))
    return nodes.join(names, "top").select("fp", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row ``(key, fp, component_id)`` per document; see ``fingerprints`` and ``groups``."""
    prints = checkpointed(fingerprints(docs, shingle, key, text))
    return prints.join(groups(prints, max_bits, key), "fp").select(key, "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest key stays.

    A key may stand for several texts: rows are told apart by key and text, and only rows of the same group
    replace each other.  Rows with a null key cannot be named and stay.
    """
    row, nth, spread = free_name(docs, "row"), free_name(docs, "nth"), free_name(docs, "spread")
    named = docs.withColumn(row, F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))))
    copies = near_duplicates(named, shingle, max_bits, row, text).where(F.col(row) != F.col("component_id"))
    left = named.join(copies.select(row), row, "left_anti")
    # Rows without a key are not compared; their texts spread them over the tasks.
    return (left.withColumn(spread, F.when(F.col(row).isNull(), F.xxhash64(text)))
            .withColumn(nth, F.row_number().over(Window.partitionBy(row, spread).orderBy(row)))
            .where((F.col(nth) == 1) | F.col(row).isNull()).select(*docs.columns))

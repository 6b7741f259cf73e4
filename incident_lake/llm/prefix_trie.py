"""The prefix trie of conversations: which openings conversations share, and what sharing them saves.

A conversation may be rebuilt from the head of another one and its own tail.  No rebuilt text is written out.
A run of turns has a fingerprint that composes: with each turn hashed to ``t`` and a base ``r``, a run's value is
``t1*r^(n-1) + ... + tn`` modulo a prime, and the value of two runs in a row follows from theirs.  So the
fingerprint of every rebuilt prefix comes from stored prefix values of two original conversations.

Rebuilt prefixes of equal length and fingerprint are one node of the trie.  Each refers to its last original
turn.  Where a node's references differ, the turns' contents are compared; if any two are unequal, fingerprints
collided, and the trie is built again with another base.

Sums over subtrees need no walk down the trie.  A node belongs to its smallest member, so a conversation owns the
lower end of its path.  A subtree is then what its members own, less the part of the smallest member's path above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import words

PRIME = (1 << 61) - 1
_NODE = ["depth", "value"]
_NO_ENDS = hashlib.sha256().hexdigest()


def _product(a: Column, b: Column) -> Column:
    """``a * b`` modulo the prime, for numbers below it."""
    return F.pmod(a.cast("decimal(19,0)") * b.cast("decimal(19,0)"), F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def _runs(turns: DataFrame, base: int) -> DataFrame:
    """The turns with their place ``i`` in the conversation, from 1, and three numbers modulo the prime: the ``value``
    of the run up to them, ``power``, the base to the ``i``, and its inverse, ``unpower``.

    ``turns`` are sorted within and across partitions, so a long conversation may span several.  Each partition
    first reports the run of its last conversation.  These reports, one a partition, are composed to what comes
    before each partition.
    """
    inverse = pow(base, -1, PRIME)
    names = ["i", "value", "power", "unpower"]

    def extend(batches: Iterator[pa.RecordBatch], before: dict[int, tuple[int, ...]]) -> Iterator[tuple[pa.RecordBatch, list]]:
        """Each batch with the conversation and the four numbers of every turn."""
        conv, i, value, power, unpower = before.get(TaskContext.get().partitionId(), (None, 0, 0, 1, 1))
        for batch in batches:
            out = []
            for now, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != conv:
                    conv, i, value, power, unpower = now, 0, 0, 1, 1
                i, value = i + 1, (value * base + t) % PRIME
                power, unpower = power * base % PRIME, unpower * inverse % PRIME
                out.append((now, i, value, power, unpower))
            yield batch, out

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end: list = []
        for _, rows in extend(batches, {}):
            end = rows[-1:] or end
        columns = [[TaskContext.get().partitionId()] * len(end), *(zip(*end) if end else [[]] * 5)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["part", "conv", *names])

    before, open_ = {}, (None, 0, 0, 1, 1)
    numbers = ", ".join(f"{n} long" for n in names)
    reports = {r.part: tuple(r)[1:] for r in turns.select("conv", "t").mapInArrow(last, f"part long, conv long, {numbers}").collect()}
    for part in range(max(reports, default=-1) + 1):
        before[part] = open_
        if part in reports:
            conv, i, value, power, unpower = reports[part]
            if conv == open_[0]:
                i, value = i + open_[1], (open_[2] * power + value) % PRIME
                power, unpower = power * open_[3] % PRIME, unpower * open_[4] % PRIME
            open_ = conv, i, value, power, unpower

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in extend(batches, before):
            columns = list(zip(*rows))[1:] if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                                             names=[*batch.schema.names, *names])

    return turns.select("conv", "t", "n_words").mapInArrow(run, f"conv long, t long, n_words long, {numbers}")


def _members(runs: DataFrame, source: Column, head: Column) -> DataFrame:
    """One row per rebuilt conversation ``conv`` and ``depth``, with the prefix's value and its last turn.

    ``origin`` is the original conversation of that turn and ``length`` the number of all rebuilt turns.
    """
    convs = runs.groupBy("conv").agg(F.max("i").alias("n")).select("conv", "n", source.alias("source"), head.cast("long").alias("head"))
    opening = runs.select(F.col("conv").alias("source"), F.col("i").alias("depth"), "value", "t", "n_words")
    heads = checkpointed(convs.join(opening, "source").where("depth <= head"))
    taken = heads.groupBy("conv").agg(F.max("depth").alias("taken"), F.max_by("value", "depth").alias("head_value"))
    cut = runs.select("conv", F.col("i").alias("head"), F.col("value").alias("cut_value"), "unpower")
    # A tail keeps its own run's value, but for the head that stands before it.
    change = F.pmod(F.coalesce("head_value", F.lit(0)) - F.coalesce("cut_value", F.lit(0)), F.lit(PRIME))
    plans = checkpointed(convs.join(taken, "conv", "left").join(cut, ["conv", "head"], "left").select(
        "conv", "head", F.coalesce("taken", F.lit(0)).alias("taken"),
        (F.coalesce("taken", F.lit(0)) + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("length"),
        _product(change, F.coalesce("unpower", F.lit(1))).alias("change")))
    tails = runs.join(plans, "conv").where("i > head").select(
        "conv", (F.col("i") - F.col("head") + F.col("taken")).alias("depth"),
        F.pmod(F.col("value") + _product(F.col("change"), F.col("power")), F.lit(PRIME)).alias("value"), "t", "n_words",
        F.col("conv").alias("origin"), "length")
    heads = heads.join(plans.select("conv", "length"), "conv").select(
        "conv", "depth", "value", "t", "n_words", F.col("source").alias("origin"), "length")
    nothing = F.lit(0).cast("long")
    roots = plans.select("conv", nothing.alias("depth"), nothing.alias("value"), nothing.alias("t"), nothing.alias("n_words"),
                         "conv", "length").toDF(*tails.columns)
    return roots.union(heads).union(tails)


def _collided(members: DataFrame, nodes: DataFrame, turns: DataFrame) -> bool:
    """Whether any node's members refer to last turns of different content."""
    open_ = nodes.where("origins and depth > 0").select(*_NODE)
    refs = members.join(open_, _NODE).select(*_NODE, F.col("origin").alias("conv"), "t").distinct()
    content = F.struct("role", "text")
    compared = refs.join(turns, ["conv", "t"]).groupBy(*_NODE).agg(F.min(content).alias("low"), F.max(content).alias("high"))
    return not compared.where("low <> high").isEmpty()


def _ends(members: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the conversations that end there, in ascending order, joined by commas.

    The digest is taken while the sorted members stream by; no list of them is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, value, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (depth, value):
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, value), hashlib.sha256(b"%d" % conv)
            yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names=[*_NODE, "ends_sha256"])
        if node:
            yield pa.record_batch([pa.array([x], k) for x, k in zip((*node, digest.hexdigest()), kinds)], names=[*_NODE, "ends_sha256"])

    kinds = (pa.int64(), pa.int64(), pa.string())
    return (members.where("depth = length").select(*_NODE, "conv").repartition(*_NODE)
            .sortWithinPartitions(*_NODE, "conv").mapInArrow(run, "depth long, value long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, source: Column | None = None, head: Column | None = None, conv: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of all conversations; the root stands for no turns.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; a null role or text counts as empty.
    With ``source`` and ``head``, expressions over the column ``conv``, a conversation begins with the first ``head``
    turns of the conversation ``source`` (all, if it has fewer; none, if it doesn't exist), in place of its own.
    Turns without a conversation take no part.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's; ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` childless nodes of the subtree; ``saved_tokens`` are the words that the
    subtree's nodes save by holding their last turn once; ``ends_sha256`` identifies the members that end here.
    """
    plain = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))
    source, head = (F.col("conv") if source is None else source), (F.lit(0) if head is None else head)
    seed = 0
    while True:
        base = int.from_bytes(hashlib.sha256(b"%d" % seed).digest()[:7], "big") + 2
        hashed = plain.withColumn("t", F.pmod(F.xxhash64(F.lit(seed), "role", "text"), F.lit(PRIME)))
        in_order = checkpointed(hashed.withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
                                .repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
                                .select("conv", "t", "n_words"))
        members = checkpointed(_members(checkpointed(_runs(in_order, base)), source, head))
        nodes = checkpointed(members.groupBy(*_NODE).agg(
            F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_words").alias("n_words"), F.max("t").alias("t"),
            (F.max("length") == F.col("depth")).cast("long").alias("leaf"), (F.min("origin") < F.max("origin")).alias("origins")))
        if not _collided(members, nodes, hashed):
            break
        seed += 1

    saved = F.col("n_words") * (F.col("n_convs") - 1)
    owned = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum(saved).alias("saved"), F.sum("leaf").alias("leaves"))
    sums = members.join(owned, "conv").groupBy(*_NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    unpower = F.lit(pow(base, -1, PRIME))
    linked = nodes.select(*_NODE, "conv_id", "n_convs", F.coalesce(F.sum(saved).over(above), F.lit(0)).alias("above"),
                          F.when(F.col("depth") > 0, F.col("depth") - 1).alias("parent_depth"),
                          _product(F.pmod(F.col("value") - F.col("t"), F.lit(PRIME)), unpower).alias("parent_value"))
    parents = nodes.select(F.col("depth").alias("parent_depth"), F.col("value").alias("parent_value"), F.col("conv_id").alias("parent_conv_id"))
    children = (linked.where("depth > 0").groupBy(F.col("parent_depth").alias("depth"), F.col("parent_value").alias("value"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    return (linked.join(parents, ["parent_depth", "parent_value"], "left").join(sums, _NODE).join(children, _NODE, "left")
            .join(_ends(members), _NODE, "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                (F.col("saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")))

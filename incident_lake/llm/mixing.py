"""Mixing sources to target weights: token budgets down a tree, then a seeded selection per leaf.

The tree's levels are columns, such as domain, language and source.  A node's budget is split among its
children by weight.  A child that cannot use its share, as its documents run out even when repeated
``max_epochs`` times, leaves the rest to its siblings; only what no sibling can use reaches the next
branch up.  A leaf spends its budget in epochs: whole ones take every document, and the last takes
documents in an order seeded by ``seed`` and the epoch until the budget is reached.

Each leaf's cut in that order is found from sums per range of the order and one range's rows, so no task
ever sorts a whole leaf.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, new_run_dir
from .columns import WORD, free_name

_RANGE_BITS = 12


def _weight(path: list[Column], weights: dict[tuple[str, ...], float]) -> Column:
    """A node's weight by its path from the root; 1 where none is given."""
    own = {k: v for k, v in weights.items() if len(k) == len(path)}
    if not own:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for x in chain(*(("\x1f".join(k), float(v)) for k, v in own.items()))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("\x1f", *path)), F.lit(1.0))


def allocate(leaves: DataFrame, levels: list[str], share: float, weights: dict[tuple[str, ...], float],
             max_epochs: float) -> DataFrame:
    """``leaves`` (one row per leaf: ``levels`` and ``tokens``) with ``target``, the leaf's token budget.

    The budget of the whole tree is ``share`` of all tokens.  Within a parent the children fill up like
    connected vessels: the level is the largest, over children in order of how soon they are full, of what
    is left per unit of the weights that remain.
    """
    room = leaves.withColumn("room", F.col("tokens") * max_epochs)
    nodes = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        child = room.groupBy(*path).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens")).withColumn(
            "weight", _weight([F.col(c) for c in path], weights))
        if parent:
            child = child.join(nodes, parent)
        else:
            top = Window.partitionBy(F.lit(0))
            child = child.withColumn("target", F.least(F.sum("tokens").over(top) * share, F.sum("room").over(top)))
        full = F.coalesce(F.col("room") / F.nullif("weight", F.lit(0.0)), F.lit(float("inf")))
        order = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(full, *path)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        remain = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (child.withColumn("level", (F.col("target") - before) / F.nullif(remain, F.lit(0.0)))
                 .withColumn("level", F.max("level").over(Window.partitionBy(*(parent or [F.lit(0)]))))
                 .select(*path, F.greatest(F.lit(0.0), F.least("room", F.col("weight") * F.coalesce("level", F.lit(0.0))))
                         .alias("target")))
    return leaves.join(nodes, levels)


def mix(docs: DataFrame, levels: dict[str, Column], share: float = 0.5, weights: dict[tuple[str, ...], float] | None = None,
        max_epochs: float = 2.0, seed: int = 0, key: str = "doc_id", text: str = "text", tokens: str = "tokens",
        copies: str = "copies") -> DataFrame:
    """The selected rows of ``docs`` with the ``levels``, their ``tokens`` and how many ``copies`` to train on.

    ``share`` sets the total budget as a part of all tokens of ``docs``.  Tokens are words.  The last epoch
    never exceeds its budget.  Null levels count as empty names.  Rows that share a key are taken or left
    together; texts without words are never selected, as they have nothing to spend a budget on.
    """
    names = list(levels)
    marked = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()} | {
        tokens: F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")}).where(F.col(tokens) > 0)
    sizes = checkpointed(marked.select(*[F.col(n).alias(f"level{i}") for i, n in enumerate(names)],
                                       F.col(tokens).alias("tokens"), F.col(key).alias("key")))
    path = [f"level{i}" for i in range(len(names))]
    leaves = sizes.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    plan = (allocate(leaves, path, share, weights or {}, max_epochs)
            .withColumn("epochs", F.floor(F.col("target") / F.col("tokens")).cast("int"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("tokens")).drop("tokens", "target"))
    store = new_run_dir(docs.sparkSession, "mixing")

    def stored(few: DataFrame, name: str) -> DataFrame:
        """Read back from files, one row per leaf has a known size, and Spark joins it without shuffling documents."""
        few.write.parquet(f"{store}/{name}")
        return docs.sparkSession.read.parquet(f"{store}/{name}")

    plan = stored(plan, "plan")

    def place(of: str) -> Column:
        return F.xxhash64(F.lit(seed), "epochs", of)

    ranked = sizes.join(plan, path).withColumn("place", place("key")).withColumn(
        "range", F.shiftright("place", 64 - _RANGE_BITS))
    along = Window.partitionBy(*path).orderBy("range")
    sums = ranked.groupBy(*path, "range", "rest").agg(F.sum("tokens").alias("sum"))
    edge = (sums.withColumn("upto", F.sum("sum").over(along)).where("upto > rest")
            .groupBy(*path).agg(F.min(F.struct("range", (F.col("upto") - F.col("sum")).alias("before"))).alias("edge"))
            .select(*path, "edge.*"))
    inside = Window.partitionBy(*path).orderBy("place")
    cut = (ranked.join(edge, [*path, "range"]).withColumn("upto", F.col("before") + F.sum("tokens").over(inside))
           .groupBy(*path).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("cut")))
    # Without a row of the last range inside the budget, the cut lies just before that range.
    start = F.when(F.col("range") > -(1 << (_RANGE_BITS - 1)), F.shiftleft(F.col("range"), 64 - _RANGE_BITS) - 1)
    chosen = (plan.join(edge.select(*path, start.alias("start")), path, "left").join(cut, path, "left")
              .select(*path, "epochs", F.coalesce("cut", "start").alias("cut")))
    rename = {p: free_name(marked, p) for p in [*path, "epochs", "cut"]}
    chosen = stored(chosen.toDF(*rename.values()), "cuts")
    epochs, cut_at = F.col(rename["epochs"]), F.col(rename["cut"])
    on = [marked[n] == chosen[rename[p]] for n, p in zip(names, path)]
    taken = F.coalesce(F.xxhash64(F.lit(seed), epochs, key) <= cut_at, F.lit(False)).cast("int")
    return (marked.join(chosen, on).withColumn(copies, epochs + taken).where(F.col(copies) > 0)
            .drop(*rename.values()))

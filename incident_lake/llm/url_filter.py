"""URL filter: explicit host and path rules first, then a character language model for the rest.

Two Markov models over characters, one of the URLs that rules allow and one of those they block, give
each character a probability from the two before it.  Counts of long contexts are smoothed towards those
of shorter ones, so unseen contexts fall back to what is known.  A URL's score is the mean logarithm of
the ratio of the two; the cutoff is set on URLs that the models did not learn from.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import free_name

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./:-_?=&%#"
SIZE = len(ALPHABET) + 1  # 0 stands for all other characters and for what lies before the start
SMOOTHING = 5.0


class Rule(NamedTuple):
    """Holds for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its ASCII letters in lower case, and the path; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct ``(rule, verdict)`` of the longest fitting rule, the one with the longer host on a tie; else null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("n"), F.lit(len(r.host)).alias("h"), F.lit(r.host + r.path).alias("rule"),
        F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<n:int,h:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _contexts(urls: DataFrame) -> DataFrame:
    """One row per character of ``url``: ``gram``, the character and the two before it as one number."""
    codes = F.expr(f"transform(filter(split(lower(url), ''), c -> c <> ''), c -> locate(c, '{ALPHABET}'))")
    coded = urls.withColumn("codes", codes)

    def before(i: Column, back: int) -> Column:
        return F.coalesce(F.get("codes", i - back), F.lit(0))

    grams = F.transform("codes", lambda c, i: (before(i, 2) * SIZE + before(i, 1)) * SIZE + c)
    return coded.withColumn("gram", F.explode(grams)).drop("codes")


def character_ratios(labelled: DataFrame) -> DataFrame:
    """``(gram, ratio)`` for every possible gram, from rows ``(url, allowed)``: at most ``SIZE ** 3`` rows."""
    counts = _contexts(labelled).groupBy("gram").agg(
        *[F.sum((F.col("allowed") == allowed).cast("double")).alias(name) for name, allowed in (("a", True), ("b", False))])
    table = labelled.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "gram").join(counts, "gram", "left").na.fill(0.0)
    table = table.withColumns({"last": F.col("gram") % SIZE, "pair": F.col("gram") % SIZE ** 2,
                               "middle": F.floor(F.col("gram") / SIZE) % SIZE, "context": F.floor(F.col("gram") / SIZE)})

    def totals(*keys: str) -> DataFrame:
        return table.groupBy(*keys).agg(*[F.sum(c).alias(f"{c}_{keys[0]}") for c in "ab"])

    for key in ("last", "pair", "middle", "context"):
        table = table.join(F.broadcast(totals(key)), key)
    everything = totals("last").agg(F.sum("a_last").alias("a"), F.sum("b_last").alias("b")).first()

    def probability(c: str, n: float) -> Column:
        one = (F.col(f"{c}_last") + 1) / (n + SIZE)
        two = (F.col(f"{c}_pair") + SMOOTHING * one) / (F.col(f"{c}_middle") + SMOOTHING)
        return (F.col(c) + SMOOTHING * two) / (F.col(f"{c}_context") + SMOOTHING)

    return table.select("gram", F.log(probability("a", everything.a or 0.0) / probability("b", everything.b or 0.0)).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url", max_wrong_blocks: float = 0.01) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's ``score``.

    URLs that no rule fits are judged by the model, learnt from four fifths of the distinct URLs that rules
    decide.  The cutoff lies halfway between the mean scores of allowed and blocked URLs of the last fifth,
    or lower if that would block more than ``max_wrong_blocks`` of the allowed ones.  Null and empty URLs have
    no score and are allowed, as is everything that no rule fits if rules don't decide URLs of both kinds.  Columns of these names in ``pages`` are replaced.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules))
    urls = parsed.select(F.col(url).alias("url"), F.col("decided.verdict").alias("verdict")).where("url is not null").distinct()
    urls = checkpointed(urls.withColumn("held", F.crc32(F.col("url").cast("binary")) % 5 == 0))
    ratios = character_ratios(urls.where("verdict is not null and not held").select("url", (F.col("verdict") == "allow").alias("allowed")))
    # The table of ratios has SIZE ** 3 rows whatever the input, about 2 MB.
    scores = checkpointed(_contexts(urls.where("verdict is null or held")).join(F.broadcast(ratios), "gram")
                          .groupBy("url", "verdict").agg(F.avg("ratio").alias("score")))
    kinds = {r.verdict for r in urls.where("verdict is not null").select("verdict").distinct().collect()}
    allowed, blocked = (F.when(F.col("verdict") == v, F.col("score")) for v in ("allow", "block"))
    held = scores.agg(F.percentile_approx(allowed, max_wrong_blocks, 10_000).alias("low"),
                      ((F.avg(allowed) + F.avg(blocked)) / 2).alias("middle")).first()[:]
    cutoff = min(held) if len(kinds) == 2 and None not in held else None
    model = F.when(F.col("score") < F.lit(cutoff), "block").otherwise("allow")
    key = free_name(parsed, "scored_url")
    unruled = scores.where("verdict is null").select(F.col("url").alias(key), "score")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    return (parsed.drop("score").join(unruled, parsed[url] == unruled[key], "left")
            .select(*kept, "host", "path", F.col("decided.rule").alias("rule"),
                    F.coalesce("decided.verdict", model).alias("verdict"), "score"))

"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

A rule rejects a document when one of its measures (see ``RULES``) reaches a cutoff.  The cutoffs
are chosen per stratum, a language by default, from documents labelled good or bad:

1. The bad documents and a quarter of the good ones propose, for each rule, the cutoff that best separates
   them, the laxest on a tie, among those that reject at most the rule's share of the allowed good ones.
2. The other good documents certify the rules together.  Rules are added one by one, the most useful first,
   while the exact binomial tail P(X <= good documents that any of them rejects | good,
   ``max_false_rejection``) stays within ``error / number of strata``.  The first failure ends the sequence.

So with probability ``1 - error`` there is no stratum in which the rules together reject more than the
allowed share of good documents (fixed-sequence tests within a stratum, Bonferroni's correction across them).
A stratum whose own labels prove nothing, or that has none, rejects nothing beyond the base checks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import free_name, words

#: Rule name: the counts whose ratio it limits.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
STEPS = 20  # cutoffs per rule: multiples of 1/20 up to 1
NO_STRATUM = ""  # documents without a language are a stratum of their own


def measure(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of each whole text's counts.

    Fields: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_capitals``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words inside three-word windows that occur more than once.
    Null and empty texts have zeros throughout.
    """
    listed, hashed = free_name(docs, "word_list"), free_name(docs, "window_list")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_list = free_name(docs, "line_list")
    step = docs.withColumns({listed: words(F.col(text)), line_list: lines})
    word = F.col(listed)
    windows = F.transform(F.slice(word, 1, F.greatest(F.size(word) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)).alias("h"), i.alias("i")))
    step = step.withColumn(hashed, F.sort_array(windows))
    window = F.col(hashed)
    repeated = F.filter(window, lambda w, i: w.h.eqNullSafe(F.get(window, i - 1).h)
                        | w.h.eqNullSafe(F.get(window, i + 1).h))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w.i, w.i + 1, w.i + 2))))
    counts = {
        "n_words": F.size(word),
        "word_chars": F.length(F.array_join(word, "")),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\p{Lu}")),
        "n_lines": F.size(line_list),
        "n_dup_lines": F.size(line_list) - F.size(F.array_distinct(line_list)),
        "n_repeat_words": F.size(covered),
    }
    # An explode of one element: filters on the counts stay above it, instead of repeating the work in each condition.
    one = F.explode(F.array(F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])))
    return step.select(*docs.columns, one.alias(name))


def base_failed(counts: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or mostly repetition, whatever the labels say."""
    return (counts.n_words < min_words) | (100 * counts.n_repeat_words > max_repeat_percent * counts.n_words)


def _level(counts: Column, rule: str) -> Column:
    """A rule's measure in whole steps: 0 to STEPS."""
    part, whole = RULES[rule]
    return F.coalesce(F.least(F.floor(STEPS * counts[part] / F.nullif(counts[whole], F.lit(0))), F.lit(STEPS)),
                      F.lit(0)).cast("int")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly, summed in logarithms; 1 where k is above the mean.

    Above the mean the tail exceeds any error level in use, so the sum never has more than n p terms.
    """
    first = n * math.log1p(-p)
    odds = math.log(p) - math.log1p(-p)

    def add(acc: Column, i: Column) -> Column:
        term = acc.term + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc.total, term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(acc.total, term) - top))).alias("total"))

    terms = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda i: i > 0)
    tail = F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), add, lambda acc: F.exp(acc.total))
    return F.when(k > n * p, F.lit(1.0)).otherwise(tail)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, counts: str, stratum: str = "lang", key: str = "doc_id",
                  good: str = "quality", max_false_rejection: float = 0.03, error: float = 0.05) -> DataFrame:
    """One row per labelled stratum with a cutoff level per rule (null: the rule rejects nothing there).

    ``labels`` holds ``key`` and ``good`` (1 or 0; null labels are left out, and a key with both counts
    as bad).  Only documents that pass ``base_failed`` take part, as the rules decide on no others.
    """
    marks = labels.where(F.col(good).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.min(good).alias("good"))
    held = (measured.where(~base_failed(F.col(counts)))
            .select(F.col(key).alias("k"), F.coalesce(F.col(stratum), F.lit(NO_STRATUM)).alias("stratum"),
                    F.array(*[_level(F.col(counts), r) for r in RULES]).alias("levels"))
            .join(marks, "k"))
    # From here on there is at most one row per stratum and combination of levels, in each of the two parts.
    cells = checkpointed(held.groupBy("stratum", "levels", (F.xxhash64("k") % 4 == 0).alias("proposes")).agg(
        F.sum((F.col("good") > 0).cast("long")).alias("good"), F.sum((F.col("good") <= 0).cast("long")).alias("bad")))
    own = Window.partitionBy("stratum", "rule")
    from_lax = own.orderBy(F.desc("level"))
    seen = F.when(F.col("proposes"), F.col("good")).otherwise(0).alias("good")
    tried = (cells.select("stratum", seen, "bad", F.posexplode("levels").alias("rule", "level"))
             .groupBy("stratum", "rule", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
             .select("*", F.sum("good").over(own).alias("all_good"), F.sum("bad").over(own).alias("all_bad"),
                     F.sum("good").over(from_lax).alias("cut_good"), F.sum("bad").over(from_lax).alias("cut_bad"))
             .where((F.col("level") > 0) & (F.col("cut_good") <= max_false_rejection / len(RULES) * F.col("all_good")))
             .withColumn("gain", F.col("cut_bad") / F.greatest("all_bad", F.lit(1))
                         - F.col("cut_good") / F.greatest("all_good", F.lit(1))).where("gain > 0"))
    best = tried.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "level")).alias("best"))
    proposed = best.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("best.gain", "rule", "best.level")), False).alias("rules"))

    # How many rules, in their order, it takes to reject a document; null if all of them keep it.
    hits = F.filter(F.transform("rules", lambda r, i: F.when(F.get("levels", r.rule) >= r.level, i + 1)), lambda i: i.isNotNull())
    tested = F.when(~F.col("proposes"), F.col("good")).otherwise(0)
    sizes = range(1, len(RULES) + 1)
    joint = (cells.join(proposed, "stratum", "left").withColumn("step", F.array_min(hits)).groupBy("stratum").agg(
        F.first("rules").alias("rules"), F.sum(tested).alias("n"),
        *[F.sum(F.when(F.col("step") <= i, tested).otherwise(0)).alias(f"cut_{i}") for i in sizes]))
    strata = max(joint.count(), 1)
    certified = F.lit(len(RULES))
    for i in reversed(sizes):
        certified = F.when(binomial_tail(F.col(f"cut_{i}"), F.col("n"), max_false_rejection) > error / strata, i - 1).otherwise(certified)
    chosen = joint.select("stratum", F.slice("rules", F.lit(1), certified).alias("rules"))
    by_rule = F.map_from_arrays("rules.rule", "rules.level")
    return chosen.select("stratum", *[F.try_element_at(by_rule, F.lit(i)).alias(name) for i, name in enumerate(RULES)])


def judge(measured: DataFrame, cutoffs: DataFrame, counts: str, verdict: str, stratum: str = "lang") -> DataFrame:
    """``measured`` with a boolean ``verdict``: false where the base checks fail or a rule's cutoff is reached.

    The cutoffs are collected as they are one row per stratum; they become constants of the plan.
    """
    rows = {r.stratum: r for r in cutoffs.collect()}
    rejected = F.lit(False)
    for rule in RULES:
        own = {name: r[rule] for name, r in rows.items()}
        cutoff = F.lit(None).cast("int")
        for name in sorted(own):
            cutoff = F.when(F.coalesce(F.col(stratum), F.lit(NO_STRATUM)) == name, F.lit(own[name])).otherwise(cutoff)
        rejected = rejected | F.coalesce(_level(F.col(counts), rule) >= cutoff, F.lit(False))
    return measured.withColumn(verdict, ~base_failed(F.col(counts)) & ~rejected)

"""Corpus jobs over a folder of tables, one function per job: ``job(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, load_table, new_run_dir
from . import decontaminate, language, lm_score, mixing, ngram_join, quality_grade, quality_rules, simhash, warc
from .hard_negatives import hard_negatives, quantised, usable
from .prefix_trie import prefix_trie
from .url_filter import Rule, filter_urls

#: Where the mix draws its tokens from: long documents twice as much as short ones, English before the rest.
MIX_WEIGHTS = {("long",): 2.0, ("short",): 1.0, ("long", "en"): 3.0, ("short", "en"): 3.0}


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the certified quality rules keep it."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = checkpointed(quality_rules.measure(docs, "counts").select("doc_id", "lang", "counts"))
    cutoffs = quality_rules.learn_cutoffs(measured, load_table(spark, tables_dir, "labels"), "counts")
    judged = quality_rules.judge(measured, cutoffs, "counts", "kept")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"counts.{f}") for f in fields],
                         quality_rules.base_failed(F.col("counts")).alias("base_failed"), "kept")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(load_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents that no language model learns from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = load_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs, ~held_out())
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def decontaminate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, load_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("leaks.items", lambda i: i.cast("string")))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def mix_levels(text: str = "text") -> dict[str, Column]:
    """The mixing tree: a document's form, its language, its source."""
    form = F.when(F.length(text) >= 8000, "long").otherwise("short")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen for a training mix of half the corpus' tokens, with how often each is read."""
    docs = load_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mix_levels(), share=0.5, weights=MIX_WEIGHTS).select(
        "doc_id", "domain", "lang", "source", "tokens", "copies")


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and lists the records read back."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    written = checkpointed(warc.write_archives(load_table(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z"))
    one_each = written.repartitionByRange(max(written.count(), 1), "path")  # a task per archive
    return warc.read_archives(one_each, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


#: Which parts of the web are taken; the longest fitting rule decides.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the character model."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def lm_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a network trained on all of them."""
    coded = lm_score.encoded(load_table(spark, tables_dir, "documents").select("doc_id", "text"), "text", "codes")
    stored = new_run_dir(spark, "word_codes")
    coded.select("doc_id", "codes").write.parquet(stored)  # read three times: for counts, training and scores
    coded = spark.read.parquet(stored)
    return lm_score.score_documents(coded, lm_score.train(coded, "codes", "doc_id"), "codes")


def quality_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    rating = F.col("quality") * (2 - F.col("toxic"))
    model = quality_grade.learn_grades(docs, load_table(spark, tables_dir, "labels").select("doc_id", rating.alias("rating")))
    return quality_grade.grade_documents(docs, model).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("kept"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    docs = load_table(spark, tables_dir, "documents")
    return ngram_join.similar_documents(docs, n=4, percent=85).select("doc_id", "n_shingles", "component_id", "n_links")


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  The labels of every seventh are moved on by one, as wrong labels would be."""
    rows = load_table(spark, tables_dir, "embeddings").where(usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), quantised("embedding").alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, positives=5, negatives=10, least=30, most=90)


def prefix_trie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all conversations, each begun with up to three turns of the first conversation of its block of twenty."""
    conv = F.col("conv")
    return prefix_trie(load_table(spark, tables_dir, "conversations"), source=conv - conv % 20,
                       head=F.crc32(conv.cast("string").cast("binary")) % 4)

"""From raw documents to a training mix, in stages that each write their result for the next.

A stage is a function of (spark, docs, tables_dir).  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lake.llm import decontaminate, jobs, language, mixing, quality_rules, simhash
from incident_lake.llm.columns import free_name
from incident_lake.session import load_table, new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets ``lang`` to the language of the text; texts without a language go."""
    model = language.learn_languages(docs, ~jobs.held_out())
    found, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    named = language.identify(docs, model, found, score).where(F.col(found) != language.UNKNOWN)
    return named.withColumn("lang", F.col(found)).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the base checks or a certified rule of their language."""
    counts, kept = free_name(docs, "counts"), free_name(docs, "kept")
    measured = quality_rules.measure(docs, counts)
    cutoffs = quality_rules.learn_cutoffs(measured, load_table(spark, tables_dir, "labels"), counts)
    return quality_rules.judge(measured, cutoffs, counts, kept).where(kept).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents that mostly consist of them go."""
    clean = decontaminate.remove_leaks(docs, load_table(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Selects the training mix, with the number of times each document is read."""
    return mixing.mix(docs, jobs.mix_levels(), share=0.5, weights=jobs.MIX_WEIGHTS)


STAGES = [
    ("language", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the training mix."""
    docs = load_table(spark, sf_dir, "documents")
    root = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Code lists as dimension tables for enrichment joins.

Both dimensions are code lists: one row per code of a fixed record format, a
few hundred rows at most, so enrichment joins broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFENSE_COLUMNS = ["code", "offense_group", "category", "crime_against", "description"]

# A code that stands for a range of two-digit codes, such as victim ages '01-98'.
RANGE_CODE = r"\A([0-9]{2})-([0-9]{2})\z"
RANGE_DOMAINS = ("victim_age",)


def offense_dimension(taxonomy: DataFrame) -> DataFrame:
    """The offense taxonomy, values unchanged: code, group, category, crime-against class, description."""
    return taxonomy.select(*[F.col(c).cast("string").alias(c) for c in OFFENSE_COLUMNS])


def code_dimension(code_labels: DataFrame) -> DataFrame:
    """``(domain, code, label)`` with range codes of ranged domains expanded to single two-digit codes."""
    ranged = F.col("domain").isin(*RANGE_DOMAINS) & F.col("code").rlike(RANGE_CODE)
    lo = F.regexp_extract("code", RANGE_CODE, 1).cast("int")
    hi = F.regexp_extract("code", RANGE_CODE, 2).cast("int")
    expanded = (code_labels.where(ranged)
                .select("domain", F.explode(F.sequence(lo, hi)).alias("n"), "label")
                .select("domain", F.lpad(F.col("n").cast("string"), 2, "0").alias("code"), "label"))
    return code_labels.where(~ranged).select("domain", "code", "label").unionByName(expanded)

"""Enrichment: offense attributes by a join, code labels by a lookup.

Dimensions are code lists (bounded by the record format, a few hundred rows).
Offense attributes come from a broadcast left join; labels are looked up in maps
that are part of the plan, so any number of coded columns takes one projection.
The fact side is never shuffled, and a code missing from a list keeps its row with
NULL attributes.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_offense_attributes(facts: DataFrame, offenses: DataFrame, code_col: str,
                            attributes=("offense_group", "category", "crime_against", "description")) -> DataFrame:
    """Left-join offense attributes onto ``facts`` by exact, case-sensitive code."""
    dim = offenses.select(F.col("code").alias("_offense_code"), *attributes)
    joined = facts.join(F.broadcast(dim), facts[code_col] == dim["_offense_code"], "left")
    return joined.drop("_offense_code")


def offense_enrich(std_offense: DataFrame, offenses: DataFrame) -> DataFrame:
    """Every offense row with its group, category, crime-against class and description."""
    base = std_offense.select("nibrs_year", "state_code", "ori", "incident_no", "incident_date",
                              "ucr_offense_code", "attempted_or_completed")
    return with_offense_attributes(base, offenses, "ucr_offense_code").select(
        "nibrs_year", "state_code", "ori", "incident_no", "incident_date", "ucr_offense_code",
        "attempted_or_completed", "offense_group", "category", "crime_against", "description")


# Victim columns and the code-list domain that labels each.
VICTIM_LABEL_DOMAINS = [
    ("victim_type", "victim_type"),
    ("victim_age", "victim_age"),
    ("victim_sex", "sex"),
    ("victim_race", "race"),
    ("victim_ethnicity", "ethnicity"),
    ("victim_resident_status", "residency"),
]


def decode_labels(std_victim: DataFrame, codes: DataFrame, columns=VICTIM_LABEL_DOMAINS) -> DataFrame:
    """Victim rows with a ``<column>_label`` for each coded demographic field."""
    rows = std_victim.select("nibrs_year", "ori", "incident_no", "victim_seq_no", *[c for c, _ in columns])
    return label_codes(rows, codes, columns)


# Coded columns of offense, property and arrestee rows, and the code-list domain that labels each.
OFFENSE_LABEL_DOMAINS = [
    ("location_type", "location"),
    *[(f"offender{k}_suspected_of_using", "suspected_of_using") for k in range(1, 4)],
    *[(f"criminal_activity_type{k}", "criminal_activity") for k in range(1, 4)],
    ("bias_motivation", "bias"),
]
PROPERTY_LABEL_DOMAINS = [
    ("property_loss_type", "property_loss"),
    ("property_descr", "property_description"),
    *[(f"suspected_drug{k}", "drug_type") for k in range(1, 4)],
]
ARRESTEE_LABEL_DOMAINS = [
    ("arrest_type", "arrest_type"),
    ("arrestee_weapon1", "arrestee_weapon"),
    ("arrestee_weapon2", "arrestee_weapon"),
    ("arrestee_sex", "sex"),
    ("arrestee_race", "race"),
    ("arrestee_ethnicity", "ethnicity"),
    ("arrestee_residency", "residency"),
]


def label_maps(codes: DataFrame, domains: set[str]) -> dict[str, Column]:
    """A map from code to label for each domain that has codes; of a repeated code, the first label in order counts."""
    listed = codes.where(F.col("domain").isin(*domains) & F.col("code").isNotNull()).groupBy("domain", "code").agg(F.min("label").alias("label"))
    entries = defaultdict(list)
    for row in listed.collect():
        entries[row.domain] += [F.lit(row.code), F.lit(row.label)]
    return {domain: F.create_map(*pairs) for domain, pairs in entries.items()}


def label_codes(rows: DataFrame, codes: DataFrame, domains: list[tuple[str, str]]) -> DataFrame:
    """``rows`` with a ``<column>_label`` right after each coded column; NULL where the list lacks the code."""
    domain_of = dict(domains)
    maps = label_maps(codes, set(domain_of.values()))

    def label(column: str) -> Column:
        known = maps.get(domain_of[column])
        found = F.lit(None) if known is None else F.element_at(known, F.col(column))
        return found.cast("string").alias(f"{column}_label")

    return rows.select(*[out for c in rows.columns for out in ([F.col(c), label(c)] if c in domain_of else [F.col(c)])])

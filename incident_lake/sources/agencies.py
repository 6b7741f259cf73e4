"""Saved agency-directory responses, flattened to one row per listed agency.

A response body is a JSON object from county name to an array of agency
objects.  Parsing is ``from_json`` into a typed map, then two ``explode``s, all
JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AGENCY_FIELDS = [
    ("ori", "string"), ("counties", "string"), ("is_nibrs", "boolean"), ("latitude", "double"),
    ("longitude", "double"), ("state_abbr", "string"), ("state_name", "string"), ("agency_name", "string"),
    ("agency_type_name", "string"), ("nibrs_start_date", "string"),
]
AGENCY_BODY_SCHEMA = "map<string, array<struct<{}>>>".format(", ".join(f"{n}: {t}" for n, t in AGENCY_FIELDS))
DIRECTORY_COLUMNS = [n for n, _ in AGENCY_FIELDS] + ["county_key", "retrieved_at"]

# Territories whose agencies the directory does not carry.
TERRITORIES = ("AS", "CZ", "GM", "PR", "VI")


def agency_flatten(responses: DataFrame) -> DataFrame:
    """One row per agency object per county key; empty county arrays give no row.

    Fields are taken as in the JSON (text unchanged, JSON null or a missing field
    gives NULL); ``county_key`` is the object key and ``response_id``/``retrieved_at``
    come from the response.  A body that is no such JSON fails the job: a state must not lose its agencies unseen.
    """
    parsed = responses.select("response_id", "retrieved_at",
                              F.from_json("body", AGENCY_BODY_SCHEMA, {"mode": "FAILFAST"}).alias("_body"))
    per_county = parsed.select("response_id", "retrieved_at",
                               F.explode("_body").alias("county_key", "_agencies"))
    per_agency = per_county.select("response_id", "retrieved_at", "county_key",
                                   F.explode("_agencies").alias("_a"))
    return per_agency.select("response_id", *[F.col(f"_a.{n}").alias(n) for n, _ in AGENCY_FIELDS],
                             "county_key", "retrieved_at")


def non_territory(responses: DataFrame) -> DataFrame:
    return responses.where(~F.col("state_abbr").isin(*TERRITORIES))

"""Agency refreshes against a brute-force replay of the responses as sequential keyed upserts."""

from __future__ import annotations

import pytest

import datetime as dt
import json
import random

from incident_lake.operators.directory import loaded_states, pending_states
from incident_lake.plans.agencies import refreshed_rows
from incident_lake.sources.agencies import AGENCY_FIELDS, DIRECTORY_COLUMNS, TERRITORIES, agency_flatten

RESPONSE_SCHEMA = "response_id bigint, state_abbr string, retrieved_at timestamp, body string"


def agency(ori, state, name, counties="C1"):
    return {"ori": ori, "counties": counties, "is_nibrs": True, "latitude": 1.5, "longitude": None,
            "state_abbr": state, "state_name": f"{state} state", "agency_name": name,
            "agency_type_name": "City", "nibrs_start_date": "2001-02-03"}


def when(day):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def replay(responses, incremental):
    """Apply responses one by one in time order as upserts keyed on ori, one write per response."""
    directory = []
    for rid, state, at, body in sorted(responses, key=lambda r: (r[2], r[0])):
        if state in TERRITORIES:
            continue
        if incremental and any(row["state_abbr"] == state for row in directory):
            continue
        batch = []
        for county, agencies in json.loads(body).items():
            for a in agencies:
                row = {n: a.get(n) for n, _ in AGENCY_FIELDS}
                row.update(county_key=county, retrieved_at=at.replace(tzinfo=None))
                batch.append(row)
        keys = {row["ori"] for row in batch if row["ori"] is not None}
        directory = [row for row in directory if row["ori"] is None or row["ori"] not in keys] + batch
    return sorted((tuple(row[c] for c in DIRECTORY_COLUMNS) for row in directory), key=str)


def spark_rows(df):
    out = []
    for r in df.collect():
        t = list(r)
        t[-1] = t[-1].replace(tzinfo=None) if t[-1] is not None and t[-1].tzinfo else t[-1]
        out.append(tuple(t))
    return sorted(out, key=str)


def handmade():
    # Made-up directory responses: a multi-county agency, a refetch that renames, drops and adds,
    # an empty first fetch followed by a full one, a territory and an agency without an ori.
    return [
        (1, "AL", when(0), json.dumps({"X": [agency("AL1", "AL", "One"), agency("AL2", "AL", "Two", "X, Y")],
                                       "Y": [agency("AL2", "AL", "Two", "X, Y")], "Z": []})),
        (2, "AK", when(1), json.dumps({"Q": []})),
        (3, "PR", when(2), json.dumps({"P": [agency("PR1", "PR", "Island")]})),
        (4, "AK", when(30), json.dumps({"Q": [agency("AK1", "AK", "North"), agency(None, "AK", "No key")]})),
        (5, "AL", when(40), json.dumps({"X": [agency("AL1", "AL", "One renamed"), agency("AL3", "AL", "Three")]})),
        (6, "AK", when(50), json.dumps({"Q": [agency("AK1", "AK", "North again"), agency(None, "AK", "No key")]})),
    ]


def randomized(seed):
    rng = random.Random(seed)
    out, rid = [], 0
    for state in ["AL", "AK", "AZ", "VI"]:
        for round_ in range(rng.randint(1, 3)):
            rid += 1
            agencies = {}
            for county in ["C1", "C2"]:
                agencies[county] = [agency(f"{state}{rng.randint(1, 4)}", state, f"n{rng.randint(0, 9)}", county)
                                    for _ in range(rng.randint(0, 3))]
            out.append((rid, state, when(round_ * 20 + rng.randint(0, 5)), json.dumps(agencies)))
    return out


def test_refresh_matches_sequential_replay(spark):
    cases = [handmade()] + [randomized(s) for s in range(6)]
    for responses in cases:
        df = spark.createDataFrame(responses, RESPONSE_SCHEMA)
        for incremental in (True, False):
            got = spark_rows(refreshed_rows(df, None, force=not incremental))
            assert got == replay(responses, incremental), (incremental, responses)


def test_flatten_keeps_text_and_nulls(spark):
    body = json.dumps({"K": [{"ori": "A1", "agency_name": "  Padded  "}], "E": []})
    df = spark.createDataFrame([(9, "AL", when(0), body)], RESPONSE_SCHEMA)
    row = agency_flatten(df).first()
    assert row.agency_name == "  Padded  " and row.latitude is None and row.county_key == "K"
    assert row.response_id == 9


def test_loaded_and_pending_states(spark):
    directory = spark.createDataFrame([("AL",), (None,), ("AL",), ("AK",)], "state_abbr string")
    assert sorted(r.state_abbr for r in loaded_states(directory).collect()) == ["AK", "AL"]
    codes = spark.createDataFrame([("state", "01", "AL"), ("state", "50", "AK"), ("state", "04", "CA"),
                                   ("state", "53", "PR"), ("sex", "M", "male")], "domain string, code string, label string")
    assert [r.state_abbr for r in pending_states(codes, directory).collect()] == ["CA"]
    assert sorted(r.state_abbr for r in pending_states(codes, directory, force=True).collect()) == ["AK", "AL", "CA"]


def test_an_unreadable_response_fails_the_job(spark):
    from incident_lake.sources.agencies import agency_flatten

    rows = [(1, '{"KENT": [{"ori": "DE001", "latitude": null}], "SUSSEX": []}'), (2, None)]
    cut_off = [(3, '{"KENT": [{"ori": ')]
    good, bad = (spark.createDataFrame(r, "response_id long, body string").selectExpr("*", "timestamp '2024-01-01' retrieved_at")
                 for r in (rows, rows + cut_off))
    assert [r.ori for r in agency_flatten(good).collect()] == ["DE001"]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        agency_flatten(bad).collect()

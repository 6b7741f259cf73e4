"""Unreadable dates and numbers against plain Python, over the test tables and small made-up lines."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from incident_lake.operators.layouts import BY_CODE, SEGMENT_CODES
from incident_lake.operators.unreadable import typed_fields, unreadable_values
from incident_lake.plans import jobs
from lines import decoded, render


def problem(value, rule):
    bare = re.sub(r"[ \t\r\n\f]", "", value)
    if not bare:
        return None
    if rule[0] == "date":
        try:
            day = dt.date(int(bare[:4]), int(bare[4:6]), int(bare[6:])) if re.fullmatch("[0-9]{8}", bare) else None
        except ValueError:
            day = None
        return None if day and rule[1] <= day.year <= 2039 else "bad_date"
    return None if re.fullmatch("[+-]?[0-9]+", "".join(c for c in bare if c not in rule[2])) else "bad_number"


def plain(rows):
    found = []
    for r in rows:
        line = r.line
        if line[:2] in ("06", "W6") and r.nibrs_year == 2015 and line[2:4] == "44":
            line = line[:47] + line[48:]
        for f, rule in typed_fields(line[:2]) if line[:2] in SEGMENT_CODES else []:
            value = line[f.start - 1:f.end]
            if reason := problem(value, rule):
                found.append((r.nibrs_year, r.source_file, r.line_no, line[:2], f.name, value, reason))
    return sorted(found)


def test_made_up_lines(spark):
    lines = [render("01", incident_date="20170230", incident_hour="-4", total_offenses="1x", ex_cleared_date="2017 101"),
             render("03", incident_date="20170228", property_value="#########"), render("05", offender_seq_no="#1", offender_age="NB"),
             render("W1", incident_date="19050101", incident_hour="-4"), render("BH", ori_nibrs="18991231", city1_curr_pop="12a"),
             render("B3", months_reported="+7", master_year="20 1"), "ZZ20170230", "", "01"]
    got = sorted((r.line_no, r.field, r.value, r.reason) for r in unreadable_values(decoded(spark, lines)).collect())
    assert got == [(0, "ex_cleared_date", "2017 101", "bad_date"), (0, "incident_date", "20170230", "bad_date"),
                   (0, "total_offenses", "1x", "bad_number"), (1, "property_value", "#########", "bad_number"),
                   (2, "offender_age", "NB", "bad_number"), (4, "city1_curr_pop", "12a      ", "bad_number"),
                   (4, "ori_nibrs", "18991231", "bad_date")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in jobs.unreadable_values_job(spark, tables).select(
        "nibrs_year", "source_file", "line_no", "segment", "field", "value", "reason").collect())
    assert got == plain(jobs.read_archive_lines_job(spark, tables).collect())
    assert {r[3] for r in got} > {"01", "03"}


def test_every_record_type_has_typed_fields():
    assert {code: len(typed_fields(code)) for code in BY_CODE} == {
        "BH": 16, "B1": 3, "B2": 8, "B3": 5, "01": 7, "02": 2, "03": 11, "04": 2, "05": 3, "06": 3, "07": 2, "W1": 3, "W3": 5, "W6": 3}

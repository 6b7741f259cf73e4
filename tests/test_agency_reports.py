"""Archive revisions and the directory's history, on small rows built here."""

from __future__ import annotations

import datetime as dt

from incident_lake.operators.agency_reports import agency_history, agency_segment_mix, archive_revision_diff
from incident_lake.operators.standard import incident_keys
from lines import decoded, render


def line(code: str, incident: str, **fields) -> str:
    return render(code, ori="VT0010100", incident_no=incident, **fields)


def changes(spark, before, after):
    return {r.incident_no: (r.change, r.lines_before, r.lines_after)
            for r in archive_revision_diff(decoded(spark, before), decoded(spark, after)).collect()}


def test_revision_names_added_removed_and_changed_incidents(spark):
    same = [line("01", "same"), line("02", "same", ucr_offense_code="23F")]
    before = [*same, line("01", "gone"), line("01", "edited", ex_cleared="N"), line("01", "repeated")]
    after = [*reversed(same), line("01", "edited", ex_cleared="A"), line("01", "repeated"), line("01", "repeated"),
             line("01", "fresh")]
    found = changes(spark, before, after)
    assert found == {"gone": ("removed", 1, 0), "edited": ("changed", 1, 1), "repeated": ("changed", 1, 2),
                     "fresh": ("added", 0, 1)}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(spark, after, before) == {k: (swapped[c], b, a) for k, (c, a, b) in found.items()}


def test_revision_of_equal_or_empty_archives_has_no_rows(spark):
    lines = [line("01", "one"), line("04", "one")]
    assert changes(spark, lines, lines) == {}
    assert archive_revision_diff(decoded(spark, lines).limit(0), decoded(spark, lines).limit(0)).count() == 0


def test_listing_is_valid_until_a_later_response_lists_the_agency(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    flat = spark.createDataFrame(
        [(1, "A", "north", day[0]), (1, "A", "south", day[0]), (2, "B", "north", day[1]), (3, "A", "north", day[2]),
         (4, "A", "north", day[2]), (4, None, "north", day[2]), (5, None, "north", day[3])],
        "response_id bigint, ori string, county_key string, retrieved_at timestamp")
    rows = sorted(((r.ori or "", r.county_key, r.valid_from, r.valid_to) for r in agency_history(flat).collect()), key=str)
    assert rows == sorted([("A", "north", day[0], day[2]), ("A", "south", day[0], day[2]), ("B", "north", day[1], None),
                           ("A", "north", day[2], day[2]), ("A", "north", day[2], None), ("", "north", day[2], None),
                           ("", "north", day[3], None)], key=str)


def test_segment_mix_names_missing_children_only_beside_incidents(spark):
    lines = decoded(spark, [line("01", "one"), line("02", "one"), line("04", "one"), render("BH", ori="NY0010100")])
    mix = {r.ori: r.missing_segments for r in agency_segment_mix(incident_keys(lines, ["BH", "01", "02", "04"])).collect()}
    assert mix == {"VT0010100": ["03", "05", "06"], "NY0010100": []}

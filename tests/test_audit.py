"""Source checks: the one-scan not-null audit over lines equals the audit over decoded raw tables."""

from __future__ import annotations

import pytest

from frames import diff, spark_rows
from incident_lake.operators import audit
from incident_lake.operators.decode import decode_segment
from incident_lake.operators.layouts import BY_TABLE
from incident_lake.plans.jobs import Inputs
from lines import decoded, render


def _by_table(lines):
    return audit.not_null_audit({table: decode_segment(lines, BY_TABLE[table]) for table, _ in audit.NOT_NULL_CHECKS})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_scan_equals_per_table(spark, data_root, folder):
    lines = Inputs(spark, f"{data_root}/{folder}").lines
    got, expected = spark_rows(audit.not_null_audit_lines(lines)), spark_rows(_by_table(lines))
    assert got == expected, diff(got, expected)
    assert sum(got.values()) == 28


def test_blank_fields_and_absent_segments(spark):
    # Made-up lines: a victim line with a blank ORI and date, and one administrative line.
    lines = decoded(spark, [render("04", ori="         ", incident_date="        "), render("01", ori="AL001000A")], 2016)
    rows = {(r.table_name, r.column_name): (r.null_count, r.blank_count)
            for r in audit.not_null_audit_lines(lines).collect()}
    assert rows[("victim", "ori")] == (0, 1) and rows[("victim", "incident_date")] == (0, 1)
    assert rows[("administrative", "ori")] == (0, 0)
    assert rows[("offender", "ori")] == (0, 0) and rows[("batch_header", "nibrs_year")] == (0, 0)

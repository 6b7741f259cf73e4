"""How often reports over several record types read the line store."""

from __future__ import annotations

import pytest

from incident_lake.operators import incident_reports
from incident_lake.plans import jobs


def scans(df):
    return str(df._jdf.queryExecution().optimizedPlan()).count("Relation [")


@pytest.mark.parametrize("name,files", [("clearance_rates", 2), ("property_recovery_rate", 2), ("orphan_children", 1),
                                        ("header_forms_audit", 1), ("not_null_audit", 1), ("misaligned_split", 1)])
def test_each_store_is_read_once(spark, small_tables, name, files):
    """Reports on corrected archives read two stores: the first delivery and the corrections."""
    dimensions = 1 if name == "clearance_rates" else 0
    assert scans(getattr(jobs, f"{name}_job")(spark, small_tables)) == files + dimensions


def test_the_extract_reads_the_store_once(spark, small_tables):
    rows = jobs.Inputs(spark, small_tables).rows_of(incident_reports.EXTRACT_COLUMNS, digest=True)
    assert scans(incident_reports.incident_extract(rows)) == 1

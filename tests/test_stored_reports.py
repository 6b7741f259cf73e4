"""Reports over a loaded warehouse: the rows they give over the archive lines, from their own tables alone."""

from __future__ import annotations

import re

import pytest

from frames import diff, spark_rows
from incident_lake.operators import incident_reports
from incident_lake.operators.layouts import SEGMENTS
from incident_lake.plans import jobs
from incident_lake.plans.warehouse import store_by_incident
from incident_lake.session import new_run_dir

#: Reports with the raw tables that they read.
REPORTS = {
    "offense_counts_by_category": "offense", "incidents_by_agency_year": "administrative", "hour_of_day_profile": "administrative",
    "victim_demographics": "victim", "offender_profile": "offender", "arrests_by_offense_age": "arrestee arrest",
    "clearance_summary": "administrative window_ex_clear", "property_loss_summary": "property", "drug_seizures": "property",
    "weapon_use": "offense", "bias_offenses": "offense", "late_reports": "administrative",
    "orphan_children": "administrative offense property victim offender arrestee",
    "incident_completeness": "administrative offense victim offender",
    "agency_reporting_coverage": "batch_header batch_header_p1 batch_header_p2 batch_header_p3",
    "offense_rate_per_100k": "offense batch_header batch_header_p1 batch_header_p2 batch_header_p3",
    "window_offense_mix": "window_ex_clear window_property window_arrestee",
    "header_forms_audit": "batch_header batch_header_p1 batch_header_p2 batch_header_p3",
    "arrest_lag_days": "arrestee administrative", "constant_panel_trend": "administrative offense",
    "agency_segment_mix": " ".join(s.table for s in SEGMENTS), "offense_enrich": "offense", "label_property_codes": "property",
}


@pytest.fixture(scope="module")
def loaded(spark, small_tables):
    inputs = jobs.Inputs(spark, small_tables)
    warehouse = jobs.Warehouse(new_run_dir(spark, "stored-reports"))
    jobs.ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    return jobs.LoadedTables(warehouse, small_tables)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_same_rows_from_stored_tables(spark, small_tables, loaded, name):
    job = getattr(jobs, f"{name}_job")
    df = job(spark, loaded)
    read = {re.sub(r".*/raw/([a-z_0-9]+)/.*", r"\1", f) for f in df.inputFiles() if "/raw/" in f}
    assert read <= set(REPORTS[name].split()) and not any("archive_lines" in f for f in df.inputFiles())
    got, expected = spark_rows(df), spark_rows(job(spark, small_tables))
    assert got == expected, diff(got, expected)


def test_the_console_reads_stored_tables(spark, loaded):
    rows = jobs.query_console_job(spark, loaded, "SELECT count(*) AS n FROM std_offense").collect()
    assert rows[0].n == loaded.warehouse.raw_table(spark, "offense").count()


def test_reports_by_incident_need_no_shuffle(spark, small_tables, loaded):
    stored = jobs.LoadedTables(loaded.warehouse, small_tables, store_by_incident(spark, loaded.warehouse, buckets=4))
    for name in ("incident_extract", "orphan_children"):
        job = getattr(jobs, f"{name}_job")
        got, expected = spark_rows(job(spark, stored)), spark_rows(job(spark, small_tables))
        assert got == expected, diff(got, expected)
    views = [stored.by_incident[v] for v in ("std_administrative", "std_offense", "std_victim", "std_offender", "std_arrestee", "std_property")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        extract = str(incident_reports.incident_extract_by_bucket(*views)._jdf.queryExecution().executedPlan())
        orphans = str(jobs.orphan_children_job(spark, stored)._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" not in extract and "SortMergeJoin" in extract
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", orphans)
    assert shuffles and not any("incident_no" in s for s in shuffles)

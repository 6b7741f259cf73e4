"""The console: true counts, capped rows, exact CSV exports, and errors that name their statement."""

from __future__ import annotations

import pytest

from incident_lake.plans import jobs
from incident_lake.plans.console import QueryError, run_query, run_statements
from incident_lake.session import load_table


def test_rows_are_capped_and_counted(spark, scratch):
    result = run_query(spark, "SELECT id, ' a \"b\" ' AS t FROM range(12)", max_rows=5, csv_path=f"{scratch}/out")
    assert (result.total_rows, result.capped, result.rows.count()) == (12, True, 5)
    stored = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/out").collect()
    assert len(stored) == 5 and {r.t for r in stored} == {' a "b" '}
    inner = run_query(spark, "SELECT id FROM range(12) LIMIT 3", max_rows=5)
    assert (inner.total_rows, inner.capped) == (3, False)


def test_a_statement_runs_once(spark, scratch):
    result = run_query(spark, "SELECT id, rand() r, uuid() id FROM range(0, 100, 1, 4) ORDER BY r", max_rows=40, csv_path=f"{scratch}/out")
    rows = [tuple(map(str, r)) for r in result.rows.collect()]
    stored = spark.read.option("header", True).csv(f"{scratch}/out").collect()
    assert sorted(rows) == sorted(map(tuple, stored)) and len(rows) == 40 and result.total_rows == 100
    assert [float(r[1]) for r in rows] == sorted(float(r[1]) for r in rows)
    assert run_query(spark, "SELECT 1 WHERE false").total_rows == 0


def test_an_error_beyond_the_returned_rows_is_found_and_stops_no_other_statement(spark, scratch):
    late = "SELECT CAST(IF(id = 90, 'x', '1') AS INT) AS n FROM range(100)"
    first, second, third = run_statements(spark, [late, "SELECT nothing FROM range(3)", "SELECT 1 AS one"], scratch, max_rows=2)
    assert isinstance(first, QueryError) and late in str(first)
    assert isinstance(second, QueryError)
    assert third.total_rows == 1
    with pytest.raises(QueryError):
        run_query(spark, "SELEC 1")


def test_console_over_the_loaded_warehouse(spark, small_tables):
    victims = jobs.raw_victim_job(spark, small_tables).count()
    years = jobs.Inputs(spark, small_tables).std("std_offense").select("nibrs_year").distinct().count()
    got = [tuple(r) for r in jobs.warehouse_console_job(spark, small_tables).orderBy("statement").collect()]
    assert got == [(1, "ok", victims, min(victims, 5000)), (2, "ok", years, years), (3, "ok", 10, 10),
                   (4, "error", None, None), (5, "error", None, None)]
    plan = spark.table("std_offense")._jdf.queryExecution().optimizedPlan().toString()
    assert "source_file" not in plan  # the stored table, not the archive lines


def test_console_over_the_archive_lines_names_agencies(spark, small_tables):
    rows = jobs.query_console_job(spark, small_tables).collect()
    assert rows[0].total_rows == len(rows) and sum(r.offenses for r in rows) == jobs.raw_offense_job(spark, small_tables).count()
    listed = {r.ori: r.agency_name for r in jobs.Inputs(spark, small_tables).directory.groupBy("ori").agg({"agency_name": "min"})
              .toDF("ori", "agency_name").collect()}
    assert all(r.agency_name == listed.get(r.ori) for r in rows)
    assert load_table(spark, small_tables, "load_ledger").count() == spark.table("load_ledger").count()

"""Each job that has a DuckDB statement of its result matches that statement row for row.

The statements read the same Parquet tables and decode the stored bytes on their
own, so agreement checks the Spark plans against an independent formulation.
"""

from __future__ import annotations

import pytest

from frames import diff, duckdb_connection, duckdb_rows, spark_rows
from incident_lake.plans import duckdb_sql, jobs


@pytest.fixture(scope="module")
def duck(tables):
    return duckdb_connection(tables)


@pytest.mark.parametrize("name", sorted(duckdb_sql.EXPECTED))
def test_job_matches_expected_sql(spark, tables, duck, name):
    job = getattr(jobs, f"{name}_job")
    got = spark_rows(job(spark, tables))
    expected = duckdb_rows(duck, duckdb_sql.EXPECTED[name])
    assert got == expected, diff(got, expected)

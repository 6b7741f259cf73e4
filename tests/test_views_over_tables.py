"""The views give the same rows from the loaded warehouse as from the archive lines."""

from __future__ import annotations

import pytest

from frames import diff, spark_rows
from incident_lake.plans import jobs
from incident_lake.plans.warehouse import Warehouse, ingest_archives, stored_view
from incident_lake.session import load_table, new_run_dir


@pytest.fixture(scope="module")
def warehouse(spark, small_tables):
    loaded = Warehouse(new_run_dir(spark, "views"))
    ingest_archives(spark, loaded, load_table(spark, small_tables, "archive_listing"),
                    load_table(spark, small_tables, "archive_lines"))
    return loaded


@pytest.mark.parametrize("view", jobs.ALL_VIEWS)
def test_view_over_stored_tables_equals_view_over_lines(spark, small_tables, warehouse, view):
    stored = spark_rows(stored_view(spark, warehouse, view))
    direct = spark_rows(getattr(jobs, f"{view}_job")(spark, small_tables))
    assert stored == direct, diff(stored, direct)


def test_counted_views_have_as_many_rows_as_they_return(spark, small_tables):
    counted = {r.view_name: r.row_count for r in jobs.standardize_all_job(spark, small_tables).collect()}
    assert counted == {view: spark.table(view).count() for view in jobs.ALL_VIEWS}

"""Approximate summaries stay near the exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_lake.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_incidents_within_five_percent_of_exact(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = jobs.Inputs(spark, tables).std("std_administrative").groupBy("nibrs_year", "state_code").agg(
        F.count_distinct(F.struct("ori", "incident_no")).alias("n"))
    want = {(r.nibrs_year, r.state_code): r.n for r in exact.collect()}
    got = {(r.nibrs_year, r.state_code): r.approx_incidents for r in jobs.approx_distinct_incidents_job(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())

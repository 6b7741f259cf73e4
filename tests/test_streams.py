"""Streams that stop and start again on their checkpoint end as one run over all input would."""

from __future__ import annotations

from collections import Counter

import pytest

from frames import spark_rows
from incident_lake.operators.layouts import BY_CODE
from incident_lake.plans import jobs
from incident_lake.sources.dimensions import offense_dimension
from incident_lake.streaming import lines as streams
from lines import LINE_STORE_SCHEMA, line_store, render, stored_rows


@pytest.fixture()
def batches():
    """Three deliveries of lines, with repeats, rejects and a member beside the data."""
    offense = render("02", state_code="44", ori="VT0010100", incident_no="I1", ucr_offense_code="13A", attempted_or_completed="C")
    return [stored_rows([render("01", incident_no="I1"), offense, offense]),
            stored_rows(["", "zz", offense], member="readme.txt"),
            stored_rows([offense, render("W6")], source_file="nibrs-2019.zip")]


def deliver(spark, folder, rows):
    line_store(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_resumes_without_loss_or_repeats(spark, scratch, batches):
    deliver(spark, f"{scratch}/in", batches[0])
    for more in (batches[1] + batches[2], []):
        lines = streams.stream_lines(spark, f"{scratch}/in", LINE_STORE_SCHEMA, max_files_per_trigger=1)
        streams.ingest_line_stream(lines, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        if more:
            deliver(spark, f"{scratch}/in", more)
    want = Counter((int(f[6:10]), code if (code := line[:2].decode()) in BY_CODE else "rejected")
                   for rows in batches for f, _, _, line in rows)
    got = {(r.nibrs_year, r.segment): r.row_count for r in streams.ingested_counts(spark, f"{scratch}/out").collect()}
    assert got == want


def test_offense_counts_resume_without_loss_or_repeats(spark, scratch, batches, small_tables):
    offenses = offense_dimension(spark.read.parquet(f"{small_tables}/offense_taxonomy.parquet"))
    for rows in batches:
        deliver(spark, f"{scratch}/in", rows)
        lines = streams.stream_lines(spark, f"{scratch}/in", LINE_STORE_SCHEMA)
        streams.offense_count_stream(lines, offenses, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    got = {(r.nibrs_year, r.state_code): (r.offenses, r.completed) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {(2021, "44"): (3, 3), (2019, "44"): (1, 1)}


def test_agency_upserts_end_with_the_forced_directory_in_any_order(spark, scratch, small_tables):
    responses = spark.read.parquet(f"{small_tables}/agency_responses.parquet")
    middle = responses.agg({"response_id": "avg"}).first()[0]
    for part in (responses.where(f"response_id > {middle}"), responses.where(f"response_id <= {middle}")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        arriving = spark.readStream.schema(responses.schema).parquet(f"{scratch}/in")
        streams.agency_upsert_stream(arriving, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert spark_rows(streams.streamed_directory(spark, f"{scratch}/out")) == spark_rows(
        jobs.refresh_agencies_forced_job(spark, small_tables))

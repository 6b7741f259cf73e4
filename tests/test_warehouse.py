"""The archive load: statuses, refusal before writing, idempotent reruns and recovery after a stop."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from incident_lake.operators import audit
from incident_lake.operators.layouts import BY_CODE
from incident_lake.plans.warehouse import (LoadRefusedError, Warehouse, audit_years, ingest_archives, ledger_schema,
                                           reload_archives)
from incident_lake.session import new_run_dir
from incident_lake.sources.archives import file_fingerprint
from lines import line_store, render, stored_rows

RUN = dt.datetime(2024, 7, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def archive(year, n_offenses=3):
    lines = [render("BH", state_code="01", ori="AL001000A")]
    lines += [render("01", ori="AL001000A", incident_no=f"I{i}") for i in range(2)]
    lines += [render("02", ori="AL001000A", incident_no=f"I{i % 2}") for i in range(n_offenses)]
    lines += ["", "ZZ junk"]
    rows = stored_rows(lines, source_file=f"nibrs-{year}.zip", member=f"NIBRS{year}.txt")
    rows += stored_rows(["read me"], source_file=f"nibrs-{year}.zip", member="readme.txt")
    return rows


def inputs(spark, years=(2019, 2020), extra=0):
    rows = [r for y in years for r in archive(y, 3 + (extra if y == years[-1] else 0))]
    listing = spark.createDataFrame([(f"/raw/nibrs-{y}.zip",) for y in years] + [("/raw/nibrs-2020.zip.bak",)],
                                    "path string")
    return listing, line_store(spark, rows), rows


def stored(spark, wh):
    return sorted((r.table_name, r.nibrs_year, r.row_count)
                  for r in audit.stored_counts(wh.raw_tables(spark)).collect())


def test_load_twice_equals_once(spark):
    listing, lines, rows = inputs(spark)
    wh = Warehouse(new_run_dir(spark, "wh"))
    first = ingest_archives(spark, wh, listing, lines, run_time=RUN).orderBy("year").collect()
    assert [(r.id, r.year) for r in first] == [(1, 2019), (2, 2020)]
    assert first[0].segment_02_count == 3 and first[0].segment_01_count == 2 and first[0].segment_w6_count == 0
    data = b"".join(r[3] for r in rows if r[0] == "nibrs-2019.zip" and r[1] == "NIBRS2019.txt")
    assert first[0].file_hash == hashlib.sha256(data).hexdigest()
    assert first[0].ingested_at.replace(tzinfo=None) == RUN.replace(tzinfo=None)
    once = stored(spark, wh)
    assert ingest_archives(spark, wh, listing, lines, run_time=RUN).count() == 0
    assert stored(spark, wh) == once
    assert spark.read.parquet(wh.ledger).count() == 2
    assert spark.read.parquet(wh.rejected_lines).count() == 4
    statuses = {r.year: r.status for r in audit_years(spark, wh, listing, lines)[2].collect()}
    assert statuses == {2019: "loaded", 2020: "loaded"}


def test_rerun_after_a_stop_has_no_duplicates(spark):
    listing, lines, _ = inputs(spark)
    clean = Warehouse(new_run_dir(spark, "clean"))
    ingest_archives(spark, clean, listing, lines, run_time=RUN)
    stopped = Warehouse(new_run_dir(spark, "stopped"))
    ingest_archives(spark, stopped, listing, lines, years=[2019], record_ledger=False)
    ingest_archives(spark, stopped, listing, lines, run_time=RUN)
    assert stored(spark, stopped) == stored(spark, clean)
    assert sorted(r.year for r in spark.read.parquet(stopped.ledger).collect()) == [2019, 2020]


def test_stored_rows_are_counted_only_of_years_in_the_ledger(spark, monkeypatch):
    listing, lines, _ = inputs(spark)
    wh, opened, raw_tables = Warehouse(new_run_dir(spark, "stopped")), [], Warehouse.raw_tables
    ingest_archives(spark, wh, listing, lines, years=[2019, 2020], record_ledger=False)
    monkeypatch.setattr(Warehouse, "raw_tables", lambda *args: opened.append(1) or raw_tables(*args))
    assert {r.status for r in audit_years(spark, wh, listing, lines)[2].collect()} == {"new"} and not opened
    ingest_archives(spark, wh, listing, lines, years=[2020], run_time=RUN)
    assert not opened
    statuses = {r.year: r.status for r in audit_years(spark, wh, listing, lines)[2].collect()}
    assert statuses == {2019: "new", 2020: "loaded"} and opened


def test_changed_source_is_refused_before_writing(spark):
    listing, lines, _ = inputs(spark)
    wh = Warehouse(new_run_dir(spark, "changed"))
    ingest_archives(spark, wh, listing, lines, run_time=RUN)
    listing2, lines2, _ = inputs(spark, extra=1)
    before = stored(spark, wh)
    with pytest.raises(LoadRefusedError):
        ingest_archives(spark, wh, listing2, lines2, run_time=RUN)
    assert stored(spark, wh) == before


def test_statuses_new_empty_mismatch(spark):
    listing, lines, _ = inputs(spark)
    wh = Warehouse(new_run_dir(spark, "statuses"))
    ingest_archives(spark, wh, listing, lines, run_time=RUN)
    # Double one year's offense rows: that year is stored with the wrong count.
    offense = spark.read.parquet(wh.raw_path("offense")).where(F.col("nibrs_year") == 2020)
    offense.select(*spark.read.parquet(wh.raw_path("offense")).columns).write.mode("append").partitionBy(
        "nibrs_year").parquet(wh.raw_path("offense"))
    statuses = {r.year: r.status for r in audit_years(spark, wh, listing, lines)[2].collect()}
    assert statuses == {2019: "loaded", 2020: "count_mismatch"}
    with pytest.raises(LoadRefusedError):
        ingest_archives(spark, wh, listing, lines)
    # A ledger row with the right hash but nothing stored: the year is empty and loads again.
    fresh = Warehouse(new_run_dir(spark, "empty"))
    ledger = spark.read.parquet(wh.ledger).where(F.col("year") == 2019)
    ledger.write.parquet(fresh.ledger)
    statuses = {r.year: r.status for r in audit_years(spark, fresh, listing, lines)[2].collect()}
    assert statuses == {2019: "empty", 2020: "new"}
    added = ingest_archives(spark, fresh, listing, lines, run_time=RUN).orderBy("id").collect()
    assert [(r.id, r.year) for r in added] == [(2, 2019), (3, 2020)]
    assert ledger_schema().fieldNames() == audit.LEDGER_COLUMNS


def test_given_tables_load_every_year_with_ids_after_the_ledger(spark, small_tables):
    from incident_lake.plans.jobs import ingest_archives_job

    rows = ingest_archives_job(spark, small_tables, run_time=RUN).orderBy("year").collect()
    assert [r.year for r in rows] == list(range(2013, 2023))
    assert [r.id for r in rows] == list(range(11, 21))


def test_a_rerun_takes_nothing_from_a_stopped_load(spark):
    """A load stops before its ledger rows; then the archive loses a record type and its rejects."""
    listing, lines, rows = inputs(spark, years=(2019,))
    wh = Warehouse(new_run_dir(spark, "wh"))
    ingest_archives(spark, wh, listing, lines, run_time=RUN, record_ledger=False)
    corrected = line_store(spark, [r for r in rows if r[3][:2] not in (b"02", b"ZZ", b"\n")])
    (row,) = ingest_archives(spark, wh, listing, corrected, run_time=RUN).collect()
    assert (row.segment_01_count, row.segment_02_count) == (2, 0)
    assert wh.raw_table(spark, "offense").count() == 0
    assert spark.read.schema("line string").parquet(wh.rejected_lines).count() == 0


def test_all_tables_exist_and_years_without_lines_are_recorded(spark):
    listing, lines, _ = inputs(spark)
    wh = Warehouse(new_run_dir(spark, "wh"))
    loaded = ingest_archives(spark, wh, listing, lines.where("source_file = 'nibrs-2019.zip'"), run_time=RUN)
    assert [(r.year, r.segment_01_count) for r in loaded.orderBy("year").collect()] == [(2019, 2), (2020, 0)]
    assert wh.raw_table(spark, "window_arrestee").collect() == []


def test_a_reload_replaces_changed_years_whole_and_leaves_the_others(spark):
    listing, lines, rows = inputs(spark)
    wh = Warehouse(new_run_dir(spark, "reload"))
    ingest_archives(spark, wh, listing, lines, run_time=RUN)
    # 2019 comes again as it was, 2020 without offenses and rejects, and 2021 for the first time.
    fewer = [r for r in rows if r[0] == "nibrs-2020.zip" and r[3][:2] not in (b"02", b"ZZ", b"\n")]
    updates = line_store(spark, [*(r for r in rows if r[0] == "nibrs-2019.zip"), *fewer, *archive(2021)])
    with pytest.raises(LoadRefusedError):
        ingest_archives(spark, wh, spark.createDataFrame([("nibrs-2020.zip",)], "path string"), updates)
    assert [tuple(r) for r in reload_archives(spark, wh, updates, run_time=RUN).collect()] == [
        (2019, "loaded", 6, 6, 2), (2020, "source_changed", 6, 3, 0), (2021, "new", 0, 6, 2)]
    assert {r.nibrs_year for r in wh.raw_table(spark, "offense").collect()} == {2019, 2021}
    ledger = sorted((r.id, r.year, r.segment_02_count) for r in spark.read.parquet(wh.ledger).collect())
    assert ledger == [(1, 2019, 3), (2, 2020, 3), (3, 2020, 0), (4, 2021, 3)]
    again = reload_archives(spark, wh, updates, run_time=RUN).collect()
    assert [(r.status, r.rows_before == r.rows_after) for r in again] == [("loaded", True)] * 3
    assert spark.read.parquet(wh.ledger).count() == 4


def test_reload_of_the_given_archives_counts_their_lines(spark, small_tables):
    from incident_lake.plans.jobs import reload_corrected_archives_job

    def members(name):
        """The known and rejected lines of each archive's largest member."""
        found = {}
        for row in pq.read_table(f"{small_tables}/{name}.parquet").to_pylist():
            found.setdefault(int(row["source_file"][6:10]), {}).setdefault(row["member"], []).append(row["line"])
        largest = {y: max(m.values(), key=lambda lines: sum(map(len, lines))) for y, m in found.items()}
        known = {y: sum(line[:2].decode("latin-1") in BY_CODE for line in lines) for y, lines in largest.items()}
        return known, {y: len(lines) - known[y] for y, lines in largest.items()}

    (old, _), (new, rejected) = members("archive_lines"), members("archive_updates")
    got = {r.nibrs_year: tuple(r)[1:] for r in reload_corrected_archives_job(spark, small_tables).collect()}
    status = {2013: "loaded", 2014: "source_changed", 2023: "new"}
    assert got == {y: (status[y], old.get(y, 0), new[y], rejected[y]) for y in new}


def test_fingerprint_is_the_hash_of_the_bytes_in_line_order(spark):
    """Line numbers with gaps, over several stretches, stored out of order; one line is longer than a block."""
    rows = [("nibrs-2020.zip", "NIBRS2020.txt", 3_000 * i, b"%d\n" % i * (9_000 if i == 7 else 1)) for i in range(40)]
    (found,) = file_fingerprint(line_store(spark, rows[::-1]).repartition(5)).collect()
    data = b"".join(r[3] for r in rows)
    assert (found.byte_count, found.file_hash) == (len(data), hashlib.sha256(data).hexdigest())

"""What keeps loads and reports on large archives cheap: fewer columns read, smaller rows sorted, compressed blocks."""

import glob
import time

import pyarrow as pa
from pyspark.sql import functions as F

from incident_lake.operators import incident_reports, reports
from incident_lake.operators.decode import cut_fields, decode_segment
from incident_lake.operators.layouts import BY_CODE
from incident_lake.operators.standard import standardize_raw
from incident_lake.operators.tables import write_year_partitions
from incident_lake.plans import jobs, warehouse
from incident_lake.plans.warehouse import Warehouse, ingest_archives
from incident_lake.sources import archives
from incident_lake.sources.archives import ARCHIVE_NAMES, by_archive, file_fingerprint, line_blocks
from incident_lake.streaming import lines as streams
from lines import LINE_STORE_SCHEMA, line_store, render, stored_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_view_over_a_stored_table_reads_only_the_columns_in_use(spark, tmp_path):
    lines = spark.createDataFrame([(2020, "02" + "x" * 60)], "nibrs_year int, line string")
    decode_segment(lines, "02").write.parquet(f"{tmp_path}/offense")
    codes = standardize_raw(spark.read.parquet(f"{tmp_path}/offense"), "std_offense").select("ucr_offense_code")
    assert "ReadSchema: struct<segment:string,ucr_offense_code:string>" in plan(codes)


def test_sections_cut_the_same_fields(spark):
    """Made-up lines: one with letters outside ASCII, short ones, and one longer than its layout."""
    lines = spark.createDataFrame([(2020, "04" + text) for text in ("é" * 90, "", "ab", "0123456789" * 20)], "nibrs_year int, line string")
    expected = lines.select("nibrs_year", *cut_fields(F.col("line"), BY_CODE["04"].layout))
    assert decode_segment(lines, "04").collect() == expected.collect()


def test_fields_of_ascii_lines_are_cut_by_bytes(spark):
    lines = spark.createDataFrame([(2020, "02x")], "nibrs_year int, line string")
    assert "as binary" in plan(decode_segment(lines, "02"))


def test_archives_are_hashed_while_their_lines_are_written(spark, scratch):
    house, staged = Warehouse(scratch), []

    def fingerprint(lines, keys):
        until = time.time() + 30
        while not staged and time.time() < until:
            staged.extend(glob.glob(f"{scratch.removeprefix('file://')}/staged_lines-*"))
            time.sleep(0.01)
        return file_fingerprint(lines, keys)

    store = line_store(spark, stored_rows([render("01", incident_no="I1")]))
    listing = spark.createDataFrame([("nibrs-2021.zip",)], "path string")
    assert ingest_archives(spark, house, listing, store, fingerprint=fingerprint).count() == 1
    assert staged


def test_more_lines_mean_more_sorting_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "SORTED_LINES", 10)
    lines = spark.createDataFrame([("a", n, b"x") for n in range(300)], "source_file string, line_no bigint, line binary")
    assert line_blocks(lines).rdd.getNumPartitions() == 31


def test_no_task_holds_two_archives(spark):
    names = spark.createDataFrame([(name,) for name in [*ARCHIVE_NAMES, "other.zip"]], "name string")
    parts = by_archive(names, F.col("name")).where(F.col("name") != "other.zip").select(F.spark_partition_id()).distinct()
    assert parts.count() == len(ARCHIVE_NAMES)


def test_blocks_hold_the_lines_in_order_and_compressed(spark):
    rows = [("a", n, b"line %06d\n" % n) for n in range(25_000)]
    blocks = line_blocks(spark.createDataFrame(rows[::-1], "source_file string, line_no bigint, line binary")).orderBy("line_no").collect()
    assert b"".join(pa.decompress(bytes(b.block), b.size, "zstd", asbytes=True) for b in blocks) == b"".join(r[2] for r in rows)
    assert sum(len(b.block) for b in blocks) < sum(b.size for b in blocks) / 2


def test_repeated_lines_are_counted_without_a_sort(spark):
    lines = spark.createDataFrame([(2020, "a", 1, "02x"), (2020, "a", 2, "02x")], "nibrs_year int, source_file string, line_no bigint, line string")
    found = reports.duplicate_lines(lines)
    assert "SortAggregate" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [(2020, "a", 1, "02", 2)]


def test_the_extract_takes_digests_only_of_rows_that_it_counts(spark, small_tables):
    inputs = jobs.Inputs(spark, small_tables)
    rows = inputs.rows_of(incident_reports.EXTRACT_COLUMNS, digest=incident_reports.EXTRACT_COUNTED)
    with_digest = {r.segment for r in rows.where(F.col("digest").isNotNull()).select("segment").distinct().collect()}
    assert with_digest == {"03", "04", "05", "06"}


def test_a_large_table_is_written_year_by_year_without_a_sort(spark, scratch, monkeypatch):
    writes = []

    def write(df, path, years, with_rows):
        writes.append((path.rsplit("/", 1)[1], list(with_rows), "Sort" in plan(df)))
        write_year_partitions(df, path, years, with_rows)

    monkeypatch.setattr(warehouse, "SORTED_LINES", 2)
    monkeypatch.setattr(warehouse, "write_year_partitions", write)
    lines = [render("01", incident_no="I1"), render("01", incident_no="I2"), render("02", incident_no="I1")]
    store = line_store(spark, stored_rows(lines, "nibrs-2020.zip") + stored_rows(lines) + stored_rows(lines[2:], "nibrs-2022.zip"))
    house = Warehouse(scratch)
    ingest_archives(spark, house, spark.createDataFrame([(f"nibrs-{y}.zip",) for y in (2020, 2021, 2022)], "path string"), store)
    assert sorted(w for w in writes if w[0] == "administrative") == [("administrative", years, False) for years in ([], [2020], [2021])]
    stored = house.raw_table(spark, "administrative").groupBy("nibrs_year").count().collect()
    assert sorted(map(tuple, stored)) == [(2020, 2), (2021, 2)]


def test_a_stream_sorts_lines_and_not_their_fields(spark, scratch, monkeypatch):
    """Made-up lines of two years in turns, one of them repeated, one without text, one blank."""
    plans, write = {}, streams._write_batch

    def noted(df, path, batch_id):
        plans[path] = plan(df)
        write(df, path, batch_id)

    monkeypatch.setattr(streams, "_write_batch", noted)
    offense = render("02", incident_no="I1")
    rows = [*stored_rows([offense, offense, ""], "nibrs-2022.zip"), *stored_rows([offense, "é"]), ("nibrs-2022.zip", "a", 1, None)]
    line_store(spark, [*rows, rows[0]]).coalesce(1).write.parquet(f"{scratch}/in")
    lines = streams.stream_lines(spark, f"{scratch}/in", LINE_STORE_SCHEMA)
    streams.ingest_line_stream(lines, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert len(plans) == 15 and all("Sort [nibrs_year" in p.split("InMemoryTableScan")[0] for p in plans.values())
    stored = {(r.nibrs_year, r.segment): r.row_count for r in streams.ingested_counts(spark, f"{scratch}/out").collect()}
    assert stored == {(2021, "02"): 1, (2021, "rejected"): 1, (2022, "02"): 3, (2022, "rejected"): 1}


def test_a_load_counts_lines_in_the_scan_that_chooses_the_data_members(spark, scratch, monkeypatch):
    """Made-up archives: one has a blank and an unknown line, one a line without text, one a data member without a name."""
    counted, blocks, staged = [], archives.line_blocks, warehouse.staged_counts
    monkeypatch.setattr(archives, "line_blocks", lambda lines, n=None: counted.append(n) or blocks(lines, n))
    monkeypatch.setattr(warehouse, "staged_counts", lambda stage: counted.append("staged") or staged(stage))

    def load(name, rows, **options):
        house = Warehouse(f"{scratch}/{name}")
        store = line_store(spark, rows + stored_rows(["02"], rows[0][0], "readme.txt"))
        loaded = ingest_archives(spark, house, spark.createDataFrame([(rows[0][0],)], "path string"), store, **options)
        offenses = house.raw_table(spark, "offense").count()
        return offenses, spark.read.schema("line string").parquet(house.rejected_lines).count(), [r.segment_02_count for r in loaded.collect()]

    offense = render("02", incident_no="I1")
    named = stored_rows([offense, offense, "", "zz"])
    assert load("named", named) == (2, 2, [2]) and counted == [4]
    assert load("no-text", [*named, ("nibrs-2021.zip", named[0][1], 99, None)], record_ledger=False) == (2, 3, [])
    assert counted == [4]
    assert load("no-name", stored_rows([offense, offense], member=None)) == (3, 0, [3])
    assert set(counted[1:]) == {None, "staged"}

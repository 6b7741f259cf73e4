"""Warehouse layout and the archive load: audit, stage, decode, write, record.

A warehouse is one folder on shared storage::

    <root>/staged_lines-*    decoded lines of a running load, by nibrs_year and segment
    <root>/raw/<table>       the 14 raw tables, partitioned by nibrs_year
    <root>/rejected_lines    lines with no known segment code, partitioned by nibrs_year
    <root>/load_ledger       one row per loaded archive year
    <root>/agency_directory  the agency directory

The load decides per year from the ledger and the stored tables, refuses the
whole run before writing anything if a source changed or stored counts are
wrong, writes each loaded year so that a rerun replaces it (never appends),
and records the ledger rows last.  A run stopped before its ledger rows leaves
years that the next run sees as new and rewrites whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clean import load_timestamp
from ..operators import audit
from ..operators.decode import REJECT_UNKNOWN_SEGMENT, decode_segment, is_known_segment, raw_to_line, segment_code
from ..operators.headers import std_batch_header
from ..operators.layouts import BY_CODE, SEGMENTS
from ..operators.reports import INCIDENT_KEY
from ..operators.standard import STANDARD_VIEWS, standardize_raw
from ..operators.tables import read_table, remove_folder, write_table, write_year_partitions
from ..sources.archives import (SORTED_LINES, archive_manifest, archive_names, data_member_keys, data_members,
                                file_fingerprint, has_code, read_archive_lines)
from ..sources.zips import archives_in, zip_fingerprints, zip_lines

REJECTED_PARTITION = "rejected"

# How many table writes of one load run as concurrent Spark jobs; that of a single year may have few tasks.
PARALLEL_WRITES = 12

STAGED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("nibrs_year", T.IntegerType()),
    T.StructField("segment", T.StringType()),
])


#: Takes archive lines and the keys of data members; returns what ``file_fingerprint`` does.
Fingerprint = Callable[[DataFrame, list[tuple[str, str]]], DataFrame]

REJECTS = "source_file string, line_no bigint, line string, reason string, nibrs_year int"


class LoadRefusedError(RuntimeError):
    """An archive year changed at the source or is stored with wrong counts; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    root: str

    def new_stage(self) -> str:
        """A folder for one load's decoded lines; no other load writes there, so none of its lines can be stale."""
        return f"{self.root}/staged_lines-{uuid.uuid4().hex[:12]}"

    @property
    def rejected_lines(self) -> str:
        return f"{self.root}/rejected_lines"

    @property
    def ledger(self) -> str:
        return f"{self.root}/load_ledger"

    @property
    def directory(self) -> str:
        return f"{self.root}/agency_directory"

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def raw_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The stored raw tables that exist, by table name."""
        found = {}
        for seg in SEGMENTS:
            df = read_table(spark, self.raw_path(seg.table))
            if df is not None:
                found[seg.table] = df.select("nibrs_year", *seg.field_names)
        return found

    def raw_table(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored raw table; without rows if no archive had lines for it."""
        seg = next(s for s in SEGMENTS if s.table == table)
        schema = ", ".join(f"`{name}` string" for name in seg.field_names)
        return (spark.read.schema(f"{schema}, nibrs_year int").parquet(self.raw_path(table))
                .select("nibrs_year", *seg.field_names))


def stored_view(spark: SparkSession, warehouse: Warehouse, view: str) -> DataFrame:
    """A standard view over the stored raw tables; it reads only the tables of its own record types."""
    if view != "std_batch_header":
        return standardize_raw(warehouse.raw_table(spark, BY_CODE[STANDARD_VIEWS[view]["code"]].table), view)
    headers = [warehouse.raw_table(spark, BY_CODE[code].table).select("nibrs_year", raw_to_line(BY_CODE[code]).alias("line"))
               for code in ("BH", "B1", "B2", "B3")]
    return std_batch_header(reduce(DataFrame.unionByName, headers))


#: The views of an incident's own records.
INCIDENT_VIEWS = ("std_administrative", "std_offense", "std_property", "std_victim", "std_offender", "std_arrestee")


def store_by_incident(spark: SparkSession, warehouse: Warehouse, buckets: int) -> dict[str, DataFrame]:
    """Stores the standard views of incidents' records in ``buckets`` buckets by incident key; returns them by name.

    All records of an incident lie in the bucket of the same number in every table.  Reports that group or join
    by incident then work bucket by bucket, without a shuffle.  The key holds the incident number, so an agency
    with many incidents spreads over all buckets.  Choose ``buckets`` such that one of the largest view fits a task.

    The tables are external ones of the session's catalog, under names of their own for each call.
    """
    call = uuid.uuid4().hex[:12]
    stored = {}
    for view in INCIDENT_VIEWS:
        name = f"{view}_{call}"
        (stored_view(spark, warehouse, view).repartition(buckets, *INCIDENT_KEY)  # one file a bucket
         .write.bucketBy(buckets, *INCIDENT_KEY).sortBy(*INCIDENT_KEY).format("parquet")
         .option("path", f"{warehouse.root}/by_incident-{call}/{view}").saveAsTable(name))
        stored[view] = spark.table(name)
    return stored


def stored_objects(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """What users query: the raw tables, the standard views over them, the rejects and the ledger, by name."""
    return ({seg.table: warehouse.raw_table(spark, seg.table) for seg in SEGMENTS}
            | {view: stored_view(spark, warehouse, view) for view in (*STANDARD_VIEWS, "std_batch_header")}
            | {"rejected_lines": spark.read.schema(REJECTS).parquet(warehouse.rejected_lines),
               "load_ledger": spark.read.parquet(warehouse.ledger)})


def object_sizes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``(object_name, row_count)`` of every stored table and standard view, empty ones included."""
    by_year = spark.read.schema("nibrs_year int")
    objects = {seg.table: by_year.parquet(warehouse.raw_path(seg.table)) for seg in SEGMENTS}
    objects |= {"rejected_lines": by_year.parquet(warehouse.rejected_lines),
                "load_ledger": spark.read.parquet(warehouse.ledger), "ori": spark.read.parquet(warehouse.directory)}
    objects |= {view: stored_view(spark, warehouse, view) for view in (*STANDARD_VIEWS, "std_batch_header")}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
        for name, df in objects.items()])


def ledger_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType()), T.StructField("year", T.IntegerType())]
                        + [T.StructField(c, T.IntegerType()) for c in audit.LEDGER_COUNT_COLUMNS]
                        + [T.StructField("file_hash", T.StringType()),
                           T.StructField("ingested_at", T.TimestampType())])


def stored_counts_of(spark: SparkSession, warehouse: Warehouse, years: Collection[int] | None = None) -> DataFrame | None:
    """The stored rows per raw table and file year, if given only of some ``years``; None if nothing is stored."""
    tables = warehouse.raw_tables(spark) if years is None or years else {}
    if years is not None:
        tables = {name: df.where(F.col("nibrs_year").isin(list(years))) for name, df in tables.items()}
    return audit.stored_counts(tables) if tables else None


#: By file year, the lines in all and per record type: what a load records, and by what it plans its writes.
LineCounts = dict[int, Row]


def listed_members(listing: DataFrame, archive_lines: DataFrame, years=None,
                   counted: bool = True) -> tuple[DataFrame, list, LineCounts]:
    """The archive manifest, the data-member keys of the listed archives and the line counts of these members.

    All are small: one row or key per archive year (at most 50), so the keys are
    collected and later scans filter on them instead of joining.  If ``counted``, the lines are counted in
    the scan that chooses the members, so a load need not read them again for that.
    """
    manifest = archive_manifest(listing, years).withColumn(
        "source_file", F.regexp_extract(F.col("path"), r"([^/]*)\z", 1))
    names = [r.source_file for r in manifest.select("source_file").collect()]
    if not names:
        return manifest, [], {}
    listed = archive_lines.where(F.col("source_file").isin(names))
    if not counted:
        return manifest, data_member_keys(listed), {}
    found = data_members(listed, F.count(F.lit(1)).alias(audit.ALL_SEGMENTS),
                         *[F.count_if(has_code(F.col("line"), [code])).alias(code) for code in BY_CODE])
    rows = found.collect()
    # The key of a member without a name stands for its whole archive, which is not what was counted here.
    counts = {r.nibrs_year: r for r in rows if r.member is not None}
    return manifest, data_member_keys(listed, archive_lines.sparkSession.createDataFrame(rows, found.schema)), counts


def member_year(key: tuple[str, str]) -> int:
    """The year in the archive name of a data-member key."""
    return int(key[0][6:10])


def fingerprints_of(spark: SparkSession, archive_lines: DataFrame, keys: list[tuple[str, str]],
                    counts: LineCounts, fingerprint: Fingerprint | None = None) -> DataFrame:
    """The fingerprints of the given data members as a small local table, one row per archive year."""
    if fingerprint is None:
        years = {member_year(k) for k in keys}
        known = sum(counts[y][audit.ALL_SEGMENTS] for y in years) if years <= counts.keys() else None
        fingerprint = partial(file_fingerprint, line_count=known)
    rows = fingerprint(archive_lines, keys).collect() if keys else []
    return spark.createDataFrame(rows, "source_file string, nibrs_year int, byte_count bigint, file_hash string")


def audit_years(spark: SparkSession, warehouse: Warehouse, listing: DataFrame, archive_lines: DataFrame,
                years=None, members: tuple[DataFrame, list, LineCounts] | None = None,
                fingerprint: Fingerprint | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Manifest, fingerprints and per-year statuses of the archives against the warehouse.

    Fingerprints and statuses have at most one row per archive year; they are materialised
    as small local tables so later steps do not hash the archives again.  A year without a
    ledger row is new whatever its bytes and stored rows, so its archive is not hashed and its rows are not counted.
    """
    manifest, keys, counts = members if members is not None else listed_members(listing, archive_lines, years, counted=False)
    ledger = read_table(spark, warehouse.ledger)
    if ledger is None:
        ledger = spark.createDataFrame([], ledger_schema())
    listed = manifest.select(F.col("nibrs_year").alias("year"))
    recorded = {r.year for r in ledger.select("year").join(listed, "year", "left_semi").distinct().collect()}
    prints = fingerprints_of(spark, archive_lines, [k for k in keys if member_year(k) in recorded], counts, fingerprint)
    status_rows = audit.load_audit(manifest, prints, ledger, stored_counts_of(spark, warehouse, recorded)).collect()
    statuses = spark.createDataFrame(status_rows, "year int, status string, ledger_id bigint")
    return manifest, prints, statuses


def ingest_archives(spark: SparkSession, warehouse: Warehouse, listing: DataFrame, archive_lines: DataFrame,
                    run_time=None, years=None, record_ledger: bool = True,
                    members: tuple[DataFrame, list, LineCounts] | None = None,
                    fingerprint: Fingerprint | None = None) -> DataFrame:
    """Load every archive year that is new or empty; return the ledger rows appended.

    ``run_time`` fixes ``ingested_at`` (UTC, floored to the second); by default the
    run's start.  ``years`` restricts the run to requested years (a missing archive is
    an error).  With ``record_ledger=False`` the raw tables are written but no ledger
    row is, as when a run stops after its writes.  ``members`` and ``fingerprint`` replace the choice of data
    members and the hash where the source knows better ways; lines that ``members`` does not count are counted later.
    """
    members = listed_members(listing, archive_lines, years) if members is None else members
    manifest, prints, statuses = audit_years(spark, warehouse, listing, archive_lines, years, members, fingerprint)
    by_status = {r.year: r.status for r in statuses.collect()}
    refused = {y: s for y, s in by_status.items() if s in (audit.STATUS_SOURCE_CHANGED, audit.STATUS_COUNT_MISMATCH)}
    if refused:
        raise LoadRefusedError(f"refusing to load; years with a changed source or wrong counts: {refused}")
    to_load = sorted(y for y, s in by_status.items() if s in (audit.STATUS_NEW, audit.STATUS_EMPTY))
    return _load_years(spark, warehouse, archive_lines, members, prints, to_load, run_time, record_ledger, fingerprint)


def ingest_zip_archives(spark: SparkSession, warehouse: Warehouse, folder: str, run_time=None, years=None) -> DataFrame:
    """Load the yearly zip archives of a folder as ``ingest_archives`` loads their extracted lines.

    Archives are hashed in order as they are read, so no line is shuffled for its fingerprint, and only those
    that are loaded are decoded.
    """
    listing = spark.createDataFrame([(f"{folder.rstrip('/')}/{name}",) for name in archives_in(folder)], "path string")
    manifest = archive_manifest(listing, years)
    names = sorted(r.path.rsplit("/", 1)[1] for r in manifest.collect())
    prints = {r.source_file: r for r in zip_fingerprints(spark, folder, names).collect()}

    def fingerprint(_: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
        return spark.createDataFrame([prints[name] for name, _ in keys],
                                     "source_file string, nibrs_year int, byte_count bigint, file_hash string")

    members = manifest.withColumn("source_file", F.element_at(F.split("path", "/"), -1)), [(name, None) for name in names], {}
    return ingest_archives(spark, warehouse, listing, zip_lines(spark, folder, names), run_time, years, members=members,
                           fingerprint=fingerprint)


def reload_archives(spark: SparkSession, warehouse: Warehouse, archive_lines: DataFrame, run_time=None) -> DataFrame:
    """Take in new and corrected archives, which ``ingest_archives`` refuses; one row per archive.

    A year is ``new`` without a ledger row, ``source_changed`` if its newest ledger row has another hash, else
    ``loaded``.  New and changed years then hold exactly the rows and rejects of the given archive; all other
    years stay untouched.  The row counts are sums over the 14 raw tables before and after.  A run that stops
    before its ledger rows leaves the years as they were judged, so the next run replaces them again.
    """
    listing = spark.createDataFrame([(name,) for name in archive_names(archive_lines)], "path string")
    members = listed_members(listing, archive_lines)
    _, prints, statuses = audit_years(spark, warehouse, listing, archive_lines, members=members)
    to_take = (audit.STATUS_NEW, audit.STATUS_SOURCE_CHANGED)
    status = {r.year: r.status if r.status in to_take else audit.STATUS_LOADED for r in statuses.collect()}
    before = stored_rows_by_year(spark, warehouse)
    to_load = sorted(y for y, s in status.items() if s in to_take)
    _load_years(spark, warehouse, archive_lines, members, prints, to_load, run_time)
    after = stored_rows_by_year(spark, warehouse)
    rejects = spark.read.schema("nibrs_year int").parquet(warehouse.rejected_lines).groupBy("nibrs_year").count()
    rejected = {r.nibrs_year: r["count"] for r in rejects.collect()}
    return spark.createDataFrame(
        [(y, s, before.get(y, 0), after.get(y, 0), rejected.get(y, 0)) for y, s in sorted(status.items())],
        "nibrs_year int, status string, rows_before bigint, rows_after bigint, rejects_after bigint")


def stored_rows_by_year(spark: SparkSession, warehouse: Warehouse) -> dict[int, int]:
    """Rows per file year over all raw tables; at most 50 years."""
    counts = stored_counts_of(spark, warehouse)
    if counts is None:
        return {}
    return {r.nibrs_year: r.n for r in counts.groupBy("nibrs_year").agg(F.sum("row_count").alias("n")).collect()}


def _load_years(spark: SparkSession, warehouse: Warehouse, archive_lines: DataFrame,
                members: tuple[DataFrame, list, LineCounts], prints: DataFrame, to_load: list[int], run_time=None,
                record_ledger: bool = True, fingerprint: Fingerprint | None = None) -> DataFrame:
    """Replace the years ``to_load`` by their data members; return the ledger rows appended."""
    if not to_load:
        return spark.createDataFrame([], ledger_schema())
    _, keys, counts = members
    load_keys = [k for k in keys if member_year(k) in to_load]
    hashed = {r.nibrs_year for r in prints.collect()}
    to_hash = [k for k in load_keys if member_year(k) not in hashed] if record_ledger else []
    lines = read_archive_lines(archive_lines, load_keys)
    line = F.col("line")
    staged = lines.select("source_file", "line_no", "line", F.col("nibrs_year").cast("int").alias("nibrs_year"),
                          F.when(is_known_segment(line), segment_code(line))
                          .otherwise(F.lit(REJECTED_PARTITION)).alias("segment"))
    stage_path = warehouse.new_stage()
    # Only the ledger rows need the hashes, so archives are hashed while their lines are written.
    with ThreadPoolExecutor(max_workers=1) as pool:
        new_prints = pool.submit(fingerprints_of, spark, archive_lines, to_hash, counts, fingerprint)
        try:
            # One file or few per year and segment, however many tasks read the archives.
            staged.hint("rebalance", "nibrs_year", "segment").write.partitionBy("nibrs_year", "segment").parquet(stage_path)
            stage = spark.read.schema(STAGED_SCHEMA).parquet(stage_path)
            if not {member_year(k) for k in load_keys} <= counts.keys():
                counts = staged_counts(stage)
            return _load_stage(spark, warehouse, stage, counts, to_load, lambda: prints.unionByName(new_prints.result()),
                               run_time, record_ledger)
        finally:
            remove_folder(spark, stage_path)


def staged_counts(stage: DataFrame) -> LineCounts:
    """The line counts of a load's staged lines."""
    counts = stage.groupBy("nibrs_year").agg(
        F.count(F.lit(1)).alias(audit.ALL_SEGMENTS),
        *[F.count_if(F.col("segment") == F.lit(code)).alias(code) for code in BY_CODE])
    return {r.nibrs_year: r for r in counts.collect()}


def _stored_form(lines: DataFrame, code: str) -> DataFrame:
    """Staged lines of one segment as rows of its raw table, or rejected ones as rows of the reject table."""
    if code != REJECTED_PARTITION:
        return decode_segment(lines, code)
    return lines.select("nibrs_year", "source_file", "line_no", "line", F.lit(REJECT_UNKNOWN_SEGMENT).alias("reason"))


def _load_stage(spark: SparkSession, warehouse: Warehouse, stage: DataFrame, counts: LineCounts, to_load: list[int],
                years_prints: Callable[[], DataFrame], run_time, record_ledger: bool) -> DataFrame:
    """Write the raw tables, the rejects and then the ledger rows of one load from its staged lines.

    ``years_prints`` waits for the fingerprints of the years.
    """
    columns = [audit.ALL_SEGMENTS, *BY_CODE]
    wide = {y: [counts[y][c] if y in counts else 0 for c in columns] for y in to_load}
    counts_wide = spark.createDataFrame([(y, *n) for y, n in wide.items()],
                                        "nibrs_year int, " + ", ".join(f"`{c}` bigint" for c in columns))
    rows = {(y, code): n for y, (_, *known) in wide.items() for code, n in zip(BY_CODE, known)}
    rows |= {(y, REJECTED_PARTITION): total - sum(known) for y, (total, *known) in wide.items()}

    writes, clearings = [], []
    for code in (*BY_CODE, REJECTED_PARTITION):
        path = warehouse.rejected_lines if code == REJECTED_PARTITION else warehouse.raw_path(BY_CODE[code].table)
        lines = stage.where(F.col("segment") == F.lit(code))
        with_rows = [y for y in to_load if rows.get((y, code))]
        if sum(rows[y, code] for y in with_rows) <= SORTED_LINES:
            # Sorted for the folders while they are still lines, which take far less memory than their fields.
            writes.append((_stored_form(lines.sortWithinPartitions("nibrs_year"), code), path, to_load, with_rows))
            continue
        # A year by itself needs no sort, so a task's memory does not grow with the archives.
        stored = _stored_form(lines, code)
        writes += [(stored, path, [y], [y]) for y in with_rows]
        if len(with_rows) < len(to_load):
            clearings.append((stored, path, set(to_load) - set(with_rows), []))
    # The writes read disjoint partitions of the staged lines and write to separate
    # folders, so they run as concurrent Spark jobs; small tables then do not
    # leave the cluster idle between jobs.  Any failed write fails the load before the
    # ledger rows are recorded.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for batch in (writes, clearings):
            for done in [pool.submit(write_year_partitions, *write) for write in batch]:
                done.result()

    if not record_ledger:
        return spark.createDataFrame([], ledger_schema())
    ledger = read_table(spark, warehouse.ledger)
    base_id = audit.next_ledger_id(ledger) if ledger is not None else 0
    new_rows = audit.ledger_rows(counts_wide, years_prints(), base_id, to_load, load_timestamp(run_time))
    write_table(new_rows.select(*audit.LEDGER_COLUMNS), warehouse.ledger, "append")
    return spark.read.parquet(warehouse.ledger).where(F.col("id") > F.lit(base_id)).select(*audit.LEDGER_COLUMNS)


def seed_ledger(warehouse: Warehouse, ledger: DataFrame) -> None:
    """Create the warehouse ledger from earlier load records."""
    write_table(ledger.select(*audit.LEDGER_COLUMNS), warehouse.ledger, "fail")

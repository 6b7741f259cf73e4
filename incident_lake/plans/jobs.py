"""Runnable jobs over a folder of input tables, one function per job: ``job(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``archive_lines``,
``archive_listing``, ``agency_responses``, ``offense_taxonomy``, ``code_labels``
and ``load_ledger``.  Every job starts from those tables and returns a lazy
DataFrame; jobs that write (loads, directory writes, exports) write under a
fresh folder of the session's shared root and return what they read back.

The reports and the label jobs also take ``LoadedTables`` in place of the folder.  They
then read the stored tables of a loaded warehouse, each only those of its own record types.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import agency_reports, approx, audit, incident_reports, reports
from ..operators.decode import decode_segment, raw_to_line, rejected_lines, route_segments, segment_code
from ..operators.directory import loaded_states, pending_states
from ..operators.enrich import (ARRESTEE_LABEL_DOMAINS, OFFENSE_LABEL_DOMAINS, PROPERTY_LABEL_DOMAINS, decode_labels,
                                label_codes, offense_enrich)
from ..operators.headers import std_batch_header
from ..operators.layouts import BY_CODE, BY_TABLE, SEGMENT_CODES, SEGMENTS
from ..operators.standard import (STANDARD_VIEWS, incident_keys, misaligned_split, rows_of_views, standard_columns,
                                  standardize_lines, view_columns)
from ..operators.tables import TableExistsError, partition_years, write_table, year_slice
from ..operators.unreadable import unreadable_values
from ..session import load_table, new_run_dir
from ..sources.agencies import DIRECTORY_COLUMNS, agency_flatten, non_territory
from ..sources.archives import (archive_manifest, archive_names, data_member_keys, data_member_lines,
                                file_fingerprint, has_code, read_archive_lines, revised_lines)
from ..sources.dimensions import code_dimension, offense_dimension
from . import console
from .agencies import first_round_split, forced_directory, refresh_agencies
from .warehouse import (Warehouse, ingest_archives, object_sizes, reload_archives, seed_ledger, stored_objects,
                        stored_view)


ROUTED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("nibrs_year", T.IntegerType()),
    T.StructField("segment", T.StringType()),
])


class Inputs:
    """The input tables of one folder and the views derived from them, built lazily."""

    by_incident: dict[str, DataFrame] = {}

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """One input table; each is opened once per job, so its files are listed once."""
        if name not in self._tables:
            self._tables[name] = load_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    def revised(self) -> Inputs:
        """The same inputs after the corrected and new archives of ``archive_updates`` have come in."""
        later = Inputs(self.spark, self.tables_dir)
        later._tables["archive_lines"] = revised_lines(self.table("archive_lines"), self.table("archive_updates"))
        return later

    @cached_property
    def lines(self) -> DataFrame:
        """Decoded data-member lines ``(nibrs_year, source_file, line_no, line)``, as scanned."""
        return read_archive_lines(self.table("archive_lines"), self.member_keys)

    def lines_of(self, *codes: str) -> DataFrame:
        """The decoded lines of some record types only."""
        return read_archive_lines(self.table("archive_lines"), self.member_keys, codes)

    @cached_property
    def member_keys(self) -> list[tuple[str, str]]:
        """The data member of each yearly archive, chosen once for all views of a job."""
        return data_member_keys(self.table("archive_lines"))

    @cached_property
    def file_years(self) -> list[int]:
        """The years of the archives, at most 50."""
        return sorted({int(source_file[6:10]) for source_file, _ in self.member_keys})

    def raw(self, table: str) -> DataFrame:
        return decode_segment(self.lines_of(BY_TABLE[table].code), BY_TABLE[table])

    def std(self, view: str) -> DataFrame:
        if view == "std_batch_header":
            return std_batch_header(self.lines_of("BH", "B1", "B2", "B3"))
        return standardize_lines(self.lines_of(STANDARD_VIEWS[view]["code"]), view)

    def rows_of(self, picks: dict[str, list[str]], digest: bool | Sequence[str] = False) -> DataFrame:
        """Rows of several standard views from one pass over their lines, see ``rows_of_views``."""
        return rows_of_views(self.lines_of(*[STANDARD_VIEWS[view]["code"] for view in picks]), picks, digest)

    @cached_property
    def offenses(self) -> DataFrame:
        return offense_dimension(self.table("offense_taxonomy"))

    @cached_property
    def codes(self) -> DataFrame:
        return code_dimension(self.table("code_labels"))

    @cached_property
    def all_codes(self) -> DataFrame:
        """The code lists with the further domains of ``more_code_labels``."""
        return self.codes.unionByName(self.table("more_code_labels").select("domain", "code", "label"))

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("agency_responses")

    @cached_property
    def directory(self) -> DataFrame:
        """The agency directory after a forced refresh of every saved response."""
        return forced_directory(self.responses)


@dataclass(frozen=True)
class LoadedTables:
    """A loaded warehouse, with the folder of the small input tables that it does not store.

    ``by_incident`` may hold views that ``store_by_incident`` has put in buckets.
    """

    warehouse: Warehouse
    tables_dir: str
    by_incident: dict[str, DataFrame] = field(default_factory=dict)


class StoredInputs(Inputs):
    """The same views over the tables that a load has stored: each reads its own record types, and none the archives."""

    def __init__(self, spark: SparkSession, loaded: LoadedTables):
        super().__init__(spark, loaded.tables_dir)
        self.warehouse = loaded.warehouse
        self.by_incident = loaded.by_incident

    @property
    def lines(self) -> DataFrame:
        return self.lines_of(*SEGMENT_CODES)

    def lines_of(self, *codes: str) -> DataFrame:
        """Lines ``(nibrs_year, line)``, rebuilt from the stored fields."""
        return reduce(DataFrame.unionByName, [
            self.raw(BY_CODE[code].table).select("nibrs_year", raw_to_line(BY_CODE[code]).alias("line")) for code in codes])

    @cached_property
    def file_years(self) -> list[int]:
        return sorted(partition_years(self.spark, self.warehouse.raw_path(BY_CODE["01"].table)))

    def raw(self, table: str) -> DataFrame:
        return self.warehouse.raw_table(self.spark, table)

    def std(self, view: str) -> DataFrame:
        return self.by_incident.get(view) or stored_view(self.spark, self.warehouse, view)


def open_inputs(spark: SparkSession, tables: str | LoadedTables) -> Inputs:
    """The inputs of a report: a folder of input tables, or a warehouse that holds them loaded."""
    return StoredInputs(spark, tables) if isinstance(tables, LoadedTables) else Inputs(spark, tables)


# ---- sources -------------------------------------------------------------------------------

def archive_manifest_job(spark: SparkSession, tables_dir: str, years=None) -> DataFrame:
    return archive_manifest(Inputs(spark, tables_dir).table("archive_listing"), years)


def read_archive_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).lines


def file_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_fingerprint(Inputs(spark, tables_dir).table("archive_lines"))


def agency_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agency_flatten(Inputs(spark, tables_dir).responses)


def offense_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).offenses


def code_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).codes


# ---- routing and decoding ------------------------------------------------------------------

def route_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed lines, staged as a table partitioned by file year and segment, read back."""
    path = f"{new_run_dir(spark, 'routed')}/routed_lines"
    routed = route_segments(Inputs(spark, tables_dir).lines)
    # One file or few per year and segment, however many tasks read the archives.
    routed.hint("rebalance", "nibrs_year", "segment").write.partitionBy("nibrs_year", "segment").parquet(path)
    return spark.read.schema(ROUTED_SCHEMA).parquet(path).select(
        "nibrs_year", "segment", "source_file", "line_no", "line")


def rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, written as a reject table partitioned by file year, read back."""
    path = f"{new_run_dir(spark, 'rejected')}/rejected_lines"
    rejects = rejected_lines(Inputs(spark, tables_dir).lines)
    rejects.write.partitionBy("nibrs_year").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select("nibrs_year", "source_file", "line_no", "line", "reason")


def segment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.segment_counts(Inputs(spark, tables_dir).lines)


def misaligned_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misaligned_split(Inputs(spark, tables_dir).lines_of("06", "W6"))


def unreadable_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable dates and numbers, written as a reject table partitioned by file year, read back."""
    path = f"{new_run_dir(spark, 'unreadable')}/unreadable_values"
    found = unreadable_values(Inputs(spark, tables_dir).lines_of(*SEGMENT_CODES))
    found.write.partitionBy("nibrs_year").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def raw_table_job(table: str):
    """A job decoding one raw table from the archive lines, written partitioned by file year."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        path = f"{new_run_dir(spark, 'raw')}/{table}"
        inputs = Inputs(spark, tables_dir)
        # Sorted for the folders while they are still lines, which take far less memory than their fields.
        raw = decode_segment(inputs.lines_of(BY_TABLE[table].code).sortWithinPartitions("nibrs_year"), BY_TABLE[table])
        raw.write.partitionBy("nibrs_year").parquet(path)
        return spark.read.schema(raw.schema).parquet(path).select(*raw.columns)
    job.__name__ = f"raw_{table}_job"
    job.__doc__ = f"The raw {table} table decoded from the archives' data members."
    return job


raw_header_job = raw_table_job("batch_header")
raw_header_p1_job = raw_table_job("batch_header_p1")
raw_header_p2_job = raw_table_job("batch_header_p2")
raw_header_p3_job = raw_table_job("batch_header_p3")
raw_administrative_job = raw_table_job("administrative")
raw_offense_job = raw_table_job("offense")
raw_property_job = raw_table_job("property")
raw_victim_job = raw_table_job("victim")
raw_offender_job = raw_table_job("offender")
raw_arrestee_job = raw_table_job("arrestee")
raw_arrest_job = raw_table_job("arrest")
raw_window_ex_clear_job = raw_table_job("window_ex_clear")
raw_window_property_job = raw_table_job("window_property")
raw_window_arrestee_job = raw_table_job("window_arrestee")


def standard_view_job(view: str):
    """A job building one standard view from the archive lines."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        df = Inputs(spark, tables_dir).std(view)
        df.createOrReplaceTempView(view)
        return df
    job.__name__ = f"{view}_job"
    job.__doc__ = f"The typed {view} view built from the archives' data members."
    return job


std_administrative_job = standard_view_job("std_administrative")
std_offense_job = standard_view_job("std_offense")
std_property_job = standard_view_job("std_property")
std_victim_job = standard_view_job("std_victim")
std_offender_job = standard_view_job("std_offender")
std_arrestee_job = standard_view_job("std_arrestee")
std_arrest_job = standard_view_job("std_arrest")
std_window_ex_clear_job = standard_view_job("std_window_ex_clear")
std_window_property_job = standard_view_job("std_window_property")
std_window_arrestee_job = standard_view_job("std_window_arrestee")
std_batch_header_job = standard_view_job("std_batch_header")

ALL_VIEWS = list(STANDARD_VIEWS) + ["std_batch_header"]


def standardize_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the eleven standard views as temporary views and count each one's rows.

    A record view has one row per line of its segment, so one scan that reads the first two
    bytes of the lines counts all ten; only the batch headers are built to be counted.
    """
    inputs = Inputs(spark, tables_dir)
    for view in ALL_VIEWS:
        inputs.std(view).createOrReplaceTempView(view)
    lines = data_member_lines(inputs.table("archive_lines"), inputs.member_keys)
    counts = (lines.agg(*[F.count_if(has_code(F.col("line"), [spec["code"]])).alias(view)
                          for view, spec in STANDARD_VIEWS.items()])
              .unpivot([], list(STANDARD_VIEWS), "view_name", "row_count"))
    headers = spark.table("std_batch_header").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.unionByName(headers.select(F.lit("std_batch_header").alias("view_name"), "row_count"))


def year_slice_job(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """One file year of the stored raw offense table, read from that year's partition only."""
    inputs = Inputs(spark, tables_dir)
    path = f"{new_run_dir(spark, 'year-slice')}/offense"
    raw = year_slice(inputs.raw("offense"), year)
    raw.write.partitionBy("nibrs_year").parquet(path)
    stored = spark.read.schema(raw.schema).parquet(path)
    return year_slice(stored, year).select("nibrs_year", *BY_TABLE["offense"].field_names)


# ---- enrichment ----------------------------------------------------------------------------

def offense_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return offense_enrich(inputs.std("std_offense"), inputs.offenses)


def decode_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return decode_labels(inputs.std("std_victim"), inputs.codes)


def label_offense_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offense rows with labels for location, suspected use, criminal activity and bias."""
    inputs = open_inputs(spark, tables_dir)
    rows = inputs.std("std_offense").select("nibrs_year", "ori", "incident_no", "ucr_offense_code",
                                            *[c for c, _ in OFFENSE_LABEL_DOMAINS])
    return label_codes(rows, inputs.all_codes, OFFENSE_LABEL_DOMAINS)


def label_property_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property rows with labels for loss type, description and drugs."""
    inputs = open_inputs(spark, tables_dir)
    rows = inputs.std("std_property").select("nibrs_year", "ori", "incident_no", "property_loss_type",
                                             "property_descr", "property_value",
                                             *[f"suspected_drug{k}" for k in range(1, 4)])
    return label_codes(rows, inputs.all_codes, PROPERTY_LABEL_DOMAINS)


def label_arrestee_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrestee rows with labels for arrest type, weapons and demographic fields."""
    inputs = open_inputs(spark, tables_dir)
    rows = inputs.std("std_arrestee").select("nibrs_year", "ori", "incident_no", "arrestee_seq_no",
                                             "ucr_arrest_offense_code", "arrestee_age",
                                             *[c for c, _ in ARRESTEE_LABEL_DOMAINS])
    return label_codes(rows, inputs.codes, ARRESTEE_LABEL_DOMAINS)


# ---- loads, audits and the ledger ----------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, inputs: Inputs, label: str) -> Warehouse:
    warehouse = Warehouse(new_run_dir(spark, label))
    seed_ledger(warehouse, inputs.table("load_ledger"))
    return warehouse


def ingest_archives_job(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Load every new archive year into a fresh warehouse seeded with the earlier ledger; the new ledger rows."""
    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "ingest")
    return ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"),
                           run_time=run_time)


def build_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archives, refresh the agency directory, publish the views over the stored tables; every object's size."""
    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "warehouse")
    ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    refresh_agencies(spark, inputs.responses, warehouse.directory, force=False)
    for view in ALL_VIEWS:
        stored_view(spark, warehouse, view).createOrReplaceTempView(view)
    return object_sizes(spark, warehouse)


def reload_corrected_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archives, then take in those delivered later; what became of each of these."""
    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "reload")
    ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    return reload_archives(spark, warehouse, inputs.table("archive_updates"))


def stored_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored per raw table and year after a load, counted in one job over all tables."""
    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "stored-counts")
    ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    return audit.stored_counts(warehouse.raw_tables(spark))


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive year, the load decision against the earlier ledger and an empty warehouse."""
    from .warehouse import audit_years

    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "audit")
    _, _, statuses = audit_years(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    return statuses


def latest_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.latest_load(Inputs(spark, tables_dir).table("load_ledger"))


def not_null_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 not-null source checks over the raw tables the archives decode into, in one scan."""
    inputs = Inputs(spark, tables_dir)
    return audit.not_null_audit_lines(inputs.lines_of(*audit.NOT_NULL_CODES))


# ---- agency directory ----------------------------------------------------------------------

def refresh_agencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh into an empty directory table."""
    path = f"{new_run_dir(spark, 'directory')}/agency_directory"
    return refresh_agencies(spark, Inputs(spark, tables_dir).responses, path, force=False)


def refresh_agencies_forced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forced refresh of every saved response into an empty directory table."""
    path = f"{new_run_dir(spark, 'directory')}/agency_directory"
    return refresh_agencies(spark, Inputs(spark, tables_dir).responses, path, force=True)


def _first_round_directory(spark: SparkSession, inputs: Inputs) -> tuple[str, DataFrame]:
    before, after = first_round_split(inputs.responses)
    path = f"{new_run_dir(spark, 'directory')}/agency_directory"
    write_table(before, path, "fail")
    return path, after


def _write_mode_job(mode: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        inputs = Inputs(spark, tables_dir)
        path, incoming = _first_round_directory(spark, inputs)
        try:
            write_table(incoming, path, mode, "ori")
        except TableExistsError:
            pass
        return spark.read.parquet(path).select(*DIRECTORY_COLUMNS)
    job.__name__ = f"agency_{mode.replace('-', '_')}_job"
    job.__doc__ = (f"Write the later responses' agencies into a directory of the first-round ones with mode "
                   f"{mode!r}; the table read back.")
    return job


agency_append_job = _write_mode_job("append")
agency_append_new_job = _write_mode_job("append-new")
agency_replace_job = _write_mode_job("replace")
agency_create_only_job = _write_mode_job("fail")


def loaded_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    before, _ = first_round_split(inputs.responses)
    return loaded_states(before)


def pending_states_job(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    before, _ = first_round_split(inputs.responses)
    return pending_states(inputs.table("code_labels"), before, force)


# ---- console -------------------------------------------------------------------------------

# An example analyst query for the console job: offenses per agency and year, busiest first.
CONSOLE_EXAMPLE_SQL = """
SELECT o.nibrs_year, o.ori, d.agency_name, count(*) AS offenses
FROM std_offense o
LEFT JOIN (SELECT ori, min(agency_name) AS agency_name FROM agency_directory GROUP BY ori) d ON d.ori = o.ori
GROUP BY o.nibrs_year, o.ori, d.agency_name
ORDER BY offenses DESC, o.nibrs_year, o.ori
"""


def console_views(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    views = {seg.table: inputs.raw(seg.table) for seg in SEGMENTS}
    views.update({view: inputs.std(view) for view in ALL_VIEWS})
    views["load_ledger"] = inputs.table("load_ledger")
    views["agency_directory"] = inputs.directory
    return views


def query_console_job(spark: SparkSession, tables_dir: str, sql: str = CONSOLE_EXAMPLE_SQL,
                      max_rows: int = console.MAX_ROWS) -> DataFrame:
    """Run a console query over raw, standard, ledger and directory views; capped rows plus the true count.

    The result carries ``total_rows`` (the uncapped count) beside the query's own
    columns; the capped rows are also exported as CSV under a fresh folder.
    """
    inputs = open_inputs(spark, tables_dir)
    console.register_views(spark, console_views(spark, inputs))
    csv_path = f"{new_run_dir(spark, 'console')}/result.csv"
    result = console.run_query(spark, sql, max_rows=max_rows, csv_path=csv_path)
    return result.rows.withColumn("total_rows", F.lit(result.total_rows).cast("bigint"))


#: Statements for a first look at a warehouse; the last two show how a wrong column and a failing cast are reported.
WAREHOUSE_STATEMENTS = (
    "SELECT * FROM victim",
    "SELECT nibrs_year, count(*) AS offenses FROM std_offense GROUP BY nibrs_year",
    "SELECT * FROM std_offender LIMIT 10",
    "SELECT shoe_size FROM offense",
    "SELECT CAST(ucr_offense_code AS INT) AS code FROM std_offense",
)


def warehouse_console_job(spark: SparkSession, tables_dir: str,
                          statements: tuple[str, ...] = WAREHOUSE_STATEMENTS) -> DataFrame:
    """Load the archives, then run statements on the stored tables and their views; one row per statement.

    ``total_rows`` counts the full result, ``returned_rows`` what the cap lets through; both are NULL for a
    statement that failed.
    """
    inputs = Inputs(spark, tables_dir)
    warehouse = _fresh_warehouse(spark, inputs, "warehouse-console")
    ingest_archives(spark, warehouse, inputs.table("archive_listing"), inputs.table("archive_lines"))
    console.register_views(spark, stored_objects(spark, warehouse))
    outcomes = console.run_statements(spark, statements, new_run_dir(spark, "console"))
    rows = [(n, "error", None, None) if isinstance(o, console.QueryError)
            else (n, "ok", o.total_rows, min(o.total_rows, console.MAX_ROWS)) for n, o in enumerate(outcomes, 1)]
    return spark.createDataFrame(rows, "statement int, status string, total_rows bigint, returned_rows bigint")


# ---- reports -------------------------------------------------------------------------------

def offense_counts_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.offense_counts_by_category(inputs.std("std_offense"), inputs.offenses)


def incidents_by_agency_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.incidents_by_agency_year(inputs.std("std_administrative"), inputs.directory)


def monthly_incident_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_incident_trend(open_inputs(spark, tables_dir).std("std_administrative"))


def hour_of_day_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(open_inputs(spark, tables_dir).std("std_administrative"))


def victim_demographics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.victim_demographics(inputs.std("std_victim"), inputs.offenses)


def victim_offender_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.victim_offender_relationships(inputs.std("std_victim"), inputs.table("code_labels"))


def offender_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offender_profile(open_inputs(spark, tables_dir).std("std_offender"))


def arrests_by_offense_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrests by offense and age group from arrestee (06) and stand-alone arrest (07) lines, in one pass.

    Each line's offense and age are cleaned as its own view cleans them (arrestee lines
    repaired, arrest lines realigned), chosen by segment in one projection.
    """
    lines = open_inputs(spark, tables_dir).lines_of("06", "07")
    seg = segment_code(F.col("line"))
    offense_06, age_06 = view_columns("std_arrestee", ["ucr_arrest_offense_code", "arrestee_age"])
    offense_07, age_07 = view_columns("std_arrest", ["ucr_offense", "arrestee_age"])
    is_06 = seg == F.lit("06")
    arrests = lines.where(seg.isin("06", "07")).select(
        F.col("nibrs_year").cast("smallint").alias("nibrs_year"),
        F.when(is_06, offense_06).otherwise(offense_07).alias("offense_code"),
        F.when(is_06, age_06).otherwise(age_07).alias("arrestee_age"))
    return reports.arrests_by_offense_age(arrests)


def clearance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptional clearances from administrative (01) and window clearance (W1) lines, in one pass.

    Both segments share the trimmed ORI and incident-number prefix; the clearance code
    is cleaned as each line's own view cleans it.
    """
    lines = open_inputs(spark, tables_dir).lines_of("01", "W1")
    seg = segment_code(F.col("line"))
    ori, incident_no, code_01 = view_columns("std_administrative", ["ori", "incident_no", "ex_cleared"])
    (code_w1,) = view_columns("std_window_ex_clear", ["ex_cleared"])
    clearances = (lines.where(seg.isin("01", "W1"))
                  .select(seg.alias("segment"), F.col("nibrs_year").cast("smallint").alias("nibrs_year"),
                          ori.alias("ori"), incident_no.alias("incident_no"),
                          F.when(seg == F.lit("01"), code_01).otherwise(code_w1).alias("ex_cleared")))
    return reports.clearance_summary(clearances)


def property_loss_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_loss_summary(open_inputs(spark, tables_dir).std("std_property"))


def drug_seizures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.drug_seizures(open_inputs(spark, tables_dir).std("std_property"))


def weapon_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.weapon_use(inputs.std("std_offense"), inputs.offenses)


def bias_offenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bias_offenses(open_inputs(spark, tables_dir).std("std_offense"))


def late_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_reports(open_inputs(spark, tables_dir).std("std_administrative"))


def orphan_children_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned offense, property, victim, offender and arrestee rows, from one pass over the lines."""
    children = ["02", "03", "04", "05", "06"]
    stored = open_inputs(spark, tables_dir).by_incident
    if stored:
        by_code = {STANDARD_VIEWS[view]["code"]: df for view, df in stored.items()}
        return reports.orphan_children_by_bucket(by_code["01"], {code: by_code[code] for code in children})
    keyed = incident_keys(open_inputs(spark, tables_dir).lines_of("01", *children), ["01", *children])
    return reports.orphan_children(keyed, children)


#: Child record types whose number an incident declares, with their views.
COUNTED_CHILDREN = {"02": "std_offense", "04": "std_victim", "05": "std_offender"}


def incident_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose declared child totals differ from the rows present, from one pass over four record types.

    Each child line is told apart by a digest of its cleaned row, computed as its own view cleans it.
    """
    lines = open_inputs(spark, tables_dir).lines_of("01", *COUNTED_CHILDREN)
    seg = segment_code(F.col("line"))
    totals = ["total_offenses", "total_victims", "total_offenders"]
    digest = F.when(seg == "01", F.lit(None).cast("string"))
    for code, view in COUNTED_CHILDREN.items():
        names = standard_columns(view)[1:]
        row = F.struct(*[c.alias(n) for n, c in zip(names, view_columns(view, names))])
        digest = digest.when(seg == code, F.sha2(F.to_json(row), 256))
    (offender,) = view_columns("std_offender", ["offender_seq_no"])
    ori, incident_no, *declared = view_columns("std_administrative", ["ori", "incident_no", *totals])
    rows = lines.where((seg != "05") | (offender > 0)).select(
        seg.alias("segment"), F.col("nibrs_year").cast("smallint").alias("nibrs_year"), ori.alias("ori"),
        incident_no.alias("incident_no"), digest.alias("digest"),
        F.when(seg == "01", F.struct(*[c.alias(n) for n, c in zip(totals, declared)])).alias("declared"))
    return reports.incident_completeness(rows)


def agency_reporting_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.agency_reporting_coverage(open_inputs(spark, tables_dir).std("std_batch_header"))


def agency_directory_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.agency_directory_match(inputs.std("std_administrative"), inputs.directory)


def duplicate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_lines(open_inputs(spark, tables_dir).lines)


def top_agencies_by_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_agencies_by_incidents(open_inputs(spark, tables_dir).std("std_administrative"))


def offense_rate_per_100k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.offense_rate_per_100k(inputs.std("std_offense"), inputs.std("std_batch_header"))


def year_over_year_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_over_year_change(offense_counts_by_category_job(spark, tables_dir))


def location_offense_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return reports.location_offense_matrix(inputs.std("std_offense"), inputs.offenses)


WINDOW_VIEWS = {"W1": "std_window_ex_clear", "W3": "std_window_property", "W6": "std_window_arrestee"}


def window_offense_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offense codes of late clearances, recovered property and late arrests, from one pass over the lines.

    Each window line's ten offense codes are cleaned as its own view cleans them
    (window arrestee lines repaired first), chosen by segment in one projection.
    """
    lines = open_inputs(spark, tables_dir).lines_of(*WINDOW_VIEWS)
    names = [f"ucr_offense{k}" for k in range(1, 11)]
    seg = segment_code(F.col("line"))
    chosen = None
    for code, view in WINDOW_VIEWS.items():
        arr = F.array(*view_columns(view, names))
        chosen = F.when(seg == F.lit(code), arr) if chosen is None else chosen.when(seg == F.lit(code), arr)
    codes = lines.where(seg.isin(*WINDOW_VIEWS)).select(seg.alias("segment"), chosen.alias("offense_codes"))
    return reports.window_offense_mix(codes)


def header_forms_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How agencies submitted batch headers per file year, from one pass over the header lines."""
    forms = ["BH", "B1", "B2", "B3"]
    return reports.header_forms_audit(incident_keys(open_inputs(spark, tables_dir).lines_of(*forms), forms))


def approx_distinct_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_incidents(open_inputs(spark, tables_dir).std("std_administrative"))


def approx_victim_age_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_victim_age_quantiles(open_inputs(spark, tables_dir).std("std_victim"))


def approx_top_agencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_agencies(route_segments(open_inputs(spark, tables_dir).lines))


def incident_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row-per-incident table, written by file year and read back."""
    inputs = open_inputs(spark, tables_dir)
    if inputs.by_incident:
        extract = incident_reports.incident_extract_by_bucket(*[inputs.std(view) for view in (
            "std_administrative", "std_offense", "std_victim", "std_offender", "std_arrestee", "std_property")])
    else:
        extract = incident_reports.incident_extract(inputs.rows_of(incident_reports.EXTRACT_COLUMNS, digest=incident_reports.EXTRACT_COUNTED))
    path = f"{new_run_dir(spark, 'extract')}/incident_extract"
    extract.write.partitionBy("nibrs_year").parquet(path)
    return spark.read.schema(extract.schema).parquet(path).select(*extract.columns)


def arrest_lag_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return incident_reports.arrest_lag_days(inputs.std("std_arrestee"), inputs.std("std_administrative"))


def victim_injury_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return incident_reports.victim_injury_profile(inputs.std("std_victim"), inputs.offenses, inputs.codes)


def clearance_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearance rates over the archives as last corrected."""
    inputs = open_inputs(spark, tables_dir).revised()
    return incident_reports.clearance_rates(inputs.rows_of(incident_reports.CLEARANCE_COLUMNS), inputs.offenses)


def property_recovery_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery rates over the archives as last corrected."""
    inputs = open_inputs(spark, tables_dir).revised()
    return incident_reports.property_recovery_rate(inputs.rows_of(incident_reports.RECOVERY_COLUMNS, digest=True))


def agency_segment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = incident_keys(open_inputs(spark, tables_dir).lines_of(*SEGMENT_CODES), list(SEGMENT_CODES))
    return agency_reports.agency_segment_mix(keyed)


def reject_reasons_by_agency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines by agency over the archives as last corrected."""
    return agency_reports.reject_reasons_by_agency(open_inputs(spark, tables_dir).revised().lines)


def constant_panel_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = open_inputs(spark, tables_dir)
    return agency_reports.constant_panel_trend(inputs.std("std_administrative"), inputs.std("std_offense"),
                                               inputs.offenses, inputs.file_years)


def archive_revision_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that differ between the first and the corrected delivery of an archive."""
    inputs = open_inputs(spark, tables_dir)
    old, new = inputs.table("archive_lines"), inputs.table("archive_updates")
    both = sorted(set(archive_names(old)) & set(archive_names(new)))
    codes = ["01", *agency_reports.CHILD_CODES]
    return agency_reports.archive_revision_diff(*[
        read_archive_lines(store.where(F.col("source_file").isin(both)), codes=codes) for store in (old, new)])


def agency_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agency_reports.agency_history(agency_flatten(non_territory(open_inputs(spark, tables_dir).responses)))

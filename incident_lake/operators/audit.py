"""Load auditing: line and stored counts, the load ledger and the per-year load decision.

Every audit table here has one row per archive year (or per year and table),
so the decisions are joins of small aggregates; the line store is scanned once
per count, with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .decode import cut_field, segment_code
from .layouts import BY_TABLE, SEGMENTS

ALL_SEGMENTS = "ALL"


def ledger_count_column(code: str) -> str:
    return f"segment_{code.lower()}_count"


LEDGER_COUNT_COLUMNS = [ledger_count_column(s.code) for s in SEGMENTS]
LEDGER_COLUMNS = ["id", "year", *LEDGER_COUNT_COLUMNS, "file_hash", "ingested_at"]

STATUS_NEW = "new"
STATUS_SOURCE_CHANGED = "source_changed"
STATUS_COUNT_MISMATCH = "count_mismatch"
STATUS_EMPTY = "empty"
STATUS_LOADED = "loaded"


def segment_count_columns(lines: DataFrame) -> DataFrame:
    """Per file year: every line (``ALL``) and the lines starting exactly with each code, as columns."""
    seg = segment_code(F.col("line"))
    return lines.groupBy("nibrs_year").agg(
        F.count(F.lit(1)).alias(ALL_SEGMENTS),
        *[F.count_if(seg == F.lit(s.code)).alias(s.code) for s in SEGMENTS])


def segment_counts(lines: DataFrame) -> DataFrame:
    """``(nibrs_year, segment, line_count)``: the 14 codes (zeros included) and ``ALL`` per year."""
    wide = segment_count_columns(lines)
    names = [s.code for s in SEGMENTS] + [ALL_SEGMENTS]
    return (wide.unpivot(["nibrs_year"], names, "segment", "line_count")
            .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), "segment",
                    F.col("line_count").cast("bigint").alias("line_count")))


def stored_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, nibrs_year, row_count)`` for every raw table and year with rows, in one job."""
    parts = [df.groupBy("nibrs_year").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("nibrs_year").cast("int").alias("nibrs_year"),
                     F.col("row_count").cast("bigint").alias("row_count"))
             for name, df in raw_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_ledger_rows(ledger: DataFrame) -> DataFrame:
    """The newest ledger row of every year: greatest ``ingested_at``, then greatest ``id``."""
    newest = Window.partitionBy("year").orderBy(F.col("ingested_at").desc(), F.col("id").desc())
    return ledger.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def latest_load(ledger: DataFrame) -> DataFrame:
    """``(year, id, file_hash, ingested_at, total_count)`` of each year's newest ledger row."""
    total = sum((F.col(c).cast("bigint") for c in LEDGER_COUNT_COLUMNS), F.lit(0).cast("bigint"))
    return latest_ledger_rows(ledger).select(
        F.col("year").cast("int").alias("year"), F.col("id").cast("bigint").alias("id"), "file_hash",
        "ingested_at", total.alias("total_count"))


def load_audit(manifest: DataFrame, fingerprints: DataFrame, ledger: DataFrame,
               stored: DataFrame | None) -> DataFrame:
    """Per archive year, whether to load it: ``(year, status, ledger_id)``.

    First match wins: no ledger row ``new``; a different file hash ``source_changed``;
    a table with rows but not the ledger's count ``count_mismatch``; all 14 tables empty
    ``empty``; a table empty though its count is positive ``count_mismatch``; else ``loaded``.
    ``stored`` is ``stored_counts`` output (None when nothing is stored yet).
    """
    latest = latest_ledger_rows(ledger).select(
        F.col("year").cast("int").alias("year"), F.col("id").alias("ledger_id"),
        F.col("file_hash").alias("_ledger_hash"), *[F.col(c).alias(f"_want_{c}") for c in LEDGER_COUNT_COLUMNS])
    table_of = {ledger_count_column(s.code): s.table for s in SEGMENTS}
    if stored is None:
        have = manifest.select(F.col("nibrs_year").alias("year")).distinct()
        for c in LEDGER_COUNT_COLUMNS:
            have = have.withColumn(f"_have_{c}", F.lit(0).cast("bigint"))
    else:
        have = stored.groupBy(F.col("nibrs_year").alias("year")).agg(
            *[F.sum(F.when(F.col("table_name") == F.lit(table_of[c]), F.col("row_count")).otherwise(F.lit(0)))
              .alias(f"_have_{c}") for c in LEDGER_COUNT_COLUMNS])
    prints = fingerprints.select(F.col("nibrs_year").alias("year"), F.col("file_hash").alias("_file_hash"))
    years = manifest.select(F.col("nibrs_year").cast("int").alias("year")).distinct()
    joined = (years.join(latest, "year", "left").join(prints, "year", "left").join(have, "year", "left"))

    def have_c(c):
        return F.coalesce(F.col(f"_have_{c}"), F.lit(0))

    def want_c(c):
        return F.col(f"_want_{c}")

    wrong_count = F.lit(False)
    all_empty = F.lit(True)
    emptied = F.lit(False)
    for c in LEDGER_COUNT_COLUMNS:
        wrong_count = wrong_count | ((have_c(c) > 0) & (have_c(c) != want_c(c)))
        all_empty = all_empty & (have_c(c) == 0)
        emptied = emptied | ((have_c(c) == 0) & (want_c(c) > 0))
    status = (F.when(F.col("ledger_id").isNull(), F.lit(STATUS_NEW))
              .when(~F.col("_ledger_hash").eqNullSafe(F.col("_file_hash")), F.lit(STATUS_SOURCE_CHANGED))
              .when(wrong_count, F.lit(STATUS_COUNT_MISMATCH))
              .when(all_empty, F.lit(STATUS_EMPTY))
              .when(emptied, F.lit(STATUS_COUNT_MISMATCH))
              .otherwise(F.lit(STATUS_LOADED)))
    return joined.select("year", status.alias("status"), F.col("ledger_id").cast("bigint").alias("ledger_id"))


def next_ledger_id(ledger: DataFrame) -> int:
    """The largest ledger id so far (0 for an empty ledger); one scalar reaches the driver."""
    return int(ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"])


def ledger_rows(counts_wide: DataFrame, fingerprints: DataFrame, base_id: int, years, ingested_at) -> DataFrame:
    """New ledger rows for the loaded ``years``: ids ``base_id + 1, + 2, ...`` in year order.

    One row per loaded year (at most 50 archive years), so numbering them in one
    window partition is bounded.
    """
    facts = (counts_wide.where(F.col("nibrs_year").isin(list(years)))
             .join(fingerprints.select("nibrs_year", "file_hash"), "nibrs_year", "left"))
    in_year_order = Window.orderBy("nibrs_year")
    return facts.select(
        (F.lit(int(base_id)) + F.row_number().over(in_year_order)).cast("bigint").alias("id"),
        F.col("nibrs_year").cast("int").alias("year"),
        *[F.col(s.code).cast("int").alias(ledger_count_column(s.code)) for s in SEGMENTS],
        F.coalesce(F.col("file_hash"), F.sha2(F.lit(b""), 256)).alias("file_hash"),
        ingested_at.alias("ingested_at"))


# Not-null source checks: table and the columns checked in it.
NOT_NULL_CHECKS = [
    ("administrative", ["ori", "nibrs_year"]),
    ("batch_header", ["ori", "nibrs_year"]),
    ("batch_header_p1", ["ori", "nibrs_year"]),
    ("batch_header_p2", ["ori", "nibrs_year"]),
    ("batch_header_p3", ["ori", "nibrs_year"]),
    ("victim", ["ori", "nibrs_year", "incident_no", "incident_date", "victim_seq_no"]),
    ("offender", ["ori", "nibrs_year", "incident_no", "incident_date", "offender_seq_no"]),
    ("window_ex_clear", ["ori", "nibrs_year", "incident_no", "incident_date"]),
    ("window_property", ["ori", "nibrs_year", "incident_no", "incident_date"]),
]


#: The record types that the checks read.
NOT_NULL_CODES = sorted({BY_TABLE[table].code for table, _ in NOT_NULL_CHECKS})


def not_null_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_count, blank_count)`` for the 28 checks; blank = empty or only spaces."""
    parts = []
    for table, columns in NOT_NULL_CHECKS:
        df = raw_tables[table]
        aggs = []
        for c in columns:
            col = F.col(c)
            blank = (F.trim(col.cast("string")) == F.lit("")) if dict(df.dtypes)[c] == "string" else F.lit(False)
            aggs += [F.count_if(col.isNull()).alias(f"{c}__null"), F.count_if(col.isNotNull() & blank).alias(f"{c}__blank")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`" for c in columns)
        parts.append(wide.selectExpr(f"'{table}' AS table_name",
                                     f"stack({len(columns)}, {stack}) AS (column_name, null_count, blank_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_count").cast("bigint"),
                      F.col("blank_count").cast("bigint"))


def _stack_checks(wide: DataFrame) -> DataFrame:
    """One row per check from a one-row frame of ``<table>__<column>__null`` and ``__blank`` counts."""
    items = ", ".join(f"'{t}', '{c}', `{t}__{c}__null`, `{t}__{c}__blank`" for t, cols in NOT_NULL_CHECKS for c in cols)
    n = sum(len(cols) for _, cols in NOT_NULL_CHECKS)
    return (wide.selectExpr(f"stack({n}, {items}) AS (table_name, column_name, null_count, blank_count)")
            .select("table_name", "column_name", F.col("null_count").cast("bigint"),
                    F.col("blank_count").cast("bigint")))


def not_null_audit_lines(lines: DataFrame) -> DataFrame:
    """The 28 checks straight from decoded lines, in one scan and one global aggregate.

    Each checked raw field is cut from the lines of its segment exactly as the raw
    table cuts it; ``nibrs_year`` is the raw tables' integer year.  A segment
    without lines gives zeros.
    """
    line = F.col("line")
    aggs = []
    for table, columns in NOT_NULL_CHECKS:
        seg = BY_TABLE[table]
        fields = {f.name: f for f in seg.layout}
        is_seg = segment_code(line) == F.lit(seg.code)
        for c in columns:
            if c == "nibrs_year":
                value, blank = F.col("nibrs_year").cast("int"), F.lit(False)
            else:
                value = cut_field(line, fields[c])
                blank = F.trim(value) == F.lit("")
            aggs += [F.count_if(is_seg & value.isNull()).alias(f"{table}__{c}__null"),
                     F.count_if(is_seg & value.isNotNull() & blank).alias(f"{table}__{c}__blank")]
    return _stack_checks(lines.where(segment_code(line).isin(*NOT_NULL_CODES)).agg(*aggs))

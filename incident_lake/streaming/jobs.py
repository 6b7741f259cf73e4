"""Streaming jobs over a folder of input tables: ``job(spark, tables_dir)``.

Each job starts its stream with an available-now trigger, waits until all input
present at start is processed, and returns what the sink holds.  Their state
and progress live in a checkpoint folder under a fresh run folder of the
session's shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.dimensions import offense_dimension
from . import lines as streams


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source can list for a table stored as one file or as a folder.

    The stream source lists folders and globs only; a one-character class makes the
    table's own path a glob that matches exactly that path.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"


def stream_ingest_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the line store into raw and reject tables; rows written per file year and segment."""
    root = new_run_dir(spark, "line-stream")
    path = _table_path(tables_dir, "archive_lines")
    lines = streams.stream_lines(spark, _stream_path(tables_dir, "archive_lines"), spark.read.parquet(path).schema)
    streams.ingest_line_stream(lines, root, f"{root}/_checkpoint").awaitTermination()
    return streams.ingested_counts(spark, root)


def stream_offense_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the line store into running offense counts per year, state code and category."""
    root = new_run_dir(spark, "offense-stream")
    path = _table_path(tables_dir, "archive_lines")
    lines = streams.stream_lines(spark, _stream_path(tables_dir, "archive_lines"), spark.read.parquet(path).schema)
    offenses = offense_dimension(spark.read.parquet(_table_path(tables_dir, "offense_taxonomy")))
    streams.offense_count_stream(lines, offenses, f"{root}/offense_counts", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/offense_counts")


def stream_agency_upserts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream saved agency responses as keyed upserts into a directory; the final directory."""
    root = new_run_dir(spark, "agency-stream")
    path = _table_path(tables_dir, "agency_responses")
    responses = spark.readStream.schema(spark.read.parquet(path).schema).parquet(
        _stream_path(tables_dir, "agency_responses"))
    directory = f"{root}/agency_directory"
    streams.agency_upsert_stream(responses, directory, f"{root}/_checkpoint").awaitTermination()
    return streams.streamed_directory(spark, directory)

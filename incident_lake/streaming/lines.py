"""Structured Streaming jobs: ingest archive lines, keep offense counts, apply agency upserts.

All three read their input as a file stream and checkpoint their progress, so
a stopped query restarted on the same checkpoint neither loses nor repeats
input.  Sinks are idempotent per micro-batch: each batch writes under its own
``batch_id=<n>`` folder with an overwrite, so a batch that is run again after a
failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import reports
from ..operators.decode import REJECT_UNKNOWN_SEGMENT, decode_segment, is_known_segment, segment_code
from ..operators.directory import directory_rows
from ..operators.layouts import SEGMENTS
from ..operators.standard import standardize_lines
from ..sources.agencies import DIRECTORY_COLUMNS, agency_flatten, non_territory
from ..sources.archives import ARCHIVE_NAME, archive_year, decode_line

REJECTED = "rejected"
PARALLEL_WRITES = 4  # table writes of one batch that run at a time


def stream_lines(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line store read as a file stream: ``(nibrs_year, source_file, member, line_no, line)``.

    Every member counts (a stream cannot wait for a whole archive to pick its data
    member); only yearly archive names are read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(path)
    return (raw.where(F.col("source_file").rlike(ARCHIVE_NAME))
            .select(archive_year(F.col("source_file")).alias("nibrs_year"), "source_file", "member", "line_no",
                    decode_line(F.col("line")).alias("line")))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").partitionBy("nibrs_year").parquet(f"{path}/batch_id={batch_id}")


def ingest_line_stream(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's lines to the 14 raw tables and the reject table under ``out_root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Sorted for the folders while they are still lines, which take far less memory than their fields.
            by_year = batch.sortWithinPartitions("nibrs_year")
            tables = {f"{out_root}/raw/{seg.table}": decode_segment(by_year, seg) for seg in SEGMENTS}
            tables[f"{out_root}/rejected_lines"] = (
                by_year.where(~is_known_segment(F.col("line")))
                .select("nibrs_year", "source_file", "line_no", "line", F.lit(REJECT_UNKNOWN_SEGMENT).alias("reason")))
            # Separate folders, so the writes run as concurrent jobs; any that fails makes the batch run again.
            with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
                for done in [pool.submit(_write_batch, df, path, batch_id) for path, df in tables.items()]:
                    done.result()
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """``(nibrs_year, segment, row_count)`` over what a line stream has written, rejects as ``rejected``."""
    parts = []
    for seg in SEGMENTS:
        path = f"{out_root}/raw/{seg.table}"
        parts.append(_stored(spark, path).select("nibrs_year", F.lit(seg.code).alias("segment")))
    parts.append(_stored(spark, f"{out_root}/rejected_lines").select("nibrs_year", F.lit(REJECTED).alias("segment")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy("nibrs_year", "segment").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), "segment", "row_count"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    from ..operators.tables import read_table

    df = read_table(spark, path)
    if df is None:
        return spark.createDataFrame([], "nibrs_year int")
    return df


def offense_count_stream(lines: DataFrame, offenses: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running offense and completed-offense counts per file year, state code and category.

    A stateful streaming aggregation (state in the checkpoint); each trigger writes the
    complete current result over the previous one.
    """
    offense_lines = lines.where(segment_code(F.col("line")) == F.lit("02"))
    counts = reports.offense_counts_by_category(standardize_lines(offense_lines, "std_offense"), offenses)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def agency_upsert_stream(responses: DataFrame, directory_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keyed upserts of streamed agency responses; each ORI ends with its newest listing.

    Directory rows keep the ``response_id`` of the response they came from, so a
    batch's rows replace an ORI's rows only when that response is newer than the
    stored one; arrival order therefore does not matter.  Each batch writes the next
    version of the directory as ``version=<batch_id>`` and the newest complete version
    is the directory.
    """
    flat = agency_flatten(non_territory(responses))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_version(spark, directory_path, before=batch_id)
        merged = merge_listings(previous, batch) if previous is not None else newest_per_ori(batch)
        merged.write.mode("overwrite").parquet(f"{directory_path}/version={batch_id}")

    writer = flat.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def newest_per_ori(flat: DataFrame) -> DataFrame:
    from ..operators.directory import latest_listing

    return latest_listing(flat)


def merge_listings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest listing per ORI over stored directory rows and a new batch of flattened rows."""
    return newest_per_ori(stored.select(*batch.columns).unionByName(batch))


def latest_version(spark: SparkSession, directory_path: str, before: int | None = None) -> DataFrame | None:
    """The newest directory version (below ``before`` if given), with ``response_id``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{directory_path}/version=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(int(st.getPath().getName().split("=", 1)[1]) for st in (fs.globStatus(pattern) or [])
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{directory_path}/version={versions[-1]}")


def streamed_directory(spark: SparkSession, directory_path: str) -> DataFrame:
    """The directory the agency stream has built so far."""
    current = latest_version(spark, directory_path)
    if current is None:
        return spark.createDataFrame([], "ori string").select(*[F.lit(None).alias(c) for c in DIRECTORY_COLUMNS])
    return directory_rows(current)

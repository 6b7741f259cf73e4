"""Table writers: the five write modes of the directory and warehouse tables, and year-partitioned raw writes.

Tables are Parquet folders on shared storage.  Plain Parquet has no
transactions, so a keyed rewrite is staged in a fresh folder first and the
target is overwritten from the stage; the stage is removed only after that
overwrite succeeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WRITE_MODES = ("append", "fail", "replace", "append-new", "upsert")


class TableExistsError(ValueError):
    """A create-only write found the table already there."""


def _keys(primary_keys) -> list[str]:
    if primary_keys is None:
        return []
    if isinstance(primary_keys, str):
        return [primary_keys]
    return list(primary_keys)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_table(spark, path) is not None


def new_rows(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not in the target; NULL keys never match, so they count as new."""
    return incoming.join(target.select(*keys), list(keys), "left_anti")


def superseded_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key occurs in the incoming batch (the rows an upsert replaces)."""
    return target.join(incoming.select(*keys), list(keys), "left_semi")


def surviving_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows an upsert keeps: those whose key is absent from the batch (NULL keys always survive)."""
    return target.join(incoming.select(*keys), list(keys), "left_anti")


def _hadoop_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _overwrite_via_stage(spark: SparkSession, df: DataFrame, path: str) -> None:
    stage = f"{path.rstrip('/')}.__stage-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    _hadoop_delete(spark, stage)


def write_table(df: DataFrame, path: str, if_exists: str = "append", primary_keys=None) -> None:
    """Write ``df`` to the Parquet table at ``path``; a missing table is created in every mode.

    Modes: ``append`` adds every row; ``fail`` raises ``TableExistsError`` if the table
    exists; ``replace`` replaces rows and schema; ``append-new`` adds only rows whose key
    is not in the table (duplicates within the batch are kept); ``upsert`` removes every
    table row with an incoming key, then adds the whole batch.  Keyed modes need
    ``primary_keys`` (a string is one key).  Columns are matched by name.
    """
    if if_exists not in WRITE_MODES:
        raise ValueError(f"unknown write mode {if_exists!r}; expected one of {WRITE_MODES}")
    keys = _keys(primary_keys)
    if if_exists in ("append-new", "upsert") and not keys:
        raise ValueError(f"write mode {if_exists!r} needs primary_keys")
    spark = df.sparkSession
    target = read_table(spark, path)
    if target is None:
        df.write.mode("errorifexists").parquet(path)
        return
    if if_exists == "fail":
        raise TableExistsError(f"table already exists: {path}")
    if if_exists == "replace":
        _overwrite_via_stage(spark, df, path)
        return
    incoming = df.select(*target.columns)
    if if_exists == "append":
        incoming.write.mode("append").parquet(path)
    elif if_exists == "append-new":
        new_rows(incoming, target, keys).write.mode("append").parquet(path)
    else:
        merged = surviving_rows(target, incoming, keys).unionByName(incoming)
        _overwrite_via_stage(spark, merged, path)


def year_slice(raw: DataFrame, year: int) -> DataFrame:
    """Rows of a year-partitioned raw table for one file year; the filter prunes to that partition."""
    return raw.where(F.col("nibrs_year") == F.lit(int(year)))


def partition_years(spark: SparkSession, path: str) -> set[int]:
    """File years that have a partition folder in a table partitioned by ``nibrs_year`` (a listing, no scan)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/nibrs_year=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return {int(st.getPath().getName().split("=", 1)[1]) for st in found if st.isDirectory()}


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_year_partitions(df: DataFrame, path: str, years: Iterable[int], years_with_rows: Iterable[int]) -> None:
    """Replace exactly the given file years of a table partitioned by ``nibrs_year``.

    ``years_with_rows`` are the listed years that have new rows (known from the line
    counts, so no extra scan).  Those are replaced by one dynamic partition overwrite;
    a listed year with no new rows is cleared by overwriting its partition folder with
    an empty result, so stale rows never survive a reload.  Other years are untouched.
    Without any rows the table is still created, empty.

    Rows of several years are sorted for their folders, which takes memory for all rows of a task;
    those of a single year are written as they come.
    """
    spark = df.sparkSession
    years = sorted(set(int(y) for y in years))
    with_rows = sorted(set(int(y) for y in years_with_rows) & set(years))
    if with_rows or not table_exists(spark, path):
        rows = df.where(F.col("nibrs_year").isin(with_rows))
        if len(with_rows) == 1:  # rows with a constant year need no sort
            rows = rows.withColumn("nibrs_year", F.lit(with_rows[0]))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("nibrs_year").parquet(path))
    stale = (partition_years(spark, path) & set(years)) - set(with_rows)
    for year in sorted(stale):
        df.limit(0).drop("nibrs_year").write.mode("overwrite").parquet(f"{path.rstrip('/')}/nibrs_year={year}")

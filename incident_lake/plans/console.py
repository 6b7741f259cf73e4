"""The SQL console: run a user's query over the warehouse views, cap the rows, count them, export CSV.

Spark SQL is the dialect.  The cap is one outer ``limit`` on the user's plan,
so subqueries and their own limits are left as written.  A statement runs once: its
row count, the returned rows and the CSV come from the same run, also where it draws
random numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

MAX_ROWS = 5000


class QueryError(RuntimeError):
    """The console query could not be planned or run."""


@dataclass
class ConsoleResult:
    rows: DataFrame
    total_rows: int
    capped: bool
    csv_path: str | None


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Publish DataFrames as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def stored_result(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """At most ``max_rows`` rows of a result, stored, and the count of all its rows, from one run of the query.

    Every row is computed, so an error beyond the returned rows is found, and all are counted on the way.  Each
    task stores only its first ``max_rows``.
    """
    metrics = Observation()
    names = [f"c{i}" for i in range(len(df.columns))]  # results may repeat a name
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the task
    first = (df.toDF(*names).observe(metrics, F.count(F.lit(1)).alias("n"))
             .withColumn("place", place).where(F.col("place") < max_rows).drop("place"))
    return capped_result(checkpointed(first), max_rows).toDF(*df.columns), int(metrics.get["n"])


def capped_result(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` rows of a result; an existing smaller limit inside the query is kept."""
    return df.limit(max_rows)


def export_csv(df: DataFrame, path: str) -> str:
    """Write a result as CSV with a header; values are written exactly (no trimming, quotes doubled)."""
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def run_query(spark: SparkSession, sql: str, max_rows: int = MAX_ROWS, csv_path: str | None = None) -> ConsoleResult:
    """Run ``sql``; return the capped rows, the true row count and, if asked, the CSV export of the capped rows."""
    try:
        df = spark.sql(sql)
        rows, total = stored_result(df, max_rows)
        if csv_path is not None:
            export_csv(rows, csv_path)
    except Exception as exc:
        raise QueryError(f"{exc}\nStatement: {sql}") from exc
    return ConsoleResult(rows=rows, total_rows=total, capped=total > max_rows, csv_path=csv_path)


def run_statements(spark: SparkSession, statements: Sequence[str], folder: str,
                   max_rows: int = MAX_ROWS) -> list[ConsoleResult | QueryError]:
    """Run statements in order; one that fails yields its error and does not stop the others.

    The returned rows of statement ``n`` are exported as CSV to ``<folder>/statement-<n>``.
    """
    outcomes: list[ConsoleResult | QueryError] = []
    for n, sql in enumerate(statements, 1):
        try:
            outcomes.append(run_query(spark, sql, max_rows, f"{folder}/statement-{n}"))
        except QueryError as error:
            outcomes.append(error)
    return outcomes

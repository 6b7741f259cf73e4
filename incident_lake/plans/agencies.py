"""Agency directory refresh: choose responses, flatten, and upsert keyed on ORI.

The saved responses of a refresh are applied as one upsert of their end state
(``latest_listing``), which equals applying them one by one in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.directory import directory_rows, incremental_responses, latest_listing
from ..operators.tables import read_table, write_table
from ..sources.agencies import DIRECTORY_COLUMNS, agency_flatten, non_territory

# Responses fetched before this instant form the first round of the saved directory.
FIRST_ROUND_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def refreshed_rows(responses: DataFrame, existing: DataFrame | None, force: bool) -> DataFrame:
    """Directory rows that a refresh upserts: the end state of its responses, keyed on ORI.

    Incremental (``force=False``): responses of states that already have directory rows
    are skipped, as are later responses of a state once an earlier one listed it.
    Forced: every non-territory response.  Territories are always skipped.
    """
    candidates = non_territory(responses)
    flat = agency_flatten(candidates)
    if not force:
        chosen = incremental_responses(candidates, flat, existing).select("response_id")
        flat = flat.join(chosen, "response_id", "left_semi")
    return directory_rows(latest_listing(flat))


def refresh_agencies(spark: SparkSession, responses: DataFrame, directory_path: str, force: bool = False) -> DataFrame:
    """Upsert the chosen responses into the directory table at ``directory_path``; return the directory."""
    existing = read_table(spark, directory_path)
    batch = refreshed_rows(responses, existing, force)
    write_table(batch, directory_path, "upsert", "ori")
    return spark.read.parquet(directory_path).select(*DIRECTORY_COLUMNS)


def forced_directory(responses: DataFrame) -> DataFrame:
    """The directory a forced refresh into an empty table produces, without writing it."""
    return refreshed_rows(responses, None, force=True)


def first_round_split(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory rows of non-territory responses before and on-or-after the first-round cutoff."""
    flat = agency_flatten(non_territory(responses))
    cutoff = F.lit(FIRST_ROUND_CUTOFF).cast("timestamp")
    before = directory_rows(flat.where(F.col("retrieved_at") < cutoff))
    after = directory_rows(flat.where(F.col("retrieved_at") >= cutoff))
    return before, after

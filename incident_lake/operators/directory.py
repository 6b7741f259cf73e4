"""The agency directory: keyed upserts of flattened responses, loaded and pending states.

Applying responses one after another as upserts keyed on ``ori`` (delete every
row whose ori is in the batch, then add the batch) leaves, for each ori, exactly
the rows of the latest response that lists it.  ``latest_listing`` computes that
end state in one shuffle by ori instead of one write per response, so the
result does not depend on how many responses there are or the order they
arrive in.  Rows with a NULL ori never match a key, so all of them stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.agencies import DIRECTORY_COLUMNS, TERRITORIES


def _response_order():
    return F.struct(F.col("retrieved_at"), F.col("response_id"))


def latest_listing(flat: DataFrame) -> DataFrame:
    """For each ori, the rows of the latest response (by retrieved_at, then response_id) listing it.

    ``flat`` is ``agency_flatten`` output.  Keeps ``response_id``.
    """
    per_ori = Window.partitionBy("ori")
    keyed = flat.where(F.col("ori").isNotNull())
    newest = (keyed.withColumn("_newest", F.max(_response_order()).over(per_ori))
              .where(_response_order() == F.col("_newest")).drop("_newest"))
    return newest.unionByName(flat.where(F.col("ori").isNull()))


def loaded_states(directory: DataFrame) -> DataFrame:
    """Distinct non-NULL ``state_abbr`` values of the directory."""
    return directory.where(F.col("state_abbr").isNotNull()).select("state_abbr").distinct()


def pending_states(codes: DataFrame, directory: DataFrame | None, force: bool = False) -> DataFrame:
    """States a refresh must still fetch: every state label of the code lists, minus territories,
    minus the states already in the directory unless ``force``."""
    states = (codes.where(F.col("domain") == F.lit("state"))
              .select(F.col("label").alias("state_abbr")).distinct()
              .where(~F.col("state_abbr").isin(*TERRITORIES)))
    if force or directory is None:
        return states
    return states.join(loaded_states(directory), "state_abbr", "left_anti")


def incremental_responses(responses: DataFrame, flat: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Responses an incremental refresh applies, taken in time order per state.

    A response is skipped when its state already has directory rows: either in the
    existing ``directory`` or because an earlier applied response of the same state
    listed an agency of that state.  Territories are always skipped.
    """
    own_rows = (flat.join(responses.select("response_id", F.col("state_abbr").alias("_state")), "response_id")
                .groupBy("response_id")
                .agg(F.count_if(F.col("state_abbr") == F.col("_state")).alias("_own")))
    ordered = Window.partitionBy("state_abbr").orderBy("retrieved_at", "response_id").rowsBetween(
        Window.unboundedPreceding, -1)
    chosen = (responses.where(~F.col("state_abbr").isin(*TERRITORIES))
              .join(own_rows, "response_id", "left")
              .withColumn("_loaded_before", F.coalesce(F.sum(F.coalesce("_own", F.lit(0))).over(ordered), F.lit(0)))
              .where(F.col("_loaded_before") == 0)
              .drop("_own", "_loaded_before"))
    if directory is not None:
        chosen = chosen.join(loaded_states(directory), "state_abbr", "left_anti")
    return chosen


def directory_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows in directory shape (``response_id`` dropped)."""
    return flat.select(*DIRECTORY_COLUMNS)

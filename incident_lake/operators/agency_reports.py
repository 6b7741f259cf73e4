"""Reports on what agencies submit: segment mix, rejects, the constant panel and archive revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .audit import ledger_count_column
from .decode import rejected_lines, segment_code
from .enrich import with_offense_attributes
from .layouts import SEGMENTS

CHILD_CODES = ["02", "03", "04", "05", "06"]
# An agency identifier: two letters of the state, then seven letters or digits.
ORI_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{7}\z"


def agency_segment_mix(keyed: DataFrame) -> DataFrame:
    """Lines per segment for every agency and file year, and the child segments missing beside incidents.

    ``keyed`` holds ``(segment, nibrs_year, ori)`` of every routed line.
    """
    counts = keyed.groupBy(F.col("nibrs_year").cast("int").alias("nibrs_year"), "ori").agg(
        *[F.count_if(F.col("segment") == s.code).alias(ledger_count_column(s.code)) for s in SEGMENTS])
    missing = F.array_compact(F.array(*[F.when(F.col(ledger_count_column(code)) == 0, code) for code in CHILD_CODES]))
    return counts.withColumn("missing_segments", F.when(F.col(ledger_count_column("01")) > 0, missing)
                             .otherwise(F.array().cast("array<string>")))


def reject_reasons_by_agency(lines: DataFrame) -> DataFrame:
    """Rejected lines per file year, agency (NULL where the line names none), reason and the code found."""
    ori = F.substring("line", 5, 9)
    return (rejected_lines(lines)
            .groupBy(F.col("nibrs_year").cast("int").alias("nibrs_year"),
                     F.when(ori.rlike(ORI_PATTERN), ori).alias("ori"), "reason",
                     segment_code(F.col("line")).alias("found_code"))
            .agg(F.count(F.lit(1)).alias("rejected")))


def constant_panel_trend(std_administrative: DataFrame, std_offense: DataFrame, offenses: DataFrame,
                         years: list[int]) -> DataFrame:
    """Offenses per file year and category of the agencies that report incidents in each of ``years``.

    Every category of the panel has a row for every year.  There are at most 50 archive
    years, so the years of a category fit in one map.
    """
    panel = (std_administrative.select("ori", "nibrs_year").distinct()
             .groupBy("ori").agg(F.count(F.lit(1)).alias("_years")).where(F.col("_years") == len(years)).select("ori"))
    per_agency = (with_offense_attributes(std_offense.select("nibrs_year", "ori", "ucr_offense_code"), offenses,
                                          "ucr_offense_code", attributes=("category",))
                  .groupBy("nibrs_year", "ori", "category").agg(F.count(F.lit(1)).alias("_offenses"))
                  .join(panel, "ori", "left_semi"))
    per_category = (per_agency.groupBy("category", "nibrs_year")
                    .agg(F.sum("_offenses").alias("offenses"), F.count(F.lit(1)).alias("agencies"))
                    .groupBy("category")
                    .agg(F.map_from_entries(F.collect_list(F.struct("nibrs_year", F.struct("offenses", "agencies"))))
                         .alias("_by_year")))
    all_years = F.array(*[F.lit(y).cast("smallint") for y in years]).cast("array<smallint>")
    found = F.col("_by_year")[F.col("nibrs_year")]
    return per_category.select("category", "_by_year", F.explode(all_years).alias("nibrs_year")).select(
        "nibrs_year", "category", F.coalesce(found["offenses"], F.lit(0)).alias("offenses"),
        F.coalesce(found["agencies"], F.lit(0)).alias("agencies"))


def archive_revision_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents that a corrected archive adds, removes or changes, with their lines before and after.

    Both inputs hold decoded lines of incident segments.  Line texts are compared by their
    SHA-256 and by how often they occur; order does not matter.
    """
    def counted(lines: DataFrame, old: int, new: int) -> DataFrame:
        return lines.select(F.col("nibrs_year").cast("int").alias("nibrs_year"),
                            F.trim(F.substring("line", 5, 9)).alias("ori"),
                            F.trim(F.substring("line", 14, 12)).alias("incident_no"),
                            F.sha2(F.encode("line", "UTF-8"), 256).alias("_text"), F.lit(old).alias("_old"), F.lit(new).alias("_new"))

    key = ["nibrs_year", "ori", "incident_no"]
    per_text = (counted(before, 1, 0).unionByName(counted(after, 0, 1)).groupBy(*key, "_text")
                .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    return (per_text.groupBy(*key)
            .agg(F.sum("_old").alias("lines_before"), F.sum("_new").alias("lines_after"),
                 F.max(F.col("_old") != F.col("_new")).alias("_differs"))
            .where("_differs")
            .select(*key, F.when(F.col("lines_before") == 0, "added").when(F.col("lines_after") == 0, "removed")
                    .otherwise("changed").alias("change"), "lines_before", "lines_after"))


def agency_history(flat: DataFrame) -> DataFrame:
    """Every listing of the directory with the time from which and until which it was valid.

    ``flat`` holds the flattened responses.  A listing ends when a later response lists the same agency.
    """
    responses = flat.where(F.col("ori").isNotNull()).select("ori", "response_id", "retrieved_at").distinct()
    following = F.lead("retrieved_at").over(Window.partitionBy("ori").orderBy("retrieved_at", "response_id"))
    ends = responses.select("ori", "response_id", following.alias("valid_to"))
    listed = flat.withColumnRenamed("retrieved_at", "valid_from")
    return listed.join(ends, ["ori", "response_id"], "left").select(
        *[c for c in listed.columns if c not in ("response_id", "valid_from")], "valid_from", "valid_to")

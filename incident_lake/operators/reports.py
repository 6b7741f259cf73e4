"""Analytic reports over the standard views.

All reports aggregate with map-side combining before any shuffle, so a hot
agency (one ORI may hold a large share of all lines) only ever contributes
one partial row per task.  Joins happen after aggregation, between small
results, or against broadcast code lists.

An *incident* is a distinct ``(nibrs_year, ori, incident_no)`` of the
administrative view, so resubmitted lines count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .enrich import with_offense_attributes

INCIDENT_KEY = ["nibrs_year", "ori", "incident_no"]


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row; JSON leaves NULLs out, so they differ from empty text."""
    return F.sha2(F.to_json(F.struct(*df.columns)), 256)


def incidents(std_administrative: DataFrame, **columns: Column) -> DataFrame:
    """One row per incident with extra aggregate ``columns`` over its (possibly repeated) lines."""
    aggs = [c.alias(name) for name, c in columns.items()] or [F.count(F.lit(1)).alias("_lines")]
    return std_administrative.groupBy(*INCIDENT_KEY).agg(*aggs)


def offense_counts_by_category(std_offense: DataFrame, offenses: DataFrame) -> DataFrame:
    """Offenses and completed offenses per file year, state code and offense category."""
    enriched = with_offense_attributes(std_offense.select("nibrs_year", "state_code", "ucr_offense_code",
                                                          "attempted_or_completed"),
                                       offenses, "ucr_offense_code", attributes=("category",))
    return (enriched.groupBy("nibrs_year", "state_code", "category")
            .agg(F.count(F.lit(1)).alias("offenses"),
                 F.count_if(F.col("attempted_or_completed") == F.lit("C")).alias("completed")))


def incidents_by_agency_year(std_administrative: DataFrame, directory: DataFrame) -> DataFrame:
    """Incidents per agency and file year, named from the agency directory (smallest name per ORI)."""
    per_agency = (std_administrative.select(*INCIDENT_KEY).distinct()
                  .groupBy("nibrs_year", "ori").agg(F.count(F.lit(1)).alias("incidents")))
    names = directory.where(F.col("ori").isNotNull()).groupBy("ori").agg(F.min("agency_name").alias("agency_name"))
    return per_agency.join(names, "ori", "left").select("nibrs_year", "ori", "incidents", "agency_name")


def monthly_incident_trend(std_administrative: DataFrame) -> DataFrame:
    """Incidents per state code and calendar month of the incident date (earliest date among repeats)."""
    per_incident = std_administrative.groupBy(*INCIDENT_KEY, "state_code").agg(
        F.min("incident_date").alias("incident_date"))
    # An incident's lines share its state code (it is part of the line prefix); group by it too.
    dated = per_incident.where(F.col("incident_date").isNotNull())
    return (dated.groupBy("state_code", F.trunc("incident_date", "month").alias("incident_month"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def hour_of_day_profile(std_administrative: DataFrame) -> DataFrame:
    """Incidents per hour of day (smallest hour among repeats), NULL kept, with each hour's share."""
    per_incident = incidents(std_administrative, incident_hour=F.min("incident_hour"))
    counts = per_incident.groupBy("incident_hour").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.select("incident_hour", "incidents", (F.col("incidents") / total).alias("share"))


def age_band(age: Column) -> Column:
    """Age band of a two-character victim age code."""
    two_digits = age.rlike(r"\A[0-9]{2}\z")
    n = F.when(two_digits, age.cast("int"))
    return (F.when(age.isin("NN", "NB", "BB"), F.lit("0-17"))
            .when((n >= 1) & (n <= 17), F.lit("0-17"))
            .when((n >= 18) & (n <= 34), F.lit("18-34"))
            .when((n >= 35) & (n <= 64), F.lit("35-64"))
            .when((n >= 65) & (n <= 99), F.lit("65+"))
            .otherwise(F.lit("unknown")))


def victim_demographics(std_victim: DataFrame, offenses: DataFrame) -> DataFrame:
    """Person victims per offense category (first offense), sex and age band."""
    persons = std_victim.where(F.col("victim_type") == F.lit("I")).select(
        "victim_of_ucr_offense1", "victim_sex", age_band(F.col("victim_age")).alias("age_band"))
    enriched = with_offense_attributes(persons, offenses, "victim_of_ucr_offense1", attributes=("category",))
    return enriched.groupBy("category", "victim_sex", "age_band").agg(F.count(F.lit(1)).alias("victims"))


def victim_offender_relationships(std_victim: DataFrame, codes: DataFrame) -> DataFrame:
    """Victim-to-offender relationship pairs per relationship code, with the code's label."""
    relations = F.explode(F.array(*[F.col(f"victim_offender_relation{k}") for k in range(1, 11)]))
    pairs = (std_victim.select(relations.alias("relationship"))
             .where(F.col("relationship").isNotNull())
             .groupBy("relationship").agg(F.count(F.lit(1)).alias("pairs")))
    labels = codes.where(F.col("domain") == F.lit("relationship")).select(
        F.col("code").alias("relationship"), "label")
    return pairs.join(F.broadcast(labels), "relationship", "left").select("relationship", "label", "pairs")


def offender_profile(std_offender: DataFrame) -> DataFrame:
    """Known offenders (sequence above 0) per file year, sex and race, with their average known age."""
    known = std_offender.where(F.col("offender_seq_no") > 0)
    age = F.when(F.col("offender_age") != 0, F.col("offender_age"))
    return (known.groupBy("nibrs_year", "offender_sex", "offender_race")
            .agg(F.count(F.lit(1)).alias("offenders"), F.avg(age).alias("avg_age")))


def juvenile(age: Column) -> Column:
    """True for a two-digit age under 18, false for 18 or more, NULL otherwise."""
    return F.when(age.rlike(r"\A[0-9]{2}\z"), age.cast("int") < 18)


def arrests_by_offense_age(arrests: DataFrame) -> DataFrame:
    """Arrests per file year and offense, split into juvenile and adult arrestees (window arrestees excluded).

    ``arrests`` holds ``(nibrs_year, offense_code, arrestee_age)`` of every arrestee
    and stand-alone arrest row.
    """
    return (arrests.groupBy("nibrs_year", "offense_code", juvenile(F.col("arrestee_age")).alias("juvenile"))
            .agg(F.count(F.lit(1)).alias("arrests")))


def clearance_summary(clearances: DataFrame) -> DataFrame:
    """Exceptionally cleared incidents (smallest code among repeats) and window clearances per year and code.

    ``clearances`` holds ``(segment, nibrs_year, ori, incident_no, ex_cleared)`` of
    administrative ('01') and window clearance ('W1') rows.  A first aggregation keeps
    one row per incident for '01' (its smallest code) and one row per code for 'W1'
    (its row count); a second counts both per year and code, NULL codes included.
    Both are map-side combined, so neither a hot agency nor a hot code is skewed,
    and the two sources need no join.
    """
    is_admin = F.col("segment") == F.lit("01")
    first = clearances.groupBy(
        "nibrs_year", "segment", F.when(is_admin, F.col("ori")).alias("_ori"),
        F.when(is_admin, F.col("incident_no")).alias("_incident_no"),
        F.when(~is_admin, F.col("ex_cleared")).alias("_window_code")).agg(
        F.min(F.when(is_admin, F.col("ex_cleared"))).alias("_incident_code"), F.count(F.lit(1)).alias("_rows"))
    code = F.when(is_admin, F.col("_incident_code")).otherwise(F.col("_window_code"))
    return (first.groupBy("nibrs_year", code.alias("ex_cleared"))
            .agg(F.count_if(is_admin).alias("incidents"),
                 F.sum(F.when(~is_admin, F.col("_rows")).otherwise(F.lit(0))).alias("window_clearances"))
            .select("nibrs_year", "ex_cleared", F.col("incidents").cast("bigint"),
                    F.col("window_clearances").cast("bigint")))


def property_loss_summary(std_property: DataFrame) -> DataFrame:
    """Property records per file year, loss type and description: items, valued items, total value."""
    return (std_property.groupBy("nibrs_year", "property_loss_type", "property_descr")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count("property_value").alias("valued_items"),
                 F.sum(F.col("property_value").cast("bigint")).alias("total_value")))


def drug_seizures(std_property: DataFrame) -> DataFrame:
    """Seized drug slots (loss type 6) per drug type and unit, with total quantity (whole + thousandths)."""
    slots = F.explode(F.array(*[
        F.struct(F.col(f"suspected_drug{k}").alias("suspected_drug"),
                 F.col(f"suspected_drug{k}_qty_units").alias("units"),
                 (F.coalesce(F.col(f"suspected_drug{k}_qty").cast("double"), F.lit(0.0))
                  + F.coalesce(F.col(f"suspected_drug{k}_qty_thous").cast("double"), F.lit(0.0)) / 1000.0)
                 .alias("quantity"))
        for k in range(1, 4)]))
    seized = (std_property.where(F.col("property_loss_type") == F.lit("6"))
              .select(slots.alias("s")).select("s.*")
              .where(F.col("suspected_drug").isNotNull()))
    return (seized.groupBy("suspected_drug", "units")
            .agg(F.count(F.lit(1)).alias("seizures"), F.sum("quantity").alias("total_quantity")))


def weapon_use(std_offense: DataFrame, offenses: DataFrame) -> DataFrame:
    """Weapon or force uses per offense category, with how many were automatic."""
    slots = F.explode(F.array(*[
        F.struct(F.col(f"weapon_or_force_type{k}").alias("weapon_or_force_type"),
                 F.col(f"automatic_ind{k}").alias("automatic"))
        for k in range(1, 4)]))
    uses = (std_offense.select("ucr_offense_code", slots.alias("s"))
            .select("ucr_offense_code", "s.*").where(F.col("weapon_or_force_type").isNotNull()))
    enriched = with_offense_attributes(uses, offenses, "ucr_offense_code", attributes=("category",))
    return (enriched.groupBy("category", "weapon_or_force_type")
            .agg(F.count(F.lit(1)).alias("uses"), F.count_if(F.col("automatic")).alias("automatic")))


def bias_offenses(std_offense: DataFrame) -> DataFrame:
    """Offenses and incidents with a reported bias motivation (not '88') per year, state and motivation."""
    biased = std_offense.where(F.col("bias_motivation").isNotNull() & (F.col("bias_motivation") != F.lit("88")))
    return (biased.groupBy("nibrs_year", "state_code", "bias_motivation")
            .agg(F.count(F.lit(1)).alias("offenses"),
                 F.count_distinct(F.struct("ori", "incident_no")).alias("incidents")))


def late_reports(std_administrative: DataFrame) -> DataFrame:
    """Per file year: dated incidents, those dated before the file year, their share and the oldest date."""
    dated = (incidents(std_administrative, incident_date=F.min("incident_date"))
             .where(F.col("incident_date").isNotNull()))
    late = F.year("incident_date") < F.col("nibrs_year")
    return (dated.groupBy("nibrs_year")
            .agg(F.count(F.lit(1)).alias("dated"), F.count_if(late).alias("late"),
                 F.min("incident_date").alias("oldest_date"))
            .select("nibrs_year", "dated", "late", (F.col("late") / F.col("dated")).alias("late_share"),
                    "oldest_date"))


def orphan_children(keyed: DataFrame, child_codes: list[str]) -> DataFrame:
    """Child rows whose (nibrs_year, ori, incident_no) has no administrative row, per segment and year.

    ``keyed`` holds ``(segment, nibrs_year, ori, incident_no)`` of administrative
    ('01') and child rows, repeats kept.  One aggregation by incident counts its
    administrative rows and its rows per child segment (map-side combined, so a hot
    agency or incident is no bigger than its partial rows); incidents without an
    administrative row contribute their child counts.  No join, one shuffle.
    """
    seg = F.col("segment")
    per_incident = keyed.groupBy(*INCIDENT_KEY).agg(
        F.count_if(seg == F.lit("01")).alias("_admin"),
        *[F.count_if(seg == F.lit(code)).alias(code) for code in child_codes])
    orphaned = (per_incident.where(F.col("_admin") == 0)
                .unpivot(INCIDENT_KEY, child_codes, "segment", "_rows")
                .where(F.col("_rows") > 0))
    return (orphaned.groupBy("segment", "nibrs_year")
            .agg(F.sum("_rows").cast("bigint").alias("orphans"), F.count(F.lit(1)).alias("incidents")))


def orphan_children_by_bucket(std_administrative: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """The same rows as ``orphan_children``, for views stored in buckets by incident; ``children`` by segment code.

    Each child view is compared with the administrative rows of its own bucket, so no row is shuffled by incident.
    """
    known = std_administrative.select(*INCIDENT_KEY)
    orphaned = [view.join(known, INCIDENT_KEY, "left_anti").groupBy(*INCIDENT_KEY).agg(F.count(F.lit(1)).alias("_rows"))
                .groupBy("nibrs_year").agg(F.sum("_rows").alias("orphans"), F.count(F.lit(1)).alias("incidents"))
                .select(F.lit(code).alias("segment"), "nibrs_year", "orphans", "incidents") for code, view in children.items()]
    return reduce(DataFrame.unionByName, orphaned)


def incident_completeness(rows: DataFrame) -> DataFrame:
    """Per file year: incidents whose declared offense, victim or offender totals differ from the rows present.

    ``rows`` holds ``(segment, nibrs_year, ori, incident_no, digest, declared)``: child rows with a digest of their
    content, administrative rows with the declared totals.  Repeats collapse first; an incident with several
    different declarations counts once for each.  A NULL declared total is a mismatch.
    """
    seg = F.col("segment")
    present = {"offenses": "02", "victims": "04", "offenders": "05"}
    per_incident = rows.distinct().groupBy(*INCIDENT_KEY).agg(
        F.collect_list("declared").alias("declarations"),
        *[F.count_if(seg == code).alias(name) for name, code in present.items()])
    declared = per_incident.withColumn("declared", F.explode("declarations"))

    def mismatch(name: str) -> Column:
        total = F.col(f"declared.total_{name}")
        return F.count_if(total.isNull() | (total != F.col(name)))

    return declared.groupBy("nibrs_year").agg(
        F.count(F.lit(1)).alias("incidents"), mismatch("offenses").alias("offense_mismatch"),
        mismatch("victims").alias("victim_mismatch"), mismatch("offenders").alias("offender_mismatch"))


def agency_reporting_coverage(std_batch_header: DataFrame) -> DataFrame:
    """Per file year and state: reporting agencies, full-year reporters and average months reported."""
    agency_years = (std_batch_header.where(F.col("ori").isNotNull())
                    .groupBy("nibrs_year", "ori", "state_abbr")
                    .agg(F.max("months_reported").alias("months")))
    return (agency_years.groupBy("nibrs_year", "state_abbr")
            .agg(F.count(F.lit(1)).alias("agencies"),
                 F.count_if(F.col("months") == 12).alias("full_year"),
                 F.avg("months").alias("avg_months")))


def agency_directory_match(std_administrative: DataFrame, directory: DataFrame) -> DataFrame:
    """Every ORI with incidents or a directory row: its incidents over all years and whether it is listed."""
    per_ori = (std_administrative.select(*INCIDENT_KEY).distinct()
               .groupBy("ori").agg(F.count(F.lit(1)).alias("incidents")))
    listed = directory.where(F.col("ori").isNotNull()).select("ori").distinct().withColumn("_listed", F.lit(True))
    joined = per_ori.join(listed, "ori", "full")
    return joined.select("ori", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                         F.coalesce("_listed", F.lit(False)).alias("in_directory"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines occurring two or more times in one archive's data member.

    Lines are told apart by the SHA-256 of their text, so the shuffle carries a digest for
    each line and not the line itself.  Equal lines have the same segment; as a key it needs
    no text in the running aggregates, so these need no sort.
    """
    text = F.unhex(F.sha2(F.encode("line", "UTF-8"), 256))
    return (lines.groupBy("nibrs_year", "source_file", F.substring("line", 1, 2).alias("segment"), text.alias("_text"))
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), "source_file", "first_line_no", "segment",
                    "copies"))


def top_agencies_by_incidents(std_administrative: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` agencies with the most incidents in each file year (ties by ORI)."""
    per_agency = (std_administrative.select(*INCIDENT_KEY).distinct()
                  .groupBy("nibrs_year", "ori").agg(F.count(F.lit(1)).alias("incidents")))
    ranking = Window.partitionBy("nibrs_year").orderBy(F.col("incidents").desc(), F.col("ori").asc())
    return (per_agency.withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= top_n)
            .select("nibrs_year", F.col("rank").cast("int").alias("rank"), "ori", "incidents"))


def offense_rate_per_100k(std_offense: DataFrame, std_batch_header: DataFrame) -> DataFrame:
    """Offenses per 100,000 residents per agency and year (population: largest county-1 current population)."""
    offenses = std_offense.groupBy("nibrs_year", "ori").agg(F.count(F.lit(1)).alias("offenses"))
    population = (std_batch_header.groupBy("nibrs_year", "ori")
                  .agg(F.max("county1_curr_pop").alias("population"))
                  .where(F.col("population").isNotNull()))
    return (offenses.join(population, ["nibrs_year", "ori"], "inner")
            .select("nibrs_year", "ori", "offenses", "population",
                    (F.col("offenses") * 100000.0 / F.col("population")).alias("rate")))


def year_over_year_change(counts: DataFrame) -> DataFrame:
    """Offense counts beside those of the previous file year of the same state and category."""
    in_order = Window.partitionBy("state_code", "category").orderBy("nibrs_year")
    follows = F.lag("nibrs_year").over(in_order) == F.col("nibrs_year") - 1
    return (counts.withColumn("prev_offenses", F.when(follows, F.lag("offenses").over(in_order)))
            .select("nibrs_year", "state_code", "category", "offenses", "prev_offenses",
                    (F.col("offenses") - F.col("prev_offenses")).alias("change")))


def location_offense_matrix(std_offense: DataFrame, offenses: DataFrame) -> DataFrame:
    """Offenses per location type and category, with each category's share within its location."""
    enriched = with_offense_attributes(std_offense.select("location_type", "ucr_offense_code"), offenses,
                                       "ucr_offense_code", attributes=("category",))
    counts = enriched.groupBy("location_type", "category").agg(F.count(F.lit(1)).alias("offenses"))
    per_location = F.sum("offenses").over(Window.partitionBy("location_type"))
    return counts.select("location_type", "category", "offenses", (F.col("offenses") / per_location).alias("share"))


def window_offense_mix(codes: DataFrame) -> DataFrame:
    """Offense codes carried by the window segments, per segment and code.

    ``codes`` holds ``(segment, offense_codes)``: one row per window line with its
    ten cleaned offense-code columns as an array.  Every non-NULL code counts.
    """
    return (codes.select("segment", F.explode("offense_codes").alias("offense_code"))
            .where(F.col("offense_code").isNotNull())
            .groupBy("segment", "offense_code").agg(F.count(F.lit(1)).alias("codes")))


def header_forms_audit(headers: DataFrame) -> DataFrame:
    """Per file year, how agencies sent batch headers: one line, parts, both, parts without B1, repeated BH.

    ``headers`` holds ``(segment, nibrs_year, ori)`` of every BH, B1, B2 and B3 line,
    the ORI trimmed; all four forms come from one pass over the lines.
    """
    per_agency = headers.groupBy("nibrs_year", "ori").agg(
        F.count_if(F.col("segment") == "BH").alias("bh"),
        F.count_if(F.col("segment") == "B1").alias("b1"),
        F.count_if(F.col("segment").isin("B2", "B3")).alias("b23"))
    has_bh = F.col("bh") > 0
    has_parts = (F.col("b1") + F.col("b23")) > 0
    return (per_agency.groupBy("nibrs_year")
            .agg(F.count(F.lit(1)).alias("agency_years"),
                 F.count_if(has_bh & ~has_parts).alias("bh_only"),
                 F.count_if(has_parts & ~has_bh).alias("parts_only"),
                 F.count_if(has_bh & has_parts).alias("both_forms"),
                 F.count_if((F.col("b23") > 0) & (F.col("b1") == 0)).alias("missing_b1"),
                 F.count_if(F.col("bh") >= 2).alias("repeated_bh"))
            .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), "agency_years", "bh_only", "parts_only",
                    "both_forms", "missing_b1", "repeated_bh"))

"""Reports that follow an incident through its records: extract, clearances, arrests, recovered property.

Lines of one incident may be sent again, in the same archive or a later one.  Where a
report counts identical rows once, rows are told apart by a digest of the whole cleaned
row, so only the digest and the needed columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .enrich import with_offense_attributes
from .reports import INCIDENT_KEY, row_digest

STOLEN = "7"
RECOVERED = "5"
# Codes of an exceptional clearance; 'N' stands for none.
EXCEPTIONAL_CODES = ("A", "B", "C", "D", "E")


def distinct_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """The given ``columns`` of each distinct whole row of ``df``."""
    return (df.select(row_digest(df).alias("_digest"), *[c.alias(name) for name, c in columns.items()])
            .distinct().drop("_digest"))


#: What ``incident_extract`` takes from each view.
EXTRACT_COLUMNS = {
    "std_administrative": ["state_code", "incident_date", "incident_hour", "ex_cleared"], "std_offense": ["ucr_offense_code"],
    "std_victim": [], "std_offender": ["offender_seq_no"], "std_arrestee": [], "std_property": ["property_loss_type", "property_value"]}

#: The views of which it counts or sums rows.  Equal rows of the others change nothing, so they need no digest.
EXTRACT_COUNTED = ("std_victim", "std_offender", "std_arrestee", "std_property")


def incident_extract(rows: DataFrame) -> DataFrame:
    """One row per incident with its offense codes, the numbers of people in it and the stolen value.

    ``rows`` are those of ``rows_of_views`` for ``EXTRACT_COLUMNS``, with a digest for ``EXTRACT_COUNTED``.  Identical rows are dropped,
    and one grouping by incident builds the row: no join.  Incidents without an administrative row are left out.
    """
    seg = F.col("segment")
    stolen = (seg == "03") & (F.col("property_loss_type") == STOLEN)
    counted = rows.where(~seg.isin("03", "05") | stolen | ((seg == "05") & (F.col("offender_seq_no") > 0))).distinct()
    return (counted.groupBy(*INCIDENT_KEY)
            .agg(F.count_if(seg == "01").alias("_incident"),
                 *[F.min(name).alias(name) for name in EXTRACT_COLUMNS["std_administrative"]],
                 F.sort_array(F.collect_set("ucr_offense_code")).alias("offense_codes"),
                 F.count_if(seg == "04").alias("victims"), F.count_if(seg == "05").alias("offenders"),
                 F.count_if(seg == "06").alias("arrestees"),
                 F.sum(F.col("property_value").cast("bigint")).alias("stolen_value"))
            .where(F.col("_incident") > 0).drop("_incident"))


def incident_extract_by_bucket(std_administrative: DataFrame, std_offense: DataFrame, std_victim: DataFrame,
                               std_offender: DataFrame, std_arrestee: DataFrame, std_property: DataFrame) -> DataFrame:
    """The same rows as ``incident_extract``, for views stored in buckets by incident.

    Each view is grouped where it lies and the groups are joined bucket by bucket, so no row is shuffled.
    """
    def people(view: DataFrame, name: str) -> DataFrame:
        return distinct_rows(view, **{c: F.col(c) for c in INCIDENT_KEY}).groupBy(*INCIDENT_KEY).agg(F.count(F.lit(1)).alias(name))

    names = ("state_code", "incident_date", "incident_hour", "ex_cleared")
    stolen = distinct_rows(std_property.where(F.col("property_loss_type") == STOLEN), **{c: F.col(c) for c in INCIDENT_KEY},
                           _value=F.col("property_value").cast("bigint"))
    out = std_administrative.groupBy(*INCIDENT_KEY).agg(*[F.min(name).alias(name) for name in names])
    parts = [std_offense.groupBy(*INCIDENT_KEY).agg(F.sort_array(F.collect_set("ucr_offense_code")).alias("offense_codes")),
             people(std_victim, "victims"), people(std_offender.where(F.col("offender_seq_no") > 0), "offenders"),
             people(std_arrestee, "arrestees"), stolen.groupBy(*INCIDENT_KEY).agg(F.sum("_value").alias("stolen_value"))]
    for part in parts:
        out = out.join(part, INCIDENT_KEY, "left")
    counts = ["victims", "offenders", "arrestees"]
    return out.select(*INCIDENT_KEY, *names, F.coalesce("offense_codes", F.array().cast("array<string>")).alias("offense_codes"),
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "stolen_value")


def arrest_lag_days(std_arrestee: DataFrame, std_administrative: DataFrame) -> DataFrame:
    """Days from incident to arrest per file year and arrest offense: extremes, median and 90th percentile.

    The incident date is the earliest of the incident's administrative rows.  Percentiles are exact:
    the smallest lag that at least that share of the dated arrests do not exceed.
    """
    dates = std_administrative.groupBy(*INCIDENT_KEY).agg(F.min("incident_date").alias("_incident_date"))
    arrests = (std_arrestee.groupBy(*INCIDENT_KEY, F.col("ucr_arrest_offense_code").alias("offense_code"), "arrest_date")
               .agg(F.count(F.lit(1)).alias("_rows")))
    group = ["nibrs_year", "offense_code"]
    lags = (arrests.join(dates, INCIDENT_KEY, "left")
            .groupBy(*group, F.date_diff("arrest_date", "_incident_date").alias("_lag"))
            .agg(F.sum("_rows").alias("_rows")))
    dated = F.when(F.col("_lag").isNotNull(), F.col("_rows")).otherwise(0)
    up_to = Window.partitionBy(*group).orderBy(F.col("_lag").asc_nulls_first())
    ranked = lags.select(*group, "_lag", "_rows", dated.alias("_dated"), F.sum(dated).over(up_to).alias("_up_to"),
                         F.sum(dated).over(Window.partitionBy(*group)).alias("_all"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("_lag")))

    return ranked.groupBy(*group).agg(
        F.sum("_rows").alias("arrests"), F.sum(F.col("_rows") - F.col("_dated")).alias("undated"),
        F.min("_lag").alias("min_days"), percentile(50).alias("median_days"), percentile(90).alias("p90_days"),
        F.max("_lag").alias("max_days"))


def victim_injury_profile(std_victim: DataFrame, offenses: DataFrame, codes: DataFrame) -> DataFrame:
    """Person victims per offense category and injury type; one victim counts once in each of its pairs.

    Victims are first counted per combination of codes, of which there are few, so the
    pairs are made from combinations, not from victims.
    """
    def distinct_codes(pattern: str, n: int) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(F.array(*[pattern.format(k) for k in range(1, n + 1)]))))

    combinations = (std_victim.where(F.col("victim_type") == "I")
                    .groupBy(distinct_codes("victim_of_ucr_offense{}", 10).alias("_offenses"),
                             distinct_codes("victim_injury{}_type", 5).alias("_injuries"))
                    .agg(F.count(F.lit(1)).alias("_victims")))
    per_offense = combinations.select("*", F.explode_outer("_offenses").alias("_offense"))
    per_category = (with_offense_attributes(per_offense, offenses, "_offense", attributes=("category",))
                    .select("_offenses", "_injuries", "_victims", "category").distinct())
    pairs = (per_category.select("category", F.explode_outer("_injuries").alias("injury"), "_victims")
             .groupBy("category", "injury").agg(F.sum("_victims").alias("victims")))
    labels = codes.where(F.col("domain") == "injury").select(F.col("code").alias("injury"),
                                                             F.col("label").alias("injury_label"))
    return pairs.join(labels, "injury", "left").select("category", "injury", "injury_label", "victims")


#: What ``clearance_rates`` takes from each view.
CLEARANCE_COLUMNS = {"std_administrative": ["ex_cleared"], "std_offense": ["ucr_offense_code"], "std_arrestee": [],
                     "std_window_arrestee": [], "std_window_ex_clear": ["ex_cleared"]}


def clearance_rates(rows: DataFrame, offenses: DataFrame) -> DataFrame:
    """Share of incidents cleared by arrest or exceptional means per file year and offense category.

    ``rows`` are those of ``rows_of_views`` for ``CLEARANCE_COLUMNS``.  Window records report a clearance in the
    same or a later file year, so the latest such year per incident decides.  An incident cleared both ways counts
    as an arrest.
    """
    seg = F.col("segment")
    exceptional = F.coalesce(F.col("ex_cleared").isin(*EXCEPTIONAL_CODES), F.lit(False))
    per_year = (with_offense_attributes(rows, offenses, "ucr_offense_code", attributes=("category",))
                .groupBy(*INCIDENT_KEY)
                .agg(F.max(seg == "01").alias("_incident"), F.max(seg == "06").alias("_arrest"),
                     F.max((seg == "01") & exceptional).alias("_exceptional"),
                     F.collect_set(F.when(seg == "02", F.struct("category"))).alias("_categories"),
                     F.max(seg == "W6").alias("_late_arrest"), F.max((seg == "W1") & exceptional).alias("_late_exceptional")))
    every_year = Window.partitionBy("ori", "incident_no")

    def reported(late: str) -> Column:
        return F.coalesce(F.max(F.when(F.col(late), F.col("nibrs_year"))).over(every_year) >= F.col("nibrs_year"), F.lit(False))

    arrest, exceptional = F.col("_arrest"), F.col("_exceptional")
    cleared = (per_year.select("nibrs_year", "_incident", "_categories", (arrest | reported("_late_arrest")).alias("_arrest"),
                               (exceptional | reported("_late_exceptional")).alias("_exceptional"))
               .where("_incident")
               .select("nibrs_year", F.explode_outer("_categories").alias("_category"), "_arrest",
                       (~arrest & exceptional).alias("_exceptional")))
    return (cleared.groupBy("nibrs_year", F.col("_category.category").alias("category"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if("_arrest").alias("by_arrest"),
                 F.count_if("_exceptional").alias("exceptional"))
            .withColumn("clearance_rate", (F.col("by_arrest") + F.col("exceptional")) / F.col("incidents")))


#: What ``property_recovery_rate`` takes from each view.
RECOVERY_COLUMNS = dict.fromkeys(("std_property", "std_window_property"), ["property_loss_type", "property_descr", "property_value"])


def property_recovery_rate(rows: DataFrame) -> DataFrame:
    """Stolen value per file year and property description, and the share of it recovered then or later.

    ``rows`` are those of ``rows_of_views`` for ``RECOVERY_COLUMNS``, with a digest.  A recovered item counts for a
    stolen one of the same incident and description.  Items recovered later arrive as window records, in the same
    or a later file year.
    """
    loss, window = F.col("property_loss_type"), F.col("segment") == "W3"
    value = F.coalesce(F.col("property_value").cast("bigint"), F.lit(0))
    item = ["ori", "incident_no", "property_descr"]
    # At most three entries per item and file year: stolen, recovered, recovered later.
    entries = (rows.where((loss == RECOVERED) | (~window & (loss == STOLEN))).distinct()
               .groupBy(*item, "nibrs_year", (loss == STOLEN).alias("stolen"), window.alias("late")).agg(F.sum(value).alias("value"))
               .groupBy(*item).agg(F.collect_list(F.struct("nibrs_year", "stolen", "late", "value")).alias("entries")))
    stolen = entries.select("property_descr", "entries", F.explode("entries").alias("own")).where("own.stolen")
    recovered = F.expr("""aggregate(filter(entries, e -> not e.stolen and
        (e.nibrs_year = own.nibrs_year or (e.late and e.nibrs_year > own.nibrs_year))), 0L, (total, e) -> total + e.value)""")
    if_described = F.when(F.col("property_descr").isNotNull(), recovered).otherwise(0)
    totals = stolen.groupBy(F.col("own.nibrs_year").alias("nibrs_year"), "property_descr").agg(
        F.sum("own.value").alias("stolen_value"), F.sum(if_described).alias("recovered_value"))
    return totals.withColumn("recovered_share",
                             F.when(F.col("stolen_value") != 0, F.col("recovered_value") / F.col("stolen_value")))

"""The batch-header view: one typed row per agency-year header.

Agencies submit their yearly header either as one BH line or as three part
lines (B1 identity, B2 populations 1-4, B3 population 5 and monthly flags).
The view deduplicates each form per (file year, ORI), reassembles the parts
with full outer joins on coalesced keys, stacks both forms and types the
result.  An agency-year present in both forms appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import clean
from .decode import cut_field, decode_segment, raw_to_line, segment_code
from .layouts import BY_CODE, HEADER, HEADER_P1_BODY, HEADER_P2_BODY, HEADER_P3_BODY, MONTH_FLAGS, PREFIX

KEYS = ["nibrs_year", "ori"]


def header_dedup(raw: DataFrame, code: str) -> DataFrame:
    """One whole row per untrimmed (nibrs_year, ori); the survivor is the smallest line, so reruns agree."""
    seg = BY_CODE[code]
    pick = Window.partitionBy(*KEYS).orderBy(raw_to_line(seg))
    return raw.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") == 1).drop("_pick")


def header_assemble(p1: DataFrame, p2: DataFrame, p3: DataFrame) -> DataFrame:
    """Rebuild BH-shaped rows from deduplicated B1, B2 and B3 rows.

    Full outer joins on (nibrs_year, ori) keep parts whose siblings are missing; the
    keys, state code and incident number are coalesced across the parts, so a B2+B3
    pair without B1 still carries its agency and year.
    """
    def part(df: DataFrame, tag: str, body) -> DataFrame:
        return df.select(*KEYS, F.col("state_code").alias(f"_sc{tag}"), F.col("incident_no").alias(f"_in{tag}"),
                         *[f.name for f in body])

    joined = (part(p1, "1", HEADER_P1_BODY)
              .join(part(p2, "2", HEADER_P2_BODY), KEYS, "full")
              .join(part(p3, "3", HEADER_P3_BODY), KEYS, "full"))
    return joined.select(
        F.col("nibrs_year"), F.lit("BH").alias("segment"),
        F.coalesce("_sc1", "_sc2", "_sc3").alias("state_code"), F.col("ori"),
        F.coalesce("_in1", "_in2", "_in3").alias("incident_no"),
        *[F.col(f.name) for f in HEADER_P1_BODY + HEADER_P2_BODY + HEADER_P3_BODY])


def header_union(assembled: DataFrame, single: DataFrame) -> DataFrame:
    """Stack reassembled and single-line headers (UNION ALL, by column name)."""
    cols = ["nibrs_year"] + [f.name for f in HEADER]
    return assembled.select(*cols).unionByName(single.select(*cols))


def _renamed(name: str) -> str:
    if name == "ori_nibrs":
        return "ori_started_nibrs"
    if name.startswith("city") and name[4:5].isdigit():
        return "county" + name[4:]
    if name.startswith("cnty") and name.endswith("_fips"):
        return "county" + name[4:]
    return name


def _typed(name: str):
    c = F.col(name)
    if name in ("segment", "state_code", "ori", "state_abbr", "pop_group", "division", "fbi_field_office"):
        return clean.clean_trim(c)
    if name == "incident_no" or name.endswith(("_code_ucr", "_msa_code")):
        return clean.clean_text(c)
    if name in ("ori_added", "inactive_date"):
        return clean.clean_date(c)
    if name == "ori_nibrs":
        return clean.clean_date(c, min_year=1900)
    if name == "city":
        return clean.clean_text(c, upper=True)
    if name == "region":
        return clean.clean_code(c, "*")
    if name == "core_city":
        return clean.clean_yes_no(c)
    if name.endswith(("_curr_pop", "_last_pop")):
        return clean.clean_population(c)
    if name == "ind_1_6_12":
        return clean.clean_default_zero(c)
    if name in ("months_reported", "master_year"):
        return clean.clean_integer(c, "smallint")
    if name in MONTH_FLAGS:
        return clean.clean_month_flag(c)
    return clean.clean_code(c)


def std_batch_header_from_raw(bh: DataFrame, b1: DataFrame, b2: DataFrame, b3: DataFrame) -> DataFrame:
    """The 83-column typed header view from the four raw header tables, ordered by year then agency.

    For stored raw tables: deduplicates each form, full outer joins the parts and
    stacks both forms.
    """
    stacked = header_union(
        header_assemble(header_dedup(b1, "B1"), header_dedup(b2, "B2"), header_dedup(b3, "B3")),
        header_dedup(bh, "BH"))
    typed = stacked.select(F.col("nibrs_year").cast("smallint").alias("nibrs_year"),
                           *[_typed(f.name).alias(_renamed(f.name)) for f in HEADER])
    return typed.orderBy(F.col("nibrs_year").asc_nulls_last(), F.col("ori").asc_nulls_last())


HEADER_CODES = ("BH", "B1", "B2", "B3")


def _fields(line, code: str, names=None) -> dict:
    """Raw fields of one header form cut from ``line`` (NULL when the line is NULL)."""
    return {f.name: cut_field(line, f) for f in BY_CODE[code].layout if names is None or f.name in names}


def std_batch_header(lines: DataFrame) -> DataFrame:
    """The typed header view from decoded lines ``(nibrs_year, line)``, in one pass.

    One aggregation by (file year, untrimmed ORI) keeps the smallest line of each
    form, which is the deduplicated row of that form (a row is its line's fields).
    Each group then yields the reassembled B1+B2+B3 row when any part is present
    and the single-line row when a BH line is: the same rows as deduplicating each
    form, full outer joining the parts and stacking both forms, without a scan,
    window or join per form.  Header lines are one or two per agency-year, so the
    aggregate and the final sort are small.
    """
    line = F.col("line")
    ori = next(f for f in PREFIX if f.name == "ori")
    headers = (lines.where(segment_code(line).isin(*HEADER_CODES))
               .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), cut_field(line, ori).alias("_ori"),
                       segment_code(line).alias("_form"), line))
    forms = headers.groupBy("nibrs_year", "_ori").agg(
        *[F.min(F.when(F.col("_form") == F.lit(code), line)).alias(f"_{code}") for code in HEADER_CODES])

    b1, b2, b3, bh = (F.col(f"_{code}") for code in ("B1", "B2", "B3", "BH"))
    parts = [_fields(b, code) for b, code in ((b1, "B1"), (b2, "B2"), (b3, "B3"))]
    assembled = {"nibrs_year": F.col("nibrs_year"), "segment": F.lit("BH"),
                 "state_code": F.coalesce(*[p["state_code"] for p in parts]), "ori": F.col("_ori"),
                 "incident_no": F.coalesce(*[p["incident_no"] for p in parts])}
    for body, p in zip((HEADER_P1_BODY, HEADER_P2_BODY, HEADER_P3_BODY), parts):
        assembled.update({f.name: p[f.name] for f in body})
    single = {"nibrs_year": F.col("nibrs_year"), **_fields(bh, "BH")}
    cols = ["nibrs_year"] + [f.name for f in HEADER]

    def row(values: dict):
        return F.struct(*[values[c].alias(c) for c in cols])

    has_parts = b1.isNotNull() | b2.isNotNull() | b3.isNotNull()
    rows = forms.select(F.explode(F.array(F.when(has_parts, row(assembled)), F.when(bh.isNotNull(), row(single))))
                        .alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")
    typed = rows.select(F.col("nibrs_year").cast("smallint").alias("nibrs_year"),
                        *[_typed(f.name).alias(_renamed(f.name)) for f in HEADER])
    return typed.orderBy(F.col("nibrs_year").asc_nulls_last(), F.col("ori").asc_nulls_last())


def std_batch_header_columns() -> list[str]:
    return ["nibrs_year"] + [_renamed(f.name) for f in HEADER]

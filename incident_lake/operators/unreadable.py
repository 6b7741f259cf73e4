"""Dates and numbers that the standard views turn into NULL or fail on, with their line, field and value.

The views cast numbers strictly, so one bad number stops a job that reads its column.  This list finds such values
beforehand, in one pass over the lines and without stopping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clean import CODE_WHITESPACE, clean_date
from .decode import segment_code
from .layouts import BY_CODE, Field
from .standard import DATE, INT, SMALLINT, STANDARD_VIEWS, repaired_line, view_fields

BAD_DATE, BAD_NUMBER = "bad_date", "bad_number"

#: Header fields that hold dates and numbers; population fields end in one of ``POPULATIONS``.
HEADER_RULES = {"ori_added": DATE, "ori_nibrs": ("date", 1900), "inactive_date": DATE, "ind_1_6_12": SMALLINT,
                "months_reported": SMALLINT, "master_year": SMALLINT}
POPULATIONS = ("_curr_pop", "_last_pop")


def typed_fields(code: str) -> list[tuple[Field, tuple]]:
    """The date and number fields of a record type, each with its cleaning rule."""
    view = next((v for v, spec in STANDARD_VIEWS.items() if spec["code"] == code), None)
    if view:
        fields = view_fields(view)
    else:
        fields = [(f, INT if f.name.endswith(POPULATIONS) else HEADER_RULES.get(f.name)) for f in BY_CODE[code].layout]
    return [(f, rule) for f, rule in fields if rule and rule[0] in ("date", "int")]


def _problem(value: Column, rule: tuple) -> Column:
    """Why a field's value is unreadable; NULL if it is fine or blank."""
    bare = F.translate(value, CODE_WHITESPACE, "")
    if rule[0] == "date":
        return F.when((bare != "") & clean_date(value, rule[1]).isNull(), BAD_DATE)
    number = F.translate(bare, rule[2], "") if rule[2] else bare
    return F.when((bare != "") & ~number.rlike(r"\A[+-]?[0-9]+\z"), BAD_NUMBER)


def unreadable_values(lines: DataFrame) -> DataFrame:
    """``(nibrs_year, source_file, line_no, segment, field, value, reason)`` of every unreadable date and number.

    ``lines`` are decoded lines.  Fields are cut as for the standard views, at nominal width and after the repair
    of misaligned arrestee lines; ``value`` is the field as cut.  Blank fields are fine.
    """
    code, line = segment_code(F.col("line")), F.col("line")
    cases = []
    for segment in BY_CODE:
        repair = any(spec["code"] == segment and spec.get("repair") for spec in STANDARD_VIEWS.values())
        source = repaired_line(F.col("nibrs_year"), line) if repair else line
        found = []
        for f, rule in typed_fields(segment):
            value = F.substring(source, f.start, f.width)
            found.append(F.struct(F.lit(f.name).alias("field"), value.alias("value"), _problem(value, rule).alias("reason")))
        if found:
            cases.append((segment, F.array(*found)))
    values = reduce(lambda chain, case: chain.when(code == case[0], case[1]), cases[1:], F.when(code == cases[0][0], cases[0][1]))
    return (lines.where(code.isin(*[segment for segment, _ in cases]))
            .select("nibrs_year", "source_file", "line_no", code.alias("segment"), F.explode(values).alias("v"))
            .where("v.reason is not null").select("nibrs_year", "source_file", "line_no", "segment", "v.*"))

"""The typed standard views of the ten incident record types.

Each view is one projection over lines ``(nibrs_year, line)`` of its segment:
optional repair of misaligned rows, a cut at nominal widths, and a cleaning
rule per column.  No view shuffles; all of them stay inside one code-generated
stage.  The batch-header view lives in ``headers``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean
from .decode import raw_to_line, segment_code
from .layouts import ARREST_REALIGNED, BY_CODE, Field

# Rules, by name: ("trim",), ("code", junk), ("date", min_year), ("int", type, junk), ("marker",)
TRIM = ("trim",)
CODE = ("code", "")
DATE = ("date", 1991)
SMALLINT = ("int", "smallint", "")
INT = ("int", "int", "")
MARKER = ("marker",)

_SHARED = {"segment": TRIM, "state_code": TRIM, "ori": TRIM, "incident_no": TRIM}

# Per view: segment code, column rules that differ from the code rule, and the output column order
# when it differs from the layout.
STANDARD_VIEWS: dict[str, dict] = {
    "std_administrative": {
        "code": "01",
        "rules": {"incident_date": DATE, "incident_hour": ("int", "smallint", "-"),
                  "total_offenses": SMALLINT, "total_victims": SMALLINT, "total_offenders": SMALLINT,
                  "total_arrestees": SMALLINT, "ex_cleared_date": DATE},
    },
    "std_offense": {
        "code": "02",
        "rules": {"incident_date": DATE, "premises_entered": SMALLINT, "automatic_ind1": MARKER,
                  "automatic_ind2": MARKER, "automatic_ind3": MARKER},
    },
    "std_property": {
        "code": "03",
        "rules": {"incident_date": DATE, "date_recovered": DATE, "property_value": ("int", "int", "#"),
                  "motor_vehicles_stolen": SMALLINT, "motor_vehicles_recovered": SMALLINT,
                  **{f"suspected_drug{k}_qty": INT for k in range(1, 4)},
                  **{f"suspected_drug{k}_qty_thous": SMALLINT for k in range(1, 4)}},
    },
    "std_victim": {
        "code": "04",
        "rules": {"incident_date": DATE, "victim_seq_no": SMALLINT},
    },
    "std_offender": {
        "code": "05",
        "rules": {"incident_date": DATE, "offender_seq_no": ("int", "smallint", "#"),
                  "offender_age": SMALLINT},
    },
    "std_arrestee": {
        "code": "06",
        "repair": True,
        "rules": {"incident_date": DATE, "arrest_date": DATE, "arrestee_seq_no": SMALLINT},
    },
    "std_arrest": {
        "code": "07",
        "layout": ARREST_REALIGNED,
        "rules": {"arrest_date": DATE, "arrestee_seq_no": SMALLINT},
    },
    "std_window_ex_clear": {
        "code": "W1",
        "rules": {"incident_date": ("date", 1900), "incident_hour": SMALLINT, "ex_cleared_date": DATE},
    },
    "std_window_property": {
        "code": "W3",
        "rules": {"incident_date": DATE, "date_recovered": DATE, "property_value": INT,
                  "motor_vehicles_stolen": SMALLINT, "motor_vehicles_recovered": SMALLINT},
    },
    "std_window_arrestee": {
        "code": "W6",
        "repair": True,
        "rules": {"incident_date": DATE, "arrest_date": DATE, "arrestee_seq_no": SMALLINT},
        "order_swap": ("arrestee_ethnicity", ["arrestee_sex", "arrestee_race"]),
    },
}

# The state code and file year whose arrestee lines carry one extra character after the
# 12-character transaction number (position 48), shifting every later field right by one.
MISALIGNED_STATE_CODE = "44"
MISALIGNED_YEAR = 2015
MISALIGNED_POSITION = 48


def misaligned(nibrs_year: Column, line: Column) -> Column:
    """True for arrestee and window-arrestee lines of the shifted state and year."""
    return ((nibrs_year.cast("int") == F.lit(MISALIGNED_YEAR))
            & (F.trim(F.substring(line, 3, 2)) == F.lit(MISALIGNED_STATE_CODE)))


def repaired_line(nibrs_year: Column, line: Column) -> Column:
    """Drop the extra character of a misaligned line so every later field is back in place."""
    fixed = F.concat(F.substring(line, 1, MISALIGNED_POSITION - 1), F.substr(line, F.lit(MISALIGNED_POSITION + 1)))
    return F.when(misaligned(nibrs_year, line), fixed).otherwise(line)


def misaligned_split(lines: DataFrame) -> DataFrame:
    """Arrestee (06) and window-arrestee (W6) lines with a ``misaligned`` flag."""
    line = F.col("line")
    return (lines.where(segment_code(line).isin("06", "W6"))
            .select(F.col("nibrs_year").cast("int").alias("nibrs_year"), segment_code(line).alias("segment"),
                    "source_file", "line_no", misaligned(F.col("nibrs_year"), line).alias("misaligned")))


def apply_rule(c: Column, rule: tuple) -> Column:
    kind = rule[0]
    if kind == "trim":
        return clean.clean_trim(c)
    if kind == "code":
        return clean.clean_code(c, rule[1])
    if kind == "date":
        return clean.clean_date(c, min_year=rule[1])
    if kind == "int":
        return clean.clean_integer(c, rule[1], rule[2])
    if kind == "marker":
        return clean.clean_marker_flag(c)
    raise ValueError(f"unknown cleaning rule {rule!r}")


def _columns(view: str) -> tuple[list[Field], dict]:
    spec = STANDARD_VIEWS[view]
    layout = list(spec.get("layout", BY_CODE[spec["code"]].layout))
    if "order_swap" in spec:
        first, before = spec["order_swap"]
        moved = next(f for f in layout if f.name == first)
        layout.remove(moved)
        layout.insert(min(i for i, f in enumerate(layout) if f.name in before), moved)
    return layout, {**_SHARED, **spec["rules"]}


def view_fields(view: str) -> list[tuple[Field, tuple]]:
    """The fields of a standard view as it cuts them, each with its cleaning rule."""
    layout, rules = _columns(view)
    return [(f, rules.get(f.name, CODE)) for f in layout]


def standard_columns(view: str) -> list[str]:
    layout, _ = _columns(view)
    return ["nibrs_year"] + [f.name for f in layout]


def standardize_lines(lines: DataFrame, view: str) -> DataFrame:
    """A standard view from decoded lines ``(nibrs_year, line)`` of any segments.

    Keeps the lines of the view's segment, repairs misaligned rows where the view
    needs it, cuts every field at its nominal width (the open last field included)
    and cleans each column by its rule.
    """
    spec = STANDARD_VIEWS[view]
    layout, _ = _columns(view)
    out = [F.col("nibrs_year").cast("smallint").alias("nibrs_year")]
    out += [c.alias(f.name) for f, c in zip(layout, view_columns(view, [f.name for f in layout]))]
    return lines.where(segment_code(F.col("line")) == F.lit(spec["code"])).select(*out)


def view_columns(view: str, names: list[str]) -> list[Column]:
    """The cleaned ``names`` columns of a standard view as expressions over ``(nibrs_year, line)``.

    The line is repaired first where the view needs it; each field is cut at its
    nominal width and cleaned by its rule.  Lets one projection compute columns of
    several views from the same lines.
    """
    spec = STANDARD_VIEWS[view]
    layout, rules = _columns(view)
    by_name = {f.name: f for f in layout}
    line = F.col("line")
    if spec.get("repair"):
        line = repaired_line(F.col("nibrs_year"), line)
    return [apply_rule(F.substring(line, by_name[n].start, by_name[n].width), rules.get(n, CODE)) for n in names]


def incident_keys(lines: DataFrame, codes: list[str]) -> DataFrame:
    """``(segment, nibrs_year, ori, incident_no)`` of the lines of the given segments, in one projection.

    Every segment starts with the same prefix (segment, state code, ORI, incident
    number) and every standard view trims those fields the same way, so these keys
    equal the key columns of the views; a repaired arrestee line changes only
    fields after the prefix.  Lets a report over several views read the lines once.
    """
    prefix = {f.name: f for f in BY_CODE[codes[0]].layout}
    line = F.col("line")
    return (lines.where(segment_code(line).isin(*codes))
            .select(segment_code(line).alias("segment"), F.col("nibrs_year").cast("smallint").alias("nibrs_year"),
                    *[apply_rule(F.substring(line, prefix[name].start, prefix[name].width), _SHARED[name]).alias(name)
                      for name in ("ori", "incident_no")]))


def rows_of_views(lines: DataFrame, picks: dict[str, list[str]], digest: bool | Sequence[str] = False) -> DataFrame:
    """``(segment, nibrs_year, ori, incident_no)`` and the picked columns of several views' rows, from one scan.

    ``picks`` names the columns by view; where a row's own view has none of that name picked, it is NULL.  With
    ``digest``, a digest of the whole standard row tells different rows of an incident apart, in all views or in those
    named.  It takes every column of a view, which costs far more than the picked ones.
    """
    seg = segment_code(F.col("line"))
    by_code = {STANDARD_VIEWS[view]["code"]: view for view in picks}
    chosen: dict[str, Column] = {}

    def choose(name: str, code: str, value: Column) -> None:
        chosen[name] = chosen[name].when(seg == code, value) if name in chosen else F.when(seg == code, value)

    for code, view in by_code.items():
        for name, value in zip(picks[view], view_columns(view, picks[view])):
            choose(name, code, value)
        if digest is True or digest and view in digest:
            names = standard_columns(view)[1:]
            row = F.struct(*[c.alias(n) for n, c in zip(names, view_columns(view, names))])
            choose("digest", code, F.sha2(F.to_json(row), 256))
    ori, incident_no = view_columns(next(iter(picks)), ["ori", "incident_no"])
    return lines.where(seg.isin(*by_code)).select(
        seg.alias("segment"), F.col("nibrs_year").cast("smallint").alias("nibrs_year"), ori.alias("ori"),
        incident_no.alias("incident_no"), *[value.alias(name) for name, value in chosen.items()])


def standardize_raw(raw: DataFrame, view: str) -> DataFrame:
    """A standard view from a stored raw table.

    Where the view cuts its fields as the raw table does, each column comes from its own stored field, so a query
    reads only the fields that it uses.  Otherwise the fields rejoin into the line.
    """
    spec = STANDARD_VIEWS[view]
    seg = BY_CODE[spec["code"]]
    if "layout" not in spec and "repair" not in spec:
        columns = [apply_rule(F.substring(F.col(f.name), 1, f.width), rule).alias(f.name) for f, rule in view_fields(view)]
        return (raw.where(F.col(seg.layout[0].name) == F.lit(seg.code))
                .select(F.col("nibrs_year").cast("smallint").alias("nibrs_year"), *columns))
    return standardize_lines(raw.select("nibrs_year", raw_to_line(seg).alias("line")), view)

"""DuckDB SQL that states, straight from the input tables, what each job returns.

Tests run these over the same Parquet tables (registered as views under their
names) and compare them with the Spark jobs.  The SQL decodes the stored bytes
itself (Latin-1: every byte is the character of that code point), picks each
archive's data member, and applies the cleaning rules with DuckDB's own
functions, so it shares no code with the Spark plans.
"""

from __future__ import annotations

from ..operators.layouts import ARREST_REALIGNED, BY_CODE

# Decoded data-member lines: (nibrs_year, source_file, line_no, line).
LINES_CTE = r"""
member_bytes AS (
    SELECT source_file, member, sum(octet_length(line)) AS b
    FROM archive_lines
    WHERE regexp_full_match(source_file, 'nibrs-(199[0-9]|20[0-3][0-9])\.zip')
    GROUP BY source_file, member
),
data_member AS (
    SELECT source_file, member FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY b DESC, member) AS rn FROM member_bytes)
    WHERE rn = 1
),
member_rows AS (
    SELECT a.source_file, a.line_no, a.line, hex(a.line) AS h
    FROM archive_lines a JOIN data_member m ON a.source_file = m.source_file AND a.member = m.member
),
decoded AS (
    SELECT CAST(substr(source_file, 7, 4) AS INTEGER) AS nibrs_year, source_file, line_no,
           array_to_string(list_transform(range(0, octet_length(line)::BIGINT),
                           lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), '') AS t
    FROM member_rows
),
lines AS (
    SELECT nibrs_year, source_file, line_no,
           replace(CASE WHEN ends_with(t, chr(13) || chr(10)) THEN left(t, length(t) - 2)
                        WHEN ends_with(t, chr(10)) THEN left(t, length(t) - 1)
                        ELSE t END, chr(0), ' ') AS line
    FROM decoded
)"""

SEGMENT_CODES_SQL = "('BH','B1','B2','B3','01','02','03','04','05','06','07','W1','W3','W6')"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([LINES_CTE.strip()] + [c.strip() for c in ctes]) + "\n"


def _raw_select(code: str, src: str = "line") -> str:
    seg = BY_CODE[code]
    cols = []
    for f in seg.layout:
        if f.open:
            cols.append(f"substr({src}, {f.start}) AS {f.name}")
        else:
            cols.append(f"substr({src}, {f.start}, {f.width}) AS {f.name}")
    return ", ".join(cols)


def _raw_cte(code: str, name: str) -> str:
    return (f"{name} AS (SELECT nibrs_year, {_raw_select(code)} FROM lines "
            f"WHERE substr(line, 1, 2) = '{code}')")


def raw_table_sql(code: str) -> str:
    return _with(_raw_cte(code, "raw")) + "SELECT * FROM raw"


# ---- cleaning rules in DuckDB terms ----------------------------------------------------------

def _code(expr: str, junk: str = "") -> str:
    cls = "[ \\t\\r\\n\\f" + "".join("\\" + c for c in junk) + "]"
    return f"nullif(regexp_replace({expr}, '{cls}', '', 'g'), '')"


def _date(expr: str, lo: int = 1991) -> str:
    v = _code(expr)
    return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') AND substr({v}, 1, 4) BETWEEN '{lo}' AND '2039' "
            f"THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END)")


def _trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


# Per view: segment, rules for columns that are not plain codes, realigned layout, repair, order.
_VIEWS = {
    "std_administrative": ("01", {"incident_date": ("date", 1991), "incident_hour": ("int", "SMALLINT", "-"),
                                  "total_offenses": ("int", "SMALLINT", ""), "total_victims": ("int", "SMALLINT", ""),
                                  "total_offenders": ("int", "SMALLINT", ""), "total_arrestees": ("int", "SMALLINT", ""),
                                  "ex_cleared_date": ("date", 1991)}),
    "std_offense": ("02", {"incident_date": ("date", 1991), "premises_entered": ("int", "SMALLINT", ""),
                           "automatic_ind1": ("marker",), "automatic_ind2": ("marker",), "automatic_ind3": ("marker",)}),
    "std_property": ("03", {"incident_date": ("date", 1991), "date_recovered": ("date", 1991),
                            "property_value": ("int", "INTEGER", "#"),
                            "motor_vehicles_stolen": ("int", "SMALLINT", ""),
                            "motor_vehicles_recovered": ("int", "SMALLINT", ""),
                            **{f"suspected_drug{k}_qty": ("int", "INTEGER", "") for k in (1, 2, 3)},
                            **{f"suspected_drug{k}_qty_thous": ("int", "SMALLINT", "") for k in (1, 2, 3)}}),
    "std_victim": ("04", {"incident_date": ("date", 1991), "victim_seq_no": ("int", "SMALLINT", "")}),
    "std_offender": ("05", {"incident_date": ("date", 1991), "offender_seq_no": ("int", "SMALLINT", "#"),
                            "offender_age": ("int", "SMALLINT", "")}),
    "std_arrestee": ("06", {"incident_date": ("date", 1991), "arrest_date": ("date", 1991),
                            "arrestee_seq_no": ("int", "SMALLINT", "")}),
    "std_arrest": ("07", {"arrest_date": ("date", 1991), "arrestee_seq_no": ("int", "SMALLINT", "")}),
    "std_window_ex_clear": ("W1", {"incident_date": ("date", 1900), "incident_hour": ("int", "SMALLINT", ""),
                                   "ex_cleared_date": ("date", 1991)}),
    "std_window_property": ("W3", {"incident_date": ("date", 1991), "date_recovered": ("date", 1991),
                                   "property_value": ("int", "INTEGER", ""),
                                   "motor_vehicles_stolen": ("int", "SMALLINT", ""),
                                   "motor_vehicles_recovered": ("int", "SMALLINT", "")}),
    "std_window_arrestee": ("W6", {"incident_date": ("date", 1991), "arrest_date": ("date", 1991),
                                   "arrestee_seq_no": ("int", "SMALLINT", "")}),
}


def _std_cte(view: str) -> str:
    code, rules = _VIEWS[view]
    layout = list(ARREST_REALIGNED if code == "07" else BY_CODE[code].layout)
    if code in ("06", "W6"):
        src = ("(CASE WHEN nibrs_year = 2015 AND trim(substr(line, 3, 2), ' ') = '44' "
               "THEN substr(line, 1, 47) || substr(line, 49) ELSE line END)")
    else:
        src = "line"
    cols = ["CAST(nibrs_year AS SMALLINT) AS nibrs_year"]
    exprs = {}
    for f in layout:
        raw = f"substr({src}, {f.start}, {f.width})"
        rule = rules.get(f.name)
        if f.name in ("segment", "state_code", "ori", "incident_no"):
            e = _trim(raw)
        elif rule is None:
            e = _code(raw)
        elif rule[0] == "date":
            e = _date(raw, rule[1])
        elif rule[0] == "int":
            e = f"CAST({_code(raw, rule[2])} AS {rule[1]})"
        else:
            e = f"coalesce({raw} = 'A', false)"
        exprs[f.name] = e
    names = [f.name for f in layout]
    if code == "W6":
        names.remove("arrestee_ethnicity")
        names.insert(names.index("arrestee_sex"), "arrestee_ethnicity")
    cols += [f"{exprs[n]} AS {n}" for n in names]
    return f"{view} AS (SELECT {', '.join(cols)} FROM lines WHERE substr(line, 1, 2) = '{code}')"


def std_view_sql(view: str) -> str:
    return _with(_std_cte(view)) + f"SELECT * FROM {view}"


def _views(*views: str) -> list[str]:
    return [_std_cte(v) for v in views]


EXPECTED: dict[str, str] = {}

for _code_, _name in [("B1", "raw_header_p1"), ("B2", "raw_header_p2"), ("B3", "raw_header_p3"),
                      ("01", "raw_administrative"), ("02", "raw_offense"), ("03", "raw_property"),
                      ("04", "raw_victim"), ("05", "raw_offender"), ("06", "raw_arrestee"), ("07", "raw_arrest"),
                      ("W1", "raw_window_ex_clear"), ("W3", "raw_window_property"), ("W6", "raw_window_arrestee")]:
    EXPECTED[_name] = raw_table_sql(_code_)

for _view in _VIEWS:
    EXPECTED[_view] = std_view_sql(_view)

READ_ARCHIVE_LINES = _with() + "SELECT nibrs_year, source_file, line_no, line FROM lines"
ROUTE_SEGMENTS = _with() + (f"SELECT nibrs_year, substr(line, 1, 2) AS segment, source_file, line_no, line "
                            f"FROM lines WHERE substr(line, 1, 2) IN {SEGMENT_CODES_SQL}")
REJECTED_LINES = _with() + (f"SELECT nibrs_year, source_file, line_no, line, 'unknown_segment' AS reason "
                            f"FROM lines WHERE substr(line, 1, 2) NOT IN {SEGMENT_CODES_SQL}")
SEGMENT_COUNTS = _with(
    "years AS (SELECT DISTINCT nibrs_year FROM lines)",
    "codes AS (SELECT unnest(['BH','B1','B2','B3','01','02','03','04','05','06','07','W1','W3','W6','ALL']) AS segment)",
    "per AS (SELECT nibrs_year, substr(line, 1, 2) AS segment, count(*) AS n FROM lines GROUP BY 1, 2)",
    "alls AS (SELECT nibrs_year, 'ALL' AS segment, count(*) AS n FROM lines GROUP BY 1)",
) + ("SELECT y.nibrs_year, c.segment, CAST(coalesce(p.n, a.n, 0) AS BIGINT) AS line_count "
     "FROM years y, codes c LEFT JOIN per p ON p.nibrs_year = y.nibrs_year AND p.segment = c.segment "
     "LEFT JOIN alls a ON a.nibrs_year = y.nibrs_year AND a.segment = c.segment")
MISALIGNED_SPLIT = _with() + ("SELECT nibrs_year, substr(line, 1, 2) AS segment, source_file, line_no, "
                              "(nibrs_year = 2015 AND trim(substr(line, 3, 2), ' ') = '44') AS misaligned "
                              "FROM lines WHERE substr(line, 1, 2) IN ('06', 'W6')")
YEAR_SLICE = _with(_raw_cte("02", "raw")) + "SELECT * FROM raw WHERE nibrs_year = 2015"
ARCHIVE_MANIFEST = (r"SELECT path, CAST(regexp_extract(path, 'nibrs-([0-9]{4})\.zip$', 1) AS INTEGER) AS nibrs_year "
                    r"FROM archive_listing "
                    r"WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'nibrs-(199[0-9]|20[0-3][0-9])\.zip')")
OFFENSE_DIMENSION = "SELECT code, offense_group, category, crime_against, description FROM offense_taxonomy"
CODE_DIMENSION = ("SELECT domain, code, label FROM code_labels WHERE NOT (domain = 'victim_age' AND code = '01-98') "
                  "UNION ALL SELECT domain, lpad(CAST(n AS VARCHAR), 2, '0') AS code, label "
                  "FROM code_labels, range(1, 99) r(n) WHERE domain = 'victim_age' AND code = '01-98'")
LATEST_LOAD = ("SELECT year, id, file_hash, ingested_at, CAST(" + " + ".join(
    f"segment_{c}_count" for c in ["bh", "b1", "b2", "b3", "01", "02", "03", "04", "05", "06", "07", "w1", "w3", "w6"])
    + " AS BIGINT) AS total_count FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY ingested_at DESC, "
      "id DESC) AS rn FROM load_ledger) WHERE rn = 1")

OFFENSE_COUNTS_BY_CATEGORY = _with(*_views("std_offense")) + (
    "SELECT o.nibrs_year, o.state_code, t.category, count(*) AS offenses, "
    "count(*) FILTER (WHERE o.attempted_or_completed = 'C') AS completed "
    "FROM std_offense o LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code GROUP BY 1, 2, 3")
OFFENSE_ENRICH = _with(*_views("std_offense")) + (
    "SELECT o.nibrs_year, o.state_code, o.ori, o.incident_no, o.incident_date, o.ucr_offense_code, "
    "o.attempted_or_completed, t.offense_group, t.category, t.crime_against, t.description "
    "FROM std_offense o LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code")
DECODE_LABELS = _with(*_views("std_victim"), "codes AS (" + CODE_DIMENSION + ")") + (
    "SELECT v.nibrs_year, v.ori, v.incident_no, v.victim_seq_no, "
    "v.victim_type, (SELECT label FROM codes WHERE domain = 'victim_type' AND code = v.victim_type) AS victim_type_label, "
    "v.victim_age, (SELECT label FROM codes WHERE domain = 'victim_age' AND code = v.victim_age) AS victim_age_label, "
    "v.victim_sex, (SELECT label FROM codes WHERE domain = 'sex' AND code = v.victim_sex) AS victim_sex_label, "
    "v.victim_race, (SELECT label FROM codes WHERE domain = 'race' AND code = v.victim_race) AS victim_race_label, "
    "v.victim_ethnicity, (SELECT label FROM codes WHERE domain = 'ethnicity' AND code = v.victim_ethnicity) "
    "AS victim_ethnicity_label, "
    "v.victim_resident_status, (SELECT label FROM codes WHERE domain = 'residency' AND code = v.victim_resident_status) "
    "AS victim_resident_status_label FROM std_victim v")

_INCIDENTS = "SELECT DISTINCT nibrs_year, ori, incident_no FROM std_administrative"

MONTHLY_INCIDENT_TREND = _with(*_views("std_administrative")) + (
    "SELECT state_code, CAST(date_trunc('month', d) AS DATE) AS incident_month, count(*) AS incidents FROM ("
    "SELECT nibrs_year, ori, incident_no, state_code, min(incident_date) AS d FROM std_administrative "
    "GROUP BY 1, 2, 3, 4) WHERE d IS NOT NULL GROUP BY 1, 2")
HOUR_OF_DAY_PROFILE = _with(*_views("std_administrative")) + (
    "SELECT h AS incident_hour, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share FROM ("
    "SELECT nibrs_year, ori, incident_no, min(incident_hour) AS h FROM std_administrative GROUP BY 1, 2, 3) GROUP BY 1")
VICTIM_DEMOGRAPHICS = _with(*_views("std_victim")) + (
    "SELECT t.category, v.victim_sex, CASE "
    "WHEN v.victim_age IN ('NN', 'NB', 'BB') THEN '0-17' "
    "WHEN regexp_full_match(v.victim_age, '[0-9]{2}') AND CAST(v.victim_age AS INT) BETWEEN 1 AND 17 THEN '0-17' "
    "WHEN regexp_full_match(v.victim_age, '[0-9]{2}') AND CAST(v.victim_age AS INT) BETWEEN 18 AND 34 THEN '18-34' "
    "WHEN regexp_full_match(v.victim_age, '[0-9]{2}') AND CAST(v.victim_age AS INT) BETWEEN 35 AND 64 THEN '35-64' "
    "WHEN regexp_full_match(v.victim_age, '[0-9]{2}') AND CAST(v.victim_age AS INT) BETWEEN 65 AND 99 THEN '65+' "
    "ELSE 'unknown' END AS age_band, count(*) AS victims "
    "FROM std_victim v LEFT JOIN offense_taxonomy t ON t.code = v.victim_of_ucr_offense1 "
    "WHERE v.victim_type = 'I' GROUP BY 1, 2, 3")
VICTIM_OFFENDER_RELATIONSHIPS = _with(*_views("std_victim")) + (
    "SELECT r AS relationship, (SELECT label FROM code_labels WHERE domain = 'relationship' AND code = r) AS label, "
    "count(*) AS pairs FROM (SELECT unnest([" + ", ".join(f"victim_offender_relation{k}" for k in range(1, 11))
    + "]) AS r FROM std_victim) WHERE r IS NOT NULL GROUP BY 1")
OFFENDER_PROFILE = _with(*_views("std_offender")) + (
    "SELECT nibrs_year, offender_sex, offender_race, count(*) AS offenders, "
    "avg(offender_age) FILTER (WHERE offender_age IS NOT NULL AND offender_age <> 0) AS avg_age "
    "FROM std_offender WHERE offender_seq_no > 0 GROUP BY 1, 2, 3")
ARRESTS_BY_OFFENSE_AGE = _with(*_views("std_arrestee", "std_arrest")) + (
    "SELECT nibrs_year, offense_code, CASE WHEN regexp_full_match(arrestee_age, '[0-9]{2}') "
    "THEN CAST(arrestee_age AS INT) < 18 END AS juvenile, count(*) AS arrests FROM ("
    "SELECT nibrs_year, ucr_arrest_offense_code AS offense_code, arrestee_age FROM std_arrestee "
    "UNION ALL SELECT nibrs_year, ucr_offense, arrestee_age FROM std_arrest) GROUP BY 1, 2, 3")
CLEARANCE_SUMMARY = _with(*_views("std_administrative", "std_window_ex_clear"),
                          "inc AS (SELECT nibrs_year, ex_cleared, count(*) AS n FROM (SELECT nibrs_year, ori, incident_no, "
                          "min(ex_cleared) AS ex_cleared FROM std_administrative GROUP BY 1, 2, 3) GROUP BY 1, 2)",
                          "win AS (SELECT nibrs_year, ex_cleared, count(*) AS n FROM std_window_ex_clear GROUP BY 1, 2)") + (
    "SELECT coalesce(i.nibrs_year, w.nibrs_year) AS nibrs_year, coalesce(i.ex_cleared, w.ex_cleared) AS ex_cleared, "
    "CAST(coalesce(i.n, 0) AS BIGINT) AS incidents, CAST(coalesce(w.n, 0) AS BIGINT) AS window_clearances "
    "FROM inc i FULL JOIN win w ON i.nibrs_year = w.nibrs_year AND i.ex_cleared IS NOT DISTINCT FROM w.ex_cleared")
PROPERTY_LOSS_SUMMARY = _with(*_views("std_property")) + (
    "SELECT nibrs_year, property_loss_type, property_descr, count(*) AS items, count(property_value) AS valued_items, "
    "CAST(sum(property_value) AS BIGINT) AS total_value FROM std_property GROUP BY 1, 2, 3")
DRUG_SEIZURES = _with(*_views("std_property")) + (
    "SELECT drug AS suspected_drug, units, count(*) AS seizures, sum(q) AS total_quantity FROM (" + " UNION ALL ".join(
        f"SELECT suspected_drug{k} AS drug, suspected_drug{k}_qty_units AS units, "
        f"coalesce(suspected_drug{k}_qty, 0) + coalesce(suspected_drug{k}_qty_thous, 0) / 1000.0 AS q "
        f"FROM std_property WHERE property_loss_type = '6'" for k in (1, 2, 3))
    + ") WHERE drug IS NOT NULL GROUP BY 1, 2")
WEAPON_USE = _with(*_views("std_offense")) + (
    "SELECT t.category, w AS weapon_or_force_type, count(*) AS uses, count(*) FILTER (WHERE a) AS automatic FROM ("
    + " UNION ALL ".join(f"SELECT ucr_offense_code, weapon_or_force_type{k} AS w, automatic_ind{k} AS a FROM std_offense"
                         for k in (1, 2, 3))
    + ") s LEFT JOIN offense_taxonomy t ON t.code = s.ucr_offense_code WHERE w IS NOT NULL GROUP BY 1, 2")
BIAS_OFFENSES = _with(*_views("std_offense")) + (
    "SELECT nibrs_year, state_code, bias_motivation, count(*) AS offenses, "
    "count(DISTINCT (ori, incident_no)) AS incidents FROM std_offense "
    "WHERE bias_motivation IS NOT NULL AND bias_motivation <> '88' GROUP BY 1, 2, 3")
LATE_REPORTS = _with(*_views("std_administrative")) + (
    "SELECT nibrs_year, count(*) AS dated, count(*) FILTER (WHERE year(d) < nibrs_year) AS late, "
    "count(*) FILTER (WHERE year(d) < nibrs_year) / count(*) AS late_share, min(d) AS oldest_date FROM ("
    "SELECT nibrs_year, ori, incident_no, min(incident_date) AS d FROM std_administrative GROUP BY 1, 2, 3) "
    "WHERE d IS NOT NULL GROUP BY 1")
ORPHAN_CHILDREN = _with(*_views("std_administrative", "std_offense", "std_property", "std_victim", "std_offender",
                                "std_arrestee")) + (
    "SELECT segment, nibrs_year, count(*) AS orphans, count(DISTINCT (ori, incident_no)) AS incidents FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS segment, nibrs_year, ori, incident_no FROM {v}"
                         for c, v in [("02", "std_offense"), ("03", "std_property"), ("04", "std_victim"),
                                      ("05", "std_offender"), ("06", "std_arrestee")])
    + ") c WHERE NOT EXISTS (SELECT 1 FROM std_administrative a WHERE a.nibrs_year = c.nibrs_year AND a.ori = c.ori "
      "AND a.incident_no = c.incident_no) GROUP BY 1, 2")
INCIDENT_COMPLETENESS = _with(*_views("std_administrative", "std_offense", "std_victim", "std_offender"),
                              "d AS (SELECT DISTINCT nibrs_year, ori, incident_no, total_offenses, total_victims, "
                              "total_offenders FROM std_administrative)",
                              "o AS (SELECT nibrs_year, ori, incident_no, count(*) AS n FROM (SELECT DISTINCT * FROM "
                              "std_offense) GROUP BY 1, 2, 3)",
                              "v AS (SELECT nibrs_year, ori, incident_no, count(*) AS n FROM (SELECT DISTINCT * FROM "
                              "std_victim) GROUP BY 1, 2, 3)",
                              "f AS (SELECT nibrs_year, ori, incident_no, count(*) AS n FROM (SELECT DISTINCT * FROM "
                              "std_offender WHERE offender_seq_no > 0) GROUP BY 1, 2, 3)") + (
    "SELECT d.nibrs_year, count(*) AS incidents, "
    "count(*) FILTER (WHERE d.total_offenses IS NULL OR d.total_offenses <> coalesce(o.n, 0)) AS offense_mismatch, "
    "count(*) FILTER (WHERE d.total_victims IS NULL OR d.total_victims <> coalesce(v.n, 0)) AS victim_mismatch, "
    "count(*) FILTER (WHERE d.total_offenders IS NULL OR d.total_offenders <> coalesce(f.n, 0)) AS offender_mismatch "
    "FROM d LEFT JOIN o USING (nibrs_year, ori, incident_no) LEFT JOIN v USING (nibrs_year, ori, incident_no) "
    "LEFT JOIN f USING (nibrs_year, ori, incident_no) GROUP BY 1")
DUPLICATE_LINES = _with() + (
    "SELECT nibrs_year, source_file, min(line_no) AS first_line_no, substr(line, 1, 2) AS segment, count(*) AS copies "
    "FROM lines GROUP BY nibrs_year, source_file, line HAVING count(*) >= 2")
TOP_AGENCIES_BY_INCIDENTS = _with(*_views("std_administrative")) + (
    "SELECT nibrs_year, CAST(rank AS INT) AS rank, ori, incidents FROM (SELECT nibrs_year, ori, count(*) AS incidents, "
    "row_number() OVER (PARTITION BY nibrs_year ORDER BY count(*) DESC, ori) AS rank FROM (" + _INCIDENTS + ") "
    "GROUP BY 1, 2) WHERE rank <= 10")
YEAR_OVER_YEAR_CHANGE = _with(*_views("std_offense"), (
    "c AS (SELECT o.nibrs_year, o.state_code, t.category, count(*) AS offenses FROM std_offense o "
    "LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code GROUP BY 1, 2, 3)")) + (
    "SELECT c.nibrs_year, c.state_code, c.category, c.offenses, p.offenses AS prev_offenses, "
    "c.offenses - p.offenses AS change FROM c LEFT JOIN c p ON p.nibrs_year = c.nibrs_year - 1 "
    "AND p.state_code IS NOT DISTINCT FROM c.state_code AND p.category IS NOT DISTINCT FROM c.category")
LOCATION_OFFENSE_MATRIX = _with(*_views("std_offense")) + (
    "SELECT o.location_type, t.category, count(*) AS offenses, "
    "count(*) / sum(count(*)) OVER (PARTITION BY o.location_type) AS share "
    "FROM std_offense o LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code GROUP BY 1, 2")
WINDOW_OFFENSE_MIX = _with(*_views("std_window_ex_clear", "std_window_property", "std_window_arrestee")) + (
    "SELECT segment, c AS offense_code, count(*) AS codes FROM (" + " UNION ALL ".join(
        f"SELECT '{s}' AS segment, unnest([" + ", ".join(f"ucr_offense{k}" for k in range(1, 11)) + f"]) AS c FROM {v}"
        for s, v in [("W1", "std_window_ex_clear"), ("W3", "std_window_property"), ("W6", "std_window_arrestee")])
    + ") WHERE c IS NOT NULL GROUP BY 1, 2")
HEADER_FORMS_AUDIT = _with() + (
    "SELECT nibrs_year, count(*) AS agency_years, "
    "count(*) FILTER (WHERE bh > 0 AND b1 + b23 = 0) AS bh_only, "
    "count(*) FILTER (WHERE bh = 0 AND b1 + b23 > 0) AS parts_only, "
    "count(*) FILTER (WHERE bh > 0 AND b1 + b23 > 0) AS both_forms, "
    "count(*) FILTER (WHERE b23 > 0 AND b1 = 0) AS missing_b1, "
    "count(*) FILTER (WHERE bh >= 2) AS repeated_bh FROM ("
    "SELECT nibrs_year, trim(substr(line, 5, 9), ' ') AS ori, "
    "count(*) FILTER (WHERE substr(line, 1, 2) = 'BH') AS bh, count(*) FILTER (WHERE substr(line, 1, 2) = 'B1') AS b1, "
    "count(*) FILTER (WHERE substr(line, 1, 2) IN ('B2', 'B3')) AS b23 "
    "FROM lines WHERE substr(line, 1, 2) IN ('BH', 'B1', 'B2', 'B3') GROUP BY 1, 2) GROUP BY 1")

_SEG_TABLES = [("BH", "batch_header"), ("B1", "batch_header_p1"), ("B2", "batch_header_p2"),
               ("B3", "batch_header_p3"), ("01", "administrative"), ("02", "offense"), ("03", "property"),
               ("04", "victim"), ("05", "offender"), ("06", "arrestee"), ("07", "arrest"), ("W1", "window_ex_clear"),
               ("W3", "window_property"), ("W6", "window_arrestee")]
_TABLE_OF = "CASE substr(line, 1, 2) " + " ".join(f"WHEN '{c}' THEN '{t}'" for c, t in _SEG_TABLES) + " END"
STORED_COUNTS = _with() + (f"SELECT {_TABLE_OF} AS table_name, nibrs_year, count(*) AS row_count FROM lines "
                           f"WHERE substr(line, 1, 2) IN {SEGMENT_CODES_SQL} GROUP BY 1, 2")
EXPECTED.update({
    "read_archive_lines": READ_ARCHIVE_LINES,
    "route_segments": ROUTE_SEGMENTS,
    "rejected_lines": REJECTED_LINES,
    "segment_counts": SEGMENT_COUNTS,
    "misaligned_split": MISALIGNED_SPLIT,
    "year_slice": YEAR_SLICE,
    "archive_manifest": ARCHIVE_MANIFEST,
    "offense_dimension": OFFENSE_DIMENSION,
    "code_dimension": CODE_DIMENSION,
    "latest_load": LATEST_LOAD,
    "offense_counts_by_category": OFFENSE_COUNTS_BY_CATEGORY,
    "offense_enrich": OFFENSE_ENRICH,
    "decode_labels": DECODE_LABELS,
    "monthly_incident_trend": MONTHLY_INCIDENT_TREND,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE,
    "victim_demographics": VICTIM_DEMOGRAPHICS,
    "victim_offender_relationships": VICTIM_OFFENDER_RELATIONSHIPS,
    "offender_profile": OFFENDER_PROFILE,
    "arrests_by_offense_age": ARRESTS_BY_OFFENSE_AGE,
    "clearance_summary": CLEARANCE_SUMMARY,
    "property_loss_summary": PROPERTY_LOSS_SUMMARY,
    "drug_seizures": DRUG_SEIZURES,
    "weapon_use": WEAPON_USE,
    "bias_offenses": BIAS_OFFENSES,
    "late_reports": LATE_REPORTS,
    "orphan_children": ORPHAN_CHILDREN,
    "incident_completeness": INCIDENT_COMPLETENESS,
    "duplicate_lines": DUPLICATE_LINES,
    "top_agencies_by_incidents": TOP_AGENCIES_BY_INCIDENTS,
    "location_offense_matrix": LOCATION_OFFENSE_MATRIX,
    "window_offense_mix": WINDOW_OFFENSE_MIX,
    "header_forms_audit": HEADER_FORMS_AUDIT,
    "stored_counts": STORED_COUNTS,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
})


# ---- reports over incidents and agencies -----------------------------------------------------

# The line store after corrected and new archives have come in, under the name of the line store.
REVISED_CTE = """archive_lines AS (
    SELECT source_file, member, line_no, line FROM archive_updates
    UNION ALL
    SELECT source_file, member, line_no, line FROM main.archive_lines
    WHERE source_file NOT IN (SELECT source_file FROM archive_updates)
)"""


def _with_revised(*ctes: str) -> str:
    return f"WITH {REVISED_CTE},\n" + _with(*ctes).removeprefix("WITH ")


def _labelled(view: str, domains: list[tuple[str, str]], order: list[str]) -> str:
    """Rows of a view with the label of each coded column looked up by a scalar subquery."""
    label = {c: f"(SELECT any_value(label) FROM codes WHERE domain = '{d}' AND code = v.{c}) AS {c}_label"
             for c, d in domains}
    cols = [x for c in order for x in ([f"v.{c}", label[c]] if c in label else [f"v.{c}"])]
    codes = """codes AS (SELECT domain, code, label FROM code_labels
                         UNION ALL SELECT domain, code, label FROM more_code_labels)"""
    return _with(_std_cte(view), codes) + f"SELECT {', '.join(cols)} FROM {view} v"


_USED = [f"offender{k}_suspected_of_using" for k in (1, 2, 3)]
_ACTIVITY = [f"criminal_activity_type{k}" for k in (1, 2, 3)]
LABEL_OFFENSE_CODES = _labelled(
    "std_offense", [("location_type", "location"), *[(c, "suspected_of_using") for c in _USED],
                        *[(c, "criminal_activity") for c in _ACTIVITY], ("bias_motivation", "bias")],
    ["nibrs_year", "ori", "incident_no", "ucr_offense_code", "location_type", *_USED, *_ACTIVITY, "bias_motivation"])

_DRUGS = [f"suspected_drug{k}" for k in (1, 2, 3)]
LABEL_PROPERTY_CODES = _labelled(
    "std_property", [("property_loss_type", "property_loss"), ("property_descr", "property_description"),
                         *[(c, "drug_type") for c in _DRUGS]],
    ["nibrs_year", "ori", "incident_no", "property_loss_type", "property_descr", "property_value", *_DRUGS])

LABEL_ARRESTEE_CODES = _labelled(
    "std_arrestee", [("arrest_type", "arrest_type"), ("arrestee_weapon1", "arrestee_weapon"),
                         ("arrestee_weapon2", "arrestee_weapon"), ("arrestee_sex", "sex"), ("arrestee_race", "race"),
                         ("arrestee_ethnicity", "ethnicity"), ("arrestee_residency", "residency")],
    ["nibrs_year", "ori", "incident_no", "arrestee_seq_no", "ucr_arrest_offense_code", "arrestee_age", "arrest_type",
     "arrestee_weapon1", "arrestee_weapon2", "arrestee_sex", "arrestee_race", "arrestee_ethnicity",
     "arrestee_residency"])

ARREST_LAG_DAYS = _with(*_views("std_arrestee", "std_administrative"), """lags AS (
    SELECT a.nibrs_year, a.ucr_arrest_offense_code AS offense_code, date_diff('day', i.d, a.arrest_date) AS lag
    FROM std_arrestee a LEFT JOIN (
        SELECT nibrs_year, ori, incident_no, min(incident_date) AS d FROM std_administrative GROUP BY ALL) i
    ON a.nibrs_year = i.nibrs_year AND a.ori = i.ori AND a.incident_no = i.incident_no)""") + """
SELECT nibrs_year, offense_code, count(*), count(*) - count(lag), min(lag),
       quantile_disc(lag, 0.5), quantile_disc(lag, 0.9), max(lag)
FROM lags GROUP BY nibrs_year, offense_code"""

VICTIM_INJURY_PROFILE = _with(*_views("std_victim"), f"""persons AS (
    SELECT row_number() OVER () AS id,
           [{", ".join(f"victim_of_ucr_offense{k}" for k in range(1, 11))}] AS offenses,
           [{", ".join(f"victim_injury{k}_type" for k in range(1, 6))}] AS injuries
    FROM std_victim WHERE victim_type = 'I'),
offense AS (SELECT id, code FROM (SELECT id, unnest(offenses) AS code FROM persons) WHERE code IS NOT NULL),
injury AS (SELECT DISTINCT id, injury
           FROM (SELECT id, unnest(injuries) AS injury FROM persons) WHERE injury IS NOT NULL),
category AS (SELECT DISTINCT p.id, t.category FROM persons p LEFT JOIN offense o ON o.id = p.id
             LEFT JOIN offense_taxonomy t ON t.code = o.code)""") + """
SELECT c.category, i.injury, any_value(l.label), count(*)
FROM category c LEFT JOIN injury i ON i.id = c.id
LEFT JOIN code_labels l ON l.domain = 'injury' AND l.code = i.injury
GROUP BY c.category, i.injury"""

INCIDENT_EXTRACT = _with(*_views("std_administrative", "std_offense", "std_victim", "std_offender", "std_arrestee",
                                 "std_property"), """incident AS (
    SELECT nibrs_year, ori, incident_no, min(state_code) AS state_code, min(incident_date) AS incident_date,
           min(incident_hour) AS incident_hour, min(ex_cleared) AS ex_cleared FROM std_administrative GROUP BY ALL),
offense AS (SELECT nibrs_year, ori, incident_no, list_sort(list(DISTINCT ucr_offense_code)
            FILTER (WHERE ucr_offense_code IS NOT NULL)) AS codes FROM std_offense GROUP BY ALL),
victim AS (SELECT nibrs_year, ori, incident_no, count(*) AS n FROM (SELECT DISTINCT * FROM std_victim) GROUP BY ALL),
offender AS (SELECT nibrs_year, ori, incident_no, count(*) AS n
             FROM (SELECT DISTINCT * FROM std_offender WHERE offender_seq_no > 0) GROUP BY ALL),
arrestee AS (SELECT nibrs_year, ori, incident_no, count(*) AS n
             FROM (SELECT DISTINCT * FROM std_arrestee) GROUP BY ALL),
stolen AS (SELECT nibrs_year, ori, incident_no, sum(property_value)::BIGINT AS v
           FROM (SELECT DISTINCT * FROM std_property WHERE property_loss_type = '7') GROUP BY ALL)""") + """
SELECT nibrs_year, ori, incident_no, state_code, incident_date, incident_hour, ex_cleared,
       coalesce(offense.codes, []), coalesce(victim.n, 0), coalesce(offender.n, 0), coalesce(arrestee.n, 0), stolen.v
FROM incident LEFT JOIN offense USING (nibrs_year, ori, incident_no)
LEFT JOIN victim USING (nibrs_year, ori, incident_no) LEFT JOIN offender USING (nibrs_year, ori, incident_no)
LEFT JOIN arrestee USING (nibrs_year, ori, incident_no) LEFT JOIN stolen USING (nibrs_year, ori, incident_no)"""

CLEARANCE_RATES = _with_revised(*_views("std_administrative", "std_offense", "std_arrestee", "std_window_arrestee",
                                        "std_window_ex_clear"), """incident AS (
    SELECT nibrs_year, ori, incident_no, coalesce(bool_or(ex_cleared IN ('A', 'B', 'C', 'D', 'E')), false) AS ex
    FROM std_administrative GROUP BY ALL),
judged AS (
    SELECT i.*, EXISTS (SELECT 1 FROM std_arrestee a WHERE a.nibrs_year = i.nibrs_year AND a.ori = i.ori
                        AND a.incident_no = i.incident_no)
             OR EXISTS (SELECT 1 FROM std_window_arrestee w WHERE w.nibrs_year >= i.nibrs_year AND w.ori = i.ori
                        AND w.incident_no = i.incident_no) AS arrest,
           i.ex OR EXISTS (SELECT 1 FROM std_window_ex_clear w WHERE w.nibrs_year >= i.nibrs_year AND w.ori = i.ori
                        AND w.incident_no = i.incident_no AND w.ex_cleared IN ('A', 'B', 'C', 'D', 'E')) AS exceptional
    FROM incident i),
category AS (
    SELECT DISTINCT j.*, t.category FROM judged j LEFT JOIN std_offense o USING (nibrs_year, ori, incident_no)
    LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code)""") + """
SELECT nibrs_year, category, count(*), count_if(arrest), count_if(exceptional AND NOT arrest),
       count_if(arrest OR exceptional) / count(*)
FROM category GROUP BY nibrs_year, category"""

PROPERTY_RECOVERY_RATE = _with_revised(*_views("std_property", "std_window_property"), """stolen AS (
    SELECT DISTINCT * FROM std_property WHERE property_loss_type = '7'),
recovered AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT false AS late, nibrs_year, ori, incident_no, property_descr, property_value
        FROM (SELECT DISTINCT * FROM std_property WHERE property_loss_type = '5')
        UNION ALL
        SELECT true, nibrs_year, ori, incident_no, property_descr, property_value
        FROM (SELECT DISTINCT * FROM std_window_property WHERE property_loss_type = '5'))),
matched AS (
    SELECT DISTINCT s.nibrs_year, s.property_descr, r.id, r.property_value
    FROM stolen s JOIN recovered r ON r.ori = s.ori AND r.incident_no = s.incident_no
        AND r.property_descr = s.property_descr
        AND (r.nibrs_year = s.nibrs_year OR (r.late AND r.nibrs_year > s.nibrs_year))),
value AS (SELECT nibrs_year, property_descr, sum(coalesce(property_value, 0))::BIGINT AS stolen FROM stolen GROUP BY ALL),
back AS (SELECT nibrs_year, property_descr, sum(coalesce(property_value, 0))::BIGINT AS v FROM matched GROUP BY ALL)""") + """
SELECT nibrs_year, value.property_descr, stolen, coalesce(v, 0),
       CASE WHEN stolen <> 0 THEN coalesce(v, 0) / stolen END
FROM value LEFT JOIN back USING (nibrs_year, property_descr)"""

AGENCY_SEGMENT_MIX = _with(f"""counts AS (
    SELECT nibrs_year, trim(substr(line, 5, 9), ' ') AS ori,
           {", ".join(f"count_if(substr(line, 1, 2) = '{code}') AS n_{code}" for code in BY_CODE)}
    FROM lines WHERE substr(line, 1, 2) IN {SEGMENT_CODES_SQL} GROUP BY ALL)""") + f"""
SELECT nibrs_year, ori, {", ".join(f"n_{code}" for code in BY_CODE)},
       CASE WHEN n_01 > 0 THEN list_filter(
           [{", ".join(f"CASE WHEN n_{code} = 0 THEN '{code}' END" for code in ("02", "03", "04", "05", "06"))}],
           lambda c: c IS NOT NULL) ELSE [] END
FROM counts"""

REJECT_REASONS_BY_AGENCY = _with_revised() + f"""
SELECT nibrs_year, CASE WHEN regexp_full_match(substr(line, 5, 9), '[A-Z]{{2}}[A-Z0-9]{{7}}') THEN substr(line, 5, 9) END,
       'unknown_segment', substr(line, 1, 2), count(*)
FROM lines WHERE substr(line, 1, 2) NOT IN {SEGMENT_CODES_SQL} GROUP BY ALL"""

CONSTANT_PANEL_TREND = _with(*_views("std_administrative", "std_offense"), """years AS (
    SELECT DISTINCT CAST(substr(source_file, 7, 4) AS SMALLINT) AS nibrs_year FROM data_member),
panel AS (SELECT ori FROM std_administrative GROUP BY ori
          HAVING count(DISTINCT nibrs_year) = (SELECT count(*) FROM years)),
offense AS (SELECT o.nibrs_year, o.ori, t.category FROM std_offense o
            LEFT JOIN offense_taxonomy t ON t.code = o.ucr_offense_code WHERE o.ori IN (SELECT ori FROM panel))""") + """
SELECT y.nibrs_year, c.category, count(o.ori), count(DISTINCT o.ori)
FROM years y CROSS JOIN (SELECT DISTINCT category FROM offense) c
LEFT JOIN offense o ON o.nibrs_year = y.nibrs_year AND o.category IS NOT DISTINCT FROM c.category
GROUP BY y.nibrs_year, c.category"""

EXPECTED.update({
    "label_offense_codes": LABEL_OFFENSE_CODES,
    "label_property_codes": LABEL_PROPERTY_CODES,
    "label_arrestee_codes": LABEL_ARRESTEE_CODES,
    "arrest_lag_days": ARREST_LAG_DAYS,
    "victim_injury_profile": VICTIM_INJURY_PROFILE,
    "incident_extract": INCIDENT_EXTRACT,
    "clearance_rates": CLEARANCE_RATES,
    "property_recovery_rate": PROPERTY_RECOVERY_RATE,
    "agency_segment_mix": AGENCY_SEGMENT_MIX,
    "reject_reasons_by_agency": REJECT_REASONS_BY_AGENCY,
    "constant_panel_trend": CONSTANT_PANEL_TREND,
})

"""Fixed-width layouts of the 14 incident-archive record types, held as data.

Every line starts with a two-character segment code.  A layout is an ordered
tuple of ``Field(name, start, width)`` with 1-based starts, ready for Spark's
``substring``.  ``open=True`` marks a last field that runs to the end of the
line in the raw table; its ``width`` is the nominal width that the standard
views cut it to.

Positions and widths are facts of the public fixed-width record format.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    open: bool = False

    @property
    def end(self) -> int:
        """Last 1-based position covered at nominal width."""
        return self.start + self.width - 1


def _chain(start: int, spec: list[tuple[str, int]], open_last: bool = False) -> list[Field]:
    """Lay fields end to end from ``start``; widths come from ``spec``."""
    out = []
    pos = start
    for i, (name, width) in enumerate(spec):
        is_open = open_last and i == len(spec) - 1
        out.append(Field(name, pos, width, is_open))
        pos += width
    return out


# The four fields every segment starts with.
PREFIX = _chain(1, [("segment", 2), ("state_code", 2), ("ori", 9), ("incident_no", 12)])

# Segment B1: agency identity and geography (positions 26-105).
HEADER_P1_BODY = _chain(26, [
    ("ori_added", 8), ("ori_nibrs", 8), ("city", 30), ("state_abbr", 2), ("pop_group", 2),
    ("division", 1), ("region", 1), ("agency_ind", 1), ("core_city", 1), ("covered_by_ori", 9),
    ("fbi_field_office", 4), ("judicial_district", 4), ("nibrs_flag", 1), ("inactive_date", 8),
])


def _population_blocks(first: int, last: int) -> list[tuple[str, int]]:
    spec = []
    for n in range(first, last + 1):
        spec += [(f"city{n}_curr_pop", 9), (f"city{n}_code_ucr", 3),
                 (f"city{n}_msa_code", 3), (f"city{n}_last_pop", 9)]
    return spec


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_FLAGS = [f"{m}_{kind}" for m in MONTHS for kind in ("zero_rpt", "a_or_b", "window")]

# Segment B2: populations 1-4 (positions 26-121).
HEADER_P2_BODY = _chain(26, _population_blocks(1, 4))

# Segment B3: population 5, reporting indicator, months, 36 monthly flags, FIPS (26-108).
HEADER_P3_BODY = _chain(26, _population_blocks(5, 5) + [
    ("ind_1_6_12", 2), ("months_reported", 2), ("master_year", 4),
] + [(f, 1) for f in MONTH_FLAGS] + [(f"cnty{n}_fips", 3) for n in range(1, 6)])


def _shift(fields: list[Field], by: int) -> list[Field]:
    return [Field(f.name, f.start + by, f.width, f.open) for f in fields]


# Segment BH: B1, then the B2 body shifted by 80, then the B3 body shifted by 176 (284 characters).
HEADER = PREFIX + HEADER_P1_BODY + _shift(HEADER_P2_BODY, 80) + _shift(HEADER_P3_BODY, 176)

ADMINISTRATIVE = PREFIX + _chain(26, [
    ("incident_date", 8), ("report_date_ind", 1), ("incident_hour", 2), ("total_offenses", 2),
    ("total_victims", 3), ("total_offenders", 2), ("total_arrestees", 2), ("city_submission", 4),
    ("ex_cleared", 1), ("ex_cleared_date", 8),
], open_last=True)

OFFENSE = PREFIX + _chain(26, [
    ("incident_date", 8), ("ucr_offense_code", 3), ("attempted_or_completed", 1),
    ("offender1_suspected_of_using", 1), ("offender2_suspected_of_using", 1),
    ("offender3_suspected_of_using", 1), ("location_type", 2), ("premises_entered", 2),
    ("forced_entry", 1), ("criminal_activity_type1", 1), ("criminal_activity_type2", 1),
    ("criminal_activity_type3", 1), ("weapon_or_force_type1", 2), ("automatic_ind1", 1),
    ("weapon_or_force_type2", 2), ("automatic_ind2", 1), ("weapon_or_force_type3", 2),
    ("automatic_ind3", 1), ("bias_motivation", 2),
], open_last=True)


def _drug_slots() -> list[tuple[str, int]]:
    spec = []
    for k in range(1, 4):
        spec += [(f"suspected_drug{k}", 1), (f"suspected_drug{k}_qty", 9),
                 (f"suspected_drug{k}_qty_thous", 3), (f"suspected_drug{k}_qty_units", 2)]
    return spec


_PROPERTY_SPEC = [
    ("incident_date", 8), ("property_loss_type", 1), ("property_descr", 2), ("property_value", 9),
    ("date_recovered", 8), ("motor_vehicles_stolen", 2), ("motor_vehicles_recovered", 2),
] + _drug_slots()

PROPERTY = PREFIX + _chain(26, _PROPERTY_SPEC, open_last=True)

_VICTIM_SPEC = [("incident_date", 8), ("victim_seq_no", 3)] + [
    (f"victim_of_ucr_offense{k}", 3) for k in range(1, 11)
] + [
    ("victim_type", 1), ("victim_age", 2), ("victim_sex", 1), ("victim_race", 1),
    ("victim_ethnicity", 1), ("victim_resident_status", 1), ("agg_aslt_hom_circumstances1", 2),
    ("agg_aslt_hom_circumstances2", 2), ("justifiable_hom_circumstances", 1),
] + [(f"victim_injury{k}_type", 1) for k in range(1, 6)]
for _k in range(1, 11):
    _VICTIM_SPEC += [(f"offender_no_relation{_k}", 2), (f"victim_offender_relation{_k}", 2)]

VICTIM = PREFIX + _chain(26, _VICTIM_SPEC, open_last=True)

OFFENDER = PREFIX + _chain(26, [
    ("incident_date", 8), ("offender_seq_no", 2), ("offender_age", 2), ("offender_sex", 1),
    ("offender_race", 1),
], open_last=True)

_ARRESTEE_SPEC = [
    ("incident_date", 8), ("arrestee_seq_no", 2), ("arrest_transaction_no", 12), ("arrest_date", 8),
    ("arrest_type", 1), ("multi_arrestee_seg_ind", 1), ("ucr_arrest_offense_code", 3),
    ("arrestee_weapon1", 2), ("arrestee_weapon1_automatic", 1), ("arrestee_weapon2", 2),
    ("arrestee_weapon2_automatic", 1), ("arrestee_age", 2), ("arrestee_sex", 1), ("arrestee_race", 1),
    ("arrestee_ethnicity", 1), ("arrestee_residency", 1), ("arrestee_under_18_disp", 1),
]

ARRESTEE = PREFIX + _chain(26, _ARRESTEE_SPEC, open_last=True)

# Segment 07 as stored: the second weapon is split 1 + 2 characters.
ARREST = PREFIX + _chain(26, [
    ("arrest_date", 8), ("arrestee_seq_no", 2), ("city_submission", 4), ("arrest_type", 1),
    ("ucr_offense", 3), ("arrestee_weapon1", 2), ("arrestee_weapon1_automatic", 1),
    ("arrestee_weapon2", 1), ("arrestee_weapon2_automatic", 2), ("arrestee_age", 2),
    ("arrestee_sex", 1), ("arrestee_race", 1), ("arrestee_ethnicity", 1), ("arrestee_residency", 1),
    ("arrestee_under_18_disp", 1),
], open_last=True)

# Segment 07 as the standard view reads it: weapon code of two characters, then its one-character flag.
ARREST_REALIGNED = [
    Field("arrestee_weapon2", 47, 2) if f.name == "arrestee_weapon2"
    else Field("arrestee_weapon2_automatic", 49, 1) if f.name == "arrestee_weapon2_automatic"
    else f
    for f in ARREST
]

_TEN_OFFENSES = [(f"ucr_offense{k}", 3) for k in range(1, 11)]

WINDOW_EX_CLEAR = PREFIX + _chain(26, [
    ("incident_date", 8), ("report_date_ind", 1), ("incident_hour", 2), ("total_offenses", 2),
    ("total_victims", 3), ("total_offenders", 2), ("total_arrestees", 2), ("city_submission", 4),
    ("ex_cleared", 1), ("ex_cleared_date", 8),
] + _TEN_OFFENSES, open_last=True)

WINDOW_PROPERTY = PREFIX + _chain(26, _PROPERTY_SPEC + _TEN_OFFENSES, open_last=True)

WINDOW_ARRESTEE = PREFIX + _chain(26, _ARRESTEE_SPEC + [("window_clearance_flag", 1)] + _TEN_OFFENSES,
                                  open_last=True)


@dataclass(frozen=True)
class Segment:
    code: str
    table: str
    layout: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.layout]

    @property
    def nominal_length(self) -> int:
        return self.layout[-1].end


# Segment code, raw table name and layout, in the order the ledger lists them.
SEGMENTS: tuple[Segment, ...] = (
    Segment("BH", "batch_header", tuple(HEADER)),
    Segment("B1", "batch_header_p1", tuple(PREFIX + HEADER_P1_BODY)),
    Segment("B2", "batch_header_p2", tuple(PREFIX + HEADER_P2_BODY)),
    Segment("B3", "batch_header_p3", tuple(PREFIX + HEADER_P3_BODY)),
    Segment("01", "administrative", tuple(ADMINISTRATIVE)),
    Segment("02", "offense", tuple(OFFENSE)),
    Segment("03", "property", tuple(PROPERTY)),
    Segment("04", "victim", tuple(VICTIM)),
    Segment("05", "offender", tuple(OFFENDER)),
    Segment("06", "arrestee", tuple(ARRESTEE)),
    Segment("07", "arrest", tuple(ARREST)),
    Segment("W1", "window_ex_clear", tuple(WINDOW_EX_CLEAR)),
    Segment("W3", "window_property", tuple(WINDOW_PROPERTY)),
    Segment("W6", "window_arrestee", tuple(WINDOW_ARRESTEE)),
)

SEGMENT_CODES: tuple[str, ...] = tuple(s.code for s in SEGMENTS)
BY_CODE: dict[str, Segment] = {s.code: s for s in SEGMENTS}
BY_TABLE: dict[str, Segment] = {s.table: s for s in SEGMENTS}

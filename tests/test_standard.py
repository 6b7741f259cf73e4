"""Standard views: typing, the open-tail cut, the arrestee repair and the arrest realignment."""

from __future__ import annotations

import datetime as dt

import pytest

from incident_lake.operators.headers import std_batch_header, std_batch_header_columns
from incident_lake.operators.layouts import BY_CODE
from incident_lake.operators.standard import misaligned_split, standard_columns, standardize_lines
from lines import decoded, render


def test_administrative_typing_and_tail_cut(spark):
    line = render("01", {"ex_cleared_date": "20170412   N"}, state_code="12", ori="IL001000A",
                  incident_no="A 1", incident_date="20170309", incident_hour="-4", total_offenses="02",
                  total_victims="001", total_offenders="  ", total_arrestees="00", ex_cleared="A")
    row = standardize_lines(decoded(spark, [line], 2017), "std_administrative").first()
    assert row.incident_no == "A 1"
    assert row.incident_date == dt.date(2017, 3, 9)
    assert row.incident_hour == 4 and row.total_offenses == 2 and row.total_offenders is None
    assert row.ex_cleared_date == dt.date(2017, 4, 12)


def test_offender_race_tail_and_zero_age(spark):
    line = render("05", {"offender_race": "WH"}, offender_seq_no="0#", offender_age="00", offender_sex="M")
    row = standardize_lines(decoded(spark, [line]), "std_offender").first()
    assert row.offender_race == "W" and row.offender_age == 0 and row.offender_seq_no == 0


def test_property_value_zero_and_junk(spark):
    lines = [render("03", property_value="000000000"), render("03", property_value="#########"),
             render("03", property_value="")]
    got = [r.property_value for r in standardize_lines(decoded(spark, lines), "std_property").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [0, None, None]


def test_offense_markers(spark):
    line = render("02", automatic_ind1="A", automatic_ind2=" ", automatic_ind3="X", bias_motivation="88")
    row = standardize_lines(decoded(spark, [line]), "std_offense").first()
    assert (row.automatic_ind1, row.automatic_ind2, row.automatic_ind3) == (True, False, False)


def _arrestee_values():
    return dict(state_code="44", ori="VT001000A", incident_no="INC000000001", incident_date="20150203",
                arrestee_seq_no="01", arrest_transaction_no="T 2345678901", arrest_date="20150204", arrest_type="O",
                multi_arrestee_seg_ind="N", ucr_arrest_offense_code="13A", arrestee_weapon1="11",
                arrestee_weapon1_automatic="A", arrestee_weapon2="12", arrestee_age="25", arrestee_sex="M",
                arrestee_race="W", arrestee_ethnicity="N", arrestee_residency="R", arrestee_under_18_disp="H")


def test_shifted_arrestee_equals_its_twin(spark):
    for code, view in [("06", "std_arrestee"), ("W6", "std_window_arrestee")]:
        values = _arrestee_values()
        if code == "W6":
            values.update(window_clearance_flag="Y", ucr_offense1="13A", ucr_offense10="23C")
        straight = render(code, values)
        shifted = straight[:47] + "X" + straight[47:]
        other_state = render(code, {**values, "state_code": "43"})
        rows = standardize_lines(decoded(spark, [straight], 2014).unionByName(decoded(spark, [shifted], 2015)),
                                 view).collect()
        by_year = {r.nibrs_year: r.asDict() for r in rows}
        a, b = by_year[2014], by_year[2015]
        a.pop("nibrs_year"), b.pop("nibrs_year")
        assert a == b
        assert a["arrest_transaction_no"] == "T2345678901"
        unshifted_2015 = standardize_lines(decoded(spark, [other_state], 2015), view).first()
        assert unshifted_2015.arrest_date == dt.date(2015, 2, 4)
        flags = misaligned_split(decoded(spark, [straight], 2014).unionByName(decoded(spark, [shifted], 2015))
                                 .unionByName(decoded(spark, [other_state], 2015))).collect()
        assert sorted(f.misaligned for f in flags) == [False, False, True]


def test_window_arrestee_column_order(spark):
    cols = standard_columns("std_window_arrestee")
    assert cols.index("arrestee_ethnicity") == cols.index("arrestee_sex") - 1
    assert cols.index("arrestee_age") == cols.index("arrestee_ethnicity") - 1


def test_arrest_second_weapon_realigned(spark):
    line = render("07", {"arrestee_weapon2": "1", "arrestee_weapon2_automatic": "3A"}, arrest_date="20200101")
    row = standardize_lines(decoded(spark, [line]), "std_arrest").first()
    assert row.arrestee_weapon2 == "13" and row.arrestee_weapon2_automatic == "A"


def test_window_ex_clear_old_dates(spark):
    line = render("W1", incident_date="19890704", ex_cleared_date="19890704", incident_hour="07")
    row = standardize_lines(decoded(spark, [line]), "std_window_ex_clear").first()
    assert row.incident_date == dt.date(1989, 7, 4) and row.ex_cleared_date is None and row.incident_hour == 7


def _header_part(code, **values):
    return render(code, values)


def test_header_forms(spark):
    common = dict(state_code="12", ori="IL001000A")
    b1 = _header_part("B1", city="Elm Falls", state_abbr="IL", core_city="Y", **common)
    b2 = _header_part("B2", city1_curr_pop="000041250", **common)
    b3 = _header_part("B3", months_reported="12", ind_1_6_12="", jan_zero_rpt="Y", **common)
    orphan2 = _header_part("B2", state_code="13", ori="IN001000A", city1_curr_pop="000000100")
    orphan3 = _header_part("B3", state_code="13", ori="IN001000A", months_reported="03")
    bh = render("BH", {"state_code": "12", "ori": "IL001000A", "city": "Elm Falls", "core_city": "N",
                       "months_reported": "11"})
    df = decoded(spark, [b1, b2, b3, b2, orphan2, orphan3, bh, bh], 2019)
    rows = std_batch_header(df).collect()
    assert len(rows) == 3
    assert rows[0].__fields__ == std_batch_header_columns() and len(std_batch_header_columns()) == 83
    il = [r for r in rows if r.ori == "IL001000A"]
    assert {r.segment for r in il} == {"BH"}
    assembled = [r for r in il if r.months_reported == 12][0]
    assert assembled.city == "ELM FALLS" and assembled.county1_curr_pop == 41250 and assembled.ind_1_6_12 == 0
    assert assembled.jan_zero_rpt is True and assembled.feb_zero_rpt is False and assembled.core_city is True
    orphan = [r for r in rows if r.ori == "IN001000A"][0]
    assert orphan.nibrs_year == 2019 and orphan.state_code == "13" and orphan.county1_curr_pop == 100
    assert orphan.city is None and orphan.months_reported == 3
    assert BY_CODE["BH"].nominal_length == 284


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_view_in_one_pass_equals_form_by_form(spark, data_root, folder):
    from frames import diff, spark_rows
    from incident_lake.operators.decode import decode_segment
    from incident_lake.operators.headers import std_batch_header_from_raw
    from incident_lake.plans.jobs import Inputs

    lines = Inputs(spark, f"{data_root}/{folder}").lines
    one_pass = std_batch_header(lines)
    by_form = std_batch_header_from_raw(*(decode_segment(lines, code) for code in ("BH", "B1", "B2", "B3")))
    assert one_pass.schema == by_form.schema
    got, expected = spark_rows(one_pass), spark_rows(by_form)
    assert got == expected, diff(got, expected)
    keys = [(r.nibrs_year, r.ori) for r in one_pass.collect()]
    assert keys == sorted(keys)

"""Code labels: one lookup per coded column, checked on small code lists."""

from __future__ import annotations

from incident_lake.operators.enrich import label_codes

DOMAINS = [("sex", "sex"), ("weapon", "weapon"), ("other", "no_such_list")]


def labelled(spark, rows, codes):
    facts = spark.createDataFrame(rows, "id int, sex string, weapon string, note string, other string")
    return label_codes(facts, spark.createDataFrame(codes, "domain string, code string, label string"), DOMAINS)


def test_labels_stand_after_their_columns_and_keep_every_row(spark):
    codes = [("sex", "F", "Female"), ("sex", "M", "Male"), ("weapon", "M", "Mace"), ("weapon", "01", "z"), ("weapon", "01", "a"),
             ("unused", "F", "wrong")]
    rows = [(1, "F", "M", "x", "F"), (1, "F", "M", "x", "F"), (2, "f", "01", None, None), (3, None, "99", "y", "M")]
    got = labelled(spark, rows, codes)
    assert got.columns == ["id", "sex", "sex_label", "weapon", "weapon_label", "note", "other", "other_label"]
    assert sorted((r.id, r.sex_label or "", r.weapon_label or "", r.other_label) for r in got.collect()) == [
        (1, "Female", "Mace", None), (1, "Female", "Mace", None), (2, "", "a", None), (3, "", "", None)]


def test_labels_need_no_join(spark):
    plan = labelled(spark, [(1, "F", "M", "x", "F")], [("sex", "F", "Female")])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_no_code_lists(spark):
    got = labelled(spark, [(1, "F", "M", "x", "F")], []).first()
    assert (got.sex_label, got.weapon_label, got.other_label) == (None, None, None)

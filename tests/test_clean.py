"""Cleaning rules on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_lake.functions import clean


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_keeps_inner_spaces(spark):
    assert one(spark, clean.clean_trim, " AB 12  ") == "AB 12"
    assert one(spark, clean.clean_trim, "   ") == ""


def test_code_deletes_all_whitespace(spark):
    assert one(spark, clean.clean_code, "AB 12-X") == "AB12-X"
    for blank in ["", "   ", "\n", " \t\r\n\f"]:
        assert one(spark, clean.clean_code, blank) is None


def test_code_with_junk_characters(spark):
    assert one(spark, lambda c: clean.clean_integer(c, "smallint", "-"), "-4") == 4
    assert one(spark, lambda c: clean.clean_integer(c, "int", "#"), "#########") is None
    assert one(spark, lambda c: clean.clean_code(c, "*"), "*") is None


@pytest.mark.parametrize("raw,expected", [
    ("20170309", dt.date(2017, 3, 9)), ("", None), ("20170230", None), ("19890704", None),
    ("20400101", None), ("2017039 ", None), ("00000000", None), ("2017 0309", dt.date(2017, 3, 9)),
])
def test_date(spark, raw, expected):
    assert one(spark, clean.clean_date, raw) == expected


def test_date_from_1900(spark):
    assert one(spark, lambda c: clean.clean_date(c, min_year=1900), "19890704") == dt.date(1989, 7, 4)


def test_integer(spark):
    assert one(spark, lambda c: clean.clean_integer(c, "int"), "000000000") == 0
    assert one(spark, lambda c: clean.clean_integer(c, "int"), "   ") is None
    assert one(spark, lambda c: clean.clean_integer(c, "smallint"), "00") == 0


def test_integer_junk_fails(spark):
    with pytest.raises(Exception):
        one(spark, lambda c: clean.clean_integer(c, "smallint"), "zz")


def test_text_population_default_zero_and_flags(spark):
    assert one(spark, lambda c: clean.clean_text(c, upper=True), "Elm Falls   ") == "ELM FALLS"
    assert one(spark, clean.clean_population, "000000000") is None
    assert one(spark, clean.clean_population, "000041250") == 41250
    assert one(spark, clean.clean_default_zero, "  ") == 0
    assert one(spark, clean.clean_default_zero, "12") == 12
    assert one(spark, clean.clean_yes_no, "Y") is True
    assert one(spark, clean.clean_month_flag, " ") is False
    assert one(spark, clean.clean_month_flag, "N") is False
    assert one(spark, clean.clean_marker_flag, " ") is False
    assert one(spark, clean.clean_marker_flag, "A") is True


def test_load_timestamp_floors_to_second(spark):
    at = dt.datetime(2024, 5, 1, 12, 30, 15, 987654, tzinfo=dt.timezone.utc)
    got = spark.range(1).select(clean.load_timestamp(at).alias("t")).first()["t"]
    assert got.replace(tzinfo=None) == dt.datetime(2024, 5, 1, 12, 30, 15)


def test_blank_header_values_are_missing(spark):
    assert [one(spark, clean.clean_population, v) for v in ("", "   ", "000000000", "000000120")] == [None, None, None, 120]
    assert [one(spark, clean.clean_yes_no, v) for v in ("", " ", "Y", "N")] == [None, None, True, False]
    for rule, junk in ((clean.clean_population, "12x"), (clean.clean_yes_no, "?")):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            one(spark, rule, junk)

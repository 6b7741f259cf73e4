"""Reports that join incidents with the agency directory or the batch headers, on small rows built here."""

from __future__ import annotations

from incident_lake.operators import approx, reports

KEYS = "nibrs_year smallint, ori string, incident_no string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_incidents_are_counted_once_and_named_by_the_smallest_listing(spark):
    incidents = spark.createDataFrame([(2020, "A", "1"), (2020, "A", "1"), (2020, "A", "2"), (2021, "A", "1"), (2020, "B", "1")], KEYS)
    directory = spark.createDataFrame([("A", "Zed"), ("A", "Abe"), ("C", "Cole"), (None, "None")], "ori string, agency_name string")
    assert rows(reports.incidents_by_agency_year(incidents, directory)) == [
        (2020, "A", 2, "Abe"), (2020, "B", 1, None), (2021, "A", 1, "Abe")]
    assert rows(reports.agency_directory_match(incidents, directory)) == [("A", 3, True), ("B", 1, False), ("C", 0, True)]


def test_coverage_takes_the_most_months_of_repeated_headers(spark):
    headers = spark.createDataFrame(
        [(2020, "A", "VT", 12), (2020, "A", "VT", 3), (2020, "B", "VT", 6), (2020, "C", "NY", None), (2020, None, "VT", 12)],
        "nibrs_year smallint, ori string, state_abbr string, months_reported int")
    assert rows(reports.agency_reporting_coverage(headers)) == [(2020, "NY", 1, 0, None), (2020, "VT", 2, 1, 9.0)]


def test_rate_needs_offenses_and_a_population(spark):
    offenses = spark.createDataFrame([(2020, "A", "1"), (2020, "A", "1"), (2020, "B", "1"), (2021, "A", "1")], KEYS)
    headers = spark.createDataFrame([(2020, "A", 500), (2020, "A", 1000), (2020, "B", None), (2020, "C", 10)],
                                    "nibrs_year smallint, ori string, county1_curr_pop int")
    assert rows(reports.offense_rate_per_100k(offenses, headers)) == [(2020, "A", 2, 1000, 200.0)]


def test_age_quantiles_leave_out_codes_that_are_no_age(spark):
    ages = [f"{n:02d}" for n in range(0, 100)] + ["NN", "BB", None, "7"]
    victims = spark.createDataFrame([(2020, a) for a in ages], "nibrs_year smallint, victim_age string")
    ((year, n, p50, p90),) = rows(approx.approx_victim_age_quantiles(victims))
    assert (year, n) == (2020, 98) and abs(p50 - 49) <= 1 and abs(p90 - 88.2) <= 1


def test_agencies_with_a_twentieth_of_all_lines_are_reported(spark):
    oris = ["BIG000000"] * 90 + ["MID000000"] * 6 + ["LOW000000"] * 4
    lines = spark.createDataFrame([(f"0144{ori}",) for ori in oris], "line string")
    assert rows(approx.approx_top_agencies(lines)) == [("BIG000000", 0.9), ("MID000000", 0.06)]

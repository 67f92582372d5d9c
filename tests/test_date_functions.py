import pytest
from pyspark.sql import functions as F

from panelwright.functions import ages, dates
from panelwright.sources import landing
from tests.support import assert_cases, day, parse_utc_timestamp


def parse_case_dates(*cases):
    """Return the test cases with every string that starts with a digit parsed as a date."""
    return [
        tuple(day(v) if isinstance(v, str) and v[0].isdigit() else v for v in case)
        for case in cases
    ]


def test_elapsed_rounds_down_to_whole_units(spark):
    cases = parse_case_dates(
        ("2021-01-01", "2021-01-14", 0),
        ("2021-01-01", "2021-01-15", 1),
        ("2021-01-02", "2021-01-01", -1),
    )
    assert_cases(spark, "a date, b date", dates.elapsed("a", "b", "fortnights"), cases)
    with pytest.raises(ValueError, match="months"):
        dates.elapsed("a", "b", "months")


def test_period_start_handles_dates_before_and_after_anchor(spark):
    cases = parse_case_dates(
        ("2022-07-05", "2022-07-05"),
        ("2022-08-01", "2022-07-05"),
        ("2022-07-04", "2022-06-07"),
    )
    assert_cases(
        spark, "d date", dates.period_start("d", F.lit(day("2022-07-05")), 28), cases
    )


def test_timestamp_from_12_hour_clock(spark):
    timestamp = dates.timestamp_from_12_hour(
        F.lit(day("2023-05-01")), F.col("h"), F.col("m"), F.col("half")
    )
    cases = [
        (12, 5, "AM", parse_utc_timestamp("2023-05-01 00:05")),
        (12, 5, "PM", parse_utc_timestamp("2023-05-01 12:05")),
        (7, 0, None, parse_utc_timestamp("2023-05-01 07:00")),
        (13, 0, "PM", None),
        (2**31 - 1, 2**31 - 1, "AM", None),
        (7, None, "AM", None),
    ]
    assert_cases(spark, "h int, m int, half string", timestamp, cases)


def test_replace_date_parts_returns_null_for_invalid_date(spark):
    cases = parse_case_dates(
        ("2020-02-29", None), ("2020-03-31", "2021-03-31"), (None, None)
    )
    assert_cases(spark, "d date", dates.replace_date_parts("d", year=2021), cases)


def test_corrects_implausible_dates(spark):
    cases = parse_case_dates(
        ("2021-03-31", "2021-03-10", "2021-02-28"),
        ("2021-12-20", "2021-01-10", "2020-12-20"),
        ("2031-02-01", "2021-03-10", "2021-02-01"),
        ("2020-12-01", "2020-05-01", "2019-12-01"),
        ("2020-07-01", "2020-05-01", "2020-07-01"),
        ("2012-02-29", "2021-03-10", "2012-03-29"),
        ("2021-03-01", "2021-03-10", "2021-03-01"),
        ("2012-01-01", None, "2012-01-01"),
    )
    assert_cases(
        spark,
        "d date, visit date",
        dates.correct_implausible_date("d", "visit", day("2019-11-17")),
        cases,
    )


def test_completed_years_compares_days_numerically(spark):
    cases = parse_case_dates(
        ("2000-03-10", "2020-03-09", 19),
        ("2000-03-09", "2020-03-10", 20),
        ("2000-02-29", "2021-02-28", 20),
    )
    assert_cases(spark, "born date, d date", ages.completed_years("born", "d"), cases)


def test_day_of_turning_returns_first_date_at_given_age(spark):
    boundary_dates = [
        F.date_add(ages.day_of_turning("born", age), offset)
        for age in (16, 17, 50)
        for offset in (-1, 0)
    ]
    computed_ages = F.array(*(ages.age_on("born", as_of) for as_of in boundary_dates))
    assert_cases(
        spark,
        "born date",
        computed_ages,
        [(day("1970-06-15"), [15, 16, 16, 17, 49, 50])],
    )


def test_school_year_uses_country_specific_cutoffs(spark):
    cases = parse_case_dates(
        ("2016-08-31", "England", "2020-09-01", 0),
        ("2016-09-01", "Wales", "2020-09-01", None),
        ("2016-02-29", "Scotland", "2020-08-15", 0),
        ("2016-03-01", "Scotland", "2021-08-14", None),
        ("2016-07-01", "Northern Ireland", "2021-09-01", 1),
        ("2016-07-02", "Northern Ireland", "2021-09-01", 0),
        ("2003-01-01", "England", "2021-08-31", 13),
        ("2003-01-01", "England", "2021-09-01", None),
        ("2010-01-01", None, "2021-09-01", None),
    )
    year = ages.school_year(ages.school_start("born", "country"), "d")
    assert_cases(spark, "born date, country string, d date", year, cases)


def test_parses_timestamps_from_filenames(spark):
    cases = [
        ("a/x_20210305.csv", parse_utc_timestamp("2021-03-05")),
        ("a/x_20210305_140709.txt", parse_utc_timestamp("2021-03-05 14:07:09")),
        ("a/x_2021-03-05T140709.json", parse_utc_timestamp("2021-03-05 14:07:09")),
        ("a/x_20210230.csv", None),
        ("a/x_20210305_final.csv", None),
    ]
    assert_cases(spark, "file_path string", landing.parse_filename_timestamp(), cases)

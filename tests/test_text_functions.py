"""Tests for text cleaning and parsing. All addresses, barcodes and malformed strings are synthetic."""

from pyspark.sql import functions as F

from panelwright.functions import identifiers, parsing, patterns, text
from panelwright.functions.patterns import PatternRule
from tests.support import assert_cases, day, parse_utc_timestamp


def test_clean_job_answer(spark):
    cases = [
        (" part-time\r\nnurse!! ", "PART TIME NURSE"),
        ("café owner & cook", "CAFOWNER & COOK"),
        ("a ! b", "A B"),
        ("n/a", None),
        ("Not-applicable", None),
        ("none of these", "NONE OF THESE"),
        ("---", None),
        (None, None),
        ("word " * 20_000, ("WORD " * 20_000).strip()),
    ]
    assert_cases(spark, "t string", text.clean_job_answer("t"), cases)


def test_normalise_upper(spark):
    cases = [
        (" île \t dorvane . ", "ÎLE DORVANE"),
        ("u.k..", "U.K."),
        (".", ""),
        (None, None),
    ]
    assert_cases(spark, "t string", text.normalise_upper("t"), cases)


def test_sentence_case(spark):
    assert_cases(
        spark,
        "t string",
        text.sentence_case("t"),
        [("IN PROGRESS", "In progress"), ("", ""), (None, None)],
    )


def test_is_malformed_email(spark):
    malformed = [
        "@mail.invalid",
        "a@mail",
        "a b@mail.invalid",
        "a@b@mail.invalid",
        "a.b@mail",
    ]
    cases = [
        ("a@mail.invalid", False),
        ("a@.", False),
        (None, None),
        *((address, True) for address in malformed),
    ]
    assert_cases(spark, "t string", text.is_malformed_email("t"), cases)


def test_clean_home_visit_barcode(spark):
    cases = [
        ("okw-2345-6789", "OKW23456789"),
        ("0KC7O1I2345", "OKC70112345"),
        ("QKN1234", "OKN00001234"),
        ("XYZ92345678", "OKS02345678"),
        ("OKW123456789", "OKS23456789"),
        ("OKS00000000", None),
        ("OKS0000000O", "OKS00000000"),
        ("OKS123", None),
        ("", None),
    ]
    assert_cases(spark, "t string", identifiers.clean_home_visit_barcode("t"), cases)


def test_null_if_blank_serial(spark):
    cases = [("ABC0000", None), ("ABC0100", "ABC0100"), ("ABC", "ABC")]
    assert_cases(spark, "t string", identifiers.null_if_blank_serial("t"), cases)


def test_clean_postcode(spark):
    cases = [
        ("z1 2ab", "Z1  2AB"),
        ("ZZ1A-2AB", "ZZ1A2AB"),
        ("2ab", "    2AB"),
        ("ab", None),
        ("ZZZ1A 2AB", None),
    ]
    assert_cases(spark, "t string", identifiers.clean_postcode("t"), cases)


def test_parse_double_accepts_only_finite_decimals(spark):
    invalid_values = ["NaN", "Infinity", "12d", "12,5", "<5", "1e999", "", None]
    cases = [
        ("-1.5e2", -150.0),
        (".5", 0.5),
        ("7.", 7.0),
        *((value, None) for value in invalid_values),
    ]
    assert_cases(spark, "t string", parsing.parse_double("t"), cases)


def test_date_and_timestamp_parsing_is_strict(spark):
    date_cases = [
        ("2020-02-29", day("2020-02-29")),
        ("2021-02-29", None),
        ("2021-02", None),
        ("unknown", None),
    ]
    assert_cases(spark, "t string", parsing.parse_date("t"), date_cases)
    timestamp_cases = [
        ("2021-03-05T14:07:09Z", parse_utc_timestamp("2021-03-05 14:07:09")),
        ("2021-03-05T14:07:09.250Z", parse_utc_timestamp("2021-03-05 14:07:09.250")),
        ("2021-03-05", None),
    ]
    assert_cases(spark, "t string", parsing.parse_iso_time("t"), timestamp_cases)


def test_returns_only_highest_priority_labels(spark):
    rules = [
        PatternRule("nurse", "NURSE", unless="NURSERY", priority=2),
        PatternRule("cook", "COOK"),
        PatternRule("ward", "WARD", priority=2),
    ]
    cases = [
        ("WARD NURSE AND COOK", ["nurse", "ward"]),
        ("NURSERY COOK", ["cook"]),
        ("X" * 50_000 + " COOK", ["cook"]),
        ("PILOT", None),
        (None, None),
    ]
    assert_cases(spark, "t string", patterns.top_priority_labels("t", rules), cases)


def test_resolve_label(spark):
    label_expr = patterns.resolve_label(
        "labels", prefer=[("b", F.col("early"))], otherwise="unsure"
    )
    cases = [
        (["a"], False, "a"),
        (["a", "b"], True, "b"),
        (["a", "b"], False, "unsure"),
        (None, True, "unsure"),
    ]
    assert_cases(spark, "labels array<string>, early boolean", label_expr, cases)

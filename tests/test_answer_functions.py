import pytest
from pyspark.sql import functions as F

from panelwright.functions import answers, recode, rowwise
from panelwright.functions.recode import ANY, REFUSE
from tests.support import assert_cases

NAN = float("nan")


def test_rowwise_predicates_never_return_null(spark):
    columns = ["a", "b"]
    predicates = F.array(
        rowwise.any_not_null(columns),
        rowwise.all_not_null(columns),
        rowwise.any_in(columns, "Yes", "Maybe"),
        rowwise.all_in(columns, "No", None),
    )
    cases = [
        (None, None, [False, False, False, True]),
        ("No", None, [True, False, False, True]),
        ("No", "Yes", [True, True, True, False]),
    ]
    assert_cases(spark, "a string, b string", predicates, cases)


def test_count_matching_columns_handles_values_and_nulls(spark):
    counts = F.array(
        rowwise.count_matching_columns(["a", "b"], "Yes"),
        rowwise.count_matching_columns(["a", "b"], None),
    )
    assert_cases(
        spark,
        "a string, b string",
        counts,
        [("Yes", None, [1, 1]), ("yes", "No", [0, 0])],
    )


def test_rowwise_arithmetic(spark):
    columns = ["a", "b"]
    results = F.array(
        rowwise.sum_non_null(columns, at_most=7),
        rowwise.mean_per_positive(columns),
        rowwise.largest(columns),
        rowwise.largest(columns, require_all=True),
    )
    cases = [
        (6.0, 4.0, [7.0, 5.0, 6.0, 6.0]),
        (6.0, 0.0, [6.0, 6.0, 6.0, 6.0]),
        (0.0, None, [0.0, None, 0.0, None]),
        (None, None, [None, None, None, None]),
    ]
    assert_cases(spark, "a double, b double", results, cases)


def test_recode_handles_mapped_unmapped_and_null_values(spark):
    labels = {"a": "A", "erased": None}
    variants = F.array(
        recode.recode("v", labels),
        recode.recode("v", labels, unlisted="other", if_null="none"),
    )
    cases = [
        ("a", ["A", "A"]),
        ("erased", [None, None]),
        ("b", ["b", "other"]),
        (None, [None, "none"]),
    ]
    assert_cases(spark, "v string", variants, cases)


def test_recode_can_raise_on_unmapped_values(spark):
    assert_cases(
        spark,
        "v string",
        recode.recode("v", {"a": "A"}, unlisted=REFUSE),
        [("a", "A"), (None, None)],
    )
    with pytest.raises(Exception, match="No label for the value b"):
        assert_cases(
            spark,
            "v string",
            recode.recode("v", {"a": "A"}, unlisted=REFUSE),
            [("b", None)],
        )


def test_bands_include_their_lower_bound(spark):
    cases = [
        (-0.1, None),
        (0.0, "low"),
        (42.9, "low"),
        (43.0, "high"),
        (NAN, None),
        (None, None),
    ]
    assert_cases(spark, "v double", recode.band("v", {43: "high", 0: "low"}), cases)


def test_decision_table_uses_first_matching_rule(spark):
    table = recode.decision_table(
        ["a", "b"],
        [(1, None, "first"), ((1, None), ANY, "second")],
        otherwise="neither",
    )
    cases = [
        (1, None, "first"),
        (1, 5, "second"),
        (None, None, "second"),
        (2, None, "neither"),
    ]
    assert_cases(spark, "a int, b int", table, cases)


def test_any_selected_combines_multiselect_columns(spark):
    no_symptoms = ["None of these symptoms"]
    cases = [
        (["Fever"], None, "Yes"),
        (no_symptoms, ["Cough"], "Yes"),
        (no_symptoms, [], "No"),
        (no_symptoms, None, None),
    ]
    assert_cases(
        spark,
        "a array<string>, b array<string>",
        answers.any_selected(["a", "b"]),
        cases,
    )


def test_form_outcomes(spark):
    cases = [
        (1, False, "No", "Non-response"),
        (1, True, "Yes", "Partially Completed"),
        (1, None, None, "Completed"),
        (None, False, "Yes", "Not Completed"),
    ]
    outcome = answers.form_outcome("sent", "flushed", "confirmed")
    assert_cases(spark, "sent int, flushed boolean, confirmed string", outcome, cases)

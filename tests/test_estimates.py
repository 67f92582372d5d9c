import random
from collections import defaultdict

import numpy as np
import pytest

from panelwright.operators.regression import predict_probability, fit_logistic
from panelwright.plans import estimates, summaries
from tests.support import (
    collect_by_key,
    day,
    read_records,
    collect_records,
    collect_sorted_rows,
    create_df,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_propensities_maximise_the_likelihood(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_records(estimates.response_propensity(spark, data_dir))
    participants = {
        participant["participant_id"]: participant
        for participant in read_records(data_dir, "participants")
    }
    outcomes = defaultdict(list)
    for response in read_records(data_dir, "survey_responses"):
        participant = participants.get(response["participant_id"], {})
        has_covariates = (
            participant.get("date_of_birth")
            and participant["household_size"] is not None
        )
        if (
            has_covariates
            and participant["sex"] in ("Female", "Male")
            and response["completion_status"] is not None
        ):
            outcomes[participant["participant_id"]].append(
                response["completion_status"] == "Completed"
            )
    actual = {
        row["participant_id"]: (row["invitations"], row["completions"]) for row in rows
    }
    assert actual == {
        participant_id: (len(results), sum(results))
        for participant_id, results in outcomes.items()
    }

    scored_participants = [participants[row["participant_id"]] for row in rows]
    features = np.array(
        [
            (
                1,
                (day("2023-01-01") - p["date_of_birth"]).days / 365.25,
                min(p["household_size"], 5),
                p["sex"] == "Female",
            )
            for p in scored_participants
        ]
    )
    fitted, trials, successes, weights = (
        np.array([row[name] for row in rows])
        for name in ("propensity", "invitations", "completions", "response_weight")
    )
    log_odds = np.log(fitted / (1 - fitted))
    assert features @ np.linalg.lstsq(features, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-9
    )
    assert features.T @ (successes - trials * fitted) == pytest.approx(
        np.zeros(4), abs=1e-6
    )
    assert weights == pytest.approx(1 / fitted)


@pytest.mark.parametrize(
    "cells",
    [[], [(0, 3, 3), (1, 2, 2)], [(0, 3, 0), (1, 2, 2)], [(0, 4, 2), (1, 2, 2)]],
    ids=["no examples", "only successes", "separated", "partly separated"],
)
def test_fit_logistic_returns_none_without_finite_coefficients(spark, cells):
    assert (
        fit_logistic(
            create_df(spark, "x int, n int, s int", cells),
            ["x"],
            trials="n",
            successes="s",
        )
        is None
    )


def test_fit_logistic_handles_constant_and_collinear_features(spark):
    df = create_df(
        spark,
        "x int, copy int, one int, zero int, n int, s int",
        [(0, 0, 1, 0, 4, 1), (1, 1, 1, 0, 5, 4)],
    )
    features = ["x", "copy", "one", "zero"]
    fitted = df.withColumn(
        "p",
        predict_probability(
            features, fit_logistic(df, features, trials="n", successes="s")
        ),
    )
    assert collect_by_key(fitted, "x", "p") == pytest.approx({0: 0.25, 1: 0.8})


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in read_records(data_dir, "survey_responses"):
        month = f"{row['visit_datetime']:%Y-%m}" if row["visit_datetime"] else "unknown"
        for group in (
            ("month", month),
            ("version", str(row["survey_version"])),
            ("all", "all"),
        ):
            groups[group].append(row)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            summaries.approx_participant_counts(spark, data_dir)
        )
    }
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        distinct_counts = [
            len({row[name] for row in rows} - {None})
            for name in ("participant_id", "household_id")
        ]
        assert actual[group][0] == len(rows)
        assert actual[group][1:] == pytest.approx(distinct_counts, rel=0.03, abs=1)


def test_approx_distinct_counts_ignore_duplicates_at_high_cardinality(spark, tmp_path):
    responses = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "string(id) AS participant_id",
        "id AS household_id",
        "4 AS survey_version",
        "timestamp(null) AS visit_datetime",
    )
    results = []
    for name, df in (
        ("once", responses),
        ("twice", responses.union(responses).repartition(5)),
    ):
        df.write.parquet(str(tmp_path / name / "survey_responses.parquet"))
        results.append(
            collect_sorted_rows(
                summaries.approx_participant_counts(spark, str(tmp_path / name)),
                "participants",
                "households",
            )
        )
    assert results[0] == results[1]
    assert results[0][0] == pytest.approx((100_000, 100_000), rel=0.03)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in read_records(data_dir, "lab_results"):
        reading = row["cq_value" if row["test_type"] == "swab" else "antibody_value"]
        if reading is not None and not np.isnan(reading):
            groups[row["test_type"], row["lab_id"]].append(reading)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(summaries.approx_result_summary(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, readings in groups.items():
        count = len(readings)
        assert actual[group][:4] == pytest.approx(
            (count, min(readings), max(readings), sum(readings) / count)
        )
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), actual[group][4:], strict=True
        ):
            ranks = [
                n
                for n, reading in enumerate(sorted(readings), 1)
                if reading == quartile
            ]
            assert min(abs(n - probability * count) for n in ranks) <= 0.002 * count + 1

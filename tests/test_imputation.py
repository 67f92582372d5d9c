"""Imputation is random, so tests check it against donor pools built by comparing every recipient with every donor."""

import math
import random
from collections import Counter, defaultdict

import pytest
from panelwright.plans import imputation
from tests.support import (
    collect_by_key,
    day,
    parse_utc_timestamp,
    read_records,
    collect_sorted_rows,
)


def get_nearest_donor_values(
    profile: tuple, donors: list[tuple[tuple, object]]
) -> list:
    """Return the values of the donors with the smallest Hamming distance to ``profile``."""
    distances = [
        sum(a != b for a, b in zip(profile, donor_profile, strict=True))
        for donor_profile, _ in donors
    ]
    min_distance = min(distances, default=None)
    return [
        value
        for (_, value), distance in zip(donors, distances, strict=True)
        if distance == min_distance
    ]


def assert_in_proportion(imputed: list, pool: list) -> None:
    assert set(imputed) <= set(pool)
    for value, donor_count in Counter(pool).items():
        assert abs(imputed.count(value) - len(imputed) * donor_count / len(pool)) < 1


def size_group(participant: dict) -> int | None:
    return participant["household_size"] and min(participant["household_size"], 5)


@pytest.fixture(scope="module")
def register(make_study):
    rng = random.Random(3)

    def make_participant(n: int) -> dict:
        area = rng.choice(["A", "A", "B", "no donors", None])
        return {
            "participant_id": f"P{n}",
            "area_code": area,
            "region_code": rng.choice(["E1", "W1", None]),
            "household_size": rng.choice([1, 1, 1, 2, 3, 4, 5, 9, None]),
            "work_status": rng.choice(
                ["Employed", "Employed", "Furloughed", "Student", None, f"rare {n}"]
            ),
            "ethnic_group": (
                None
                if area == "no donors"
                else rng.choice(["White", "White", "Asian", "Black", None, None])
            ),
            "sex": rng.choice(["Female", "Female", "Female", "Male", None, None]),
            "date_of_birth": rng.choice(
                [
                    None,
                    day(f"{rng.randrange(1960, 1970)}-{rng.randrange(1, 13):02d}-28"),
                ]
            ),
        }

    participants = [make_participant(n) for n in range(700)]
    return make_study(participants=participants), make_study(
        participants=participants[::-1]
    )


def test_imputed_ethnic_groups_match_nearest_donor_distribution(
    spark, slicing_spark, warehouse, register
):
    participants = read_records(register[0], "participants")
    result = imputation.impute_by_nearest_donors(spark, register[0], warehouse.root)
    actual = collect_by_key(result, "participant_id", "ethnic_group", "is_imputed")
    imputed = defaultdict(list)
    for participant in participants:
        value, is_imputed = actual[participant["participant_id"]]
        if participant["ethnic_group"] or participant["area_code"] == "no donors":
            assert (value, is_imputed) == (participant["ethnic_group"], 0)
        else:
            assert is_imputed == 1
            imputed[
                participant["area_code"],
                size_group(participant),
                participant["work_status"],
            ].append(value)
    for (area, *profile), values in imputed.items():
        area_donors = [
            p for p in participants if p["ethnic_group"] and p["area_code"] == area
        ]
        assert_in_proportion(
            values,
            get_nearest_donor_values(
                profile,
                [
                    ((size_group(p), p["work_status"]), p["ethnic_group"])
                    for p in area_donors
                ],
            ),
        )
    assert set(
        collect_sorted_rows(
            warehouse.read("report_profiles_without_donors"), "area_code"
        )
    ) == {("no donors",)}
    assert collect_sorted_rows(
        imputation.impute_by_nearest_donors(slicing_spark, register[1])
    ) == collect_sorted_rows(result)


def test_imputed_birth_years_and_months_match_nearest_donor_distribution(
    spark, slicing_spark, register
):
    def get_profile(participant: dict) -> tuple:
        work_status = (
            "Employed"
            if participant["work_status"] == "Furloughed"
            else participant["work_status"]
        )
        return participant["region_code"], size_group(participant), work_status

    participants = read_records(register[0], "participants")
    result = imputation.impute_birth_dates(spark, register[0])
    actual = collect_by_key(
        result, "participant_id", "date_of_birth", "is_imputed", "pool_size"
    )
    imputed = defaultdict(list)
    for participant in participants:
        if participant["date_of_birth"]:
            assert actual[participant["participant_id"]] == (
                participant["date_of_birth"],
                0,
                None,
            )
        else:
            imputed[get_profile(participant)].append(
                actual[participant["participant_id"]]
            )
    for recipient_profile, rows in imputed.items():
        pool = get_nearest_donor_values(
            recipient_profile,
            [
                (get_profile(p), p["date_of_birth"])
                for p in participants
                if p["date_of_birth"]
            ],
        )
        assert {row[1:] for row in rows} == {(1, len(pool))}
        assert_in_proportion(
            [row[0].year for row in rows], [birth_date.year for birth_date in pool]
        )
        assert_in_proportion(
            [row[0].month for row in rows], [birth_date.month for birth_date in pool]
        )
    assert len({row[0].day for rows in imputed.values() for row in rows}) >= 28
    assert collect_sorted_rows(
        imputation.impute_birth_dates(slicing_spark, register[1])
    ) == collect_sorted_rows(result)


def test_birth_dates_stay_null_without_any_donor(spark, make_study):
    result = imputation.impute_birth_dates(
        spark, make_study(participants=[{"participant_id": "P1"}])
    )
    assert collect_sorted_rows(result) == [("P1", None, 0, 0)]


def test_imputed_sex_matches_group_distribution(spark, register):
    result = imputation.impute_sex_by_distribution(spark, register[0])
    actual = collect_by_key(
        result, "participant_id", "female_share", "sex", "is_imputed"
    )
    groups = defaultdict(list)
    for participant in read_records(register[0], "participants"):
        is_white = (
            participant["ethnic_group"] and participant["ethnic_group"] == "White"
        )
        groups[participant["region_code"], is_white].append(
            (participant["sex"], *actual[participant["participant_id"]])
        )
    deviation = variance = 0.0
    for members in groups.values():
        reported = [sex for sex, *_ in members if sex]
        p_female = reported.count("Female") / len(reported)
        for sex, female_share, output_sex, is_imputed in members:
            assert female_share == pytest.approx(p_female)
            assert (output_sex, is_imputed) in (
                [(sex, 0)] if sex else [("Female", 1), ("Male", 1)]
            )
            if not sex:
                deviation = deviation + (output_sex == "Female") - p_female
                variance = variance + p_female * (1 - p_female)
    assert abs(deviation) < 4 * math.sqrt(variance)
    assert collect_sorted_rows(
        imputation.impute_sex_by_distribution(spark, register[1])
    ) == collect_sorted_rows(result)
    assert collect_sorted_rows(
        imputation.impute_sex_by_distribution(spark, register[0], seed=1)
    ) != collect_sorted_rows(result)


def reference_profiles(data_dir: str) -> dict[str, dict]:
    """Return each participant's latest non-null answers, geography and broad ethnic group as reported."""

    def response_sort_key(row: dict) -> tuple:
        return (
            row["survey_version"],
            row["visit_datetime"] or parse_utc_timestamp("0001-01-01"),
            row["row_id"],
        )

    columns = ("sex", "date_of_birth", "ethnicity", "work_status", "household_id")
    profiles = defaultdict(lambda: dict.fromkeys(columns))
    for row in sorted(
        read_records(data_dir, "survey_responses"), key=response_sort_key
    ):
        if row["participant_id"] is not None:
            profiles[row["participant_id"]].update(
                {name: row[name] for name in columns if row[name] is not None}
            )
    samples = {
        sample["household_id"]: sample
        for sample in read_records(data_dir, "household_samples")
    }
    rules = [
        rule
        for rule in read_records(data_dir, "coding_rules")
        if rule["rule_set"] == "ethnic_group"
    ]
    broad_ethnic_groups = {
        rule["match_text"]: "White" if rule["label"] == "White" else "Non-White"
        for rule in rules
    }
    for profile in profiles.values():
        sample = samples.get(profile["household_id"], {})
        profile.update(area=sample.get("area_code"), region=sample.get("region_code"))
        profile["side"] = (
            "Non-White"
            if profile["ethnicity"] is None
            else broad_ethnic_groups.get(profile["ethnicity"])
        )
    return profiles

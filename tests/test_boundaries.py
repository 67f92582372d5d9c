"""Boundary tests that run jobs on synthetic rows and compare against hand-written expected results."""

from datetime import timedelta

import pytest
from panelwright.plans import summaries
from tests.support import day, parse_utc_timestamp, collect_sorted_rows

UNKNOWN_VACCINE_TYPE = "Don't know type"
DOSE_COUNT_RULES = [
    {
        "rule_id": n,
        "rule_set": "dose_count",
        "match_text": str(n),
        "label": str(n),
        "priority": 1,
    }
    for n in (1, 2, 3)
]


def at(days: float):
    return parse_utc_timestamp("2021-06-02") + timedelta(days=days)


def date_at(days: int):
    return at(days).date()


def make_vaccination_report(
    participant_id: str,
    visit_day: int,
    dose_day: int,
    vaccine_type: str | None = "Pfizer",
    dose_count: int | None = None,
) -> dict:
    answers = {
        "vaccine_date": date_at(dose_day),
        "vaccine_type": vaccine_type,
        "vaccine_doses": dose_count and str(dose_count),
    }
    return {
        "participant_id": participant_id,
        "visit_datetime": at(visit_day),
        **answers,
    }


def make_study_from_cases(make_study, cases: list[tuple]) -> str:
    """Create a study with one participant and one response per (age, work status, work location, job title) case."""
    columns = ("work_status", "work_location", "job_title")
    return make_study(
        participants=[
            {
                "participant_id": str(n),
                "country": "England",
                "date_of_birth": age and day(f"{2021 - age}-01-01"),
            }
            for n, (age, *_) in enumerate(cases)
        ],
        survey_responses=[
            {
                "participant_id": str(n),
                "visit_datetime": at(0),
                **dict(zip(columns, case[1:], strict=False)),
            }
            for n, case in enumerate(cases)
        ],
    )


def test_participant_counts_include_total_row_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(
        summaries.approx_participant_counts(spark, empty_dir)
    ) == [("all", "all", 0, 0, 0)]

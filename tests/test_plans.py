"""Tests for the scans and shuffles in physical query plans."""

import re

import pytest

from panelwright.cli import find_jobs


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_job(job_name: str) -> str:
        find_jobs()[job_name](session, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_partial_window_group_limit_runs_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("weighted_positivity"))

import os
import re
from contextlib import ExitStack

import pytest
from panelwright.session import cautious_broadcasts
from tests.support import day


def chain(*steps: str, **settings) -> dict:
    stages = [
        {"name": f"stage_{n}", "steps": [step], "keeps_rows": True}
        for n, step in enumerate(steps, 1)
    ]
    return {
        "name": "trial",
        "input": "survey_responses",
        "columns": ["row_id"],
        "stages": stages,
        **settings,
    }


def make_failing_step(num_failures: int):
    remaining_failures = iter(range(num_failures))

    def step(df):
        if next(remaining_failures, None) is not None:
            raise ConnectionError("lost")
        return df

    return step


@pytest.mark.parametrize(
    ("given", "lowered"), [(None, "327680"), ("64MB", "2097152"), ("-1", "-1")]
)
def test_broadcast_thresholds_are_lowered_and_restored(spark, given, lowered):
    session = spark.newSession()
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    if given:
        session.conf.set(static_key, given)
    original_threshold = session.conf.get(static_key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(cautious_broadcasts(session))
        second.enter_context(cautious_broadcasts(session))
        first.close()
        assert (session.conf.get(static_key), session.conf.get(adaptive_key)) == (
            lowered,
            original_threshold,
        )
    assert (
        session.conf.get(static_key, None),
        session.conf.get(adaptive_key, None),
    ) == (given, None)


def get_shuffle_widths(plan: str) -> list[int]:
    """Return the column count of each shuffle in a formatted plan, counting the columns inside structs individually."""
    struct_widths = {
        name: fields.count("#")
        for fields, name in re.findall(r"struct\(([^()]*)\) AS (\w+#\d+)", plan)
    }
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: \[(.*)]", plan)
    return [
        sum(struct_widths.get(name, 1) for name in names.split(", "))
        for names in shuffle_inputs
    ]

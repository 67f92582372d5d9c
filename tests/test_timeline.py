import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelwright.operators import running
from panelwright.operators.running import Span
from panelwright.operators.timeline import Panel, Timeline
from tests.support import collect_by_key, collect_sorted_rows, create_df


def drop_nulls(values):
    return [value for value in values if value is not None]


def get_measure_cases():
    """Pair each measure with a Python reference implementation that takes a group's values and a row index."""
    return {
        "position": (running.position(), lambda v, i: i + 1),
        "total": (
            running.total("v"),
            lambda v, i: (
                sum(drop_nulls(v[: i + 1])) if drop_nulls(v[: i + 1]) else None
            ),
        ),
        "high_before": (
            running.count(F.col("v") > 4, Span.BEFORE),
            lambda v, i: sum(x > 4 for x in drop_nulls(v[:i])),
        ),
        "rows": (running.count(F.lit(True), Span.WHOLE), lambda v, i: len(v)),
        "least_after": (
            running.minimum("v", Span.AFTER),
            lambda v, i: min(drop_nulls(v[i + 1 :]), default=None),
        ),
        "most_from_here": (
            running.maximum("v", Span.FROM_HERE),
            lambda v, i: max(drop_nulls(v[i:]), default=None),
        ),
        "ever_nine": (running.ever(F.col("v") == 9), lambda v, i: 9 in v[: i + 1]),
        "first": (
            running.first_non_null("v"),
            lambda v, i: next(iter(drop_nulls(v[: i + 1])), None),
        ),
        "last": (
            running.last_non_null("v"),
            lambda v, i: next(reversed(drop_nulls(v[: i + 1])), None),
        ),
        "next": (
            running.next_non_null("v"),
            lambda v, i: next(iter(drop_nulls(v[i:])), None),
        ),
        "previous": (running.previous("v"), lambda v, i: v[i - 1] if i else None),
        "following": (
            running.following("v"),
            lambda v, i: v[i + 1] if i + 1 < len(v) else None,
        ),
    }


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
@pytest.mark.parametrize("share_known", [0.03, 0.6])
def test_measures_match_reference_implementation(request, session, share_known):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"key {rng.randrange(40)}"]),
            rng.choice([None, *range(12)]),
            rng.randrange(10) if rng.random() < share_known else None,
        )
        for n in range(600)
    ]
    df = create_df(
        request.getfixturevalue(session), "id int, k string, t int, v int", rows
    )
    timeline = Timeline.of(df, ["k"], ["t", "id"])
    cases = get_measure_cases()
    assert (timeline.slice_number is not None) == (session == "slicing_spark")
    result_df = timeline.scan(
        df, **{name: measure for name, (measure, _) in cases.items()}
    )

    groups, expected = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: (-1 if row[2] is None else row[2], row[0])):
        groups[row[1]].append(row)
    for group in groups.values():
        values = [row[3] for row in group]
        expected |= {
            row[0]: tuple(reference_fn(values, i) for _, reference_fn in cases.values())
            for i, row in enumerate(group)
        }
    assert result_df.columns == [*df.columns, *cases]
    assert collect_by_key(result_df, "id", *cases) == expected


def test_skewed_key_with_identical_timestamps_is_split_across_slices(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20_000)
    df = spark.range(900_000).withColumns(
        {"k": skewed_key, "t": F.lit("2021-01-01 10:00:00.123456").cast("timestamp")}
    )
    timeline = Timeline.of(df, ["k"], ["t", "id"])
    slice_sizes = [
        size
        for *_, size in collect_sorted_rows(
            df.groupBy("k", timeline.slice_number).count()
        )
    ]
    assert max(slice_sizes) < 60_000


def test_rows_with_null_participant_are_not_grouped_together(spark):
    df = create_df(
        spark,
        "n int, who string, at int",
        [(1, None, 1), (2, None, 2), (3, "a", 2), (4, "a", None)],
    )
    result_df = Panel("who", "at", "n").timeline(df).scan(df, place=running.position())
    assert collect_by_key(result_df, "n", "place") == {1: 1, 2: 1, 3: 2, 4: 1}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (1, "a", "x", False),
        (2, None, "y", False),
        (3, "b", None, True),
        (4, None, "z", False),
        (5, "", None, False),
    ]
    df = create_df(spark, "n int, p string, q string, flag boolean", rows)
    timeline = Timeline.of(df, [F.lit("all")], ["n"])
    return lambda measures: [
        row[1:]
        for row in collect_sorted_rows(timeline.scan(df, **measures), "n", *measures)
    ]

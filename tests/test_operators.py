"""Tests for reshaping, deduplication, statistics, corrections, edits, filters and comparison on small DataFrames."""

import pytest
from pyspark.sql import functions as F

from panelwright.operators import comparison, dedupe
from panelwright.operators.aggregates import Statistic, with_statistics
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    parse_utc_timestamp,
    collect_sorted_rows,
    create_df,
)


def test_deduplicate_by_digest_compares_all_non_retained_columns(spark):
    ts = parse_utc_timestamp("2021-01-01")
    later_ts = parse_utc_timestamp("2021-01-01 00:00:00.000001")
    answers = [
        (ts, "", ["a"]),
        (later_ts, "", ["a"]),
        (ts, None, ["a"]),
        (ts, "", ["a", None]),
        (ts, "", ["a"]),
    ]
    df = create_df(
        spark,
        "n int, t timestamp, s string, l array<string>",
        [(n, *a) for n, a in enumerate(answers)],
    )
    assert collect_sorted_rows(
        dedupe.deduplicate_by_digest(df, "n", count="copies")
    ) == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_near_duplicates_merge_only_within_tolerance_of_minimum(spark):
    values = [20.0, 20.000001, 20.5, 20.5, None, float("nan")]
    df = create_df(
        spark,
        "k string, v double",
        [*((None, v) for v in values), ("b", 1.0), ("b", 1.0)],
    )
    expected = [
        (None, 20.0, 2),
        (None, 20.5, 1),
        (None, 20.5, 1),
        (None, None, 2),
        ("b", 1.0, 2),
    ]
    assert_same_rows(
        collect_sorted_rows(
            dedupe.deduplicate_within_tolerance(df, "v", 0.00001, count="n")
        ),
        expected,
    )


def test_running_statistics_give_tied_rows_the_same_result(slicing_spark):
    df = create_df(
        slicing_spark,
        "n int, k string, t int, v int",
        [(n, None, n // 2, n) for n in range(30)],
    )
    stats_df = with_statistics(
        df,
        ["k"],
        order=["t"],
        so_far=[Statistic("mean", "mean", "v")],
        whole=[Statistic("most", "max", "v")],
    )
    assert collect_by_key(stats_df, "n", "mean", "most") == {
        n: ((n | 1) / 2, 29) for n in range(30)
    }
    with pytest.raises(ValueError, match="whole groups only"):
        with_statistics(df, ["k"], order=["t"], so_far=[Statistic("s", "stddev", "v")])
    with pytest.raises(ValueError, match="Unknown statistic"):
        Statistic("s", "favourite")


@pytest.fixture(scope="module")
def versions(spark):
    schema = "id string, same int, text string, list array<int>"
    base_rows = [
        ("a", 1, None, [1, 2]),
        ("b", 1, "x", [1]),
        ("c", 1, "x", None),
        ("gone", 1, "x", None),
    ]
    revised_rows = [
        ("a", 1, "filled", [2, 1]),
        ("b", 1, "y", [1]),
        ("c", 1, "z", None),
        ("new", 2, "y", None),
    ]
    return create_df(spark, schema, base_rows), create_df(spark, schema, revised_rows)


def test_comparison_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(comparison, "CELLS_PER_TASK", 400, raising=False)
    for row_count in (1_000, 4_000):
        base_df, revised_df = (
            spark.range(row_count).withColumn("v", F.col("id") + offset)
            for offset in (0, 1)
        )
        diff_df = comparison.find_differing_cells(base_df, revised_df, ["id"])
        partition_sizes = collect_by_key(
            diff_df.groupBy(F.spark_partition_id().alias("task")).count(),
            "task",
            "count",
        ).values()
        assert sum(partition_sizes) == row_count
        assert max(partition_sizes) < 150

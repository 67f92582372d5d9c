import pytest
from pyspark.sql import functions as F

from panelwright.operators import joins, unions
from panelwright.operators.joins import Precedence
from panelwright.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    create_df,
)


@pytest.fixture(scope="module")
def left(spark):
    return create_df(
        spark,
        "n int, k string, v string",
        [(1, "a", "own"), (2, "b", "own"), (3, "a", None), (4, None, "own")],
    )


@pytest.fixture(scope="module")
def right(spark):
    return create_df(
        spark,
        "k string, v string",
        [("a", "theirs"), ("b", None), (None, "null key"), ("z", "alone")],
    )


def test_null_keys_match_only_in_null_safe_join(left, right):
    lookup_df = right.withColumnRenamed("v", "w")
    assert collect_by_key(joins.join_lookup(left, lookup_df, "k"), "n", "w")[4] is None
    assert (
        collect_by_key(
            joins.join_lookup(left, lookup_df, "k", nulls_match=True), "n", "w"
        )[4]
        == "null key"
    )
    assert collect_sorted_rows(joins.anti_join(left, right, "k"), "n") == [(4,)]
    assert collect_sorted_rows(joins.semi_join(left, right.union(right), "k"), "n") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (Precedence.LOOKUP, ["theirs", None, "theirs", None]),
        (Precedence.LOOKUP_IF_KNOWN, ["theirs", "own", "theirs", "own"]),
        (Precedence.OWN_IF_KNOWN, ["own", "own", "theirs", "own"]),
    ],
)
def test_precedence_of_shared_columns(left, right, rule, expected):
    assert (
        list(
            collect_by_key(
                joins.merge_lookup(left, right, "k", precedence={"v": rule}), "n", "v"
            ).values()
        )
        == expected
    )


def test_full_outer_join_with_indicator_matches_native_join(left, right):
    other_df = right.union(right).withColumnRenamed("v", "w")
    columns = ("k", "n", "v", "w")
    assert collect_sorted_rows(
        joins.full_outer_join_with_indicator(left, other_df, "k"), *columns
    ) == collect_sorted_rows(left.join(other_df, "k", "full"), *columns)


def test_null_keys_can_bypass_join_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100).withColumn("k", F.when(F.col("id") < 3, F.col("id")))
    lookup_df = session.range(2).select(
        F.col("id").alias("k"), F.lit("found").alias("v")
    )
    joined_df = joins.join_lookup(df, lookup_df, "k", mostly_null=True)
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(joins.join_lookup(df, lookup_df, "k")),
    )
    joined_df.explain()
    last_branch = capsys.readouterr().out.split("\n   +- ")[-1]
    assert "null AS v" in last_branch and "Exchange" not in last_branch


def test_duplicate_lookup_keys_are_rejected(left, right):
    joins.require_unique_keys(right, ["k"], "Cohorts")
    with pytest.raises(ValueError, match=r"Cohorts repeats its key \(k\)"):
        joins.require_unique_keys(left, ["k"], "Cohorts")


@pytest.mark.parametrize("operator", ["totals", "link"])
def test_adaptive_execution_splits_skewed_partition(spark, capsys, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1000")
    skewed_df = session.range(0, 60_000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"),
        F.md5(F.col("id").cast("string")).alias("text"),
    )
    if operator == "totals":
        joined_df = joins.with_group_aggregates(skewed_df, ["k"], size=F.count("*"))
    else:
        joined_df = joins.full_outer_join_with_indicator(
            session.range(1, 100).toDF("k"), skewed_df, "k"
        )
    joined_df.toArrow()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_union_fills_missing_columns_and_rejects_conflicting_types(spark, left):
    other_df = create_df(spark, "extra date, n int", [(None, 9)])
    assert unions.union_all([left, other_df]).columns == ["n", "k", "v", "extra"]
    assert collect_sorted_rows(unions.union_all([left, other_df]))[-2:] == [
        (4, None, "own", None),
        (9, None, None, None),
    ]
    with pytest.raises(ValueError, match=r"n \(int / string\)"):
        unions.union_all([left, create_df(spark, "n string", [("9",)])])
    with pytest.raises(ValueError, match="no tables"):
        unions.union_all([])


@pytest.mark.parametrize("words", [1, joins.KEY_FILTER_WORDS])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_prefilter_preserves_matches_regardless_of_filter_size(
    spark, monkeypatch, words, nulls_match
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", words)
    df = create_df(spark, "k int", [(k,) for k in (*range(-50, 50), 7, None)])
    lookup_df = create_df(
        spark,
        "k bigint, v int",
        [(k, n) for n, k in enumerate((*range(-49, 99, 7), 7, None))],
    )
    assert_same_rows(
        collect_sorted_rows(
            joins.join_lookup(
                df, lookup_df, "k", nulls_match=nulls_match, few_match=True
            )
        ),
        collect_sorted_rows(
            joins.join_lookup(df, lookup_df, "k", nulls_match=nulls_match)
        ),
    )


@pytest.mark.parametrize("words", [1, joins.KEY_FILTER_WORDS])
def test_split_by_multiple_keys_preserves_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", words)
    df = create_df(
        spark,
        "a int, b int",
        [(a, b) for a in (*range(9), None) for b in (*range(9), None)],
    )
    keys_df = create_df(spark, "k bigint", [(k,) for k in range(7, 30)])
    candidates_df, unmatched_df = joins.split_by_keys(
        df, keys_df, {"k": "a"}, {"k": "b"}
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(unmatched_df) and not collect_sorted_rows(
        unmatched_df.where("a >= 7 OR b >= 7")
    )

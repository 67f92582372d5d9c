"""Record-level comparison of two versions of a table. Keys must be unique; unmatched records are excluded."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column, require_columns
from panelwright.functions.identifiers import composite_id
from panelwright.functions.rowwise import differs
from panelwright.operators.dedupe import keep_first
from panelwright.session import run_concurrently

# A predicate on a cell's base and revised values that checks whether the change is expected.
Prediction = Callable[[Column, Column], Column]

# Target number of cells per join task, counting both versions, regardless of table size.
CELLS_PER_TASK = 10_000_000


def get_comparable_columns(
    base_df: DataFrame, revised_df: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [
        name
        for name in base_df.columns
        if name in revised_df.columns and name not in keys
    ]


def find_differing_cells(
    base_df: DataFrame, revised_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``column_name``, ``record_id`` and ``base_was_known`` for each cell that differs (null-safe)."""
    columns = get_comparable_columns(base_df, revised_df, keys)
    cell_diffs = []
    for name in columns:
        before = F.col("_base")[name]
        after = F.col("_revised")[name]
        cell_diffs.append(F.when(differs(before, after), before.isNotNull()))
    changed_df = _join_versions(base_df, revised_df, keys, columns).where(
        differs("_base", "_revised")
    )
    exploded_df = changed_df.select(
        composite_id(*keys).alias("record_id"),
        F.posexplode(F.array(*cell_diffs)).alias("_i", "base_was_known"),
    )
    column_name = F.get(F.lit(columns), F.col("_i")).alias("column_name")
    return exploded_df.where(F.col("base_was_known").isNotNull()).select(
        column_name, "record_id", "base_was_known"
    )


def count_differences(diff_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the differences in each column, both in total and where the base value was non-null."""
    all_columns_df = diff_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        diff_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count("record_id").alias("difference_count"),
            F.count_if("base_was_known").alias("non_improved_count"),
        )
    )


def get_difference_examples(diff_df: DataFrame, max_per_column: int) -> DataFrame:
    """Return the first ``max_per_column`` differing records for each column."""
    return keep_first(
        diff_df.select("column_name", "record_id"),
        ["column_name"],
        ["record_id"],
        max_per_column,
    )


def score_predictions(
    base_df: DataFrame,
    revised_df: DataFrame,
    keys: Sequence[str],
    predictions: Mapping[str, Prediction],
) -> DataFrame:
    """For each prediction, named ``<column>__<anything>``, count the changes in that column that satisfy it.

    A change is a cell that is non-null in both versions and differs between them.
    """
    target_columns = {name: name.partition("__")[0] for name in predictions}
    for df in (base_df, revised_df):
        require_columns(df, target_columns.values(), "A prediction")
    scores = []
    for name, predicate in predictions.items():
        before = F.col("_base")[target_columns[name]]
        after = F.col("_revised")[target_columns[name]]
        is_changed = before != after
        scores.append(
            F.struct(
                F.lit(name).alias("prediction_name"),
                F.count_if(is_changed).alias("changed_count"),
                F.count_if(is_changed & predicate(before, after)).alias("passed_count"),
            )
        )
    joined_df = _join_versions(
        base_df, revised_df, keys, sorted(set(target_columns.values()))
    )
    counts_df = joined_df.agg(F.array(*scores).alias("scores")).select(
        F.inline("scores")
    )
    return counts_df.withColumn(
        "passed_percent",
        F.try_divide(100 * F.col("passed_count"), F.col("changed_count")),
    )


def _join_versions(
    base_df: DataFrame,
    revised_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    spark = base_df.sparkSession
    record = F.struct(*map(as_column, columns))
    num_cells = sum(run_concurrently(spark, base_df.count, revised_df.count)) * (
        len(keys) + len(columns)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_cells / CELLS_PER_TASK)
    )
    before_df, after_df = (
        df.select(*keys, record.alias(name)).repartition(num_partitions, *keys)
        for name, df in (("_base", base_df), ("_revised", revised_df))
    )
    return before_df.join(after_df.hint("merge"), list(keys))

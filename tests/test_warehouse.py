import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from panelwright.scratch import materialise
from panelwright.session import shared_folder
from panelwright.sources.warehouse import Warehouse
from tests.support import assert_same_rows, day, collect_sorted_rows, create_df


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(2, 3))
    warehouse.overwrite(
        "numbers", warehouse.read("numbers").select((F.col("id") * 10).alias("id"))
    )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (10,), (20,)]
    assert collect_sorted_rows(warehouse.write_log(), "write_number", "mode") == [
        (1, "append"),
        (2, "append"),
        (3, "overwrite"),
    ]
    assert [Path(folder).is_dir() for folder in warehouse.superseded("numbers")] == [
        True,
        True,
    ]


def test_append_is_idempotent_per_batch(spark, warehouse):
    warehouse.append("numbers", spark.range(2), batch="monday")
    assert collect_sorted_rows(
        warehouse.append("numbers", spark.range(5), batch="monday")
    ) == [(0,), (1,)]
    assert warehouse.read("numbers").count() == 2


def test_overwrite_split_writes_both_tables_even_if_one_is_empty(spark, warehouse):
    warehouse.overwrite_split(
        spark.range(3), F.when(F.col("id") > 0, F.col("id") == 1), "chosen", "others"
    )
    warehouse.append("chosen", spark.range(7, 8))
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in ("chosen", "others")
    ] == [[(1,), (7,)], [(0,), (2,)]]
    matched_df, unmatched_df = warehouse.overwrite_split(
        warehouse.read("others"), F.lit(False), "chosen", "others"
    )
    assert (matched_df.columns, matched_df.count(), unmatched_df.count()) == (
        ["id"],
        0,
        2,
    )
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.superseded("chosen")
    ] == [1, 1]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(2))
    failing_df = spark.range(0, 4, numPartitions=1).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.overwrite("numbers", failing_df)
    assert warehouse.read("numbers").count() == 2
    assert warehouse.overwrite("numbers", spark.range(3)).count() == 3


def test_schema_drift_is_rejected_unless_allowed(spark, warehouse):
    warehouse.overwrite(
        "samples", create_df(spark, "a int, b string", [(1, "x"), (1, "x")])
    )
    drifted_df = create_df(spark, "c int, a int", [(7, 2)])
    with pytest.raises(ValueError, match=r"\['b', 'c'\]"):
        warehouse.extend("samples", drifted_df)
    with pytest.raises(ValueError, match="conflicting types"):
        warehouse.extend(
            "samples", create_df(spark, "a string, b string", [("1", "x")])
        )
    assert warehouse.read("samples").count() == 2

    for _ in range(2):
        merged_df = warehouse.extend(
            "samples", drifted_df, allow_differing_columns=True, archive=True
        )
        assert_same_rows(collect_sorted_rows(merged_df), [(1, "x", None), (2, None, 7)])
    snapshot_table, _ = warehouse.latest_snapshot("samples")
    assert re.fullmatch(r"samples_\d{8}_\d{6}", snapshot_table)
    assert collect_sorted_rows(warehouse.read(snapshot_table)) == collect_sorted_rows(
        merged_df
    )


def test_reordered_columns_are_matched_by_name(spark, warehouse):
    warehouse.append("pairs", create_df(spark, "a int, b int", [(1, 2)]))
    assert collect_sorted_rows(
        warehouse.extend("pairs", create_df(spark, "b int, a int", [(2, 1)]))
    ) == [(1, 2), (1, 2)]


def test_rejects_path_traversal_and_unknown_tables(spark, warehouse):
    with pytest.raises(ValueError, match="letters, digits"):
        warehouse.overwrite("../elsewhere", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.read("absent")


def test_intermediate_data_is_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialise(spark.range(3)).inputFiles())
    assert shared_dir in Warehouse(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

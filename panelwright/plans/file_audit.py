"""Audit the landing folder without ingesting it: select files to load and detect malformed or missing files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.columns import any_of
from panelwright.functions.recode import first_match
from panelwright.operators.joins import join_lookup, semi_join
from panelwright.operators.unions import union_all
from panelwright.sources.delimited import validate_files
from panelwright.sources.intake import ERROR_TABLE, build_error_entries, file_states
from panelwright.sources.landing import (
    extract_dataset_name,
    parse_filename_date,
    in_dataset,
)
from panelwright.sources.layouts import DECLARED_LAYOUTS
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

FILE_STATUSES = ("processed", "unprocessed", "vanished")


def classify_input_files(
    files_df: DataFrame, file_log_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Mark each ``file_path`` as selected or give its skip reason, and flag the files a "latest only" run would load.

    The latest file per dataset is determined before excluding loaded files, so the run does not fall back to an
    older file when the latest has already been processed.
    """
    metadata_df = files_df.select(
        "file_path",
        extract_dataset_name().alias("dataset"),
        parse_filename_date().alias("upload_date"),
    )
    decision = first_match(
        (F.col("upload_date").isNull(), "undated"),
        (~F.col("upload_date").between(first_day, last_day), "out_of_range"),
        (F.col("errored"), "errored"),
        (F.col("loaded"), "processed"),
        otherwise="selected",
    )
    classified_df = join_lookup(
        metadata_df, file_states(file_log_df), "file_path"
    ).select(*metadata_df.columns, decision.alias("decision"))
    eligible_file = F.when(
        F.col("decision").isin("processed", "selected"),
        F.struct("upload_date", "file_path"),
    )
    is_latest_selected = (F.col("decision") == "selected") & (
        F.col("file_path") == F.col("latest.file_path")
    )
    latest_df = classified_df.groupBy("dataset").agg(
        F.max(eligible_file).alias("latest")
    )
    return (
        join_lookup(classified_df, latest_df, "dataset")
        .withColumn("latest_only_pick", is_latest_selected)
        .drop("latest")
    )


def reconcile_files(lines_df: DataFrame, file_log_df: DataFrame) -> DataFrame:
    """Compare all files ever logged as processed with those currently in the same folders."""
    current_df = lines_df.groupBy("file_path").agg(F.count("*").alias("line_count"))
    logged_df = (
        file_states(file_log_df).select("file_path", "last_processed_at").dropna()
    )
    status = first_match(
        (F.col("line_count").isNull(), "vanished"),
        (F.col("last_processed_at").isNull(), "unprocessed"),
        otherwise="processed",
    )
    files_df = current_df.join(logged_df, "file_path", "full").select(
        "file_path",
        extract_dataset_name().alias("folder"),
        status.alias("status"),
        "last_processed_at",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )
    return semi_join(
        files_df, logged_df.select(extract_dataset_name().alias("folder")), "folder"
    )


def select_input_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 6, 1),
    last_day: date = date(2023, 8, 31),
) -> DataFrame:
    """Determine which landing files to load for a date range, based on their file names and ``file_log``."""
    tables = Tables(spark, data_dir)
    return classify_input_files(tables.files(), tables["file_log"], first_day, last_day)


def validate_input_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the header and field counts of all files with a declared layout in a single scan, and log failures."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    expected_headers = [
        (in_dataset(layout.dataset), F.lit(list(layout.names_by_heading)))
        for layout in DECLARED_LAYOUTS
    ]
    lines_df = tables.lines().where(
        any_of(condition for condition, _ in expected_headers)
    )
    run_id = len(warehouse.batches("file_checks")) + 1
    validation_df = warehouse.overwrite(
        "file_checks",
        validate_files(lines_df, first_match(*expected_headers)),
        batch=run_id,
    )
    warehouse.append(ERROR_TABLE, build_error_entries(validation_df, run_id))
    return validation_df.select(
        "file_path",
        extract_dataset_name().alias("dataset"),
        "header_ok",
        "record_count",
        "bad_records",
        "is_valid",
    )


def reconcile_processed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report processed files, unprocessed files in the same folders, and processed files that are now missing."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = warehouse.overwrite(
        "file_reconciliation", reconcile_files(tables.lines(), tables["file_log"])
    )
    reports = {
        f"report_{status}_files": files_df.where(F.col("status") == status)
        for status in FILE_STATUSES
    }
    return union_all(warehouse.overwrite_all(reports))

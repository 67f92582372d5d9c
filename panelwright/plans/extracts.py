"""Export jobs: coded extracts for analysts and samples for manual review."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelwright.config import Config, load_config
from panelwright.functions.columns import as_column, require_columns
from panelwright.functions.dates import format_date
from panelwright.functions.draws import DEFAULT_SEED
from panelwright.functions.recode import REFUSE, recode
from panelwright.functions.text import null_if_empty, remove_line_breaks
from panelwright.operators.filters import apply_filters
from panelwright.operators.sampling import (
    assign_random_buckets,
    random_sample,
    stratified_sample,
)
from panelwright.session import run_concurrently
from panelwright.sources.exports import ONE_FILE, read_delimited, write_delimited
from panelwright.sources.rules import CodingRules
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

REVIEW_FILES = 4


def coded_extract(
    df: DataFrame,
    column_specs: Sequence[Mapping[str, Any]],
    rules: CodingRules,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Select, rename and encode columns, removing line breaks from strings so each row is exported as one line.

    Each spec names a ``source`` column and may set an output ``name``, a ``date_format``, or a ``codes`` rule set
    for integer encoding. Unmapped values become null, or fail the export if the spec sets ``complete = true``.
    """
    if skip_missing:
        column_specs = [spec for spec in column_specs if spec["source"] in df.columns]
    require_columns(df, (spec["source"] for spec in column_specs), "The extract")

    def encode_column(spec: Mapping[str, Any]) -> Column:
        source = spec["source"]
        if "codes" in spec:
            on_unmapped = REFUSE if spec.get("complete") else None
            return recode(
                source, rules.value_map(spec["codes"]), unlisted=on_unmapped
            ).try_cast("int")
        if "date_format" in spec:
            return format_date(source, spec["date_format"])
        if isinstance(df.schema[source].dataType, StringType):
            return null_if_empty(remove_line_breaks(source))
        return as_column(source)

    return df.select(
        *(
            encode_column(spec).alias(spec.get("name", spec["source"]))
            for spec in column_specs
        )
    )


def write_review_files(
    warehouse: Warehouse, name: str, sample_df: DataFrame, num_files: int, seed: int
) -> DataFrame:
    """Save a sample with a random ``file_number`` for each row, and write one CSV file per number."""
    saved_df = warehouse.overwrite(
        name,
        assign_random_buckets(
            sample_df, num_files, identity="row_id", name="file_number", seed=seed
        ),
    )
    export_dir = warehouse.new_export_folder(name)

    def write_file(file_number: int) -> str:
        return write_delimited(
            saved_df.where(F.col("file_number") == file_number).drop("file_number"),
            f"{export_dir}/{name}_{file_number}.csv",
        )

    run_concurrently(
        warehouse.spark,
        *(partial(write_file, file_number) for file_number in range(1, num_files + 1)),
    )
    return saved_df


def export_coded_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
) -> DataFrame:
    """Write the configured extract to a delimited file and return the rows read back from it."""
    tables = Tables(spark, data_dir)
    settings = load_config(config, "coded_extract")
    filtered_df = apply_filters(tables[settings["input"]], settings.get("filters", ()))
    extract_df = coded_extract(
        filtered_df,
        settings["columns"],
        tables.rules,
        skip_missing=settings.get("skip_missing", False),
    )
    path = f"{Warehouse(spark, warehouse_dir).new_export_folder('extract')}/{settings['file_name']}"
    write_delimited(
        extract_df,
        path,
        separator=settings["separator"],
        layout=settings.get("layout", ONE_FILE),
    )
    return read_delimited(
        spark, path, extract_df.schema, separator=settings["separator"]
    )


def stratified_review_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    size: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an equal number of responses per survey version and work status, so rare strata are also reviewed."""
    strata = ["survey_version", "work_status"]
    responses_df = Tables(spark, data_dir).responses.select(
        "row_id", *strata, "job_title"
    )
    sample_df = stratified_sample(
        responses_df, strata, size, identity="row_id", seed=seed
    )
    review_df = sample_df.withColumn("work_status_decision", F.lit(0))
    saved_df = write_review_files(
        Warehouse(spark, warehouse_dir),
        "work_status_review",
        review_df,
        REVIEW_FILES,
        seed,
    )
    return saved_df.drop("file_number")


def random_review_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    size: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample responses for a manual check that the work sector matches the job title."""
    jobs_df = (
        Tables(spark, data_dir)
        .responses.where(F.col("job_title").isNotNull())
        .select("row_id", "job_title", "work_sector")
    )
    sample_df = random_sample(jobs_df, size, identity="row_id", seed=seed).withColumn(
        "work_sector_decision", F.lit(0)
    )
    return write_review_files(
        Warehouse(spark, warehouse_dir),
        "work_sector_review",
        sample_df,
        REVIEW_FILES,
        seed,
    )

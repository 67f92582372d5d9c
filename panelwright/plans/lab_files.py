"""Ingest laboratory result files. Results are immutable once delivered, so new files are appended."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.identifiers import normalise_barcode
from panelwright.functions.recode import matches, replace_where
from panelwright.functions.rowwise import count_true, mean_per_positive, least_non_null
from panelwright.operators.joins import anti_join
from panelwright.operators.unions import union_all
from panelwright.sources.delimited import LINE_KEY, Layout
from panelwright.sources.intake import (
    IngestionBatch,
    FileIngestor,
    file_states,
    last_run_id,
    mark_entries_unloaded,
)
from panelwright.sources.landing import parse_filename_date, delivery_time
from panelwright.sources.layouts import (
    BLOOD_RESULTS,
    HISTORICAL_BLOOD,
    MULTIPLEX_RESULTS,
    SWAB_RESULTS,
)
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

VIRUS_READINGS = ("flu_ct", "rsv_ct", "c19_ct")

# Inclusive cutoff dates for backfilling swab files in batches. Any remaining files are loaded afterwards.
SWAB_BATCH_CUTOFFS = (date(2021, 12, 31),)


def tidy_swab_results(records: DataFrame) -> DataFrame:
    """Select the swab result columns, add the file date and correct inconsistent gene results.

    Gene detection requires a reading, so a positive gene result on a positive swab is set to "Negative" when
    ``cq_value <= 0``.
    """
    is_invalid_positive = matches(gene_result="Positive", result="Positive") & (
        F.col("cq_value") <= 0
    )
    return records.select(
        *LINE_KEY,
        "barcode",
        "result",
        "tested_at",
        "cq_value",
        "void_reason",
        replace_where("gene_result", is_invalid_positive, "Negative").alias(
            "gene_result"
        ),
        delivery_time().alias("file_date"),
    )


def summarise_wells(records: DataFrame) -> DataFrame:
    """Normalise each well's barcode and summarise its three Ct values, where 0 means "not detected"."""
    return records.select(
        *LINE_KEY,
        "plate_id",
        "well_id",
        normalise_barcode("sample_name").alias("barcode"),
        *VIRUS_READINGS,
        count_true(F.col(name) > 0 for name in VIRUS_READINGS).alias(
            "targets_detected"
        ),
        mean_per_positive(VIRUS_READINGS).alias("mean_ct"),
        least_non_null(VIRUS_READINGS).alias("lowest_ct"),
    )


def nullify_insufficient_samples(records: DataFrame) -> DataFrame:
    """Replace a ``net_signal`` of 0 with null for insufficient samples, since it is not a valid measurement."""
    not_measured = matches(net_signal=0, interpretation="Insufficient sample")
    return records.withColumn(
        "net_signal", replace_where("net_signal", not_measured, None)
    )


def load_new_results(tables: Tables, warehouse: Warehouse) -> None:
    """Append all swab and antibody files not yet ingested into this warehouse."""
    FileIngestor(warehouse, SWAB_RESULTS, tables).load_new(
        _make_appender(warehouse, SWAB_RESULTS, tidy_swab_results)
    )
    FileIngestor(warehouse, BLOOD_RESULTS, tables).load_new(
        _make_appender(warehouse, BLOOD_RESULTS)
    )


def ingest_swab_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff_dates: Sequence[date] = SWAB_BATCH_CUTOFFS,
) -> DataFrame:
    """Append new swab files in batches, oldest batch first, and return the full results table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    write_batch = _make_appender(warehouse, SWAB_RESULTS, tidy_swab_results)
    ingestor = FileIngestor(warehouse, SWAB_RESULTS, tables)
    for cutoff in sorted(cutoff_dates):
        ingestor.load_new(
            write_batch,
            choose=lambda files_df, cutoff=cutoff: files_df.where(
                parse_filename_date() <= cutoff
            ),
        )
    ingestor.load_new(write_batch)
    return warehouse.read(SWAB_RESULTS.dataset)


def ingest_blood_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally append antibody files, skipping those marked as loaded or errored in ``file_log``.

    Returns the rows added by this run.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    file_log_df = tables["file_log"]
    excluded_df = file_states(file_log_df).where(F.col("errored") | F.col("loaded"))
    batches = FileIngestor(warehouse, BLOOD_RESULTS, tables).load_new(
        _make_appender(warehouse, BLOOD_RESULTS),
        choose=lambda files_df: anti_join(files_df, excluded_df, "file_path"),
        after_run=last_run_id(file_log_df),
    )
    appended_dfs = [
        warehouse.read_batch(BLOOD_RESULTS.dataset, batch.batch) for batch in batches
    ]
    return (
        union_all(appended_dfs)
        if appended_dfs
        else warehouse.read(BLOOD_RESULTS.dataset).where(F.lit(False))
    )


def ingest_multiplex_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new multiplex (flu, RSV and COVID-19) plate files and return the full results table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ingestor = FileIngestor(warehouse, MULTIPLEX_RESULTS, tables)
    ingestor.load_new(_make_appender(warehouse, MULTIPLEX_RESULTS, summarise_wells))
    return warehouse.read(MULTIPLEX_RESULTS.dataset)


def reload_historical_blood(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload all historical antibody files, overwriting their table and archiving a dated copy of it.

    Returns the processed entries of ``file_log``, with this dataset's previous entries marked as unloaded and its
    new entries added.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = HISTORICAL_BLOOD.dataset
    file_log_df = tables["file_log"]

    def write_batch(batch: IngestionBatch) -> None:
        results_df = nullify_insufficient_samples(HISTORICAL_BLOOD.typed(batch.records))
        warehouse.overwrite(dataset, results_df, batch=batch.batch, archive=True)

    ingestor = FileIngestor(warehouse, HISTORICAL_BLOOD, tables)
    run_id = ingestor.reload_all(write_batch, after_run=last_run_id(file_log_df)).run_id
    processed_df = file_log_df.where(F.col("outcome") == "processed")
    previous_entries_df = mark_entries_unloaded(
        processed_df.select(
            "file_path", "run_id", "dataset_name", "currently_processed"
        ),
        dataset,
    )
    new_entries_df = (
        warehouse.read(dataset)
        .groupBy("file_path")
        .agg(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(dataset).alias("dataset_name"),
            F.lit(True).alias("currently_processed"),
            F.count("*").alias("file_row_count"),
            F.count("net_signal").alias("signal_count"),
        )
    )
    return warehouse.overwrite(
        "processed_file_log", union_all([previous_entries_df, new_entries_df])
    )


def _make_appender(
    warehouse: Warehouse,
    layout: Layout,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> Callable[[IngestionBatch], DataFrame]:
    return lambda batch: warehouse.append(
        layout.dataset, transform(layout.typed(batch.records)), batch=batch.batch
    )

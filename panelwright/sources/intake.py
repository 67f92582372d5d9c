"""Exactly-once ingestion of landed files.

A run first stores a validation result for every new file under its run ID, which fixes the set of files it covers.
All subsequent writes are batches named after the run and the ledger is written last, so the next run can resume an
interrupted one without duplicating rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.joins import join_lookup, semi_join, anti_join
from panelwright.session import run_concurrently
from panelwright.sources.tables import FileSelector, Tables, all_files
from panelwright.sources.warehouse import OVERWRITE, Warehouse

LEDGER_TABLE = "file_ledger"
ERROR_TABLE = "file_errors"


class FileFormat(Protocol):
    """Interface for validating and parsing a dataset's files."""

    dataset: str

    def check(self, lines: DataFrame) -> DataFrame:
        """Return one row per file, with ``file_path``, ``is_valid``, ``reason`` and any columns ``records`` needs."""

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse records, each with its ``file_path``, from lines joined to their file's validation result."""


@dataclass(frozen=True)
class IngestionBatch:
    """One run's per-file validation results and the stored raw records from its valid files."""

    dataset: str
    run_id: int
    verdicts: DataFrame
    records: DataFrame

    @property
    def batch(self) -> str:
        """The batch name used for all writes derived from this run."""
        return _batch_name(self.dataset, self.run_id)

    def ledger_entries(self) -> DataFrame:
        return ledger_entries(self.verdicts, self.records, self.dataset, self.run_id)


class FileIngestor:
    """Ingests a dataset's files into ``<dataset>_files`` (validation results) and ``<dataset>_raw`` (records)."""

    def __init__(self, warehouse: Warehouse, file_format: FileFormat, tables: Tables):
        self._warehouse = warehouse
        self._format = file_format
        self._lines = partial(tables.lines, file_format.dataset)
        self._dataset = file_format.dataset
        self._verdict_table = f"{self._dataset}_files"
        self.raw_table = f"{self._dataset}_raw"

    def all_records(self) -> DataFrame:
        """Return the raw records of every file loaded so far."""
        return self._warehouse.read(self.raw_table)

    def load_new(
        self,
        write_batch: Callable[[IngestionBatch], object] | None = None,
        *,
        choose: FileSelector = all_files,
        retry_rejected: bool = False,
        after_run: int = 0,
    ) -> list[IngestionBatch]:
        """Incrementally load files not covered by an earlier run, and return the batches completed by this call.

        ``write_batch`` writes each batch downstream under its batch name. ``choose`` filters the files to load,
        ``retry_rejected`` revalidates previously rejected files, and new run IDs start after ``after_run``.
        """
        append = self._warehouse.append
        seen_files = self._warehouse.read_if_exists(self._verdict_table)

        def complete_run(run_id: int, lines: DataFrame) -> IngestionBatch:
            ingestion_batch = self._receive(run_id, lines, append)
            if write_batch:
                write_batch(ingestion_batch)
            append(
                LEDGER_TABLE,
                ingestion_batch.ledger_entries(),
                batch=ingestion_batch.batch,
            )
            return ingestion_batch

        def select_new_files(files: DataFrame) -> DataFrame:
            return anti_join(
                choose(files),
                seen_files.where("is_valid") if retry_rejected else seen_files,
                "file_path",
            )

        batches = [
            complete_run(run_id, self._lines_of_run(run_id))
            for run_id in self._unfinished_runs()
        ]
        new_lines = self._lines(choose if seen_files is None else select_new_files)
        if seen_files is None or not new_lines.isEmpty():
            batches.append(
                complete_run(self._open_run(new_lines, after_run, append), new_lines)
            )
        return batches

    def reload_all(
        self, write_batch: Callable[[IngestionBatch], object], *, after_run: int = 0
    ) -> IngestionBatch:
        """Run a full reload, overwriting earlier loads and marking their ledger entries as no longer current."""
        lines = self._lines()
        overwrite = self._warehouse.overwrite
        ingestion_batch = self._receive(
            self._open_run(lines, after_run, overwrite), lines, overwrite
        )
        write_batch(ingestion_batch)
        entries = ingestion_batch.ledger_entries()
        if (ledger := self._warehouse.read_if_exists(LEDGER_TABLE)) is not None:
            entries = mark_entries_unloaded(ledger, self._dataset).unionByName(entries)
        self._warehouse.overwrite(LEDGER_TABLE, entries, batch=ingestion_batch.batch)
        return ingestion_batch

    def _unfinished_runs(self) -> list[int]:
        """Return the IDs of runs started after the last run committed to the ledger."""
        committed_batches = set(self._warehouse.batches(LEDGER_TABLE))
        unfinished_run_ids = []
        for write in reversed(self._warehouse.writes(self._verdict_table)):
            if _batch_name(self._dataset, int(write.batch)) in committed_batches:
                break
            if write.mode == OVERWRITE:
                raise RuntimeError(
                    f"A full reload of {self._dataset} was stopped; repeat it before adding files"
                )
            unfinished_run_ids.insert(0, int(write.batch))
        return unfinished_run_ids

    def _lines_of_run(self, run_id: int) -> DataFrame:
        run_files = self._warehouse.read_batch(self._verdict_table, run_id)
        return self._lines(lambda files: semi_join(files, run_files, "file_path"))

    def _open_run(
        self, lines: DataFrame, after_run: int, write: Callable[..., DataFrame]
    ) -> int:
        run_id = (
            max([after_run, *map(int, self._warehouse.batches(self._verdict_table))])
            + 1
        )
        write(self._verdict_table, self._format.check(lines), batch=run_id)
        return run_id

    def _receive(
        self, run_id: int, lines: DataFrame, write: Callable[..., DataFrame]
    ) -> IngestionBatch:
        batch = _batch_name(self._dataset, run_id)
        validation_results = self._warehouse.read_batch(self._verdict_table, run_id)
        valid_lines = join_lookup(
            lines, validation_results.where("is_valid"), "file_path", how="inner"
        )
        records, _ = run_concurrently(
            self._warehouse.spark,
            lambda: write(
                self.raw_table, self._format.records(valid_lines), batch=batch
            ),
            lambda: self._warehouse.append(
                ERROR_TABLE,
                build_error_entries(validation_results, run_id),
                batch=batch,
            ),
        )
        return IngestionBatch(self._dataset, run_id, validation_results, records)


def read_valid_records(file_format: FileFormat, lines: DataFrame) -> DataFrame:
    """Return the records from files that pass validation, without writing anything."""
    valid_files = file_format.check(lines).where("is_valid")
    return file_format.records(
        join_lookup(lines, valid_files, "file_path", how="inner")
    )


def ledger_entries(
    validation_results: DataFrame, records: DataFrame, dataset: str, run_id: int
) -> DataFrame:
    """Build one ledger row per valid file, including its row count."""
    valid_files = validation_results.where("is_valid").select(
        "file_path", F.lit(0).alias("rows")
    )
    row_counts = valid_files.unionByName(
        records.select("file_path", F.lit(1).alias("rows"))
    )
    return row_counts.groupBy("file_path").agg(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(dataset).alias("dataset_name"),
        F.lit(True).alias("currently_processed"),
        F.sum("rows").alias("file_row_count"),
        F.current_timestamp().alias("logged_at"),
    )


def build_error_entries(validation_results: DataFrame, run_id: int) -> DataFrame:
    """Build one error log row per rejected file."""
    return validation_results.where(~F.col("is_valid")).select(
        "file_path",
        F.lit(run_id).cast("bigint").alias("run_id"),
        "reason",
        F.current_timestamp().alias("logged_at"),
    )


def mark_entries_unloaded(ledger: DataFrame, dataset: str) -> DataFrame:
    """Mark a dataset's ledger entries as no longer loaded."""
    still_loaded = F.when(F.col("dataset_name") == dataset, False).otherwise(
        F.col("currently_processed")
    )
    return ledger.withColumn("currently_processed", still_loaded)


def file_states(file_log: DataFrame) -> DataFrame:
    """Summarise the log per file: whether it ever failed, whether it is loaded and when it was last processed."""
    is_processed = F.col("outcome") == "processed"
    return file_log.groupBy("file_path").agg(
        (F.count_if(F.col("outcome") == "error") > 0).alias("errored"),
        (F.count_if(is_processed & F.col("currently_processed")) > 0).alias("loaded"),
        F.max(F.when(is_processed, F.col("logged_at"))).alias("last_processed_at"),
    )


def last_run_id(file_log: DataFrame) -> int:
    """Return the highest run ID in the log, or 0 if the log is empty."""
    return file_log.agg(F.max("run_id")).first()[0] or 0


def _batch_name(dataset: str, run_id: int) -> str:
    return f"{dataset}-{run_id}"

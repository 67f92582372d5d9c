"""The directory of Parquet tables that the jobs write to.

Each write goes to a new numbered subdirectory of its table and is committed by writing a small commit file next to it.
A table consists of its last overwrite plus any later appends. As a result, a failed write leaves the table unchanged,
a job can overwrite a table it is reading, and writes are idempotent per batch name unless they explicitly replace
that batch. Old files are never deleted; ``superseded`` lists those that are safe to clean up. Each table supports
only one writer process at a time.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.filesystem import FileSystem
from panelwright.functions.columns import quoted
from panelwright.operators.unions import require_same_types, union_all
from panelwright.session import new_shared_path, configure_session, run_concurrently

log = logging.getLogger(__name__)

OVERWRITE, APPEND = "overwrite", "append"
WRITE_LOG_SCHEMA = "table_name string, write_number int, mode string, batch string, written_at timestamp"

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w-]*")
_COMMIT_FILE_PATTERN = re.compile(rf"(\d+-({OVERWRITE}|{APPEND})(?:-(.+))?)\.json")
_BATCH_PATH_PATTERN = rf"/\d+-(?:{OVERWRITE}|{APPEND})-([^/]+)/[^/]+$"

# Writes are locked per table because concurrent loaders all append to the ledger and the error log.
_table_locks: dict[str, threading.Lock] = {}


class Commit(NamedTuple):
    """A committed write: its commit file path without ``.json``, its write mode and its batch name."""

    path: str
    mode: str
    batch: str | None


class Warehouse:
    """Manages named tables under ``root``, which defaults to a new directory in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = (
            str(root).rstrip("/") if root else new_shared_path(spark, "warehouse")
        )
        self.files = FileSystem(spark, self.root)

    def path(self, *parts: str) -> str:
        """Build a path under the root, e.g. for exports, models, logs or streaming checkpoints."""
        return "/".join((self.root, *parts))

    def new_export_folder(self, label: str) -> str:
        """Return a timestamped directory path for a new export."""
        return self.path(
            "exports", f"{_validate_name(label)}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        )

    def tables(self) -> list[str]:
        return [
            name for name in self.files.names(self.path("tables")) if self.exists(name)
        ]

    def exists(self, table: str) -> bool:
        return bool(self.writes(table))

    def writes(self, table: str) -> list[Commit]:
        """List a table's commits, oldest first."""
        table_dir = self._folder(table)
        matches = filter(
            None, map(_COMMIT_FILE_PATTERN.fullmatch, self.files.names(table_dir))
        )
        return [
            Commit(f"{table_dir}/{match[1]}", match[2], match[3]) for match in matches
        ]

    def batches(self, table: str) -> list[str]:
        """List the names of all batches ever committed to a table, oldest first."""
        return [
            commit.batch for commit in self.writes(table) if commit.batch is not None
        ]

    def read(self, table: str) -> DataFrame:
        commits = _get_active_commits(self.writes(table))
        if not commits:
            raise LookupError(f"There is no table {table} in {self.root}")
        return self._load(commits)

    def read_if_exists(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def read_batch(self, table: str, batch: str | int) -> DataFrame:
        """Read the rows most recently written under a batch name."""
        commits = [
            commit for commit in self.writes(table) if commit.batch == str(batch)
        ]
        if not commits:
            raise LookupError(f"Table {table} has no batch {batch}")
        return self._load(commits[-1:])

    def read_with_batches(self, table: str) -> DataFrame:
        """Read a table of appended batches, adding a ``batch`` column with each row's batch name."""
        return self.read(table).withColumn(
            "batch", F.regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1)
        )

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        *,
        batch: str | int | None = None,
        archive: bool = False,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored rows. A row count mismatch raises and leaves the table unchanged."""
        stored_df = self._write(table, rows, OVERWRITE, batch, expected_rows)
        if archive:
            self.archive(table)
        return stored_df

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return them as stored."""
        return run_concurrently(
            self.spark,
            *(partial(self.overwrite, table, rows) for table, rows in tables.items()),
        )

    def overwrite_split(
        self,
        rows: DataFrame,
        condition: Column,
        matched_table: str,
        unmatched_table: str,
        *,
        batch: str | int | None = None,
    ) -> list[DataFrame]:
        """Overwrite one table with the rows matching a condition and another with the rest, in a single pass."""
        split_dir = self.path("splits", uuid.uuid4().hex)
        routed_df = rows.withColumn(
            "for_table",
            F.when(condition, _validate_name(matched_table)).otherwise(
                _validate_name(unmatched_table)
            ),
        )
        routed_df.write.partitionBy("for_table").parquet(split_dir)

        def commit_partition(table: str) -> DataFrame:
            location = self.files.make_folder(f"{split_dir}/for_table={table}")
            return self._commit(
                table, OVERWRITE, batch, rows.schema, lambda _output_dir: location
            )

        return [commit_partition(matched_table), commit_partition(unmatched_table)]

    def append(
        self, table: str, rows: DataFrame, *, batch: str | int | None = None
    ) -> DataFrame:
        """Append rows, which must match the table's schema, and return the appended rows as stored."""
        if commits := self.writes(table):
            existing_df = self._load(commits[-1:])
            if mismatched_columns := set(existing_df.columns) ^ set(rows.columns):
                raise ValueError(
                    f"Cannot append to {table}: only one side has the columns {sorted(mismatched_columns)}"
                )
            require_same_types([existing_df, rows])
            rows = rows.select(*map(quoted, existing_df.columns))
        return self._write(table, rows, APPEND, batch)

    def replace_batch(self, table: str, rows: DataFrame, batch: str | int) -> DataFrame:
        """Replace a previously appended batch without rewriting the other batches."""
        columns = map(quoted, self.read_batch(table, batch).columns)
        return self._write(table, rows.select(*columns), APPEND, batch, again=True)

    def append_all(
        self, tables: Mapping[str, DataFrame], *, batch: str | int | None = None
    ) -> list[DataFrame]:
        """Append to several tables concurrently and return the appended rows as stored."""
        append_tasks = (
            partial(self.append, table, rows, batch=batch)
            for table, rows in tables.items()
        )
        return run_concurrently(self.spark, *append_tasks)

    def extend(
        self,
        table: str,
        rows: DataFrame,
        *,
        allow_differing_columns: bool = False,
        archive: bool = False,
    ) -> DataFrame:
        """Append rows and return the full table.

        If ``allow_differing_columns`` is set and the columns differ, the schemas are merged and the table is
        deduplicated, so resending the same batch changes nothing.
        """
        existing_df = self.read_if_exists(table)
        if (
            allow_differing_columns
            and existing_df is not None
            and set(existing_df.columns) != set(rows.columns)
        ):
            self.overwrite(table, union_all([existing_df, rows]).distinct())
        else:
            self.append(table, rows)
        if archive:
            self.archive(table)
        return self.read(table)

    def archive(self, table: str) -> str:
        """Copy a table to ``<table>_<yyyyMMdd>_<HHmmss>`` and return that name."""
        snapshot_name = f"{table}_{datetime.now(UTC):%Y%m%d_%H%M%S}"
        self.overwrite(snapshot_name, self.read(table))
        return snapshot_name

    def latest_snapshot(self, table: str) -> tuple[str, date] | None:
        """Return the name and date of the latest ``<table>_<yyyyMMdd>[_<HHmmss>]`` snapshot, if any."""
        snapshot_pattern = re.compile(rf"{re.escape(table)}_(\d{{8}})(_\d{{6}})?")
        for name in reversed(self.files.names(self.path("tables"))):
            if (match := snapshot_pattern.fullmatch(name)) and self.exists(name):
                return name, date.fromisoformat(match[1])
        return None

    def superseded(self, table: str) -> list[str]:
        """List the data directories that later commits have superseded."""
        commits = self.writes(table)
        return [
            self._location(commit)
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def write_log(self) -> DataFrame:
        """Return the commit log for all tables, one row per commit."""
        return self.spark.read.schema(WRITE_LOG_SCHEMA).json(
            self.path("tables", "*", "*.json")
        )

    def _folder(self, table: str) -> str:
        return self.path("tables", _validate_name(table))

    def _receipt(self, commit: Commit) -> dict:
        return json.loads(self.files.read_text(f"{commit.path}.json"))

    def _location(self, commit: Commit) -> str:
        """Return a commit's data directory, which is next to its commit file unless written by ``overwrite_split``."""
        return (
            self.path(self._receipt(commit)["location"])
            if commit.mode == OVERWRITE
            else commit.path
        )

    def _load(self, commits: list[Commit]) -> DataFrame:
        schema = StructType.fromJson(self._receipt(commits[-1])["schema"])
        return self.spark.read.schema(schema).parquet(*map(self._location, commits))

    def _write(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        batch: str | int | None,
        expected_rows: int | None = None,
        again: bool = False,
    ) -> DataFrame:
        def write_data(output_dir: str) -> str:
            rows.write.parquet(output_dir)
            if (
                expected_rows is not None
                and (row_count := self.spark.read.parquet(output_dir).count())
                != expected_rows
            ):
                raise ValueError(
                    f"Refusing to replace {table}: it should get {expected_rows} rows, not {row_count}"
                )
            return output_dir

        with _table_locks.setdefault(self._folder(table), threading.Lock()):
            return self._commit(table, mode, batch, rows.schema, write_data, again)

    def _commit(
        self,
        table: str,
        mode: str,
        batch: str | int | None,
        schema: StructType,
        write_data: Callable[[str], str],
        again: bool = False,
    ) -> DataFrame:
        """Call ``write_data`` with the table's next directory, then write a commit file for the location it returns."""
        batch = None if batch is None else _validate_name(str(batch))
        if batch is not None and not again and batch in self.batches(table):
            return self.read_batch(table, batch)
        # Directories left by failed writes have no commit file, but their numbers cannot be reused.
        used_numbers = filter(
            str.isdigit,
            (name.partition("-")[0] for name in self.files.names(self._folder(table))),
        )
        write_number = max(map(int, used_numbers), default=0) + 1
        path = f"{self._folder(table)}/{write_number:08d}-{mode}" + (
            "" if batch is None else f"-{batch}"
        )
        location = write_data(path)
        commit_metadata = {
            "table_name": table,
            "write_number": write_number,
            "mode": mode,
            "batch": batch,
            "written_at": datetime.now(UTC).isoformat(),
            "location": location.removeprefix(f"{self.root}/"),
            "schema": schema.jsonValue(),
        }
        self.files.write_text(f"{path}.json", json.dumps(commit_metadata))
        log.info("Wrote %s to %s", table, location)
        return self.spark.read.schema(schema).parquet(location)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    last_overwrite_index = max(
        (i for i, commit in enumerate(commits) if commit.mode == OVERWRITE), default=0
    )
    return list(
        {
            commit.batch or commit.path: commit
            for commit in commits[last_overwrite_index:]
        }.values()
    )


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Table and batch names consist of letters, digits, '_' and '-': {name!r}"
        )
    return name

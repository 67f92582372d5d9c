"""A study's input tables, each stored as a Parquet file or directory under one data directory."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelwright.filesystem import FileSystem
from panelwright.session import configure_session
from panelwright.sources.landing import in_dataset, list_landed_files, read_landed_lines
from panelwright.sources.rules import CodingRules

# Filters any DataFrame with a ``file_path`` column to a subset of files.
FileSelector = Callable[[DataFrame], DataFrame]


def all_files(rows: DataFrame) -> DataFrame:
    return rows


class Tables:
    """Lazily loads ``<data_dir>/<name>.parquet`` on first access, e.g. ``tables["participants"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def version(self, name: str) -> str:
        """Return a digest that changes whenever any of the table's files change."""
        return FileSystem(self.spark, self.data_dir).version(self.path(name))

    def inbox_version(self, dataset: str) -> str:
        """Return a digest that changes whenever any of the dataset's landed files change."""
        if "inbox_lines" in self:
            return self.version("inbox_lines")
        fs = FileSystem(self.spark, self.data_dir)
        dataset_dir = f"{self.data_dir}/inbox/{dataset}"
        return fs.version(dataset_dir) if fs.exists(dataset_dir) else "no files"

    @property
    def responses(self) -> DataFrame:
        return self["survey_responses"]

    @cached_property
    def rules(self) -> CodingRules:
        return CodingRules.from_table(self["coding_rules"])

    def lines(
        self, dataset: str | None = None, file_selector: FileSelector = all_files
    ) -> DataFrame:
        """Return the lines of the selected landed files, optionally filtered to one dataset.

        Reads the ``inbox_lines`` table if it exists, falling back to the raw files in ``<data_dir>/inbox``.
        """
        if "inbox_lines" not in self:
            return read_landed_lines(
                file_selector(
                    list_landed_files(self.spark, f"{self.data_dir}/inbox", dataset)
                )
            )
        lines = self["inbox_lines"]
        return file_selector(
            lines if dataset is None else lines.where(in_dataset(dataset))
        )

    def files(self) -> DataFrame:
        """Return one row per landed ``file_path``."""
        if "inbox_lines" not in self:
            return list_landed_files(self.spark, f"{self.data_dir}/inbox").select(
                "file_path"
            )
        return self["inbox_lines"].select("file_path").distinct()

    def corrections(self, dataset: str) -> DataFrame:
        """Return the manually maintained edits and withdrawals for a dataset."""
        corrections = self["corrections"]
        return corrections.where(corrections["dataset_name"] == dataset)

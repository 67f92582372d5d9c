"""Read the landing directory as a table of lines: ``file_path`` (``dataset/name``), ``line_no`` and ``line``.

Working on lines lets a single scan validate and load any number of files, and splits large files across many tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.filesystem import FileSystem
from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.operators.joins import join_lookup
from panelwright.scratch import materialise

# Fallback timestamp for files with no date in their name.
DEFAULT_FILE_TIMESTAMP = "2022-10-03 00:00:00"

_FILENAME_TIMESTAMP_PATTERN = (
    r"_(\d{8}|\d{8}_\d{6}|\d{4}-\d{2}-\d{2}T\d{6})\.(?:csv|txt|json)\z"
)
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def extract_dataset_name(path: ColumnOrName = "file_path") -> Column:
    """Extract the dataset name from the directory part of a landed file's path."""
    return F.substring_index(as_column(path), "/", 1)


def in_dataset(dataset: str) -> Column:
    """Return a filter for one dataset's lines that can be pushed down to the Parquet scan."""
    return F.col("file_path").startswith(f"{dataset}/")


def parse_filename_date(path: ColumnOrName = "file_path") -> Column:
    """Parse the date just before the file extension; return null if it is missing or invalid."""
    return F.try_to_timestamp(
        F.substring(_extract_timestamp_digits(path), 1, 8), F.lit("yyyyMMdd")
    ).cast("date")


def parse_filename_timestamp(path: ColumnOrName = "file_path") -> Column:
    """Parse the timestamp just before the file extension (midnight if date-only); return null if missing or invalid."""
    return F.try_to_timestamp(
        F.rpad(_extract_timestamp_digits(path), 14, "0"), F.lit("yyyyMMddHHmmss")
    )


def delivery_time(path: ColumnOrName = "file_path") -> Column:
    """Return the filename timestamp, falling back to ``DEFAULT_FILE_TIMESTAMP`` for undated files."""
    return F.coalesce(
        parse_filename_timestamp(path), F.lit(DEFAULT_FILE_TIMESTAMP).cast("timestamp")
    )


def landed_path(uri: Column) -> Column:
    """Extract the URL-decoded ``dataset/name`` from a file's full URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -2), F.lit("+"), F.lit("%2B"))
    )


def list_landed_files(
    spark: SparkSession, root: str, dataset: str | None = None
) -> DataFrame:
    """List the files under ``root/<dataset>/`` with their ``location``, size and timestamps, without reading them."""
    has_folder = dataset is not None and FileSystem(spark, root).exists(
        f"{root}/{dataset}"
    )
    files = spark.read.load(
        f"{root}/{dataset}" if has_folder else root,
        "binaryFile",
        recursiveFileLookup=True,
    )
    listing = files.select(
        landed_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("path").alias("location"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    ).withColumn("upload_date", parse_filename_date())
    return listing if dataset is None else listing.where(in_dataset(dataset))


def read_landed_lines(listing: DataFrame) -> DataFrame:
    """Read the text files in ``listing`` into numbered lines. Unlisted files are never opened.

    Large files are read in parallel blocks. Lines are numbered within each block and then offset by the line count of
    the preceding blocks, so no file has to be processed by a single task.
    """
    # Spark already holds every scan's file paths on the driver, so collecting them adds no new scaling limit.
    locations = [
        _WILDCARD.sub(r"\\\g<0>", row.location)
        for row in listing.select("location").collect()
    ]
    if not locations:
        return listing.select(
            "file_path", F.lit(0).alias("line_no"), F.lit("").alias("line")
        ).limit(0)
    lines = materialise(
        listing.sparkSession.read.text(locations).select(
            landed_path(F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("size")
    offsets = block_stats.select(
        "file_path", "block", (lines_before - F.col("first") + 1).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).cast("int")
    return join_lookup(lines, offsets, ["file_path", "block"]).select(
        "file_path", line_no.alias("line_no"), "line"
    )


def _extract_timestamp_digits(path: ColumnOrName) -> Column:
    return F.nullif(
        F.translate(
            F.regexp_extract(as_column(path), _FILENAME_TIMESTAMP_PATTERN, 1), "-_T", ""
        ),
        F.lit(""),
    )

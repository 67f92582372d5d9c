"""Shared fixtures for Spark sessions and input data directories."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwright.operators.skew import MIN_SLICE_ROWS_SETTING
from panelwright.session import build_session
from panelwright.sources.warehouse import Warehouse
from tests.support import day, parse_utc_timestamp, read_records, write_table

STATIC_TABLES = ("coding_rules", "postcode_areas", "population_projections")

# Non-nullable columns of each non-static table. If a table has a unique ID, it is listed first.
NON_NULLABLE_COLUMNS = {
    "survey_responses": ("row_id", "survey_version", "source_file", "file_date"),
    "corrections": ("correction_id", "operation"),
    "participants": ("participant_id",),
    "household_samples": ("household_id", "sample_date", "batch_number"),
    "addresses": ("address_id",),
    "inbox_lines": ("file_path", "line_no", "line"),
    "file_log": ("file_path", "run_id", "outcome", "logged_at"),
    "lab_results": ("test_type",),
    "occupation_codes": ("origin",),
}


def get_boundary_values(data_type: pa.DataType) -> list:
    """Return synthetic edge-case values for a data type, including dates around the study's cut-offs."""
    if pa.types.is_string(data_type):
        return [
            "",
            " ",
            "yes",
            "N/A",
            'a|b"c',
            "two\r\nlines",
            "\xe9\xa0\U0001f489",
            "0O0O",
        ]
    if pa.types.is_date(data_type):
        return [
            day(text)
            for text in (
                "1900-01-01",
                "2019-11-16",
                "2019-11-17",
                "2020-02-29",
                "2020-12-01",
                "2099-12-31",
            )
        ]
    if pa.types.is_timestamp(data_type):
        return [
            parse_utc_timestamp(text)
            for text in (
                "2020-12-01",
                "2021-08-31 23:59:59.999",
                "2022-05-20 21:30",
                "2023-04-11",
            )
        ]
    if pa.types.is_floating(data_type):
        return [float("nan"), 0.0, -1.0, 43.0]
    return [[], [None]] if pa.types.is_list(data_type) else [None]


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session that slices even small groups, to exercise the skew handling used for very large ones."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def make_study(small_dir, tmp_path_factory):
    """Return a factory that builds a data directory from records. Omitted tables are empty, except static lookups.

    Responses get a default row ID and source file metadata. ``files`` maps landed file paths to their lines.
    """

    def build_study(
        files: dict[str, list[str]] | None = None, **tables: list[dict]
    ) -> str:
        data_dir = tmp_path_factory.mktemp("study")
        if files:
            numbered_lines = (
                (path, n, line)
                for path, lines in files.items()
                for n, line in enumerate(lines, 1)
            )
            tables["inbox_lines"] = [
                dict(zip(NON_NULLABLE_COLUMNS["inbox_lines"], row, strict=True))
                for row in numbered_lines
            ]
        file_metadata = {
            name: read_records(small_dir, "survey_responses")[-1][name]
            for name in ("source_file", "file_date")
        }
        tables["survey_responses"] = [
            {"row_id": n, "survey_version": 2, **file_metadata, **record}
            for n, record in enumerate(tables.get("survey_responses", ()), 1)
        ]
        for table in (*STATIC_TABLES, *NON_NULLABLE_COLUMNS):
            source = Path(small_dir) / f"{table}.parquet"
            if table in STATIC_TABLES and table not in tables:
                (data_dir / source.name).write_bytes(source.read_bytes())
            else:
                write_table(
                    data_dir, table, tables.get(table, []), pq.read_schema(source)
                )
        return str(data_dir)

    return build_study


@pytest.fixture(scope="session")
def empty_dir(make_study) -> str:
    return make_study()


@pytest.fixture(scope="session")
def awkward_dir(make_study, small_dir) -> str:
    """Copy the small dataset, injecting nulls, boundary values, duplicates and skew (a third of rows on one key)."""
    rng = random.Random(7)
    skewed_columns = {
        "survey_responses": ("participant_id", "household_id"),
        "participants": ("household_id", "area_code", "region_code"),
        "lab_results": ("barcode",),
        "occupation_codes": ("job_title", "job_role"),
    }
    tables = {}
    for table, required_columns in NON_NULLABLE_COLUMNS.items():
        records = read_records(small_dir, table)
        hot_key_record = dict(records[len(records) // 2])
        nullable_fields = [
            field
            for field in pq.read_schema(f"{small_dir}/{table}.parquet")
            if field.name not in required_columns
        ]
        for record in records:
            if rng.random() < 1 / 3:
                record.update(
                    {
                        name: hot_key_record[name]
                        for name in skewed_columns.get(table, ())
                    }
                )
            for field in nullable_fields:
                if rng.random() < 0.14:
                    record[field.name] = rng.choice(
                        [None, rng.choice(get_boundary_values(field.type))]
                    )
        duplicates = rng.sample(records, len(records) // 10)
        if table == "survey_responses":
            records += [
                {**record, "row_id": 10**12 + n}
                for n, record in enumerate(duplicates + duplicates[:1] * 40)
            ]
        elif table in ("file_log", "lab_results", "occupation_codes"):
            records += duplicates
        rng.shuffle(records)
        tables[table] = records
    return make_study(**tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

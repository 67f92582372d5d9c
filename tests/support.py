"""Test helpers for building small inputs and comparing actual and expected results."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that evaluating it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(frame: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples of Python values, with timestamps in UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_by_key(frame: DataFrame, key: str, *columns: str) -> dict:
    """Return ``{key: value}`` for one column, or ``{key: (values...)}`` for several. Keys must be unique."""
    rows = collect_sorted_rows(frame, key, *columns)
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} is repeated"
    return result


def read_records(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_table(
    data_dir: Path, table: str, records: list[dict], schema: pa.Schema
) -> None:
    unknown = {name for record in records for name in record} - set(schema.names)
    assert not unknown, f"{table} has no columns {unknown}"
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet")


def run_sql(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and sorted rows."""
    connection = duckdb.connect()
    try:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())
    finally:
        connection.close()


def assert_matches_sql(frame: DataFrame, data_dir, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    assert_same_rows(collect_sorted_rows(frame), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    if len(actual) == len(expected) and all(map(_rows_approx_equal, actual, expected)):
        return
    actual_counts = Counter(map(_sort_key, actual))
    expected_counts = Counter(map(_sort_key, expected))
    raise AssertionError(
        f"{len(actual)} rows where {len(expected)} were expected\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_cases(
    spark: SparkSession, schema: str, expression: Column, cases: list[tuple]
) -> None:
    """Check an expression against cases, each holding inputs that match ``schema`` followed by the expected result."""
    df = create_df(
        spark, f"_case int, {schema}", [(n, *case[:-1]) for n, case in enumerate(cases)]
    )
    actual = collect_by_key(df.withColumn("_result", expression), "_case", "_result")
    assert [(*case[:-1], actual[n]) for n, case in enumerate(cases)] == cases


def shuffled_cells(frame: DataFrame) -> int:
    """Execute the plan and return the total number of cells (rows times columns) written by its shuffles."""
    shuffles = _find_plan_nodes(frame, "Exchange")
    return sum(
        node.output().size() * node.metrics().apply("shuffleRecordsWritten").value()
        for node in shuffles
    )


def scanned_rows(frame: DataFrame) -> int:
    """Execute the plan and return the number of rows read from Parquet files."""
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _find_plan_nodes(frame, "Scan parquet")
    )


def track_shuffled_cells() -> AbstractContextManager[list[int]]:
    """Return a context manager that records ``shuffled_cells`` for each Parquet write in the list it yields."""
    return _track_write_metrics(shuffled_cells)


def track_scanned_rows() -> AbstractContextManager[list[int]]:
    """Return a context manager that records ``scanned_rows`` for each Parquet write in the list it yields."""
    return _track_write_metrics(scanned_rows)


def _find_plan_nodes(frame: DataFrame, node_name: str) -> Iterator:
    frame.collect()
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().strip() == node_name:
            yield node
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


@contextmanager
def _track_write_metrics(measure: Callable[[DataFrame], int]) -> Iterator[list[int]]:
    metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        metrics.append(measure(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield metrics


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_rows(rows) -> list[tuple]:
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot change which rows are compared."""
    exact = [
        f"{v:+021d}" if type(v) is int else repr(v)
        for v in row
        if not isinstance(v, float)
    ]
    return (
        *exact,
        *(f"{value + 0.0:.7e}" for value in row if isinstance(value, float)),
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    def approx_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return all(approx_equal(a, b) for a, b in zip(left, right, strict=True))

"""Streaming recovery tests. Each job fails after a write, before Spark commits the micro-batch, and is restarted."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelwright.sources.intake import ERROR_TABLE, LEDGER_TABLE
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming import completion, participants, submissions, swabs
from panelwright.streaming.batches import read_text_stream, read_parquet_stream
from panelwright.streaming.periods import PeriodStore
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    parse_utc_timestamp,
    collect_sorted_rows,
)


class FileStreamSource:
    """Parquet stream source for one input table. Each delivery writes one file, which is read as one micro-batch."""

    def __init__(self, spark, small_dir: str, table: str, folder: Path):
        self._source = f"{small_dir}/{table}.parquet"
        self._folder = folder / table
        self._spark = spark
        self._folder.mkdir()

    def deliver(self, *records: dict) -> None:
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(records), pq.read_schema(self._source)), path
        )

    def stream(self):
        return read_parquet_stream(
            self._spark,
            str(self._folder),
            self._spark.read.parquet(self._source).schema,
            1,
        )


@pytest.fixture
def responses(spark, small_dir, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, small_dir, "survey_responses", tmp_path)


@pytest.fixture
def stop_and_restart(monkeypatch):
    def run(start_query, method_name: str, table: str) -> None:
        original_write = getattr(Warehouse, method_name)

        def write_then_fail(self, name, df, **options):
            written_df = original_write(self, name, df, **options)
            if name == table:
                raise ConnectionError("stopped")
            return written_df

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Warehouse, method_name, write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_answers_are_appended_exactly_once(
    spark, warehouse, tmp_path, stop_and_restart
):
    form = {
        "survey_metadata": {"participant_id": "P1"},
        "data": {"answers": [{"value": 7}], "answer_codes": [{"code": "T2"}]},
    }
    input_dir = tmp_path / "submissions"
    input_dir.mkdir()
    (input_dir / "a.json").write_text(json.dumps([form, form], indent=2))
    # Truncate the JSON to simulate an interrupted file transfer.
    (input_dir / "b.json").write_text(json.dumps([form])[:-5])

    def start_query():
        return submissions.follow_submissions(
            read_text_stream(spark, str(input_dir), 1), warehouse
        )

    stop_and_restart(start_query, "append", submissions.ANSWERS_TABLE)
    assert collect_sorted_rows(warehouse.read(submissions.ANSWERS_TABLE)) == [
        ("submissions/a.json", n, 1, "P1", "T2", "7") for n in (1, 2)
    ]
    assert collect_by_key(
        warehouse.read(LEDGER_TABLE), "file_path", "file_row_count"
    ) == {"submissions/a.json": 2}
    assert collect_sorted_rows(warehouse.read(ERROR_TABLE), "file_path") == [
        ("submissions/b.json",)
    ]


def test_completion_counts_include_late_forms_and_exclude_duplicates(
    warehouse, responses, stop_and_restart
):
    def make_form(visit_time: str, status: str) -> dict:
        return {
            "visit_datetime": parse_utc_timestamp(visit_time),
            "completion_status": status,
        }

    def start_query():
        return completion.follow_completion(responses.stream(), warehouse)

    responses.deliver(make_form("2023-07-04", "Completed"))
    start_query().awaitTermination()
    assert collect_sorted_rows(warehouse.read(completion.COUNTS_TABLE)) == [
        (day("2023-07-04"), None, 1, 1, 0)
    ]
    responses.deliver(
        make_form("2023-07-04", "Completed"),
        make_form("2022-07-04 23:59", "Partially Completed"),
    )
    responses.deliver(make_form("2023-07-05", "New"))
    stop_and_restart(start_query, "overwrite", completion.COUNTS_TABLE)
    expected = [(day("2022-06-07"), None, 1, 0, 1), (day("2023-07-04"), None, 2, 1, 0)]
    assert_same_rows(
        collect_sorted_rows(warehouse.read(completion.COUNTS_TABLE)), expected
    )


def test_late_row_does_not_overwrite_newer_answer(
    warehouse, responses, stop_and_restart
):
    def make_visit(
        row_id: int, participant_id: str, visit_time: str, **answers
    ) -> dict:
        return {
            "row_id": row_id,
            "participant_id": participant_id,
            "visit_datetime": parse_utc_timestamp(visit_time),
            **answers,
        }

    def start_query():
        return participants.follow_participants(
            responses.stream(), warehouse, compact_every=3
        )

    responses.deliver(
        make_visit(1, "P1", "2022-01-01", job_title="cook"),
        make_visit(2, "P2", "2022-01-01"),
    )
    start_query().awaitTermination()
    responses.deliver(make_visit(3, "P1", "2021-01-01", job_title="pupil", sex="Male"))
    responses.deliver(make_visit(4, "P1", "2023-01-01"))
    stop_and_restart(start_query, "append", participants.STATE_TABLE)
    assert collect_sorted_rows(participants.read_participant_state(warehouse)) == [
        (
            "P1",
            3,
            parse_utc_timestamp("2021-01-01"),
            parse_utc_timestamp("2023-01-01"),
            "Male",
            None,
            "cook",
        ),
        (
            "P2",
            1,
            parse_utc_timestamp("2022-01-01"),
            parse_utc_timestamp("2022-01-01"),
            None,
            None,
            None,
        ),
    ]
    assert warehouse.read(participants.STATE_TABLE).count() == 2


def test_swabs_match_regardless_of_arrival_order(
    spark, warehouse, small_dir, tmp_path, responses, stop_and_restart
):
    def make_sample(row_id: int, barcode: str | None) -> dict:
        return {
            "row_id": row_id,
            "swab_barcode": barcode,
            "samples_taken_datetime": parse_utc_timestamp("2021-01-01"),
        }

    def make_result(barcode: str | None, received_at: str = "2021-01-22") -> dict:
        return {
            "barcode": barcode,
            "test_type": "swab",
            "received_at": parse_utc_timestamp(received_at),
        }

    def start_query():
        return swabs.follow_swabs(responses.stream(), lab_results.stream(), warehouse)

    lab_results = FileStreamSource(spark, small_dir, "lab_results", tmp_path)
    responses.deliver(
        make_sample(1, "sample first"), make_sample(2, "together"), make_sample(3, None)
    )
    lab_results.deliver(
        make_result("result first"), make_result("together"), make_result(None)
    )
    start_query().awaitTermination()
    responses.deliver(make_sample(4, "result first"))
    lab_results.deliver(
        make_result("sample first"),
        make_result("together"),
        make_result("together", "2021-01-22 00:00:01"),
    )
    stop_and_restart(start_query, "append", swabs.MATCHES_TABLE)
    assert collect_sorted_rows(warehouse.read(swabs.MATCHES_TABLE), "row_id") == [
        (1,),
        (2,),
        (2,),
        (4,),
    ]


def test_late_swab_result_reads_only_relevant_periods(
    spark, warehouse, small_dir, tmp_path, responses, monkeypatch
):
    dirs_per_read = []
    original_read = PeriodStore.read

    def spy_read(store, periods, before_batch):
        df = original_read(store, periods, before_batch)
        dirs_per_read.append({Path(file).parent for file in df.inputFiles()})
        return df

    monkeypatch.setattr(PeriodStore, "read", spy_read)
    sample_dates = ["2021-01-01"] * 4 + [
        "2021-04-01",
        "2021-07-01",
        "2021-10-01",
        "2022-01-01",
    ]
    lab_results = FileStreamSource(spark, small_dir, "lab_results", tmp_path)
    for n, sample_date in enumerate(sample_dates):
        responses.deliver(
            {
                "row_id": n,
                "swab_barcode": str(n),
                "samples_taken_datetime": parse_utc_timestamp(sample_date),
            }
        )
    swabs.follow_swabs(
        responses.stream(), lab_results.stream(), warehouse, compact_every=3
    ).awaitTermination()

    received_dates = {
        0: "2021-01-01",
        1: "2021-01-22",
        2: "2021-01-23",
        3: "2021-01-10",
        7: "2022-01-22",
    }
    lab_results.deliver(
        *(
            {
                "barcode": str(n),
                "test_type": "swab",
                "received_at": parse_utc_timestamp(received_dates[n]),
            }
            for n in received_dates
        )
    )
    swabs.follow_swabs(
        responses.stream(), lab_results.stream(), warehouse, compact_every=3
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(swabs.MATCHES_TABLE), "row_id") == [
        (0,),
        (1,),
        (3,),
        (7,),
    ]
    assert sorted(folder.name.partition("-")[2] for folder in dirs_per_read[-1]) == [
        "more",
        "whole",
    ]

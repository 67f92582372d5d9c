"""Tests for ingesting landed files. All records, including the malformed ones, are synthetic."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from panelwright.plans import file_audit, lab_files, questionnaires
from panelwright.sources.delimited import parse_line_fields
from panelwright.sources.intake import ERROR_TABLE, LEDGER_TABLE, FileIngestor
from panelwright.sources.landing import list_landed_files, read_landed_lines
from panelwright.sources.layouts import MULTIPLEX_RESULTS, SURVEY_V1
from panelwright.sources.submissions import SUBMISSIONS, explode_answers
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse
from tests.support import (
    assert_cases,
    collect_by_key,
    parse_utc_timestamp,
    read_records,
    collect_sorted_rows,
)

PLATE_HEADER = ",".join(MULTIPLEX_RESULTS.names_by_heading)
PLATE_FILES = {
    "multiplex_results/good.csv": [
        PLATE_HEADER,
        "P1,A1,swt-1,20,0,",
        "",
        "P1,A1,swt-1,20,0,",
        "\x1a",
    ],
    "multiplex_results/header_only.csv": [PLATE_HEADER],
    "multiplex_results/short.csv": [PLATE_HEADER, "P2,A1,x,1,1,1", "P2,A2,x,1,1"],
    "multiplex_results/wrong_header.csv": [PLATE_HEADER.lower(), "P3,A1,x,1,1,1"],
}
LATE_PLATE_FILE = {"multiplex_results/late.csv": [PLATE_HEADER, "P4,A1,x,1,1,1"]}


def test_parses_delimited_fields(spark):
    long_value = 'say "hi", ' * 20_000 + "bye"
    cases = [
        ("a.csv", " a ,,b c,", ["a", None, "b c", None]),
        ("a.csv", '"a,b", "say ""hi""" ,""', ["a,b", 'say "hi"', None]),
        ("a.txt", 'a,b|"c|d"|5" disk', ["a,b", "c|d", '5" disk']),
        ("a.csv", '",x', ['"', "x"]),
        ("a.csv", '1,"' + long_value.replace('"', '""') + '"', ["1", long_value]),
    ]
    assert_cases(spark, "file_path string, line string", parse_line_fields(), cases)


def test_each_file_is_loaded_or_rejected_once(spark, warehouse, make_study):
    initial_dir = make_study(PLATE_FILES)
    for data_dir, expected in (
        (initial_dir, 2),
        (initial_dir, 2),
        (make_study(PLATE_FILES | LATE_PLATE_FILE), 3),
    ):
        assert (
            lab_files.ingest_multiplex_results(spark, data_dir, warehouse.root).count()
            == expected
        )
    assert collect_by_key(
        warehouse.read(LEDGER_TABLE), "file_path", "run_id", "file_row_count"
    ) == {
        "multiplex_results/good.csv": (1, 2),
        "multiplex_results/header_only.csv": (1, 0),
        "multiplex_results/late.csv": (2, 1),
    }
    assert collect_by_key(warehouse.read(ERROR_TABLE), "file_path", "reason") == {
        "multiplex_results/short.csv": "1 record(s) with a wrong number of fields",
        "multiplex_results/wrong_header.csv": "the header departs from the layout",
    }


@pytest.mark.parametrize(
    "fails_at", ["multiplex_results_raw", "multiplex_results", LEDGER_TABLE]
)
def test_next_run_completes_interrupted_load(
    spark, warehouse, make_study, monkeypatch, fails_at
):
    original_append = Warehouse.append

    def failing_append(self, table, df, **options):
        if table == fails_at:
            raise ConnectionError("stopped")
        return original_append(self, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "append", failing_append)
        lab_files.ingest_multiplex_results(
            spark, make_study(PLATE_FILES), warehouse.root
        )

    results_df = lab_files.ingest_multiplex_results(
        spark, make_study(PLATE_FILES | LATE_PLATE_FILE), warehouse.root
    )
    assert collect_sorted_rows(results_df, "plate_id") == [("P1",), ("P1",), ("P4",)]
    assert [
        warehouse.read(table).count()
        for table in ("multiplex_results_raw", LEDGER_TABLE, ERROR_TABLE)
    ] == [3, 3, 2]


def test_interrupted_reload_blocks_incremental_load_until_rerun(
    spark, warehouse, make_study
):
    def failing_callback(_batch):
        raise ConnectionError("stopped")

    ingestor = FileIngestor(
        warehouse, MULTIPLEX_RESULTS, Tables(spark, make_study(PLATE_FILES))
    )
    with pytest.raises(ConnectionError):
        ingestor.reload_all(failing_callback)
    with pytest.raises(RuntimeError, match="repeat it"):
        ingestor.load_new()
    ingestor.reload_all(lambda batch: None)
    assert (ingestor.load_new(), ingestor.all_records().count()) == ([], 2)


def test_rejected_file_can_be_retried_after_fix(spark, warehouse, make_study):
    fixed_files = PLATE_FILES | {
        "multiplex_results/short.csv": [PLATE_HEADER, "P2,A1,x,1,1,1"]
    }
    for files, retry, expected in (
        (PLATE_FILES, False, 2),
        (fixed_files, False, 2),
        (fixed_files, True, 3),
    ):
        ingestor = FileIngestor(
            warehouse, MULTIPLEX_RESULTS, Tables(spark, make_study(files))
        )
        ingestor.load_new(retry_rejected=retry)
        assert ingestor.all_records().count() == expected


def test_file_missing_first_line_fails_validation(spark, warehouse, make_study):
    data_dir = make_study(
        inbox_lines=[
            {
                "file_path": "multiplex_results/a.csv",
                "line_no": 2,
                "line": "P,A,x,1,1,1",
            }
        ]
    )
    validation_df = file_audit.validate_input_files(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(
        validation_df, "header_ok", "record_count", "bad_records", "is_valid"
    ) == [(False, 1, 1, False)]
    assert warehouse.read(ERROR_TABLE).count() == 1


def test_withdrawal_applies_to_previously_loaded_records(spark, warehouse, make_study):
    files = {
        "survey_v1/a.txt": [
            "|".join(SURVEY_V1.names_by_heading),
            "1|P1|V1|||Retired||||",
            "1|P2|V2|||||||",
        ]
    }
    assert (
        questionnaires.ingest_survey_v1(
            spark, make_study(files), warehouse.root
        ).count()
        == 2
    )
    withdrawal = {
        "correction_id": 1,
        "dataset_name": "survey_v1",
        "record_id": "V2",
        "operation": "extract",
    }
    updated_dir = make_study(files, corrections=[withdrawal])
    assert collect_sorted_rows(
        questionnaires.ingest_survey_v1(spark, updated_dir, warehouse.root),
        "visit_id",
        "work_status",
    ) == [("V1", "Not working")]
    assert collect_sorted_rows(warehouse.read("survey_v1_extracted"), "visit_id") == [
        ("V2",)
    ]
    assert warehouse.read("survey_v1_raw").count() == 2
    assert (
        questionnaires.union_survey_versions(
            spark, make_study(), warehouse.root
        ).count()
        == 1
    )


def test_only_new_or_corrected_batches_are_harmonised(spark, warehouse, make_study):
    def load(file_stems: str, **tables) -> tuple[dict, list[str]]:
        header = "|".join(SURVEY_V1.names_by_heading)
        files = {
            f"survey_v1/{name}.txt": [header, f"1|P|{name}|||Retired|cok|||"]
            for name in file_stems
        }
        prior_write_counts = {
            table: len(warehouse.writes(table)) for table in warehouse.tables()
        }
        loaded_df = questionnaires.ingest_survey_v1(
            spark, make_study(files, **tables), warehouse.root
        )
        new_writes = {
            table: warehouse.writes(table)[prior_write_counts.get(table, 0) :]
            for table in warehouse.tables()
        }
        assert new_writes["survey_v1"] or not any(new_writes.values())
        return collect_by_key(loaded_df, "visit_id", "job_title"), [
            write.batch[-1] for write in new_writes["survey_v1"]
        ]

    edit = {
        "correction_id": 1,
        "dataset_name": "survey_v1",
        "record_id": "A",
        "operation": "edit",
    }
    edit |= {"target_column": "Job_Title", "old_value": "cok", "new_value": "cook"}
    assert load("A") == ({"A": "cok"}, ["1"])
    assert load("A") == ({"A": "cok"}, [])
    assert load("AB") == ({"A": "cok", "B": "cok"}, ["2"])
    assert load("AB", corrections=[edit]) == ({"A": "cook", "B": "cok"}, ["1"])
    assert load("AB") == ({"A": "cok", "B": "cok"}, ["1"])
    assert set(
        collect_sorted_rows(warehouse.read("survey_v1"), "work_status", "status_detail")
    ) == {("Not working", "Retired")}
    assert load("AB", coding_rules=[])[1] == ["1", "2"]
    assert len(warehouse.superseded("survey_v1")) == 4


def test_submission_deduplication_keeps_first_file_by_name(
    spark, warehouse, make_study
):
    def make_submission_lines(*participant_ids: str) -> list[str]:
        return [
            json.dumps(
                [
                    {"survey_metadata": {"participant_id": participant_id}}
                    for participant_id in participant_ids
                ]
            )
        ]

    files = {}
    for name, participant_ids in (("m", "PQ"), ("z", "QR"), ("a", "P")):
        files[f"submissions/{name}.json"] = make_submission_lines(*participant_ids)
        loaded_df = questionnaires.ingest_json_submissions(
            spark, make_study(files), warehouse.root
        )
    expected = {
        participant_id: f"submissions/{name}.json"
        for participant_id, name in zip("PQR", "amz", strict=True)
    }
    assert collect_by_key(loaded_df, "participant_id", "file_path") == expected
    assert [batch[-1] for batch in warehouse.batches("submissions")] == [
        "1",
        "2",
        "3",
        "1",
    ]


def test_ingest_blood_results_returns_only_new_records(spark, warehouse, sample_dir):
    new_row_counts = [
        lab_files.ingest_blood_results(spark, sample_dir, warehouse.root).count()
        for _ in range(2)
    ]
    assert (
        new_row_counts[0]
        == warehouse.read("blood_results").count()
        > 0
        == new_row_counts[1]
    )


def test_reload_supersedes_previous_ledger_entries(spark, warehouse, make_study):
    files = {
        "historical_blood/a.txt": [
            "sample_id|net_signal|interpretation|received_dt",
            "S1|0|Insufficient sample|",
        ]
    }
    log_entry = {
        "file_path": "gone.txt",
        "run_id": 4,
        "outcome": "error",
        "logged_at": parse_utc_timestamp("2022-01-01"),
    }
    data_dir = make_study(files, file_log=[log_entry])
    for _ in range(2):
        lab_files.reload_historical_blood(spark, data_dir, warehouse.root)
    assert collect_by_key(
        warehouse.read(LEDGER_TABLE), "run_id", "currently_processed"
    ) == {5: False, 6: True}
    assert collect_sorted_rows(
        warehouse.read(warehouse.latest_snapshot("historical_blood")[0]),
        "barcode",
        "net_signal",
    ) == [("S1", None)]


def test_submission_file_must_be_single_complete_json_array(spark, make_study):
    values = [["a", "b"], [], 7, '["text"]', None]
    submission = {
        "data": {
            "answers": [{"value": value} for value in values],
            "answer_codes": [{"code": "S1"}],
        }
    }
    valid_json = json.dumps([submission])
    file_contents = {
        "whole": valid_json,
        "empty": "[]",
        "cut": valid_json[:-9],
        "trailing": valid_json + " x",
        "object": json.dumps(submission),
        "blank": "",
    }
    lines_df = Tables(
        spark, make_study({name: [text] for name, text in file_contents.items()})
    ).lines()
    assert collect_by_key(SUBMISSIONS.check(lines_df), "file_path", "is_valid") == {
        name: name in ("whole", "empty") for name in file_contents
    }
    assert collect_sorted_rows(
        explode_answers(SUBMISSIONS.records(lines_df)),
        "answer_no",
        "code",
        "answer_text",
    ) == [
        (1, "S1", "a;b"),
        (2, None, ""),
        (3, None, "7"),
        (4, None, '["text"]'),
        (5, None, None),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "a b+c[1].txt").write_text(
        "".join(f"line {n}\n" for n in range(1, 2001))
    )
    (tmp_path / "notes" / "small.txt").write_text("line 1\n\nline 3")
    expected = [("notes/a b+c[1].txt", n, f"line {n}") for n in range(1, 2001)]
    expected += [
        ("notes/small.txt", 1, "line 1"),
        ("notes/small.txt", 2, ""),
        ("notes/small.txt", 3, "line 3"),
    ]
    assert (
        collect_sorted_rows(
            read_landed_lines(list_landed_files(session, str(tmp_path)))
        )
        == expected
    )


def test_reads_only_new_files_from_landing_directory(
    spark, warehouse, tmp_path, monkeypatch
):
    paths_per_read = []

    def spy_read_landed_lines(files_df):
        paths_per_read.append(
            {path for (path,) in collect_sorted_rows(files_df, "file_path")}
        )
        return read_landed_lines(files_df)

    monkeypatch.setattr(
        "panelwright.sources.tables.read_landed_lines", spy_read_landed_lines
    )
    (tmp_path / "inbox").mkdir()
    batches = [{}, PLATE_FILES, {}, LATE_PLATE_FILE]
    for files, expected in zip(batches, (0, 2, 2, 3), strict=True):
        for path, lines in files.items():
            (tmp_path / "inbox" / path).parent.mkdir(exist_ok=True)
            (tmp_path / "inbox" / path).write_text("\r\n".join(lines))
        assert (
            lab_files.ingest_multiplex_results(
                spark, str(tmp_path), warehouse.root
            ).count()
            == expected
        )
    assert paths_per_read == [set(files) for files in batches]


def test_landed_files_and_inbox_lines_table_produce_same_results(
    spark, small_dir, tmp_path
):
    files = defaultdict(list)
    for record in sorted(
        read_records(small_dir, "inbox_lines"), key=lambda record: record["line_no"]
    ):
        files[tmp_path / "inbox" / record["file_path"]].append(record["line"] + "\n")
    for path, lines in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(lines), encoding="utf-8")
    for name in ("corrections.parquet", "coding_rules.parquet", "file_log.parquet"):
        (tmp_path / name).write_bytes((Path(small_dir) / name).read_bytes())
    for job in (
        questionnaires.ingest_survey_v2,
        questionnaires.ingest_json_submissions,
        file_audit.select_input_files,
    ):
        assert (
            collect_sorted_rows(job(spark, str(tmp_path)))
            == collect_sorted_rows(job(spark, small_dir))
            != []
        )

import pytest

from panelwright.cli import find_jobs, main
from tests.support import collect_sorted_rows


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_parameters_can_be_set(warehouse, small_dir):
    main(
        [
            "run",
            "random_review_sample",
            "--data",
            small_dir,
            "--warehouse",
            warehouse.root,
            "--set",
            "size=7",
        ]
    )
    assert warehouse.read("work_sector_review").count() == 7


def test_stream_processes_available_input_and_stops(warehouse, tmp_path):
    (tmp_path / "submissions").mkdir()
    (tmp_path / "submissions" / "a.json").write_text(
        '[{"data": {"answers": [{"value": "cook"}]}}]\n'
    )
    main(
        [
            "follow",
            "submissions",
            str(tmp_path / "submissions"),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert collect_sorted_rows(warehouse.read("submission_answers"), "answer_text") == [
        ("cook",)
    ]

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelwright.filesystem import FileSystem
from panelwright.operators.sampling import random_sample, stratified_sample
from panelwright.plans import extracts
from tests.support import (
    collect_by_key,
    read_records,
    collect_records,
    collect_sorted_rows,
)

# Synthetic strings that exercise edge cases in CSV writing and parsing.
EDGE_CASE_STRINGS = [
    "  padded  ",
    " ",
    'say "hi"',
    '"',
    "a|b",
    "back\\slash\\",
    "#hash",
    "café \U0001f489",
    "null",
    "x" * 50_000,
]


def list_exported_files(warehouse) -> list[Path]:
    return sorted(Path(warehouse.path("exports")).glob("*/[!.]*"))


def read_csv(path: Path, separator: str = ",") -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file, delimiter=separator))


def test_extract_preserves_text_and_strips_line_breaks(spark, warehouse, make_study):
    texts = [*EDGE_CASE_STRINGS, "two\r\nlines", "\n", None]
    result = extracts.export_coded_extract(
        spark,
        make_study(
            survey_responses=[{"survey_version": 4, "job_role": text} for text in texts]
        ),
        warehouse.root,
    )
    assert list(collect_by_key(result, "row_id", "job_text").values()) == [
        *EDGE_CASE_STRINGS,
        "twolines",
        None,
        None,
    ]
    (path,) = list_exported_files(warehouse)
    assert (path.name, path.read_bytes().count(b"\n")) == (
        "web_responses.txt",
        len(texts) + 1,
    )
    assert [row["job_text"] for row in read_csv(path, "|")] == [
        *EDGE_CASE_STRINGS,
        "twolines",
        "",
        "",
    ]


def test_extract_raises_on_missing_column_unless_skipped(spark, warehouse, small_dir):
    columns = [{"source": "row_id"}, {"source": "shoe_size"}]
    config = {
        "input": "survey_responses",
        "file_name": "a.txt",
        "separator": "|",
        "columns": columns,
    }
    with pytest.raises(ValueError, match="missing columns: shoe_size"):
        extracts.export_coded_extract(spark, small_dir, warehouse.root, config)
    assert list_exported_files(warehouse) == []
    assert extracts.export_coded_extract(
        spark, small_dir, warehouse.root, {**config, "skip_missing": True}
    ).columns == ["row_id"]


def test_concatenate_uses_native_concat_when_supported(spark, tmp_path):
    class FakeConcatFileSystem:
        """Local file system wrapper with HDFS concat semantics: sources are appended and must not be empty."""

        def __getattr__(self, name):
            return (
                (lambda *_: True)
                if name == "hasPathCapability"
                else getattr(local_fs, name)
            )

        def concat(self, target, sources):
            texts = [Path(part.toString()).read_text() for part in (target, *sources)]
            assert all(texts)
            Path(target.toString()).write_text("+".join(texts))

    fs = FileSystem(spark, str(tmp_path))
    local_fs, fs._fs = fs._fs, FakeConcatFileSystem()
    for name, text in {"a": "header", "b": "", "c": "rows"}.items():
        (tmp_path / name).write_text(text)
    fs.concatenate([str(tmp_path / name) for name in "abc"], str(tmp_path / "joined"))
    assert (tmp_path / "joined").read_text() == "header+rows"


def test_concatenate_uses_spark_tasks_on_mounted_file_system(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "with space"
    contents = {"a": b"header", "b": b"", "c": bytes(range(251)) * 9000, "d": b"end"}
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    monkeypatch.setattr(
        FileSystem,
        "_create",
        lambda *_: pytest.fail("One process copied all the bytes"),
    )
    FileSystem(spark, str(folder)).concatenate(
        [f"file:{folder / name}" for name in contents], str(folder / "joined")
    )
    assert (folder / "joined").read_bytes() == b"".join(contents.values())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stratified_sample_takes_up_to_fifty_responses_per_stratum(
    request, spark, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    responses = {
        row["row_id"]: row for row in read_records(data_dir, "survey_responses")
    }
    stratum_sizes = Counter(
        (row["survey_version"], row["work_status"]) for row in responses.values()
    )
    sample = collect_records(
        extracts.stratified_review_sample(spark, data_dir, warehouse.root)
    )
    assert Counter((row["survey_version"], row["work_status"]) for row in sample) == {
        s: min(n, 50) for s, n in stratum_sizes.items()
    }
    for row in sample:
        assert row["job_title"] == responses[row["row_id"]]["job_title"]
        assert (row["stratum_size"], row["work_status_decision"]) == (
            stratum_sizes[row["survey_version"], row["work_status"]],
            0,
        )
    exported_ids = [
        int(row["row_id"])
        for path in list_exported_files(warehouse)
        for row in read_csv(path)
    ]
    assert (len(list_exported_files(warehouse)), sorted(exported_ids)) == (
        4,
        sorted({row["row_id"] for row in sample}),
    )


def test_random_sample_is_deterministic_and_matches_exported_files(
    spark, warehouse, sample_dir
):
    sample = collect_by_key(
        extracts.random_review_sample(spark, sample_dir, warehouse.root),
        "row_id",
        "file_number",
        "job_title",
    )
    exported = {
        int(row["row_id"]): (n, row["job_title"])
        for n, path in enumerate(list_exported_files(warehouse), 1)
        for row in read_csv(path)
    }
    assert (len(sample), {n for n, _ in sample.values()}) == (200, {1, 2, 3, 4})
    assert (
        exported
        == sample
        == collect_by_key(
            extracts.random_review_sample(spark, sample_dir),
            "row_id",
            "file_number",
            "job_title",
        )
    )


def test_samples_are_uniform_across_row_positions(spark):
    df = spark.range(100_000).withColumn("stratum", F.col("id") % 2)
    for sample in (
        random_sample(df, 2000, identity="id"),
        stratified_sample(df, ["stratum"], 1000, identity="id"),
    ):
        quartile_counts = Counter(
            n // 25_000 for (n,) in collect_sorted_rows(sample, "id")
        )
        assert sum(quartile_counts.values()) == 2000
        assert all(420 < quartile_counts[quartile] < 580 for quartile in range(4))

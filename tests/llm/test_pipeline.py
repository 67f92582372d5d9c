import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from panelwright.llm.decontamination import REDACTION_MARKER
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import read_records, collect_sorted_rows, create_df, write_table

FILTERS = dict(STAGES[:-1])


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory) -> tuple[dict, dict[str, dict]]:
    """Run the pipeline on the sample plus injected texts; return those texts by ID and each stage's output rows."""
    docs, benchmark_text = (
        read_records(sample_dir, "documents"),
        read_records(sample_dir, "benchmark")[0]["text"],
    )
    non_toxic_ids = {
        label["doc_id"]
        for label in read_records(sample_dir, "labels")
        if not label["toxic"]
    }
    words = [
        word
        for doc in docs
        if doc["doc_id"] in non_toxic_ids and doc["lang"] == "en"
        for word in doc["text"].split()
    ]
    base_texts = [" ".join(words[n::7][:200]) for n in range(4)]
    # The insults are synthetic test data.
    injected_texts = {
        5001: base_texts[0]
        + " You stupid idiot, you worthless pathetic moron, you disgusting scum.",
        5002: None,
        5003: "",
        5004: "12 34 -- 56",
        5005: base_texts[1],
        5006: base_texts[1],
        5007: base_texts[1] + " and more",
        5008: f"{base_texts[2]} {benchmark_text} {base_texts[3]}",
        5009: " ".join(reversed(words)),
    }
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] * 2
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents", "labels", "benchmark"):
        records = docs if table == "documents" else read_records(sample_dir, table)
        write_table(
            data_dir, table, records, pq.read_schema(f"{sample_dir}/{table}.parquet")
        )
    pieces_df = run(spark, str(data_dir), str(data_dir / "out"))
    rows_by_stage = {
        name: pq.read_table(data_dir / "out" / name).to_pylist() for name, _ in STAGES
    }
    assert pieces_df.count() == len(rows_by_stage["packing"])
    return injected_texts, rows_by_stage


def test_each_stage_drops_expected_documents(outputs):
    injected_texts, rows_by_stage = outputs
    retained_ids = {
        name: sorted(row["doc_id"] for row in rows if row["doc_id"] in injected_texts)
        for name, rows in rows_by_stage.items()
    }
    assert retained_ids["toxicity"] == sorted([*range(5002, 5010)] * 2)
    assert retained_ids["language"] == sorted([*range(5005, 5010)] * 2)
    assert (
        retained_ids["near_duplicates"]
        == retained_ids["decontamination"]
        == [5005, 5008, 5009]
    )
    assert {row["doc_id"] for row in rows_by_stage["packing"]} == {
        row["doc_id"] for row in rows_by_stage["decontamination"]
    }
    assert (
        len(rows_by_stage["toxicity"]) - len(rows_by_stage["language"]) == 6
        and len(rows_by_stage["decontamination"]) > 750
    )


def test_only_contaminated_texts_change(outputs):
    _, rows_by_stage = outputs
    input_rows = {row["doc_id"]: row for row in rows_by_stage["near_duplicates"]}
    changed_rows = {
        row["doc_id"]: row
        for row in rows_by_stage["decontamination"]
        if row != input_rows[row["doc_id"]]
    }
    assert 5008 in changed_rows and len(changed_rows) < 50
    assert all(
        REDACTION_MARKER in row["text"] and row["n_chars"] == len(row["text"])
        for row in changed_rows.values()
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{small_dir}/documents.parquet").limit(0),
            small_dir,
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_input_schema(spark, small_dir, name):
    base_df = create_df(
        spark,
        "doc_id long, text string, lang string, n_chars long",
        [(None, "Some text", None, None)],
    )
    docs_df = add_conflicting_columns(
        base_df, "score", "predicted", "lang_pred", "class_id", "spans", "toxic"
    )
    filtered_df = FILTERS[name](spark, docs_df, small_dir)
    assert_conflicting_columns_preserved(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs_df)

"""Test the reports against the sample tables."""

import zlib
from collections import Counter

import pytest

from panelwright.llm import reports, reports_sql
from tests.conftest import get_test_data_dir
from tests.llm.support import words_of
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_records,
    collect_records,
)


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {doc["doc_id"]: doc for doc in read_records(sample_dir, "documents")}


def test_contamination_matches_reference_sql(spark, sample_dir):
    result_df = reports.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, reports_sql.BENCHMARK_CONTAMINATION)


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        reports.archived_pages(spark, sample_dir),
        sample_dir,
        reports_sql.ARCHIVED_PAGES,
    )


def test_held_out_toxicity_recall_and_precision(spark):
    data_dir = get_test_data_dir("sf0.1")
    predictions = collect_by_key(
        reports.toxicity_scores(spark, data_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    labels = [
        label
        for label in read_records(data_dir, "labels")
        if zlib.crc32(b"%d" % label["doc_id"]) % 4 == 2
    ]
    confusion_matrix = Counter(
        (label["toxic"], predictions[label["doc_id"]]) for label in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_language_accuracy(spark, sample_dir, docs):
    predictions = collect_by_key(
        reports.language_predictions(spark, sample_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(
            docs[doc_id]["lang"] == language for doc_id, language in predictions.items()
        )
        > 0.99 * len(predictions)
        > 200
    )


def test_shard_sizes_are_balanced(spark, sample_dir, docs):
    shard_sizes = Counter()
    for row in collect_records(reports.document_shards(spark, sample_dir)):
        text_bytes = docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "bytes",
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())


def test_sequences_are_packed_near_capacity(spark, sample_dir, docs):
    pieces = collect_records(reports.packed_pieces(spark, sample_dir))
    assert {piece["doc_id"] for piece in pieces} == set(docs)
    assert sum(piece["length"] for piece in pieces) > 0.995 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_counts_license_names(spark, sample_dir, docs):
    rows = collect_records(reports.license_findings(spark, sample_dir))
    phrases = [phrase.split() for phrase in reports.BASE_PHRASES]
    for row in rows:
        words = words_of(docs[row["doc_id"]]["text"])
        positions = [
            i
            for i in range(len(words))
            for phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        expected = (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
    assert len(rows) == len(docs)
    assert {("", "", 0), ("cc-by", "cc-by,cc-by-nc", 1)} < {
        (r["base_labels"], r["labels"], r["score"]) for r in rows
    }

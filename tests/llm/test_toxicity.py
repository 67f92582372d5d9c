import math

import pytest

from panelwright.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, create_df

# The insults are nonsense words, made up for these tests.
INSULTS = ("blorp", "snarfwit", "grumbl\xe9d")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_sentences(seed, count: int) -> list[str]:
    return [generate_text(f"{seed}-{n}", 8, vocabulary=60) + "." for n in range(count)]


@pytest.fixture(scope="module")
def training(spark):
    doc_sentences = [generate_sentences(n, 6) for n in range(300)]
    for n in range(0, 300, 5):
        doc_sentences[n][n % 6] = f"w1 w2 {INSULTS[n % 3]} {doc_sentences[n][n % 6]}"
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (300, 1),
        (999, 1),
    ]
    return documents(spark, [*map(" ".join, doc_sentences), None]), create_df(
        spark, LABELS_SCHEMA, labels * 2
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_learns_to_locate_toxic_sentences_from_document_labels(spark, model):
    texts = [
        f"W3 \xe9\xe9 w4. W5 {insult.capitalize()} w6!\nw7 w8" for insult in INSULTS
    ]
    actual = collect_by_key(
        score_toxicity(documents(spark, texts), model),
        "doc_id",
        "predicted",
        "offending",
    )
    for n, (predicted, (span,)) in actual.items():
        assert predicted == 1
        assert (
            texts[n][span["start"] : span["end"]] == f"W5 {INSULTS[n].capitalize()} w6"
        )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scored_df = score_toxicity(documents(spark, ["blorp. w1. snarfwit"]), model)
    ((score, toxic_spans),) = collect_sorted_rows(scored_df, "score", "offending")
    assert len(toxic_spans) == 2
    assert 1 - score == pytest.approx(
        math.exp(-model.leak) * math.prod(1 - span["score"] for span in toxic_spans)
    )


def test_duplicate_sentence_is_scored_once_and_reported_per_occurrence(spark, model):
    scored_df = score_toxicity(
        documents(spark, ["w1 blorp. ", "w1 blorp. " * 3]), model
    )
    (single_score, _), (repeated_score, toxic_spans) = collect_by_key(
        scored_df, "doc_id", "score", "offending"
    ).values()
    assert single_score == repeated_score < 1 and len(toxic_spans) == 3


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    long_text = " ".join(generate_sentences("long", 40_000))
    actual = collect_by_key(
        score_toxicity(documents(spark, [long_text, long_text + " blorp"]), model),
        "doc_id",
        "predicted",
    )
    assert actual == {0: 0, 1: 1}


def test_score_equals_leak_probability_for_texts_without_words(spark, model):
    scored_df = score_toxicity(documents(spark, [None, "", "...", ""]), model)
    assert (
        collect_sorted_rows(scored_df, "score", "predicted", "offending")
        == [(pytest.approx(-math.expm1(-model.leak)), 0, [])] * 4
    )


def test_detects_toxicity_with_small_training_sample(spark, training):
    model = train_toxicity(*training, max_documents=50, max_bytes=9_000)
    assert collect_by_key(
        score_toxicity(documents(spark, ["w1 blorp", "w1 w2"]), model),
        "doc_id",
        "predicted",
    ) == {0: 1, 1: 0}


def test_predicts_non_toxic_without_training_data(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["blorp"]), model), "predicted"
    ) == [(0,)]


def test_preserves_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = add_conflicting_columns(documents(spark, ["blorp"]), "score", "Predicted")
    scored_df = score_toxicity(docs_df.union(docs_df), model)
    assert_conflicting_columns_preserved(scored_df)
    assert collect_sorted_rows(scored_df, "predicted") == [(1,), (1,)]

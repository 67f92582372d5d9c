import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm.language import (
    StoredLanguageModels,
    identify_languages,
    train_language_models,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, create_df

SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", " ", "tu"],
    "bb": ["sch", "\xfc", "ng", " ", "ka"],
}
ORDER = 3


def generate_language_text(language: str, seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=length))


TRAINING_ROWS = [
    (generate_language_text(language, n, 40), language)
    for language in SYLLABLES
    for n in range(20)
] + [("k", "aa")] * 2


def reference_code_length(
    text: str, language: str, training_rows=TRAINING_ROWS, order: int = ORDER
) -> float:
    """Return the code length in bits using byte-level PPM (escape method C) with exclusion."""

    def get_byte_contexts(value: str):
        data = b"\xff" * order + value.encode()
        return [
            ([data[i - k : i] for k in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for sample, label in training_rows
        if label == language
        for pair in get_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    rows = [*TRAINING_ROWS, (None, "cc"), ("", "cc"), ("unlabelled", None)]
    return train_language_models(
        create_df(spark, SCHEMA, rows).repartition(3), order=ORDER
    )


def test_code_lengths_match_reference(models):
    texts = [
        generate_language_text("aa", 99, 30),
        "",
        generate_language_text("bb", 98, 30),
        "k",
        "never seen \U0001f600 kalo\0",
    ]
    expected = [
        [reference_code_length(text, language) for language in SYLLABLES]
        for text in texts
    ]
    assert list(models.trees) == ["aa", "bb"]
    np.testing.assert_allclose(models.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("max_grams", [400, 1_000_000])
def test_probabilities_sum_to_one_in_every_context(spark, max_grams):
    models = train_language_models(
        create_df(spark, SCHEMA, TRAINING_ROWS), order=ORDER, max_grams=max_grams
    )
    blocks = (
        list(models.blocks()) if isinstance(models, StoredLanguageModels) else [models]
    )
    assert all(
        sum(len(tree.grams) for tree in block.trees.values()) <= max_grams
        for block in blocks
    )
    for language in SYLLABLES:
        trees = [block.trees[language] for block in blocks if language in block.trees]
        for context in (b"kal", b"sch", b"zzk", b"zzz", b"\xff\xff\xff"):
            bits = sum(
                tree.bits(int.from_bytes(context) * 256 + np.arange(256))
                for tree in trees
            )
            assert trees and np.exp2(-bits).sum() == pytest.approx(1)


def test_retains_singleton_ngrams_in_large_corpus(spark):
    training_rows = [
        (generate_language_text(language, 0, 250_000) + " quiz", language)
        for language in SYLLABLES
    ]
    expected = [
        [
            reference_code_length("ka quiz", language, training_rows, order=4)
            for language in SYLLABLES
        ]
    ]
    models = train_language_models(create_df(spark, SCHEMA, training_rows))
    np.testing.assert_allclose(models.code_lengths(pa.array(["ka quiz"])), expected)


@pytest.mark.parametrize("max_grams", [100, 400])
def test_models_exceeding_broadcast_limit_match_reference(spark, max_grams):
    training_rows = [*TRAINING_ROWS, ("same", "zz"), ("same", "yy")]
    models = train_language_models(
        create_df(spark, SCHEMA, training_rows), order=ORDER, max_grams=max_grams
    )
    language_by_text = {
        generate_language_text("aa", 99, 30) + "\U0001f600 new\0": "aa",
        generate_language_text("bb", 98, 30): "bb",
        "same": "yy",
    }
    docs_df = documents(spark, [*language_by_text, "same", None, "", "12"])
    actual = collect_by_key(
        identify_languages(docs_df, models), "doc_id", "lang_pred", "score", "code_bits"
    )
    for n, (text, language) in enumerate(language_by_text.items()):
        score = 0.5 if text == "same" else 1
        bits = reference_code_length(text, language, training_rows)
        assert actual[n] == (
            language,
            pytest.approx(score, abs=1e-3),
            pytest.approx(bits, rel=1e-12),
        )
    assert [actual[n] for n in range(3, 7)] == [actual[2], *[("und", 0, None)] * 3]
    assert isinstance(models, StoredLanguageModels)
    assert identify_languages(documents(spark, []), models).collect() == []


def test_classifies_unseen_texts_without_truncation(spark, models):
    texts = [
        generate_language_text("aa", 50, 15),
        generate_language_text("bb", 51, 15),
        generate_language_text("aa", 52, 200_000)
        + generate_language_text("bb", 53, 1_200_000),
    ]
    actual = collect_by_key(
        identify_languages(documents(spark, texts), models),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == {
        0: ("aa", pytest.approx(1)),
        1: ("bb", pytest.approx(1)),
        2: ("bb", 1),
    }


def test_texts_without_letters_are_undetermined(spark, models):
    docs_df = documents(spark, [None, "", "12 + 3", "\xa0…\U0001f600", "字"])
    actual = collect_by_key(
        identify_languages(docs_df, models), "doc_id", "lang_pred", "score", "code_bits"
    )
    assert [actual[n] for n in range(4)] == [("und", 0, None)] * 4
    assert actual[4][0] in SYLLABLES


def test_breaks_ties_alphabetically(spark):
    models = train_language_models(
        create_df(spark, SCHEMA, [("same", "zz"), ("same", "yy")])
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["same"]), models), "lang_pred", "score"
    ) == [("yy", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    models = train_language_models(create_df(spark, SCHEMA, []))
    assert identify_languages(documents(spark, []), models).collect() == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["kalo"]), models), "lang_pred", "score"
    ) == [("und", 0)]


def test_preserves_duplicate_rows_and_conflicting_columns(spark, models):
    docs_df = add_conflicting_columns(
        documents(spark, ["kalomi tu"]), "lang_pred", "score"
    )
    predictions_df = identify_languages(docs_df.union(docs_df), models)
    assert_conflicting_columns_preserved(predictions_df)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("aa",), ("aa",)]

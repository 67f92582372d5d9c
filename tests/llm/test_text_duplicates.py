import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm.probminhash import (
    Shingles,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from panelwright.llm.text_duplicates import (
    SimilarityConfig,
    classify_duplicates,
    drop_duplicates,
)
from panelwright.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    documents,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key, collect_sorted_rows, create_df

REPETITIVE_TEXTS = [
    generate_text(n, length, vocabulary=2)
    for n, length in enumerate([5, 12, 40, 90, 400])
] + ["w0 w1", "w0 " * 900]


def plain_weights(text: str) -> dict:
    words = words_of(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
    ).T
    shared = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.random()}".replace(".", "")
    return " ".join(words)


def test_similarity_upper_bound_and_estimate_agree_with_reference():
    shingles = Shingles.of(TokenizedTexts(pa.array(REPETITIVE_TEXTS)), 5)
    weighted = [shingles.weighted(n) for n in range(len(REPETITIVE_TEXTS))]
    signatures = compute_signatures(shingles, 8_192)
    upper_bounds = similarity_upper_bounds(weighted, weighted)
    for i, j in combinations(range(len(REPETITIVE_TEXTS)), 2):
        expected = reference_similarity(
            plain_weights(REPETITIVE_TEXTS[i]), plain_weights(REPETITIVE_TEXTS[j])
        )
        assert similarity(weighted[i], weighted[j]) == pytest.approx(expected)
        assert upper_bounds[i, j] >= expected
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.02
        )


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = compute_signatures(
        Shingles.of(TokenizedTexts(pa.array(REPETITIVE_TEXTS)), 5), 64
    )
    for text, signature in zip(REPETITIVE_TEXTS, batch_signatures, strict=True):
        assert compute_signatures(
            Shingles.of(TokenizedTexts(pa.array([text])), 5), 64
        ).tolist() == [signature.tolist()]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(tile_shingles=8_000)]
)
def test_duplicate_classes_match_all_pairs_comparison(spark, likeness):
    texts = [
        apply_random_edits(generate_text(n % 3, 120), n % 5, n) for n in range(150)
    ] + [generate_text(n, 50) for n in range(10, 30)]
    chain_words = generate_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    weights = list(map(plain_weights, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if reference_similarity(weights[i], weights[j]) > 0.8 - 1e-9
    ]
    roots = find_connected_components(len(texts), edges)
    actual = collect_by_key(
        classify_duplicates(documents(spark, texts), likeness),
        "doc_id",
        "class_id",
        "class_size",
    )
    assert actual == {n: (root, roots.count(root)) for n, root in enumerate(roots)}
    assert roots[-1] == 170 and 20 < len(set(roots[:150])) < 100


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 14).split()
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    assert collect_by_key(
        classify_duplicates(documents(spark, texts)), "doc_id", "class_id"
    ) == {0: 0, 1: 0, 2: 2}


def test_classifies_short_long_and_null_texts(spark):
    long_text = generate_text(0, 300_000)
    texts = [None, "", "?!", "!?", "Two words", "two, WORDS", "two others"]
    texts += [
        long_text,
        "x " + long_text,
        long_text[:900_000] + generate_text(1, 10**5),
    ]
    actual = collect_by_key(
        classify_duplicates(documents(spark, texts)), "doc_id", "class_id"
    )
    assert list(actual.values()) == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]


def test_keeps_one_row_per_class_with_duplicate_or_null_keys(spark):
    base_text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (5, base_text),
        (5, base_text),
        (5, base_text + " more"),
        (None, base_text),
        (9, "x " + base_text),
        (5, other_text),
        (None, "alone"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows + [(None, "twice")] * 2),
        "class_id",
    )
    deduplicated_df = drop_duplicates(docs_df)
    classified_df = classify_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (doc_id, text[:20])
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ) == Counter(
        [(5, base_text[:20]), (5, other_text[:20]), (None, "alone"), (None, "twice")]
    )
    assert Counter(collect_sorted_rows(classified_df, "class_id", "class_size")) == {
        (5, 5): 5,
        (5, 1): 1,
        (None, 1): 1,
        (None, 2): 2,
    }
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_conflicting_columns_preserved(classified_df)


def test_empty_input(spark):
    assert (
        classify_duplicates(documents(spark, [])).collect()
        == drop_duplicates(documents(spark, [])).collect()
        == []
    )

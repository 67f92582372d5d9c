import numpy as np
import pytest

from panelwright.llm.vector_duplicates import (
    DEFAULT_LSH,
    CrossPolytopeLsh,
    hadamard_transform,
    cluster_vectors,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, create_df

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vector_pairs(
    cosine: float, count: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = normalize_vectors(
        np.random.default_rng(dimension).normal(size=(2, count, dimension))
    )
    orthogonal = normalize_vectors(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def share_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(-1, -2))


def run_link_vectors(spark, vectors, **options) -> list[tuple]:
    df = create_df(spark, SCHEMA, list(enumerate(vectors))).repartition(3)
    return list(
        collect_by_key(
            cluster_vectors(df, **options), "vec_id", "n_links", "component_id", "kept"
        ).values()
    )


def test_hadamard_transform_matches_hadamard_matrix():
    expected = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16)) / 4
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), expected)


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(dimension):
    pairs = generate_vector_pairs(0.9, 1_000, dimension)
    assert share_bucket(*map(DEFAULT_LSH.buckets, pairs)).mean() > 0.99
    assert share_bucket(*map(CrossPolytopeLsh(probes=1).buckets, pairs)).mean() < 0.9
    assert (
        share_bucket(
            *map(DEFAULT_LSH.buckets, generate_vector_pairs(0, 1_000, dimension))
        ).mean()
        < 0.003
    )


@pytest.mark.parametrize("tile_values", [1 << 19, 20_000])
def test_candidate_pairs_are_verified_and_counted_once(spark, tile_values):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(40, 64)))[
        np.maximum(rng.integers(-20, 40, 400), 0)
    ]
    vectors = centres + rng.normal(size=(400, 64)) * rng.choice(
        [0, 0.002, 0.04, 0.06], (400, 1)
    )
    is_similar = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(400, dtype=bool)
    buckets = DEFAULT_LSH.buckets(normalize_vectors(vectors))
    is_linked = is_similar & share_bucket(buckets[:, None], buckets[None])
    roots = find_connected_components(400, np.argwhere(is_linked).tolist())
    assert is_linked.sum() > 0.995 * is_similar.sum()
    expected = [(is_linked[n].sum(), root, root == n) for n, root in enumerate(roots)]
    assert (
        run_link_vectors(spark, vectors.tolist(), tile_values=tile_values) == expected
    )


def test_dense_cluster_has_exact_link_counts_without_pairwise_comparison(spark):
    (centre,), (outlier,) = generate_vector_pairs(0.9, 1, 64)
    cluster = centre + np.random.default_rng(2).normal(size=(12_000, 64)) * 0.002
    links_to_outlier = (normalize_vectors(cluster) @ outlier >= 0.9) & share_bucket(
        DEFAULT_LSH.buckets(outlier[None]),
        DEFAULT_LSH.buckets(normalize_vectors(cluster)),
    )
    assert 3_000 < links_to_outlier.sum() < 9_000
    actual = run_link_vectors(spark, [*cluster.tolist(), outlier.tolist()])
    assert [row[:2] for row in actual] == [
        (n_links, 0)
        for n_links in (*(11_999 + links_to_outlier), links_to_outlier.sum())
    ]


def test_pairs_below_threshold_are_not_linked(spark):
    (above, just_above), (below, just_below) = generate_vector_pairs(
        0.9 + 1e-12, 1, 64
    ), generate_vector_pairs(0.9 - 1e-12, 5, 32)
    vectors = [
        vector.tolist()
        for group in (above, just_above, below, just_below)
        for vector in group
    ]
    assert [n_links for n_links, _, _ in run_link_vectors(spark, vectors)] == [1, 1] + [
        0
    ] * 10


def test_invalid_vectors_are_not_linked(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ]
    valid = [
        [1.0, 0.0],
        [1e200, 1e190],
        [1e-200, 0.0],
        [1.0, 0.0, 0.0],
        [1.0] * 5_000,
        [2.0] * 5_000,
    ]
    actual = run_link_vectors(spark, valid + invalid * 2)
    assert actual[:6] == [
        (2, 0, True),
        (2, 0, False),
        (2, 0, False),
        (0, 3, True),
        (1, 4, True),
        (1, 4, False),
    ]
    assert actual[6:] == [(0, n, True) for n in range(6, 20)]
    assert run_link_vectors(spark, []) == []


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    df = create_df(
        spark, SCHEMA, [(7, [1.0, 0.0]), (7, [1.0, 0.0]), (None, [1.0, 0.1])]
    )
    result = cluster_vectors(add_conflicting_columns(df, "n_links", "kept", "vector"))
    assert_conflicting_columns_preserved(result)
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id", "kept") == [
        (7, 2, 7, True)
    ] * 2 + [(None, 2, 7, False)]

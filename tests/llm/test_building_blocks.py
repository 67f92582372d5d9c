import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwright.llm.arrays import iter_chunks
from panelwright.llm.components import connected_components, find_local_roots
from panelwright.llm.frames import rank_within_key, split_by_bloom_filter
from panelwright.llm.words import TokenizedTexts
from tests.llm.support import find_connected_components, words_of
from tests.support import collect_by_key, collect_sorted_rows, create_df

TEXTS = st.lists(
    st.none() | st.text("aZ9 _-.\n\0\x7f\xe9\xc9\xa0\U0001f600", max_size=12),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert tokens == [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    starts, ends = (
        tokenized.characters_before(offsets, tokenized.text_numbers)
        for offsets in (tokenized.starts, tokenized.ends)
    )
    assert [
        words_of(texts[i][start:end])[0]
        for i, start, end in zip(tokenized.text_numbers, starts, ends, strict=True)
    ] == tokens


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_chunking_keeps_all_texts_intact(texts, size):
    assert [
        text
        for chunk in iter_chunks(pa.array(texts, pa.string()), size)
        for text in chunk.to_pylist()
    ] == texts


def test_ngram_hashes_match_only_for_identical_tokens():
    tokenized = TokenizedTexts(pa.array(["a b c d", "x A, b; c", "c b a", "a b"]))
    abc, bcd, xab, abc_duplicate, cba, ab = tokenized.run_hashes(3)[
        tokenized.windows(3)
    ]
    assert abc == abc_duplicate and len({abc, bcd, xab, cba, ab}) == 5


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_connected_components_match_reference_implementation(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(80), 80)
    edges = {
        "path": list(zip(nodes, nodes[1:], strict=False)),
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(50)] * 2,
        "none": [],
    }[shape]
    expected = find_connected_components(80, edges)
    actual = collect_by_key(
        connected_components(create_df(spark, "a long, b long", edges)), "node", "root"
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}
    assert (
        find_local_roots(80, *np.array(edges, np.int64).reshape(-1, 2).T).tolist()
        == expected
    )


def test_ranks_are_contiguous_and_independent_of_partitioning(spark):
    def compute_ranks(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(600).withColumn("key", F.least(F.col("id") % 6, F.lit(1)))
        return collect_sorted_rows(
            rank_within_key(df, "key", [F.col("id")], "rank"), "key", "rank", "id"
        )

    assert [row[:2] for row in compute_ranks(2)] == [(0, n) for n in range(100)] + [
        (1, n) for n in range(500)
    ]
    assert compute_ranks(2) == compute_ranks(37)


def test_bloom_filter_has_no_false_negatives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5_000), F.col("id"), spark.range(0, 5_000, 10)
    )
    candidate_keys = {key for (key,) in collect_sorted_rows(candidates_df)}
    assert candidate_keys >= set(range(0, 5_000, 10)) and len(candidate_keys) < 510
    assert unmatched_df.count() == 5_000 - len(candidate_keys)

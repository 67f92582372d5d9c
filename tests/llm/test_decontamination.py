import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm.arrays import sizes_to_offsets
from panelwright.llm.decontamination import (
    BLOCK_BYTES,
    REDACTION_MARKER,
    find_contamination,
    remove_contamination,
)
from panelwright.llm.fm_index import FmIndex
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key, collect_sorted_rows, create_df

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_matches_brute_force_search(texts, phrase, sample_every):
    codes = np.array(sum(texts, []), np.int32)
    offsets = sizes_to_offsets([len(text) for text in texts])
    index = FmIndex(codes, offsets, sample_every)
    query_codes = np.array([code if code in codes else -1 for code in phrase])
    positions = index.locate(
        *index.search(query_codes, np.array([0]), np.array([len(phrase)]))
    )
    ngrams = [text[i : i + len(phrase)] for text in texts for i in range(len(text))]
    assert sorted(positions) == [
        position for position, ngram in enumerate(ngrams) if ngram == phrase
    ]


def reference_contamination_hits(text, items, window_size) -> tuple[set[int], set[str]]:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item_text))
        for item_id, item_text in items
        if words_of(item_text)
    ):
        for window in (
            item_words[i : i + window_size]
            for i in range(max(len(item_words) - window_size, 0) + 1)
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                matched_ids.add(item_id)
    return hit_positions, {str(item_id) for item_id in matched_ids - {None}}


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_hits_match_reference_for_any_block_size(spark, block_bytes):
    texts = [
        generate_text(n, n, vocabulary=4).replace("w3", "\xe9,") for n in range(60)
    ] + [None, "", "?!"]
    items = [(n, generate_text(-n, 7, vocabulary=3).upper()) for n in range(5, 12)]
    items += [
        (2, "\xe9 \xe9 w0"),
        (2, "w1 \xe9 w1"),
        (3, "w1 \xe9 w1"),
        (None, "w2 \xe9 w2"),
        (4, None),
        (1, "-"),
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items * 2)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window=5, block_bytes=block_bytes
    )
    actual = collect_by_key(result_df, "doc_id", "n_words", "n_hit", "items", "spans")
    for n, text in enumerate(texts):
        (hit_positions, matched_ids), (*summary, spans) = (
            reference_contamination_hits(text, items, 5),
            actual[n],
        )
        assert summary == [len(words_of(text)), len(hit_positions), sorted(matched_ids)]
        assert [span["first_word"] for span in spans] == sorted(
            i for i in hit_positions if i - 1 not in hit_positions
        )
        for span in spans:
            passage = text.encode()[span["start_byte"] : span["end_byte"]].decode()
            assert (
                words_of(passage)
                == words_of(text)[span["first_word"] : span["end_word"]]
            )


def test_match_requires_ten_words_within_one_document(spark):
    words = PASSAGE.split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[1:11]),
        f"{generate_text(0, 500_000)} {PASSAGE}",
    ]
    docs_df = create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    )
    assert collect_by_key(result_df, "doc_id", "n_hit") == {0: 0, 1: 0, 2: 10, 3: 12}


def test_redacts_spans_without_creating_new_matches(spark):
    nested = PASSAGE.replace("seven", f"{PASSAGE} seven")
    docs_df = documents(
        spark,
        [
            f"\xc9t\xe9: {PASSAGE.title()}! End",
            PASSAGE + ".",
            nested,
            "clean",
            None,
            "",
        ],
    )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    expected = {
        0: f"\xc9t\xe9: {REDACTION_MARKER}! End",
        2: nested.replace(PASSAGE, REDACTION_MARKER),
        3: "clean",
        4: None,
        5: "",
    }
    assert collect_by_key(cleaned_df, "doc_id", "text") == expected
    assert (
        find_contamination(cleaned_df, benchmark_df).where("n_hit > 0").collect() == []
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [PASSAGE]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "items") == [(12, 0, [])]


def test_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [f"{PASSAGE} more"]), "spans", "n_hit"
    )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    result_df = find_contamination(docs_df.union(docs_df), benchmark_df)
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "n_hit") == [(12,), (12,)]
    assert collect_sorted_rows(
        remove_contamination(docs_df, benchmark_df), "text", "n_hit"
    ) == [(f"{REDACTION_MARKER} more", "mine")]

import os
import random
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelwright.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from panelwright.llm.tokens import Encoder, read_tokenizer
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_rows, create_df

FRAGMENTS = [
    *"aZs19 \n\t\r.,'<\0\x1c\x85\xa0\xe9\xd7\xf7́ 字\U0001f600",
    " ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), np.diff(offsets).tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths), []
    while remaining:
        current_bin = []
        while candidates := [
            length for length in remaining if length <= capacity - sum(current_bin)
        ]:
            current_bin.append(max(candidates))
            remaining.remove(current_bin[-1])
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(sorted(remaining), 2)
            if current_bin[-1] < sum(pair) <= swap_capacity and len(current_bin) > 1
        ]
        if pairs:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[0])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(5, 13), max_size=60))
def test_histogram_packing_matches_per_piece_reference(lengths):
    layouts = best_two_fit(Counter(lengths), 30)
    assert [
        sorted(layout.elements()) for layout, count in layouts for _ in range(count)
    ] == reference_best_two_fit(lengths, 30)


def test_swapping_one_piece_for_two_reduces_sequence_count():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 1)] * 2


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [generate_text(n, random.Random(n).randrange(60)) for n in range(150)] + [
        None,
        "",
        generate_text(0, 30_000),
        " a" * 63,
    ]
    texts += ["same"] * 80
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), capacity=64), capacity=64
    )
    sequences = collect_records(assemble_sequences(packed_df))
    actual = {}
    for sequence in sequences:
        ids, pieces = np.frombuffer(sequence["ids"], "<u4").tolist(), sequence["pieces"]
        assert [*(p["offset"] for p in pieces), len(ids)] == list(
            accumulate((p["length"] for p in pieces), initial=0)
        )
        assert len(ids) == sequence["length"] <= 64
        actual |= {
            (p["doc_id"], p["piece"]): ids[p["offset"] :][: p["length"]] for p in pieces
        }

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = {}
    expected_starts = []
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[n, piece] = ids[max(end - 64, 0) : end]
            expected_starts.append((n, piece, max(end - 64, 0)))
    assert (
        actual == expected
        and collect_sorted_rows(packed_df, "doc_id", "piece", "start")
        == expected_starts
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= sum(map(len, expected.values())) / 64 + 3


def test_empty_and_invalid_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, 5)]),
            capacity=4,
        )


def test_preserves_duplicate_rows_null_keys_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, "a")]),
        "length",
    )
    packed_df = pack_pieces(
        add_conflicting_columns(
            tokenize_into_pieces(docs_df), "offset", "_rank"
        ).selectExpr("*", "map(1, 2) AS tags")
    )
    assert_conflicting_columns_preserved(packed_df)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 2),
        (0, 2, 2),
        (0, 4, 2),
    ]

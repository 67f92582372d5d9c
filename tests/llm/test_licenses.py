import random

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm.licenses import (
    LicenseTemplate,
    scan_licenses,
    load_standard_templates,
)
from panelwright.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_by_key, collect_sorted_rows

TEMPLATES = {template.name: template for template in load_standard_templates()}
NAME_TEMPLATES = [
    template for template in TEMPLATES.values() if template.similarity == 1
]
NOTICE_TEMPLATES = [
    template for template in TEMPLATES.values() if template.similarity < 1
]


def spans_in(spark, texts, templates=None) -> list[list[tuple]]:
    spans_by_doc = collect_by_key(
        scan_licenses(documents(spark, texts), templates), "doc_id", "licenses"
    )
    return [
        [
            (s["first_word"], s["end_word"], s["template"], s["score"])
            for s in spans_by_doc[n]
        ]
        for n in range(len(texts))
    ]


def test_license_names_match_consecutive_words(spark):
    fragments = [
        "CC BY",
        "cc",
        "by-NC",
        "MIT",
        "license",
        "Apache",
        "GNU general",
        "public\nlicense",
        "\xe9",
        "gnu lesser",
    ]
    texts = [
        " ".join(random.Random(n).choices(fragments, k=10 * n)) for n in range(40)
    ] + [None, "cc", "by", "cc\xa0by"]
    expected = [
        sorted(
            (i, i + len(template.words), template.name, 1.0)
            for template in NAME_TEMPLATES
            for i in range(len(words))
            if words[i : i + len(template.words)] == template.words
        )
        for words in map(words_of, texts)
    ]
    assert spans_in(spark, texts) == expected


def test_distinguishes_similar_notices(spark):
    actual = spans_in(
        spark,
        [
            f"{generate_text(0, 120)} {notice.text} {generate_text(1, 9)}"
            for notice in NOTICE_TEMPLATES
        ],
        NOTICE_TEMPLATES,
    )
    assert actual == [
        [(120, 120 + len(notice.words), notice.name, 1.0)]
        for notice in NOTICE_TEMPLATES
    ]


def test_edited_notice_matches_as_one_span_across_alignment_diagonals(spark):
    words = TEMPLATES["mit-grant"].words
    edited = [
        *words[:12],
        "three",
        "added",
        "words",
        *words[12:25],
        *words[30:40],
        "changed",
        *words[41:],
    ]
    ((span,),) = spans_in(spark, [" ".join(["before", *edited, "after"])])
    assert span == (
        1,
        1 + len(edited),
        "mit-grant",
        pytest.approx(2 * (len(words) - 6) / (len(words) + len(edited))),
    )


def test_edit_length_is_limited_only_by_similarity_threshold(spark):
    words = TEMPLATES["mit-grant"].words
    # These modified notices are synthetic test data.
    with_insertions = [
        [*words[:24], *["added"] * n, *words[24:]] for n in (9, 20, 32, 33)
    ]
    with_deletions = [[*words[:15], *words[15 + n :]] for n in (9, 19, 20)]
    actual = spans_in(
        spark,
        [
            " ".join(["before", *edited, "after"])
            for edited in with_insertions + with_deletions
        ],
    )
    for edited, spans in zip(with_insertions + with_deletions, actual, strict=True):
        score = 2 * min(len(edited), len(words)) / (len(edited) + len(words))
        assert spans == (
            [(1, 1 + len(edited), "mit-grant", score)] if score >= 0.75 else []
        )


def test_aligns_words_far_from_seed_matches_and_finds_multiple_copies_per_band(spark):
    words = TEMPLATES["mit-grant"].words
    # These modified notices are synthetic test data.
    edited = [
        "changed" if n < 24 and n % 4 == 3 else word for n, word in enumerate(words)
    ]
    edited_spans, repeated_spans = spans_in(
        spark, [" ".join(edited), " ".join(words[:31] * 2 + words)]
    )
    assert edited_spans == [(0, 49, "mit-grant", (49 - 6) / 49)]
    assert [span[:2] for span in repeated_spans] == [(0, 31), (31, 62), (62, 111)]


def test_best_span_score_matches_brute_force_search():
    def lcs_similarity(span) -> float:
        lcs_lengths = [0] * (len(template_hashes) + 1)
        for word_hash in span:
            prev_lengths = lcs_lengths.copy()
            for n, template_hash in enumerate(template_hashes):
                lcs_lengths[n + 1] = max(
                    lcs_lengths[n],
                    prev_lengths[n + 1],
                    prev_lengths[n] + (word_hash == template_hash),
                )
        return 2 * lcs_lengths[-1] / (len(span) + len(template_hashes))

    template = LicenseTemplate("own", "x", "a b c a d b e", similarity=0.6)
    template_hashes = TokenizedTexts(pa.array([template.text])).hashes.tolist()
    for seed in range(200):
        word_hashes = random.Random(seed).choices([*template_hashes, 0], k=14)
        best_score = max(
            lcs_similarity(word_hashes[start:end])
            for end in range(15)
            for start in range(end)
        )
        scores = [
            score for _, _, score in template.spans_in(np.array(word_hashes, np.uint64))
        ]
        assert max(scores, default=None) == (best_score if best_score >= 0.6 else None)


def test_separates_adjacent_copies_and_rejects_truncated_or_reordered_notices(spark):
    words = TEMPLATES["mit-grant"].words
    reordered = [
        word
        for i in range(len(words) // 5, -1, -1)
        for word in words[5 * i : 5 * i + 5]
    ]
    repeated_spans, truncated_spans, reordered_spans = spans_in(
        spark, [" ".join(variant) for variant in (words * 2, words[:20], reordered)]
    )
    assert [span[:2] for span in repeated_spans] == [
        (0, len(words)),
        (len(words), 2 * len(words)),
    ]
    assert truncated_spans == reordered_spans == []


def test_finds_short_templates_at_end_of_long_text(spark):
    templates = [LicenseTemplate("own", "x", "Unlicense"), TEMPLATES["mit license"]]
    (spans,) = spans_in(
        spark, [generate_text(0, 400_000) + " unlicense MIT license"], templates
    )
    assert spans == [
        (400_000, 400_001, "own", 1.0),
        (400_001, 400_003, "mit license", 1.0),
    ]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, [None, ""])), "n_words", "licenses"
        )
        == [(0, [])] * 2
    )
    with pytest.raises(ValueError, match="without words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "x", "--")])


def test_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["cc by"]), "licenses", "n_words"
    )
    scanned_df = scan_licenses(docs_df.union(docs_df))
    assert_conflicting_columns_preserved(scanned_df)
    assert (
        collect_sorted_rows(scanned_df, "n_words", "licenses.label")
        == [(2, ["cc-by"])] * 2
    )

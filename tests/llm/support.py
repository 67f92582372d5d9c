"""Synthetic text generators and reference implementations for testing the operators."""

import random
import re
import string

from tests.support import create_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their temporary columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "size",
    "_measured",
    "_own_key",
    "_found",
    "_key_0",
    "_draw",
    "_word",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(seed, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def add_conflicting_columns(df, *output_columns: str):
    """Add columns whose names collide with the operators' internal columns and ``output_columns``, set to ``mine``."""
    names = (*INTERNAL_COLUMN_NAMES, *output_columns)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_conflicting_columns_preserved(result) -> None:
    table = result.toArrow()
    assert len(set(result.columns)) == len(result.columns) and len(table)
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots

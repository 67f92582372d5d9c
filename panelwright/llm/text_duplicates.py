"""Near-duplicate text detection with ProbMinHash: signatures, LSH banding, exact verification and connected components.

Two texts are linked if the probability Jaccard similarity of their weighted word shingles reaches the threshold, and
each connected component is a duplicate class. The result is the same as verifying every pair in every bucket, but takes
far less work:

1. Exact duplicates are collapsed into one text before bucketing.
2. Each bucket's members are verified against a single member, the pivot. This takes linear time and resolves any large
   group of close duplicates.
3. Only buckets that still contain several classes are revisited, and only cross-class pairs are compared.

With 32 bands of 6 registers, a pair at 0.8 shares no bucket with probability 0.00006, and a pair at 0.9 with 3e-11.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
)
from panelwright.llm.components import connected_components
from panelwright.llm.frames import (
    content_hash,
    left_join_lookup,
    map_text_chunks,
    split_by_bloom_filter,
    unique_column_name,
    utf8,
)
from panelwright.llm.probminhash import (
    Shingles,
    compute_band_keys,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from panelwright.llm.tiles import TilePairs, compare_in_tiles
from panelwright.llm.words import TokenizedTexts
from panelwright.operators.joins import join_lookup
from panelwright.scratch import materialise

# Fixed weight added to each text's shingle count, which limits the number of short texts per tile.
_TEXT_OVERHEAD_WEIGHT = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection. ``tile_shingles`` affects only memory usage."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    tile_shingles: int = 1 << 18


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def classify_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest ``key`` in the document's duplicate class, and ``class_size``, its row count.

    Null is treated as empty text, and a text without words is grouped only with its exact duplicates. A text shorter
    than a shingle forms a single shingle; longer texts are not truncated. Duplicate rows are each counted. A null key
    is the ``class_id`` only if the class has no other key. Existing output columns are overwritten. The similarity
    threshold is inclusive. Empty input returns no rows.
    """
    classes = _find_duplicate_classes(docs, likeness, key, text).drop("kept_text")
    classified = left_join_lookup(docs, content_hash(utf8(text)), classes, "text_key")
    defaults = {
        "class_id": F.coalesce("class_id", as_column(key)),
        "class_size": F.coalesce("class_size", F.lit(1)),
    }
    return classified.withColumns(defaults)


def drop_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``classify_duplicates`` class, breaking ties arbitrarily.

    All columns are unchanged. Most documents have no duplicate and pass through without a shuffle.
    """
    classes = materialise(_find_duplicate_classes(docs, likeness, key, text))
    hash_col = unique_column_name(docs, "text_key")
    class_col = unique_column_name(docs, "class")
    hashed = docs.withColumn(hash_col, content_hash(utf8(text)))
    candidates, unique_docs = split_by_bloom_filter(
        hashed, F.col(hash_col), classes.select("text_key")
    )

    representatives = classes.select(
        "text_key", F.struct("class_id", "kept_text").alias(class_col)
    )
    joined = left_join_lookup(candidates, F.col(hash_col), representatives, "text_key")
    representative = F.col(class_col)
    should_keep = representative.isNull() | representative.class_id.eqNullSafe(
        as_column(key)
    ) & (representative.kept_text == F.col(hash_col))
    deduplicated = joined.where(should_keep).drop(class_col).dropDuplicates([hash_col])
    return unique_docs.unionByName(deduplicated).drop(hash_col)


def _find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return ``text_key, class_id, class_size, kept_text`` for each distinct text in a class with multiple rows."""
    hashed = docs.select(
        as_column(key), content_hash(utf8(text)), as_column(text)
    ).toDF("id", "text_key", "text")
    sketched = map_text_chunks(
        hashed,
        "text",
        "weight long, buckets array<long>",
        partial(_compute_lsh_keys, likeness=likeness),
    )
    by_text = sketched.groupBy("text_key", "weight", "buckets")
    distinct_texts = by_text.agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    # Materialise the node ids before use so that a task retry cannot change them.
    texts = materialise(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    banded = texts.select("node", "weight", F.explode("buckets").alias("bucket"))
    pivots = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    members = materialise(
        join_lookup(banded, pivots.where(F.col("members") > 1), "bucket", how="inner")
    )
    shingles = materialise(
        _get_candidate_shingles(
            hashed, texts.join(members.select("node").distinct(), "node"), likeness
        )
    )

    def find_edges(candidates: DataFrame) -> DataFrame:
        verify_pairs = partial(_verify_candidate_pairs, threshold=likeness.threshold)
        return compare_in_tiles(
            candidates,
            shingles,
            verify_pairs,
            "node long, root long",
            likeness.tile_shingles,
        )

    roots = connected_components(find_edges(_build_pivot_buckets(members)))
    if not (
        cross_class_buckets := materialise(_build_cross_class_buckets(members, roots))
    ).isEmpty():
        roots = connected_components(roots.union(find_edges(cross_class_buckets)))

    with_roots = texts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representative = F.min(F.struct(F.isnull("id"), "id", "text_key"))
    classes = with_roots.groupBy("root").agg(
        representative["id"].alias("class_id"),
        F.sum("rows").alias("class_size"),
        representative["text_key"].alias("kept_text"),
    )
    duplicate_classes = classes.where(F.col("class_size") > 1)
    return join_lookup(
        with_roots.select("text_key", "root"), duplicate_classes, "root", how="inner"
    ).drop("root")


def _get_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the weighted shingles of each text that shares a bucket, computed from its row with the smallest id."""
    candidate_keys = materialise(candidates.select("text_key", "id", "node"))
    prefiltered, _ = split_by_bloom_filter(
        docs, F.col("id"), candidate_keys.select("id")
    )
    matched = join_lookup(
        prefiltered, candidate_keys, ["text_key", "id"], how="inner", nulls_match=True
    ).dropDuplicates(["node"])

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        hashes, counts, bounds = Shingles.of(
            TokenizedTexts(texts), likeness.shingle_words
        )
        return [
            to_binary_array(hashes, bounds),
            to_binary_array(counts.astype(np.uint32), bounds),
        ]

    return map_text_chunks(
        matched, "text", "hashes binary, counts binary", compute_shingles
    ).select("node", "hashes", "counts")


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot, with only the pivot active. A pair that shares many bands is verified once."""
    pairs = members.select(F.col("pivot").alias("bucket"), "node", "weight").distinct()
    return pairs.withColumns(
        {"active": F.col("node") == F.col("bucket"), "root": F.col("node")}
    )


def _build_cross_class_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the buckets that still have unverified cross-class pairs. All but the largest class are active.

    Buckets are re-keyed by a hash of their members, so bands containing the same texts collapse into one bucket.
    """
    non_pivots = members.where(
        (F.col("members") > 2) & (F.col("node") != F.col("pivot"))
    )
    non_pivots = non_pivots.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    classes = non_pivots.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("name")
    )
    bucket_stats = classes.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.bit_xor("name").alias("name"),
        F.count("*").alias("classes"),
    )
    unresolved = join_lookup(
        non_pivots, bucket_stats.where(F.col("classes") > 1), "bucket", how="inner"
    )
    is_active = (F.col("root") != F.col("largest")).alias("active")
    return unresolved.select(
        F.col("name").alias("bucket"), "node", "weight", is_active, "root"
    ).distinct()


def _compute_lsh_keys(texts: pa.Array, likeness: SimilarityConfig) -> list:
    shingles = Shingles.of(TokenizedTexts(texts), likeness.shingle_words)
    sizes = np.diff(shingles.bounds)
    keys = compute_band_keys(
        compute_signatures(shingles, likeness.bands * likeness.band_registers),
        likeness.bands,
    )
    return [
        sizes + _TEXT_OVERHEAD_WEIGHT,
        to_list_array(
            keys[sizes > 0].ravel(), sizes_to_offsets((sizes > 0) * likeness.bands)
        ),
    ]


def _verify_candidate_pairs(
    members: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return verified edges between classes for a batch of tiles, skipping pairs that are already connected."""
    (hashes, byte_bounds), (counts, _) = to_byte_buffer(
        members["hashes"]
    ), to_byte_buffer(members["counts"])
    shingles = Shingles(
        hashes.view(np.uint64), counts.view(np.uint32), byte_bounds // 8
    )
    tile_pairs = TilePairs(members)
    roots = members["root"].to_numpy().copy()
    edges = []
    for start, end in pairwise(bounds):
        rows, columns = tile_pairs.sides(start, end)
        texts = {member: shingles.weighted(member) for member in range(start, end)}
        pair_mask = tile_pairs.due(rows, columns) & (
            roots[rows, None] != roots[columns]
        )
        if pair_mask.sum() > 4 * len(texts):
            pair_mask &= (
                similarity_upper_bounds(
                    [texts[row] for row in rows], [texts[column] for column in columns]
                )
                >= threshold
            )
        for row, column_mask in zip(rows, pair_mask, strict=True):
            for column in columns[column_mask & (roots[columns] != roots[row])]:
                if (
                    roots[row] != roots[column]
                    and similarity(texts[row], texts[column])
                    >= threshold - _ROUNDING_TOLERANCE
                ):
                    edges.append((roots[column], roots[row]))
                    np.putmask(
                        roots[start:end], roots[start:end] == roots[column], roots[row]
                    )
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )

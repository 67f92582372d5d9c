"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-randomly rotated, using three rounds of sign flips and a fast Hadamard transform, and hashed to
the nearest signed axis. A hash table combines several such hashes. In each table, a vector has a primary bucket and
also probes the next closest buckets. Two vectors are a candidate pair if either probes the other's primary bucket, and
are linked if their cosine similarity, computed in double precision, is at least the threshold.

Identical vectors are deduplicated before hashing. A pair is counted only in the first bucket where it collides, which
can be determined from the two vectors' bucket lists. Tasks can therefore return counts and spanning edges instead of
emitting every pair.

Dense clusters of nearly identical vectors skip pairwise comparison. Vectors within half the threshold angle of a centre
form a *ball*. Its members are all linked by the triangle inequality, so they are only compared with vectors outside it.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    row_sums,
    mix64,
)
from panelwright.llm.components import connected_components, find_local_roots
from panelwright.llm.frames import content_hash, left_join_lookup, prepare_workers
from panelwright.llm.tiles import TilePairs, compare_in_tiles
from panelwright.operators.joins import join_lookup
from panelwright.scratch import materialise

# Only this many rotated coordinates are hashed, so the collision probability is independent of the dimension.
AXES = 64

_NUM_PROBE_AXES = 4
_VERTICES = 2 * np.arange(AXES, dtype=np.int32)[:, None]
# The Hadamard matrix of order 8, which applies three levels of the transform at once.
_BUTTERFLY = np.float32(-1) ** np.bitwise_count(np.arange(8)[:, None] & np.arange(8))
_VALUES_PER_BATCH = 1 << 16
# Fixed overhead added to each vector's tile weight, which caps the number of low-dimensional vectors per tile.
_VECTOR_WEIGHT = 960
# Up to this bucket size, pairwise comparison is cheaper than searching for a ball.
_HOT_BUCKET_SIZE = 64


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """A family of LSH tables. Each extra hash per table makes buckets 128 times sparser and requires more tables."""

    tables: int = 24
    hashes_per_table: int = 4
    probes: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.probes <= _NUM_PROBE_AXES**self.hashes_per_table:
            raise ValueError(
                f"A table has from 1 to {_NUM_PROBE_AXES**self.hashes_per_table} buckets to probe"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash same-dimension vectors to bucket keys of shape (vectors, tables, probes). Probe 0 is the primary."""
        num_vectors, dimension = vectors.shape
        padded = np.zeros(
            (max(AXES, 1 << (dimension - 1).bit_length()), num_vectors), np.float32
        )
        padded[:dimension] = vectors.T
        shape = self.tables, self.hashes_per_table, 3, len(padded), 1
        random_bits = mix64(
            mix64(np.full(1, self.seed + 1, np.uint64))
            + np.arange(np.prod(shape), dtype=np.uint64)
        )
        signs = np.where(random_bits >> 63, 1, -1).astype(np.float32).reshape(shape)
        table_salts = mix64(np.arange(self.tables, dtype=np.uint64) + (dimension << 32))
        return np.stack(
            [
                self._probe(padded, *table)
                for table in zip(table_salts, signs, strict=True)
            ],
            axis=1,
        )

    def _probe(
        self, vectors: np.ndarray, table_salt: np.uint64, rotations: np.ndarray
    ) -> np.ndarray:
        """Return one table's lowest-cost buckets. An axis's cost is its squared magnitude gap to the nearest axis."""
        num_vectors = vectors.shape[1]
        costs = np.zeros((num_vectors, 1), np.float32)
        keys = np.full((num_vectors, 1), table_salt)
        for signs in rotations:
            rotated = vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            # Pack the signed axis into the low bits of each magnitude so that a single sort orders both.
            packed = (
                np.abs(rotated[:AXES]).view(np.int32) & -2 * AXES
                | _VERTICES
                | (rotated[:AXES] < 0)
            )
            nearest = np.sort(np.ascontiguousarray(packed.T), axis=1)[
                :, : -_NUM_PROBE_AXES - 1 : -1
            ].copy()
            axis_costs = (
                nearest.view(np.float32)[:, :1] - nearest.view(np.float32)
            ) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(num_vectors, -1)
            keys = (
                keys[:, :, None] + (nearest % (2 * AXES)).astype(np.uint64)[:, None]
            ).reshape(num_vectors, -1)
            best = np.argsort(costs, axis=1)[:, : self.probes]
            costs = np.take_along_axis(costs, best, axis=1)
            keys = mix64(np.take_along_axis(keys, best, axis=1))
        return keys.view(np.int64)


DEFAULT_LSH = CrossPolytopeLsh()


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(n log n)``; ``n`` must be a power of two."""
    size, num_columns = columns.shape
    for stride in (
        len(_BUTTERFLY) ** level for level in range(math.ceil(math.log2(size) / 3))
    ):
        radix = min(len(_BUTTERFLY), size // stride)
        columns = _BUTTERFLY[:radix, :radix] @ columns.reshape(
            -1, radix, stride * num_columns
        )
    return columns.reshape(size, num_columns) * size**-0.5


def cluster_vectors(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    hashing: CrossPolytopeLsh = DEFAULT_LSH,
    tile_values: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicate vectors, adding ``n_links``, ``component_id`` and ``kept`` columns.

    ``n_links`` counts a row's links to other rows, ``component_id`` is the smallest key in its connected component, and
    ``kept`` is true for rows with that key.

    Pairs below the threshold are never linked. The default LSH settings give over 99% recall at a similarity of 0.9,
    and higher for closer pairs. Vectors that are null, empty, all zero or contain a null or non-finite value are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other. A null key is only used as the
    ``component_id`` if the component has no other key. Existing columns with the output names are overwritten.
    ``tile_values`` only affects memory usage. Empty input returns no rows.
    """
    prepare_workers(rows.sparkSession)
    values = as_column(vector).cast("array<double>")
    is_valid = F.forall(values, lambda x: F.abs(x) < float("inf")) & F.exists(
        values, lambda x: x != 0
    )
    vector_key = content_hash(as_column(vector).cast("string"))
    grouped = rows.where(is_valid).groupBy(vector_key.alias("vector_key"))
    deduplicated = grouped.agg(
        F.first(as_column(vector)), F.min(as_column(key)), F.count("*")
    )

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return _hash_vectors(vectors, hashing)

    # Materialise node IDs and buckets before use so that a task retry cannot change them.
    index_columns = {
        "node": F.monotonically_increasing_id(),
        "buckets": compute_buckets("vector"),
    }
    vectors = materialise(
        deduplicated.toDF("vector_key", "vector", "id", "copies").withColumns(
            index_columns
        )
    )

    balls = materialise(_assign_balls(vectors, threshold, hashing))
    ball_sizes = balls.groupBy("ball").agg(F.sum("copies").alias("total"))
    intra_ball_edges = join_lookup(balls, ball_sizes, "ball").select(
        "node", "ball", F.col("total") - F.col("copies")
    )
    edges = _find_cross_ball_edges(
        vectors, balls, threshold, hashing, tile_values
    ).union(intra_ball_edges)
    edges = materialise(
        edges.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.select("node", "root"))
    linked = vectors.join(degrees, "node", "left").join(roots, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = linked.select(
        "vector_key",
        "id",
        F.coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    linked = linked.where(F.col("n_links") > 0)
    labelled = left_join_lookup(
        linked,
        F.col("root"),
        linked.groupBy("root").agg(F.min("id").alias("component_id")),
        "root",
    )

    component_id = F.coalesce("component_id", as_column(key))
    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
    }
    joined = left_join_lookup(
        rows, vector_key, labelled.drop("id", "root"), "vector_key"
    )
    return joined.withColumns(
        output_columns | {"kept": component_id.eqNullSafe(as_column(key))}
    )


def _probe_buckets(vectors: DataFrame, hashing: CrossPolytopeLsh) -> DataFrame:
    """Explode to one row per vector and probed ``bucket``, with ``at_home`` marking primary buckets."""
    probes = vectors.select("*", F.posexplode("buckets").alias("probe", "bucket"))
    return probes.withColumn("at_home", F.col("probe") % hashing.probes == 0)


def _assign_balls(
    vectors: DataFrame, threshold: float, hashing: CrossPolytopeLsh
) -> DataFrame:
    """Return vectors close to a centre sampled from their hot primary buckets, with its node ID as ``ball``."""
    primary = _probe_buckets(vectors, hashing).where("at_home").select("bucket", "node")
    centres = primary.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("ball"), F.count("*").alias("n")
    )
    candidates = join_lookup(
        primary, centres.where(F.col("n") > _HOT_BUCKET_SIZE), "bucket", how="inner"
    )
    assigned = (
        candidates.groupBy("node")
        .agg(F.min_by("ball", F.xxhash64("ball")).alias("ball"))
        .join(vectors, "node")
    )
    paired = join_lookup(
        assigned,
        vectors.select("node", F.col("vector").alias("centre")),
        {"node": "ball"},
        how="inner",
    )

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_values, offsets), (right_values, _) = _normalise_vectors(
            left
        ), _normalise_vectors(right)
        return pa.array(row_sums(left_values * right_values, offsets))

    cos_half_angle = math.cos(math.acos(threshold) / 2)
    return paired.where(
        cosine_similarity("vector", "centre") > cos_half_angle + 1e-9
    ).select("node", "ball", "copies", "buckets")


def _find_cross_ball_edges(
    vectors: DataFrame,
    balls: DataFrame,
    threshold: float,
    hashing: CrossPolytopeLsh,
    tile_values: int,
) -> DataFrame:
    """Find edges between vectors that share a bucket but not a ball.

    A vector is active in its primary buckets. In a hot bucket dominated by a ball, all vectors outside that ball are
    active instead.
    """
    singleton_id = -1 - F.col("node")
    assigned = vectors.join(balls.select("node", "ball"), "node", "left").withColumn(
        "ball", F.coalesce("ball", singleton_id)
    )
    hot_balls = (
        _probe_buckets(balls, hashing)
        .groupBy("bucket", "ball")
        .count()
        .where(F.col("count") > _HOT_BUCKET_SIZE)
    )
    largest_balls = hot_balls.groupBy("bucket").agg(
        F.max(F.struct("count", "ball"))["ball"].alias("largest")
    )
    members = join_lookup(
        _probe_buckets(assigned, hashing), materialise(largest_balls), "bucket"
    ).select(
        "bucket",
        "node",
        "at_home",
        F.coalesce(F.col("ball") != F.col("largest"), "at_home").alias("active"),
        (F.size("vector") + _VECTOR_WEIGHT).alias("weight"),
    )
    payloads = assigned.select("node", "vector", "copies", "buckets", "ball")
    verify_pairs = partial(
        _verify_candidate_pairs, threshold=threshold, hashing=hashing
    )
    return compare_in_tiles(
        members, payloads, verify_pairs, "node long, root long, links long", tile_values
    )


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise valid vectors, returning flat values and offsets. Prescaling avoids overflow and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    sizes = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes),
        offsets,
    )


def _hash_vectors(vectors: pa.Array, hashing: CrossPolytopeLsh) -> pa.Array:
    values, offsets = _normalise_vectors(vectors)
    keys = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
    for dimension in distinct(np.diff(offsets)).tolist():
        indices = np.flatnonzero(np.diff(offsets) == dimension)
        for batch in np.array_split(
            indices,
            min(
                len(indices),
                1 + len(indices) * max(dimension, AXES) // _VALUES_PER_BATCH,
            ),
        ):
            keys[batch] = hashing.buckets(
                values[offsets[batch, None] + np.arange(dimension)]
            )
    return to_list_array(
        keys.ravel(), np.arange(len(vectors) + 1) * hashing.tables * hashing.probes
    )


def _verify_candidate_pairs(
    members: pa.RecordBatch,
    bounds: np.ndarray,
    threshold: float,
    hashing: CrossPolytopeLsh,
) -> pa.RecordBatch:
    """Return the linked row count and local component root of each member with edges attributed to its tile."""
    (values, value_offsets), tile_pairs = _normalise_vectors(
        members["vector"]
    ), TilePairs(members)
    probes = (
        members["buckets"]
        .flatten()
        .to_numpy()
        .reshape(-1, hashing.tables, hashing.probes)
    )
    buckets, copies, balls, is_primary = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "copies", "ball", "at_home")
    )
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for start, end in pairwise(bounds.tolist()):
        rows, columns = tile_pairs.sides(start, end)
        tile = values[value_offsets[start] : value_offsets[end]].reshape(
            end - start, -1
        )
        is_match = (
            tile[rows - start] @ tile[columns - start].T >= threshold
        ) & tile_pairs.due(rows, columns)
        if is_match.any():
            row, column = (is_match & (balls[rows, None] != balls[columns])).nonzero()
            left, right = np.where(
                is_primary[rows[row]],
                [rows[row], columns[column]],
                [columns[column], rows[row]],
            )
            table = np.argmax((probes[start] == buckets[start]).any(axis=1))
            left, right = _filter_first_collisions(
                left[is_primary[left]], right[is_primary[left]], probes[:, : table + 1]
            )
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots[start:end] = start + find_local_roots(
                end - start, left - start, right - start
            )
    edges = pa.record_batch(
        {
            "node": tile_pairs.nodes,
            "root": tile_pairs.nodes[roots],
            "links": link_counts,
        }
    )
    return edges.filter(link_counts > 0)


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in an earlier table or a bucket with a lower key.

    Each input pair collides in the left vector's primary bucket in the last table of ``probes``.
    """
    for table in range(probes.shape[1] - 1):
        left_probes = probes[left, table]
        right_probes = probes[right, table]
        is_first = ~(
            (left_probes == right_probes[:, :1]) | (right_probes == left_probes[:, :1])
        ).any(axis=1)
        left, right = left[is_first], right[is_first]
        if not len(left):
            return left, right
    left_probes = probes[left, -1]
    right_primary = probes[right, -1, :1]
    is_first = ~(
        (left_probes == right_primary) & (right_primary < left_probes[:, :1])
    ).any(axis=1)
    return left[is_first], right[is_first]

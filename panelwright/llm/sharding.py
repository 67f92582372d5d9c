"""Assign indivisible groups of rows to shards of nearly equal byte size using Karmarkar-Karp differencing.

A partial partition distributes some groups across the shards. Differencing starts with one per group and repeatedly
merges the two with the largest spread, pairing the largest subset of one with the smallest of the other, until one
remains.

To run in parallel, groups are hashed into cells of bounded size, and each cell is partitioned independently. A cell
cannot balance a group that is far larger than its other groups, so groups are processed in a few tiers of decreasing
size. Each cell also receives its share of the shard loads from earlier tiers as an extra partial partition, and
compensates for their imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.llm.frames import left_join_lookup, prepare_workers, rank_within_key
from panelwright.scratch import materialise

GROUPS_PER_CELL = 50_000


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    group: ColumnOrName,
    size: ColumnOrName,
    key: str = "doc_id",
    groups_per_cell: int = GROUPS_PER_CELL,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot`` within it. Rows with the same ``group`` share a shard.

    Slots are contiguous and ordered by a hash of ``key``, so each shard is shuffled deterministically. Null is treated
    as a regular group, and a null or negative ``size`` counts as 0. Duplicate rows each get a slot. A group larger than
    the average shard gets its own shard, and with fewer groups than shards some stay empty. Existing output columns
    are overwritten. ``df`` is scanned three times; for long texts, pass their ``content_hash`` as the group. Ties
    between groups of equal size are broken by hash. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    prepare_workers(df.sparkSession)
    row_size = F.greatest(as_column(size).cast("long"), F.lit(0))
    groups = materialise(
        df.groupBy(as_column(group).alias("group")).agg(F.sum(row_size).alias("size"))
    )
    max_size = groups.agg(F.max("size")).first()[0] or 1
    # Bound the size ratio within a tier so that even in a half-full cell the largest group fits in one shard's share.
    max_ratio = max(2.0, groups_per_cell / (2 * num_shards))
    tiered = groups.withColumn(
        "tier", F.floor(F.log(max_ratio, max_size / F.greatest("size", F.lit(1))))
    )
    tier_stats = sorted(
        tiered.groupBy("tier").agg(F.count("*"), F.sum("size")).collect()
    )

    empty_df = groups.limit(0).withColumn("shard", F.lit(None).cast("int"))
    assignments = [empty_df]
    loads = np.zeros(num_shards, np.int64)
    for tier, num_groups, tier_size in tier_stats:
        tier_df = tiered.where(F.col("tier") == tier)
        imbalance = (loads - loads.min()) / max(tier_size, 1)
        assignments.append(
            materialise(
                _assign_tier_shards(
                    tier_df,
                    math.ceil(num_groups / groups_per_cell),
                    imbalance,
                    empty_df.schema,
                )
            )
        )
        for shard, load in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += load

    sharded = left_join_lookup(
        df, as_column(group), reduce(DataFrame.union, assignments).drop("size"), "group"
    )
    return rank_within_key(
        sharded, "shard", [as_column(key)], "slot", [as_column(group)]
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as Parquet to ``folder/shard=N``, with file names and rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard for each size using the largest differencing method, given the existing shard ``loads``.

    A partial partition is a list of (sum, label) in descending order, with empty subsets omitted. Labels below the
    number of shards identify shards, and the rest identify entries of ``sizes``. Merged subsets keep the lower label.
    """
    num_shards, tiebreaker = len(loads), count()
    parents = list(range(num_shards + len(sizes)))

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        return (
            (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][0],
            next(tiebreaker),
            subsets,
        )

    heap = [make_heap_entry([(load, shard) for shard, load in enumerate(loads)])]
    heap += [
        make_heap_entry([(size, label)]) for label, size in enumerate(sizes, num_shards)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        num_empty = num_shards - len(left)
        for rank, (total, label) in enumerate(right[num_empty:], 1):
            left_total, left_label = left[-rank]
            parents[max(label, left_label)] = parent = min(label, left_label)
            left[-rank] = left_total + total, parent
        heapq.heappush(heap, make_heap_entry(left + right[:num_empty]))
    for label, parent in enumerate(parents):
        parents[label] = parents[parent]
    return np.array(parents[num_shards:], np.int32)


def _assign_tier_shards(
    groups: DataFrame, num_cells: int, imbalance: np.ndarray, schema: StructType
) -> DataFrame:
    """Assign a tier's groups to shards, cell by cell. ``imbalance`` is each shard's excess load per tier byte."""

    def assign_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("draw")
        # Rotate the shard order per cell so that ties do not always favour the same shards.
        sizes = cell["size"].to_numpy()
        rotation = cell["cell"][0].as_py() % len(imbalance)
        loads = np.rint(np.roll(imbalance, -rotation) * sizes.sum()).astype(np.int64)
        shard_ids = (
            partition_by_differencing(sizes.tolist(), loads.tolist()) + rotation
        ) % len(loads)
        return cell.select(["group", "size"]).append_column(
            "shard", pa.array(shard_ids)
        )

    hashed = groups.withColumn("draw", F.xxhash64("group")).withColumn(
        "cell", F.pmod("draw", F.lit(num_cells))
    )
    return hashed.groupBy("cell").applyInArrow(assign_cell, schema)

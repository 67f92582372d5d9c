"""Tiled pairwise comparison within hash buckets, without materialising the pairs or capping the bucket size.

Some members of a bucket are *active*. Each active member must be compared with every other member; inactive members
need not be compared with each other. This forms a matrix with active members as rows and all members as columns, which
is split into tiles whose sides have a bounded weight. A small bucket is a single tile. Tasks compare pairs within tiles
and return only the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.arrays import run_start_mask
from panelwright.operators.joins import join_lookup

# Takes a batch with the members of one or more complete tiles, and the tile offsets within that batch.
TileComparator = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: TileComparator,
    result_schema: str,
    max_side_weight: int,
) -> DataFrame:
    """Apply ``compare`` to all tiles of ``bucket, node, active, weight`` rows, joined with ``payloads`` on ``node``.

    Members are passed with ``is_row`` and ``is_column`` flags. Blocks are assigned by hash, so ``max_side_weight`` is
    an approximate limit.
    """

    def count_blocks(weight):
        return F.least(F.ceil(F.sum(weight) / max_side_weight), F.count(weight))

    shapes = members.groupBy("bucket").agg(
        count_blocks(F.when(F.col("active"), F.col("weight"))).alias("height"),
        count_blocks(F.col("weight")).alias("width"),
        F.count("*").alias("members"),
    )
    shapes = shapes.where((F.col("height") > 0) & (F.col("members") > 1))
    height = F.col("height")
    width = F.col("width")
    zero = F.lit(0).cast("long")
    row_block = F.pmod(F.xxhash64("node"), height)
    column_block = F.pmod(F.xxhash64("node"), width)
    column_tiles = F.transform(
        F.sequence(zero, height - 1), lambda row: row * width + column_block
    )
    row_tiles = F.sequence(row_block * width, (row_block + 1) * width - 1)
    tile_ids = F.when(
        F.col("active"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    tiled = join_lookup(members, shapes, "bucket", how="inner").withColumn(
        "tile", F.explode(tile_ids)
    )
    tiled = tiled.select(
        *members.drop("weight").columns,
        "tile",
        (
            F.col("active")
            & (F.call_function("div", F.col("tile"), width) == row_block)
        ).alias("is_row"),
        (F.col("tile") % width == column_block).alias("is_column"),
    )
    partitioned = (
        tiled.join(payloads, "node")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return partitioned.mapInArrow(
        lambda batches: (compare(*tiles) for tiles in _rebatch_by_tile(batches)),
        result_schema,
    )


class TilePairs:
    """Selects the member pairs to compare in a batch. Each pair is selected exactly once across a bucket's tiles."""

    def __init__(self, members: pa.RecordBatch):
        self._is_row, self._is_column, is_active, self.nodes = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("is_row", "is_column", "active", "node")
        )
        # A pair of active members appears twice in the matrix, so compare it only in the lower node's row.
        self._due_below = np.where(is_active, self.nodes, np.iinfo(np.int64).max)

    def sides(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch indices of the row members and column members of the tile at ``[start, end)``."""
        return (
            self._is_row[start:end].nonzero()[0] + start,
            self._is_column[start:end].nonzero()[0] + start,
        )

    def due(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self.nodes[rows, None] < self._due_below[columns]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.flatnonzero(
            run_start_mask(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
        )
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), bounds
        pending = batch.slice(bounds[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])

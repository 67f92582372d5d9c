"""Detect skewed keys that are too large for one task and range-partition their rows into ordered slices.

Both steps use small samples. Sampling affects only how the work is partitioned, never the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column, as_struct

# A key with fewer rows than this is never treated as skewed.
MIN_SLICE_ROWS_SETTING = "spark.panelwright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Bounds the number of skewed keys and slices, regardless of data size.
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 8

# Sentinel slice number for rows whose key is not skewed.
UNSLICED = -1

# JSON options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_SAMPLED_ROWS_PER_SMALLEST_SLICE = 100
_SAMPLED_ROWS_PER_BOUNDARY = 10
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


class SkewedKeys(NamedTuple):
    """Keys with more than ``slice_rows`` rows, identified by their ``key_hash`` values in ``hashes``."""

    key_hash: Column
    hashes: list[int]
    slice_rows: int


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    conf = df.sparkSession.conf
    return int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> SkewedKeys | None:
    """Return the keys that would each fill a significant share of a shuffle partition, or None if there are none."""
    conf = df.sparkSession.conf
    key_hash = F.xxhash64(*map(as_column, keys))
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SMALLEST_SLICE / min_rows)
    sample_df = df.select(key_hash.alias("key")).sample(fraction, seed=0)
    # Hashes are never null, so the rollup's null key is the grand total.
    counts_df = (
        sample_df.rollup("key")
        .agg((F.count("*") / fraction).alias("rows"))
        .where(F.col("rows") > min_rows)
    )
    counts_by_key = dict(counts_df.orderBy(F.desc("rows")).take(MAX_SLICES + 1))

    num_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * int(num_partitions))
    slice_rows = max(min_rows, int(counts_by_key.pop(None, 0) / num_slices))
    hashes = [key for key, row_count in counts_by_key.items() if row_count > slice_rows]
    return SkewedKeys(key_hash, hashes, slice_rows) if hashes else None


def slice_number(
    df: DataFrame, skewed_keys: SkewedKeys, order: Sequence[ColumnOrName]
) -> Column:
    """Return a slice number that is non-decreasing in ``order`` within a skewed key, and ``UNSLICED`` for other keys.

    The slice boundaries are embedded in the query plan as a literal, and each row is assigned by binary search.
    """
    is_skewed = skewed_keys.key_hash.isin(skewed_keys.hashes)
    sort_key = as_struct([skewed_keys.key_hash, *order])
    stride = min(_SAMPLED_ROWS_PER_BOUNDARY, skewed_keys.slice_rows)
    sample_df = (
        df.where(is_skewed)
        .select(sort_key.alias("place"))
        .sample(stride / skewed_keys.slice_rows, seed=1)
    )
    sampled_boundaries = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, i: i % stride == stride - 1
    )
    boundaries_df = sample_df.limit(2 * stride * MAX_SLICES).agg(
        sampled_boundaries.alias("cuts")
    )
    boundaries_json, num_boundaries = boundaries_df.select(
        F.to_json("cuts", MICROSECOND_TIMESTAMP_OPTIONS), F.size("cuts")
    ).first()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json),
            boundaries_df.schema["cuts"].dataType,
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = F.lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])
    return F.when(
        is_skewed, F.aggregate(step_sizes, F.lit(0), advance_search)
    ).otherwise(UNSLICED)

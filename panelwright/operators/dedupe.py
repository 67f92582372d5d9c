"""Deduplication operators. All reduce on the map side, so heavily duplicated rows never overload a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.rowwise import all_not_null, nan_to_null
from panelwright.operators.joins import join_lookup, split_by_keys
from panelwright.operators.skew import MICROSECOND_TIMESTAMP_OPTIONS
from panelwright.operators.unions import union_all
from panelwright.scratch import materialise


def keep_first(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies a small limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") <= n).drop("_place")
    )


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on ``keys`` and definitely unique rows. Only hashes are shuffled."""
    key_hash = F.xxhash64(*map(as_column, keys)) if keys else F.lit(0)
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .where(F.col("count") > 1)
        .select("_hash")
    )
    return split_by_keys(df, materialise(duplicate_hashes_df), {"_hash": key_hash})


def split_candidate_matches(
    df: DataFrame, columns: Sequence[str], keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match another on all ``columns`` or any of ``keys``, and those that cannot.

    Each key is a subset of ``columns``. The all-column comparison is null-safe, but a key containing a null never
    matches. Only hashes are shuffled.
    """
    key_hashes = [
        F.when(all_not_null(key), F.xxhash64(*map(as_column, key))) for key in keys
    ]
    # Identical rows have identical keys, so hash all columns only when every key contains a null.
    primary_hash = F.coalesce(*key_hashes, F.xxhash64(*map(as_column, columns)))
    hashes = [
        primary_hash,
        *(F.coalesce(key_hash, primary_hash) for key_hash in key_hashes[1:]),
    ]
    counts_df = (
        df.select(F.explode(F.array_distinct(F.array(*hashes))).alias("_hash"))
        .groupBy("_hash")
        .count()
    )
    duplicate_hashes_df = materialise(
        counts_df.where(F.col("count") > 1).select("_hash")
    )
    return split_by_keys(
        df, duplicate_hashes_df, *({"_hash": key_hash} for key_hash in hashes)
    )


def deduplicate_with_count(
    df: DataFrame, apart_from: str, *, count: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``apart_from``, keeping its minimum and optionally adding a row count."""
    keys = [as_column(name) for name in df.columns if name != apart_from]
    deduped_df = df.groupBy(*keys).agg(
        F.min(as_column(apart_from)).alias(apart_from), F.count("*").alias("_copies")
    )
    return deduped_df.select(
        *map(as_column, df.columns), *([F.col("_copies").alias(count)] if count else [])
    )


def digest_rows(
    df: DataFrame,
    apart_from: str,
    keep: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Select ``apart_from``, the ``keep`` columns, and a SHA-256 ``row_digest`` of all others not in ``exclude``."""
    row_json = F.to_json(
        F.struct(*map(as_column, df.drop(apart_from, *keep, *exclude).columns)),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return df.select(
        *map(as_column, (apart_from, *keep)),
        F.unhex(F.sha2(row_json, 256)).alias("row_digest")
    )


def deduplicate_by_digest(
    df: DataFrame, apart_from: str, keep: Sequence[str] = (), *, count: str
) -> DataFrame:
    """Deduplicate like ``deduplicate_with_count``, returning only the ``apart_from``, ``keep`` and ``count`` columns.

    Rows found to be unique on ``keep`` skip the shuffle. For the rest, the other columns are shuffled as one digest.
    """
    candidates_df, unique_df = split_candidate_duplicates(df, keep)
    deduped_df = deduplicate_with_count(
        digest_rows(candidates_df, apart_from, keep), apart_from, count=count
    ).drop("row_digest")
    return deduped_df.union(
        unique_df.select(*map(as_column, (apart_from, *keep)), F.lit(1))
    )


def deduplicate_within_tolerance(
    df: DataFrame, measure: str, tolerance: float, *, count: str
) -> DataFrame:
    """Deduplicate rows that differ only in ``measure`` and are within ``tolerance`` of their group's minimum.

    Rows outside the tolerance are all kept. Rows with a null or NaN measure are deduplicated as a separate group. The
    ``count`` column holds the number of input rows per output row. A single aggregation resolves nearly all groups;
    only the rest are joined back to the input.
    """
    other_columns = [name for name in df.columns if name != measure]
    value = as_column(measure)
    keys = [*other_columns, "_unmeasured"]
    flagged_df = df.withColumn(measure, nan_to_null(measure)).withColumn(
        "_unmeasured", value.isNull()
    )

    def is_close(other: Column) -> Column:
        return other.eqNullSafe(F.col("_least")) | (other - F.col("_least") < tolerance)

    groups_df = flagged_df.groupBy(*keys).agg(
        F.min(value).alias("_least"),
        F.max(value).alias("_greatest"),
        F.count("*").alias(count),
    )
    all_close = is_close(F.col("_greatest"))
    unresolved_df = groups_df.where(~all_close).select(*keys, "_least")
    joined_df = join_lookup(
        flagged_df.where(~F.col("_unmeasured")),
        unresolved_df,
        keys,
        how="inner",
        nulls_match=True,
    )
    parts = [
        groups_df.where(all_close).withColumnRenamed("_least", measure),
        joined_df.where(is_close(value))
        .groupBy(*keys)
        .agg(F.min(value).alias(measure), F.count("*").alias(count)),
        joined_df.where(~is_close(value)).withColumn(count, F.lit(1).cast("bigint")),
    ]
    return union_all([part.select(*df.columns, count) for part in parts])

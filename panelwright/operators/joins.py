"""Joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only if both sides were shuffled by the join itself. A side that was just grouped
by the join key reuses its partitioning, which leaves the hot key in one task; a full outer join is never split at all.
These operators keep hot keys out of both plan shapes. They never force a broadcast of an input table, only of a Bloom
filter of bounded size.
"""

from collections.abc import Iterable, Mapping, Sequence
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    as_name_list,
)
from panelwright.functions.recode import first_match, replace_where
from panelwright.functions.rowwise import all_not_null, all_null
from panelwright.operators.skew import find_skewed_keys
from panelwright.operators.unions import union_all
from panelwright.scratch import materialise

# Column names shared by both sides, or a mapping from lookup column to left-side column or expression.
JoinKeys = str | Sequence[str] | Mapping[str, ColumnOrName]

# Maximum Bloom filter size in 64-bit words. With two million keys, the false positive rate is about 1%.
KEY_FILTER_WORDS = 1 << 19


class Precedence(Enum):
    """Which value to use when a column exists in both the input and the lookup."""

    LOOKUP = "lookup"
    LOOKUP_IF_KNOWN = "lookup_if_known"
    OWN_IF_KNOWN = "own_if_known"


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    *,
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
    mostly_null: bool = False,
    few_match: bool = False,
) -> DataFrame:
    """Join a lookup's non-key columns to ``rows``, with ``where`` as an optional extra join condition.

    Keys are always compared null-safely, which makes Spark reshuffle the lookup so that AQE can split the join.
    Unless ``nulls_match`` is set, lookup rows with null keys are dropped first. With ``mostly_null``, rows with null
    keys bypass a left join instead of being shuffled to one partition, at the cost of a second scan. With
    ``few_match``, a Bloom filter lets nearly all unmatched rows bypass it, at the same cost.
    """
    join_keys = _normalise_join_keys(on)
    if few_match and how == "left":
        joinable_df = (
            lookup_df if nulls_match else lookup_df.where(all_not_null(join_keys))
        )
        candidates_df, unmatched_df = split_by_keys(rows, joinable_df, on)
        matched_df = join_lookup(
            candidates_df, lookup_df, on, nulls_match=nulls_match, where=where
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    if mostly_null and how == "left" and not nulls_match:
        has_keys = all_not_null(join_keys.values())
        matched_df = join_lookup(rows.where(has_keys), lookup_df, on, where=where)
        return matched_df.unionByName(rows.where(~has_keys), allowMissingColumns=True)
    aliases = {name: f"_key_{i}" for i, name in enumerate(join_keys)}
    # Precompute key expressions; in the join condition they would be re-evaluated for every sort comparison.
    computed_keys = {
        f"{aliases[name]}_own": key
        for name, key in join_keys.items()
        if isinstance(key, Column)
    }
    conditions = [
        as_column(key if isinstance(key, str) else f"{aliases[name]}_own").eqNullSafe(
            F.col(aliases[name])
        )
        for name, key in join_keys.items()
    ]
    left_df = rows.withColumns(computed_keys) if computed_keys else rows
    right_df = (
        lookup_df if nulls_match else lookup_df.where(all_not_null(join_keys))
    ).withColumnsRenamed(aliases)
    joined_df = left_df.join(
        right_df, all_of(conditions if where is None else [*conditions, where]), how
    )
    return joined_df.drop(*aliases.values(), *computed_keys)


def split_by_keys(
    rows: DataFrame, other_df: DataFrame, on: JoinKeys, *or_on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may exist in ``other_df`` (null-safe) and those whose key definitely does not.

    Uses a Bloom filter to avoid shuffling ``rows``. False positives increase with the number of keys in ``other_df``,
    but there are no false negatives. ``or_on`` gives alternative join keys; a match on any of them is sufficient.
    """
    keys_by_flag = {f"_may_occur_{i}": keys for i, keys in enumerate((on, *or_on))}
    for flag, keys in keys_by_flag.items():
        rows = _flag_possible_keys(rows, other_df, keys, flag)
    may_match = any_of(map(F.col, keys_by_flag))
    return rows.where(may_match).drop(*keys_by_flag), rows.where(~may_match).drop(
        *keys_by_flag
    )


def _flag_possible_keys(
    rows: DataFrame, other_df: DataFrame, on: JoinKeys, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column marking rows whose key passes a Bloom filter of the keys in ``other_df``."""
    join_keys = _normalise_join_keys(on)
    # Resolve common key types, since equal keys hash equally only if their types match.
    key_schema = (
        rows.select(*map(as_column, join_keys.values()))
        .union(other_df.select(*map(as_column, join_keys)))
        .schema
    )
    word_index = F.col("_word")
    mask = F.col("_bits")
    set_bits = F.col("_set_bits")
    positions = {
        "_word": F.col("_hashed").bitwiseAND(KEY_FILTER_WORDS - 1),
        "_bits": F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(_hashed, {shift}) & 63))"
                for shift in (40, 46, 52)
            )
        ),
    }

    def add_bit_positions(df: DataFrame, keys: Iterable[ColumnOrName]) -> DataFrame:
        cast_keys = (
            as_column(key).cast(field.dataType)
            for key, field in zip(keys, key_schema, strict=True)
        )
        return df.withColumn("_hashed", F.xxhash64(*cast_keys)).withColumns(positions)

    bloom_filter_df = (
        add_bit_positions(other_df, join_keys)
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("_set_bits"))
    )
    probed_df = add_bit_positions(rows, join_keys.values()).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    return probed_df.withColumn(flag, set_bits.bitwiseAND(mask).eqNullSafe(mask)).drop(
        "_hashed", "_set_bits", *positions
    )


def semi_join(
    rows: DataFrame, other_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``other_df``."""
    return join_lookup(
        rows,
        other_df.select(*as_name_list(on)).distinct(),
        on,
        how="left_semi",
        nulls_match=nulls_match,
    )


def anti_join(
    rows: DataFrame, other_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``other_df``. Rows with null keys are all kept unless ``nulls_match`` is set."""
    return join_lookup(
        rows,
        other_df.select(*as_name_list(on)).distinct(),
        on,
        how="left_anti",
        nulls_match=nulls_match,
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task. Null keys also form groups.

    The aggregates are materialised first. Otherwise Spark would estimate them to be as large as the input and never
    broadcast them.
    """
    aggregates_df = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_lookup(rows, materialise(aggregates_df), keys, nulls_match=True)


def merge_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    precedence: Mapping[str, Precedence] | None = None,
    unjoinable: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left-join a lookup and merge overlapping columns. By default the lookup value takes precedence, even if null.

    If ``unjoinable`` is given, rows whose keys are all null get those constants and otherwise keep their own values.
    """
    keys = as_name_list(on)
    shared_columns = [
        name for name in lookup_df.columns if name in rows.columns and name not in keys
    ]
    aliases = {name: f"_lookup_{i}" for i, name in enumerate(shared_columns)}
    merged = {}
    for name in shared_columns:
        row_value = as_column(name)
        lookup_value = F.col(aliases[name])
        merged[name] = {
            Precedence.LOOKUP: lookup_value,
            Precedence.LOOKUP_IF_KNOWN: F.coalesce(lookup_value, row_value),
            Precedence.OWN_IF_KNOWN: F.coalesce(row_value, lookup_value),
        }[(precedence or {}).get(name, Precedence.LOOKUP)]
    if unjoinable is not None:
        for name, value in {
            **{name: as_column(name) for name in shared_columns},
            **unjoinable,
        }.items():
            merged[name] = replace_where(merged.get(name, name), all_null(keys), value)
    return (
        join_lookup(rows, lookup_df.withColumnsRenamed(aliases), keys)
        .withColumns(merged)
        .drop(*aliases.values())
    )


def full_outer_join_with_indicator(
    left_df: DataFrame, right_df: DataFrame, key: str, *, side: str = "side"
) -> DataFrame:
    """Full outer join on one key, adding a source indicator column: ``both``, ``left`` or ``right``.

    Rows with a null key skip the shuffle. If either side has a skewed key, the remaining rows are joined as the union
    of an inner join and two anti joins, all of which AQE can split.
    """
    has_key = as_column(key).isNotNull()
    left_df = left_df.withColumn("_left", F.lit(True))
    right_df = right_df.withColumn("_right", F.lit(True))
    keyed_left_df = left_df.where(has_key)
    keyed_right_df = right_df.where(has_key)
    if find_skewed_keys(
        keyed_left_df.select(key).union(keyed_right_df.select(key)), [key]
    ):
        joined_dfs = [
            join_lookup(keyed_left_df, keyed_right_df, key, how="inner"),
            anti_join(keyed_left_df, keyed_right_df, key),
            anti_join(keyed_right_df, keyed_left_df, key),
        ]
    else:
        joined_dfs = [keyed_left_df.join(keyed_right_df, key, "full")]
    indicator = first_match(
        (F.col("_right").isNull(), "left"),
        (F.col("_left").isNull(), "right"),
        otherwise="both",
    )
    combined_df = union_all(
        [*joined_dfs, left_df.where(~has_key), right_df.where(~has_key)]
    )
    return combined_df.withColumn(side, indicator).drop("_left", "_right")


def find_duplicate_keys(lookup_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct rows (``distinct_values``)."""
    distinct_df = lookup_df.groupBy(*map(as_column, lookup_df.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts_df = distinct_df.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_values")
    )
    return counts_df.where(F.col("row_count") > 1)


def require_unique_keys(lookup_df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``ValueError`` if the lookup has duplicate keys, which would cause join fan-out."""
    if (
        examples := find_duplicate_keys(lookup_df.select(*keys), keys)
        .select(*keys)
        .take(5)
    ):
        raise ValueError(
            f"{name} repeats its key ({', '.join(keys)}), for instance {[tuple(row) for row in examples]}"
        )


def _normalise_join_keys(on: JoinKeys) -> dict[str, ColumnOrName]:
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {name: name for name in as_name_list(on)}
    )

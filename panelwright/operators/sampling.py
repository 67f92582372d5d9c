"""Reproducible random sampling with an exact sample size.

Each row is assigned a random value and the lowest are selected. A pre-filter limits the sort to a few candidate rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.draws import DEFAULT_SEED, uniform
from panelwright.operators.dedupe import keep_first
from panelwright.operators.joins import with_group_aggregates


def random_sample(
    df: DataFrame, size: int, *, identity: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly at random, or return all rows if there are fewer."""
    random_value = uniform(seed, "sample", identity)
    return (
        df.where(_is_sample_candidate(random_value, F.lit(df.count()), size))
        .orderBy(random_value, identity)
        .limit(size)
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    *,
    identity: str,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller stratum, and add a ``stratum_size`` column."""
    random_value = uniform(seed, "sample", identity)
    with_sizes_df = with_group_aggregates(df, strata, stratum_size=F.count("*"))
    candidates_df = with_sizes_df.where(
        _is_sample_candidate(random_value, F.col("stratum_size"), size)
    )
    return keep_first(candidates_df, strata, [random_value, identity], size)


def assign_random_buckets(
    df: DataFrame,
    num_buckets: int,
    *,
    identity: str,
    name: str,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a random bucket number from 1 to ``num_buckets``."""
    return df.withColumn(
        name, F.ceil(uniform(seed, "pile", identity) * num_buckets).cast("int")
    )


def _is_sample_candidate(
    random_value: Column, population_size: Column, size: int
) -> Column:
    """Check whether a random value could be among the lowest ``size``. The margin exceeds ten standard deviations."""
    return random_value * population_size < size + 10 * math.sqrt(size) + 100

"""Config-driven aggregations, returned per group or added to every row of a group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.operators import running
from panelwright.operators.joins import join_lookup
from panelwright.operators.running import Measure
from panelwright.operators.timeline import Timeline

AGGREGATES = {
    "count": F.count,
    "count_if": F.count_if,
    "count_distinct": F.count_distinct,
    "approx_count_distinct": F.approx_count_distinct,
    "sum": F.sum,
    "mean": F.mean,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev,
    "variance": F.variance,
}

# Maps each aggregate function to the running measure that accumulates its partial results.
_ACCUMULATORS = {
    "count": running.total,
    "count_if": running.total,
    "sum": running.total,
    "min": running.minimum,
    "max": running.maximum,
}


@dataclass(frozen=True)
class Statistic:
    """An aggregate ``function`` applied to a column or SQL expression, aliased as ``name``."""

    name: str
    function: str
    of: str = "1"

    def __post_init__(self):
        if self.function not in AGGREGATES:
            raise ValueError(
                f"Unknown statistic {self.function!r}; choose from {', '.join(AGGREGATES)}"
            )

    def column(self) -> Column:
        return AGGREGATES[self.function](F.expr(self.of)).alias(self.name)


def compute_global_aggregates(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Eagerly compute aggregates over the whole DataFrame and return them as literal columns."""
    result = df.agg(*aggregates)
    return [
        F.lit(value).cast(field.dataType)
        for value, field in zip(result.first(), result.schema, strict=True)
    ]


def percentage_at_least(percent: int, condition: Column, row_filter: Column) -> Column:
    """Return an aggregate that checks whether at least ``percent``% of the filtered rows satisfy ``condition``.

    The result is false if no rows match ``row_filter``.
    """
    total = F.count_if(row_filter)
    return (total > 0) & (F.count_if(row_filter & condition) * 100 >= total * percent)


def summarise(
    df: DataFrame, groups: Mapping[str, str], statistics: Sequence[Statistic]
) -> DataFrame:
    """Aggregate to one row per group. ``groups`` maps each output name to a column or SQL expression."""
    keys = [F.expr(expression).alias(name) for name, expression in groups.items()]
    return df.groupBy(*keys).agg(*(statistic.column() for statistic in statistics))


def with_statistics(
    df: DataFrame,
    groups: Sequence[str],
    *,
    whole: Sequence[Statistic] = (),
    so_far: Sequence[Statistic] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Add group-level statistics (``whole``) and cumulative statistics (``so_far``, sorted by ``order``) to each row.

    Rows that tie on ``order`` get the same result, so they are pre-aggregated and the running totals scan one row per
    group and order value.
    """
    totals = (
        df.groupBy(*groups).agg(*(statistic.column() for statistic in whole))
        if whole
        else None
    )
    if not so_far:
        return (
            df if totals is None else join_lookup(df, totals, groups, nulls_match=True)
        )
    aggregated = df.groupBy(*groups, *order).agg(
        *(part.column() for s in so_far for part in _decompose_statistic(s))
    )
    timeline = Timeline.of(df, groups, order)
    aggregated = timeline.scan(
        aggregated,
        **{statistic.name: _to_running_measure(statistic) for statistic in so_far},
    )
    aggregated = aggregated.select(
        *groups, *order, *(statistic.name for statistic in so_far)
    )
    if totals is not None:
        aggregated = join_lookup(aggregated, totals, groups, nulls_match=True)
    return join_lookup(df, aggregated, [*groups, *order], nulls_match=True)


def _decompose_statistic(statistic: Statistic) -> list[Statistic]:
    if statistic.function == "mean":
        return [
            Statistic(f"_{function}_{statistic.name}", function, statistic.of)
            for function in ("sum", "count")
        ]
    if statistic.function not in _ACCUMULATORS:
        raise ValueError(f"{statistic.function} is available for whole groups only")
    return [statistic]


def _to_running_measure(statistic: Statistic) -> Measure:
    measures = [
        _ACCUMULATORS[part.function](part.name)
        for part in _decompose_statistic(statistic)
    ]
    return (
        running.combine_measures(F.try_divide, *measures)
        if statistic.function == "mean"
        else measures[0]
    )

"""Row-wise predicates, counts and arithmetic across columns. Predicates never return null."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, all_of, any_of, as_column

Columns = Iterable[ColumnOrName]


def is_one_of(column: ColumnOrName, *values: Any) -> Column:
    """Check whether the column value is in ``values``. Null matches only if ``None`` is included."""
    column = as_column(column)
    if len(values) == 1:
        return column.eqNullSafe(values[0])
    non_null = [value for value in values if value is not None]
    return (
        column.isNull() | column.isin(non_null)
        if None in values
        else column.isNotNull() & column.isin(non_null)
    )


def is_yes(column: ColumnOrName) -> Column:
    return is_one_of(column, "Yes")


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality: null equals null and differs from any non-null value."""
    return ~as_column(left).eqNullSafe(as_column(right))


def any_not_null(columns: Columns) -> Column:
    return any_of(as_column(column).isNotNull() for column in columns)


def all_not_null(columns: Columns) -> Column:
    return all_of(as_column(column).isNotNull() for column in columns)


def any_null(columns: Columns) -> Column:
    return ~all_not_null(columns)


def all_null(columns: Columns) -> Column:
    return ~any_not_null(columns)


def any_in(columns: Columns, *values: Any) -> Column:
    """Check whether any column matches one of ``values``. ``None`` matches null."""
    return any_of(is_one_of(column, *values) for column in columns)


def all_in(columns: Columns, *values: Any) -> Column:
    """Check whether every column matches one of ``values``. ``None`` matches null."""
    return all_of(is_one_of(column, *values) for column in columns)


def array_contains_any(array: ColumnOrName, *values: Any) -> Column:
    """Check whether an array contains any of ``values``, returning false for a null array."""
    return any_of(
        F.array_contains(as_column(array), value).eqNullSafe(True) for value in values
    )


def count_true(conditions: Iterable[Column]) -> Column:
    return reduce(
        add, (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def count_matching_columns(columns: Columns, *values: Any) -> Column:
    """Count the columns that match one of ``values``. ``None`` matches null."""
    return count_true(is_one_of(column, *values) for column in columns)


def array_count_if(
    array: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that satisfy ``predicate``, returning 0 for a null array."""
    return F.coalesce(F.array_size(F.filter(as_column(array), predicate)), F.lit(0))


def nan_to_null(column: ColumnOrName) -> Column:
    return F.nanvl(as_column(column), F.lit(None))


def sum_non_null(columns: Columns, *, at_most: float | None = None) -> Column:
    """Sum the non-null values, optionally capping the total at ``at_most``. Return null if all values are null."""
    columns = [as_column(column) for column in columns]
    total = reduce(add, (F.coalesce(column, F.lit(0)) for column in columns))
    return F.when(
        any_not_null(columns),
        total if at_most is None else F.least(total, F.lit(at_most)),
    )


def clip_upper(column: ColumnOrName, limit: float) -> Column:
    """Cap values at ``limit``, preserving nulls."""
    column = as_column(column)
    return F.when(column > limit, limit).otherwise(column)


def mean_per_positive(columns: Columns) -> Column:
    """Divide the sum of all readings by the count of positive readings. Return null if none are positive.

    A reading of 0 means that nothing was detected, so it must not lower the mean.
    """
    columns = [as_column(column) for column in columns]
    return F.try_divide(
        sum_non_null(columns), count_true(column > 0 for column in columns)
    )


def least_non_null(columns: Columns) -> Column:
    """Return the minimum non-null value across the columns."""
    return F.array_min(F.array(*map(as_column, columns)))


def largest(columns: Columns, *, require_all: bool = False) -> Column:
    """Return the maximum non-null value across the columns. With ``require_all``, return null if any is null."""
    columns = [as_column(column) for column in columns]
    max_value = F.array_max(F.array(*columns))
    return F.when(all_not_null(columns), max_value) if require_all else max_value


def highest_selected_level(levels: Mapping[str, int]) -> Column:
    """Return the highest level whose indicator column is 1, else 0 (e.g. the most visits a person consented to)."""
    return largest(
        [
            F.lit(0),
            *(F.when(as_column(name) == 1, level) for name, level in levels.items()),
        ]
    )


def concat_matching_labels(
    labels: Mapping[str, str], value: Any = "Yes", separator: str = ";"
) -> Column:
    """Concatenate the labels of columns equal to ``value``, in mapping order. Return an empty string if none match."""
    return F.concat_ws(
        separator,
        *(F.when(as_column(name) == value, label) for name, label in labels.items())
    )

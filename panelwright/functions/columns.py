"""Helpers for referencing and selecting columns."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name; return a Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def as_struct(columns: Iterable[ColumnOrName]) -> Column:
    """Combine columns into a struct that sorts and compares lexicographically, nulls first."""
    return F.struct(
        *(as_column(column).alias(f"part_{i}") for i, column in enumerate(columns))
    )


def as_name_list(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a regex match, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


def require_columns(df: DataFrame, names: Iterable[str], context: str) -> None:
    """Raise a ``ValueError`` listing all missing columns if ``df`` lacks any of ``names``."""
    if missing := sorted(set(names) - set(df.columns)):
        raise ValueError(f"{context} names missing columns: {', '.join(missing)}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so it is safe to negate."""
    return F.coalesce(condition, F.lit(False))

"""Unions of DataFrames with different schemas."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicates are kept."""
    if not dfs:
        raise ValueError("There are no tables to combine")
    require_same_types(dfs)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_same_types(dfs: Sequence[DataFrame]) -> None:
    """Raise ``ValueError`` if a column's type differs between DataFrames, since a union would silently coerce it."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column[name].add(data_type)
    conflicts = [
        f"{name} ({' / '.join(sorted(types))})"
        for name, types in types_by_column.items()
        if len(types) > 1
    ]
    if conflicts:
        raise ValueError(f"Columns have conflicting types: {', '.join(conflicts)}")

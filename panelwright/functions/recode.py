"""Recode survey responses into categories using value mappings, binning and decision tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, all_of, as_column
from panelwright.functions.rowwise import is_one_of


class _Sentinel:
    def __init__(self, name: str):
        self._name = name

    def __repr__(self) -> str:
        return self._name


# Alternatives to a constant default for unmapped values in ``recode``: pass them through, or fail the job.
KEEP = _Sentinel("KEEP")
REFUSE = _Sentinel("REFUSE")
# Decision table wildcard that matches any value, including null.
ANY = _Sentinel("ANY")


def yes_no(condition: Column, *, keep_null: bool = False) -> Column:
    """Return "Yes" if the condition is true, else "No". With ``keep_null``, a null condition returns null."""
    result = F.when(condition, "Yes")
    return result.when(~condition, "No") if keep_null else result.otherwise("No")


def first_match(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    if not cases:
        return F.lit(otherwise)
    result = F.when(*cases[0])
    for case in cases[1:]:
        result = result.when(*case)
    return result.otherwise(otherwise)


def recode(
    column: ColumnOrName,
    mapping: Mapping[Any, Any],
    *,
    unlisted: Any = KEEP,
    if_null: Any = None
) -> Column:
    """Map values to their labels, which may be ``None``.

    Unmapped values pass through (``KEEP``), fail the job (``REFUSE``) or become ``unlisted``. Nulls become ``if_null``.
    """
    column = as_column(column)
    if unlisted is KEEP:
        unlisted = column
    elif unlisted is REFUSE:
        unlisted = F.raise_error(
            F.concat(F.lit("No label for the value "), column.cast("string"))
        )
    cases = [(column.isNull(), if_null)]
    if mapping:
        label_map = F.create_map(
            *(F.lit(item) for pair in mapping.items() for item in pair)
        )
        cases.append((F.map_contains_key(label_map, column), label_map[column]))
    return first_match(*cases, otherwise=unlisted)


def recode_to_int(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Map values to integer codes, returning null for null or unmapped values."""
    return recode(column, mapping, unlisted=None).try_cast("int")


def regroup(
    column: ColumnOrName, groups: Mapping[Any, Iterable[Any]], **options: Any
) -> Column:
    """Apply ``recode`` with a ``{label: values}`` mapping. A value in multiple groups gets the last label."""
    return recode(
        column,
        {value: label for label, values in groups.items() for value in values},
        **options
    )


def band(
    column: ColumnOrName, lower_bounds: Mapping[float, Any], *, below: Any = None
) -> Column:
    """Bin numbers by inclusive lower bound, using ``below`` for those under every bound. Null and NaN return null."""
    column = as_column(column)
    cases = [
        (column >= bound, lower_bounds[bound])
        for bound in sorted(lower_bounds, reverse=True)
    ]
    return first_match(
        (column.isNull() | F.isnan(column), None), *cases, otherwise=below
    )


def matches(**expected: Any) -> Column:
    """Check whether every named column matches its expected value or tuple of values. ``None`` matches null."""
    return _row_matches(list(expected), list(expected.values()))


def decision_table(
    columns: Sequence[ColumnOrName],
    rules: Iterable[Sequence[Any]],
    *,
    otherwise: Any = None
) -> Column:
    """Return the result of the first matching rule. Each rule has one criterion per column, followed by its result.

    A criterion is a value, ``None`` for null, a tuple of alternatives, or ``ANY``.
    """
    return first_match(
        *((_row_matches(columns, rule[:-1]), rule[-1]) for rule in rules),
        otherwise=otherwise
    )


def replace_where(column: ColumnOrName, condition: Column, value: Any) -> Column:
    """Return ``value`` where the condition is true, otherwise the original column value."""
    return F.when(condition, value).otherwise(as_column(column))


def null_if_not_in(column: ColumnOrName, values: Iterable[Any]) -> Column:
    """Replace anything not in ``values`` with null."""
    return F.when(is_one_of(column, *values), as_column(column))


def null_if_out_of_range(column: ColumnOrName, low: Any, high: Any) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.when(as_column(column).between(low, high), as_column(column))


def _row_matches(columns: Sequence[ColumnOrName], criteria: Sequence[Any]) -> Column:
    return all_of(
        is_one_of(
            column,
            *(criterion if isinstance(criterion, (tuple, list)) else [criterion])
        )
        for column, criterion in zip(columns, criteria, strict=True)
        if criterion is not ANY
    )

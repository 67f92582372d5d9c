"""Window measures over ordered groups: running counts, min/max, lag/lead and the nearest non-null value.

Measures are declarative; ``Timeline.scan`` evaluates them. Each is an aggregation with mergeable partial results,
which allows a very large group to be processed in slices.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column


class Span(Enum):
    """A measure's window frame, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    FROM_HERE = auto()
    AFTER = auto()
    WHOLE = auto()

    @property
    def looks_ahead(self) -> bool:
        return self in (Span.FROM_HERE, Span.AFTER)

    @property
    def without_current(self) -> tuple["Span", ...]:
        if self is Span.WHOLE:
            return Span.BEFORE, Span.AFTER
        return (Span.AFTER if self.looks_ahead else Span.BEFORE,)

    def frame(self, keys: list[Column], order: list[Column]):
        """Build the window spec. Forward-looking spans reverse the sort, as a shrinking frame takes quadratic time."""
        end = {
            Span.BEFORE: -1,
            Span.AFTER: -1,
            Span.WHOLE: Window.unboundedFollowing,
        }.get(self, Window.currentRow)
        sort_order = [column.desc() for column in order] if self.looks_ahead else order
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, end)
        )


class Aggregator(NamedTuple):
    """An aggregate function and a function that merges its partial results over nearer and farther rows."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda near, far: F.coalesce(near + far, near, far))
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)
NEAREST = Aggregator(
    lambda value: F.last(value, ignorenulls=True),
    lambda near, far: F.coalesce(near, far),
)
FARTHEST = Aggregator(
    lambda value: F.first(value, ignorenulls=True),
    lambda near, far: F.coalesce(far, near),
)


@dataclass(frozen=True, eq=False)
class AggregateTerm:
    """A single aggregation of a value over a window frame."""

    fold: Aggregator
    value: Column
    span: Span
    adjacent: bool = False

    def over(self, keys: list[Column], order: list[Column]) -> Column:
        if self.adjacent:
            offset_function = F.lead if self.span.looks_ahead else F.lag
            return offset_function(self.value).over(
                Window.partitionBy(*keys).orderBy(*order)
            )
        return self.fold.aggregate(self.value).over(self.span.frame(keys, order))

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for a whole slice of a group, without requiring a sort."""
        if self.fold not in (NEAREST, FARTHEST):
            return self.fold.aggregate(self.value)
        agg_function = (
            F.max_by if (self.fold is NEAREST) != self.span.looks_ahead else F.min_by
        )
        return agg_function(self.value, F.when(self.value.isNotNull(), sort_key))


@dataclass(frozen=True)
class Measure:
    """A column computed from aggregate terms. ``finish`` may also reference the current row's input columns."""

    terms: tuple[AggregateTerm, ...]
    finish: Callable[..., Column] = lambda value: value

    def then(self, function: Callable[[Column], Column]) -> "Measure":
        return combine_measures(function, self)


def combine_measures(function: Callable[..., Column], *measures: Measure) -> Measure:
    """Build a measure that applies ``function`` to the results of ``measures``."""

    def finish(*values: Column) -> Column:
        value_iter = iter(values)
        return function(
            *(
                measure.finish(*islice(value_iter, len(measure.terms)))
                for measure in measures
            )
        )

    return Measure(
        tuple(term for measure in measures for term in measure.terms), finish
    )


def total(value: ColumnOrName, span: Span = Span.SO_FAR) -> Measure:
    return _build_measure(SUM, value, span)


def count(condition: Column, span: Span = Span.SO_FAR) -> Measure:
    """Count the rows in the span that satisfy ``condition``."""
    return total(F.when(condition, 1), span).then(
        lambda result: F.coalesce(result, F.lit(0))
    )


def position() -> Measure:
    """Return the 1-based row number within the group."""
    return total(F.lit(1))


def minimum(value: ColumnOrName, span: Span = Span.SO_FAR) -> Measure:
    return _build_measure(MIN, value, span)


def maximum(value: ColumnOrName, span: Span = Span.SO_FAR) -> Measure:
    return _build_measure(MAX, value, span)


def ever(condition: Column, span: Span = Span.SO_FAR) -> Measure:
    """Return whether any row in the span satisfies ``condition``. Never null."""
    return maximum(condition, span).then(
        lambda result: F.coalesce(result, F.lit(False))
    )


def first_non_null(value: ColumnOrName) -> Measure:
    """Return the first non-null value up to and including the current row."""
    return _build_measure(FARTHEST, value, Span.SO_FAR)


def last_non_null(value: ColumnOrName) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return _build_measure(NEAREST, value, Span.SO_FAR)


def next_non_null(value: ColumnOrName) -> Measure:
    """Return the first non-null value at or after the current row (backward fill)."""
    return _build_measure(NEAREST, value, Span.FROM_HERE)


def previous(value: ColumnOrName) -> Measure:
    """Return the previous row's value (lag), or null for the first row."""
    return _adjacent_value(value, Span.BEFORE)


def following(value: ColumnOrName) -> Measure:
    """Return the next row's value (lead), or null for the last row."""
    return _adjacent_value(value, Span.AFTER)


def _build_measure(aggregator: Aggregator, value: ColumnOrName, span: Span) -> Measure:
    return Measure((AggregateTerm(aggregator, as_column(value), span),))


def _adjacent_value(value: ColumnOrName, span: Span) -> Measure:
    # Wrap in a struct to distinguish a null value in the adjacent row from having no adjacent row.
    wrapped = F.struct(as_column(value).alias("value"))
    return Measure(
        (AggregateTerm(NEAREST, wrapped, span, adjacent=True),),
        lambda result: result["value"],
    )

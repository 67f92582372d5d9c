"""Ordered window operations that stay distributed under key skew.

A standard window shuffles all rows of a key to one task. A ``Timeline`` first checks a small sample for skewed keys. If
there are none, it uses a standard window. Otherwise it range-partitions each skewed key into ordered slices, evaluates
the window within each slice, and merges in one row of partial aggregates from each of the key's other slices.
Sampling affects only the slice boundaries; results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, as_column, as_struct
from panelwright.functions.dates import to_day
from panelwright.operators import skew
from panelwright.operators.joins import join_lookup
from panelwright.operators.running import Measure, AggregateTerm
from panelwright.scratch import materialise


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window over groups sorted ascending with nulls first. Null keys form groups like any other."""

    keys: list[Column]
    order: list[Column]
    slice_number: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[ColumnOrName],
        order: Sequence[ColumnOrName],
    ) -> "Timeline":
        """Build a timeline, checking ``rows`` for skew. Avoid ties in ``order``: tied rows cannot be split."""
        keys, order = [as_column(key) for key in keys], [
            as_column(column) for column in order
        ]
        skewed_keys = skew.find_skewed_keys(rows, keys)
        return cls(
            keys,
            order,
            skew.slice_number(rows, skewed_keys, order) if skewed_keys else None,
        )

    def reordered(self, rows: DataFrame, order: Sequence[ColumnOrName]) -> "Timeline":
        """Return a timeline with the same keys and a new sort order. Resamples the data only if a key is skewed."""
        if self.slice_number is None:
            return Timeline(self.keys, [as_column(column) for column in order])
        return Timeline.of(rows, self.keys, order)

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` if sliced, since a sliced scan reads its input twice. Call between chained scans."""
        return rows if self.slice_number is None else materialise(rows)

    def scan(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add or replace one column per measure. All measures read the original input values and share one shuffle."""
        terms = list(
            dict.fromkeys(
                term for measure in measures.values() for term in measure.terms
            )
        )
        if self.slice_number is None:
            window_columns = {
                f"_own_{i}": term.over(self.keys, self.order)
                for i, term in enumerate(terms)
            }
            windowed_df = rows.withColumns(window_columns)
            values = [F.col(name) for name in window_columns]
        else:
            windowed_df, values = self._scan_slices(rows, terms)
        values_by_term = dict(zip(terms, values, strict=True))
        results = {
            name: m.finish(*(values_by_term[term] for term in m.terms))
            for name, m in measures.items()
        }
        return windowed_df.withColumns(results).drop(
            *(set(windowed_df.columns) - set(rows.columns))
        )

    def _scan_slices(
        self, rows: DataFrame, terms: list[AggregateTerm]
    ) -> tuple[DataFrame, list[Column]]:
        group, slice_id = F.col("_group"), F.col("_slice")
        sliced_df = rows.withColumn("_slice", self.slice_number)
        partials_df = (
            sliced_df.where(slice_id != skew.UNSLICED)
            .groupBy(as_struct(self.keys).alias("_group"), slice_id)
            .agg(
                *(
                    term.summary(as_struct(self.order)).alias(f"_summary_{i}")
                    for i, term in enumerate(terms)
                )
            )
        )

        def merge_other_slices(i: int, term: AggregateTerm) -> Column:
            aggregate = term.fold.aggregate(F.col(f"_summary_{i}"))
            span_results = (
                aggregate.over(span.frame([group], [slice_id]))
                for span in term.span.without_current
            )
            return reduce(term.fold.merge, span_results).alias(f"_other_{i}")

        carry_df = partials_df.select(
            group,
            slice_id,
            *(merge_other_slices(i, term) for i, term in enumerate(terms)),
        )
        window_columns = {
            f"_own_{i}": term.over([*self.keys, slice_id], self.order)
            for i, term in enumerate(terms)
        }
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        broadcast_df = F.broadcast(carry_df)
        windowed_df = join_lookup(
            sliced_df.withColumns(window_columns),
            broadcast_df,
            {"_group": as_struct(self.keys), "_slice": slice_id},
        )
        return windowed_df, [
            term.fold.merge(F.col(f"_own_{i}"), F.col(f"_other_{i}"))
            for i, term in enumerate(terms)
        ]


@dataclass(frozen=True)
class Panel:
    """The columns that index a panel dataset: person ID, observation time and unique row ID.

    Each row with a null person ID forms its own group.
    """

    person: str = "participant_id"
    time: str = "visit_datetime"
    row: str = "row_id"

    @property
    def day(self) -> Column:
        return to_day(self.time)

    @property
    def keys(self) -> list[Column]:
        person_id = as_column(self.person)
        return [person_id, F.when(person_id.isNull(), as_column(self.row))]

    def timeline(
        self, rows: DataFrame, order: Sequence[ColumnOrName] | None = None
    ) -> Timeline:
        """Build a timeline partitioned by person and sorted by ``order`` (default: time), breaking ties by row ID."""
        return Timeline.of(rows, self.keys, [*(order or [self.time]), self.row])


VISITS = Panel()

"""Incrementally updated lookup tables, so that expensive classification runs once per distinct text value."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelwright.functions.columns import as_column
from panelwright.operators.joins import join_lookup
from panelwright.sources.journal import Journal
from panelwright.sources.warehouse import Warehouse


def update_lookup(
    warehouse: Warehouse,
    table: str,
    keys: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    rules_version: str,
) -> DataFrame:
    """Classify the distinct rows of ``keys`` missing from ``table``, append them, and return the full lookup table.

    Key matching is null-safe, so keys containing nulls are not reclassified either. If the table was built with a
    different ``rules_version``, all keys are reclassified.
    """
    journal = Journal(warehouse, table)
    existing_df = warehouse.read_if_exists(table)
    stored_version = (journal.last() or {}).get("rules_version")
    if existing_df is None:
        warehouse.append(table, classify(keys.distinct()))
    elif stored_version in (None, rules_version):
        new_keys = join_lookup(
            keys.distinct(),
            existing_df,
            keys.columns,
            how="left_anti",
            nulls_match=True,
        )
        warehouse.append(table, classify(new_keys))
    else:
        warehouse.overwrite(
            table, classify(existing_df.select(*keys.columns).union(keys).distinct())
        )
    if stored_version != rules_version:
        journal.record(rules_version=rules_version)
    return warehouse.read(table)


def build_cumulative_batches(
    df: DataFrame, time_column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Return one batch of the rows before each cutoff, followed by a batch of all rows.

    Processing the batches in order saves progress incrementally on a large backlog.
    """
    return [
        *(df.where(as_column(time_column) < cutoff) for cutoff in sorted(cutoffs)),
        df,
    ]

"""Classify free text with prioritised regular expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import ColumnOrName, any_of, as_column, is_true
from panelwright.functions.recode import first_match


@dataclass(frozen=True)
class PatternRule:
    """A rule that assigns ``label`` if ``pattern`` matches and ``unless`` does not. Higher priority takes precedence."""

    label: str | None
    pattern: str
    unless: str | None = None
    priority: int = 1

    def hits(self, *texts: ColumnOrName) -> Column:
        """Return whether any text matches ``pattern`` and none matches ``unless``. Never returns null."""
        is_match = pattern_matches_any(texts, self.pattern)
        return (
            is_match
            if self.unless is None
            else is_match & ~pattern_matches_any(texts, self.unless)
        )


def pattern_matches_any(texts: Iterable[ColumnOrName], pattern: str) -> Column:
    """Return whether any text contains a match for ``pattern``. Nulls never match."""
    return any_of(is_true(as_column(text).rlike(pattern)) for text in texts)


def label_matches(
    rules: Iterable[PatternRule], label: str, *texts: ColumnOrName
) -> Column:
    """Return whether any rule with this label matches the texts, regardless of priority."""
    return any_of(rule.hits(*texts) for rule in rules if rule.label == label)


def top_priority_labels(text: ColumnOrName, rules: Sequence[PatternRule]) -> Column:
    """Return the labels of the highest-priority matching rules, in rule order, or null if none match.

    Rules are evaluated in descending priority, short-circuiting after the first priority level with a match.
    """
    empty_array = F.array().cast("array<string>")
    tiers = []
    for priority in sorted({rule.priority for rule in rules}, reverse=True):
        matches = [
            (rule.hits(text), rule.label) for rule in rules if rule.priority == priority
        ]
        labels = F.concat(
            *(
                F.when(is_match, F.array(F.lit(label))).otherwise(empty_array)
                for is_match, label in matches
            )
        )
        tiers.append((any_of(is_match for is_match, _ in matches), labels))
    return first_match(*tiers).cast("array<string>")


def resolve_label(
    labels: ColumnOrName,
    *,
    prefer: Iterable[tuple[str, Column]] = (),
    otherwise: Any = None
) -> Column:
    """Return the first preferred label in the array whose condition holds, else the sole label, else ``otherwise``."""
    labels = as_column(labels)
    preferred = [
        (F.array_contains(labels, label) & condition, label)
        for label, condition in prefer
    ]
    return first_match(
        *preferred, (F.array_size(labels) == 1, F.get(labels, 0)), otherwise=otherwise
    )

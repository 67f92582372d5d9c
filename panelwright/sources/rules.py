"""The value maps and text patterns that the jobs are configured with."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from panelwright.config import load_config
from panelwright.functions.patterns import PatternRule

log = logging.getLogger(__name__)

# Rules are compiled into expressions, so their number is checked.
MAX_RULES = 10_000


class CodingRules:
    """Named rule sets, each in the order of its rule ids."""

    def __init__(self, rules: Iterable[tuple[str, PatternRule]]):
        self._sets: dict[str, list[PatternRule]] = defaultdict(list)
        for rule_set, rule in rules:
            self._sets[rule_set].append(rule)

    @classmethod
    def from_table(cls, table: DataFrame) -> "CodingRules":
        """Load a table of ``rule_id, rule_set, match_text, unless_text, label, priority``."""
        rows = table.take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"More than {MAX_RULES} coding rules; apply large lookups with joins.merge_lookup"
            )
        return cls(
            (
                row.rule_set,
                PatternRule(row.label, row.match_text, row.unless_text, row.priority),
            )
            for row in sorted(rows, key=lambda row: row.rule_id)
        )

    def value_map(self, rule_set: str) -> dict[str, str | None]:
        """A set read as a map from exact values to labels."""
        return {rule.pattern: rule.label for rule in self._sets[rule_set]}

    def patterns(self, rule_set: str, needing: Iterable[str] = ()) -> list[PatternRule]:
        """A set read as regular expressions.

        A needed label that the set lacks gets the pattern in ``default_patterns.toml``, or else a warning.
        """
        rules = list(self._sets[rule_set])
        for label in sorted(set(needing) - {rule.label for rule in rules}):
            if (
                default := load_config(None, "default_patterns")
                .get(rule_set, {})
                .get(label)
            ):
                rules.append(
                    PatternRule(
                        label, default["match_text"], default.get("unless_text")
                    )
                )
            else:
                log.warning(
                    "Rule set %s has no pattern for %s, so nothing will get that label",
                    rule_set,
                    label,
                )
        return rules

    def version(self, *rule_sets: str) -> str:
        """A digest of some sets, by which stored results can tell that their rules have changed."""
        return hashlib.sha256(
            repr([self._sets[name] for name in rule_sets]).encode()
        ).hexdigest()

"""Tests for incremental text lookups, job text hints and the occupation group model."""

import pytest

from panelwright.functions.patterns import PatternRule
from panelwright.sources.rules import CodingRules
from tests.support import day


def test_missing_pattern_is_logged_and_custom_rule_overrides_default(caplog):
    custom_rule = PatternRule("school", "ACADEMY")
    rules = CodingRules([("work_hint", custom_rule)]).patterns(
        "work_hint", needing=["school", "childcare", "unheard_of"]
    )
    assert [rule.label for rule in rules] == ["school", "childcare"] and rules[
        0
    ] == custom_rule
    assert "no pattern for unheard_of" in caplog.text

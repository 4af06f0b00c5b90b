"""Twelve rule versions of one pair and the answers known for them."""

from __future__ import annotations

from decimal import Decimal

from ledgerlens.operators import rules
from tests.builders import golden_history


def moments(df):
    return [str(r["moment"]) for r in df.select("moment").collect()]


def test_pair_at_moment(spark):
    ops = golden_history(spark)
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", "taker", 23800000)) == ["23570848.0011"]
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", "taker", Decimal("23570848.0011"))) == ["23570848.0011"]
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", "taker", Decimal("23570848.0010"))) == ["23191940.0019"]
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", "taker", Decimal("22491682.0014"))) == []
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", None, 23800000)) == []
    assert moments(rules.rulesets_for_pair_at_moment(ops, "giver", "taker", None)) == []


def test_all_pairs_at_moment_cuts_before_picking(spark):
    ops = golden_history(spark)
    assert moments(rules.all_rulesets_at_moment(ops, 23800000)) == ["23570848.0011"]
    # Filtering the finished current-rules view instead loses the pair.
    late = rules.rulesets(ops).where("moment <= 23800000")
    assert late.count() == 0


def test_versions_at_moment(spark):
    ops = golden_history(spark)
    got = [(str(r["moment"]), r["n"]) for r in rules.ruleset_versions(ops, 23800000).collect()]
    assert got == [("23570848.0011", 3)]


def test_now_sentinel(spark):
    ops = golden_history(spark)
    assert moments(rules.rulesets(ops)) == ["23884905.0031"]
    assert moments(rules.rulesets_by_delegator_at_moment(ops, "giver", 999999999999)) == ["23884905.0031"]

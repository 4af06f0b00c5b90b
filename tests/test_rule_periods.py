"""The stored table of rule periods (every version is made up for the test)."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgerlens.operators.rules import all_rulesets_at_moment
from ledgerlens.plans import periods
from ledgerlens.schema import OPERATIONS_SCHEMA
from tests.builders import op_row, small_log
from tests.conftest import rows_of


def versions(count, seed=3):
    """Rule changes of three pairs, one of them with most rows; some share a moment."""
    rng = random.Random(seed)
    rows = {}
    for i in range(count):
        voter = rng.choice(["bob", "bob", "bob", "cyd", "eve"])
        row = op_row(rng.randrange(100, 160) * 10_000, 0, rng.randrange(3), "2024-01-01 00:00:00", "ann", voter, "set_rules", f'{{"v":{i}}}')
        rows.setdefault(row[0], row)
    return list(rows.values())


def log(spark, rows):
    return spark.createDataFrame(rows, OPERATIONS_SCHEMA)


def plain_periods(rows):
    """Sort each pair's versions and end each at the next moment."""
    newest = {}
    for r in rows:
        key = (r[7], r[6], r[5])
        if key not in newest or newest[key][0] < r[0]:
            newest[key] = (r[0], r[9])
    out = []
    for delegator, voter, moment in newest:
        later = [m for d, v, m in newest if (d, v) == (delegator, voter) and m > moment]
        out.append((delegator, voter, moment, min(later, default=None), *newest[delegator, voter, moment]))
    return rows_of(out)


def test_appends_in_any_order_give_the_same_table(spark, tmp_path):
    rows, path = versions(60), f"{tmp_path}/periods"
    random.Random(1).shuffle(rows)
    for part in (rows[:25], rows[25:40], rows[20:45], rows[45:]):
        periods.extend_periods(log(spark, part), path)
    assert rows_of(periods.read_periods(spark, path).collect()) == plain_periods(rows)

    before = spark.read.parquet(path).count()
    periods.extend_periods(log(spark, rows), path)
    assert spark.read.parquet(path).count() == before

    for moment in (Decimal(999_999), Decimal(1_200_000), Decimal("1300000.5"), Decimal(2_000_000)):
        expected = all_rulesets_at_moment(log(spark, rows), moment).select("delegator", "voter", "id")
        found = periods.rules_at(spark, path, moment).select("delegator", "voter", "id")
        assert rows_of(found.collect()) == rows_of(expected.collect())

    periods.compact_periods(spark, path)
    assert rows_of(spark.read.parquet(path).select(*periods.PERIOD_COLUMNS).collect()) == plain_periods(rows)


@pytest.mark.parametrize("target_rows", [1, 5])
def test_periods_reach_across_the_ranges_of_a_busy_pair(spark, target_rows):
    rows = versions(60)
    found = periods.rule_periods(log(spark, rows), target_rows=target_rows)
    assert rows_of(found.collect()) == plain_periods(rows)


def test_a_log_without_rules_has_no_periods(spark, tmp_path):
    periods.extend_periods(small_log(spark).where("operation_type <> 'set_rules'"), f"{tmp_path}/periods")
    assert periods.read_periods(spark, f"{tmp_path}/periods").count() == 0
    assert periods.rules_at(spark, f"{tmp_path}/nothing", 5).count() == 0

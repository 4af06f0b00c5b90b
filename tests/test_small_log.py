"""Views, summaries and checks on a hand-built log with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import health, joins, relational, rules, summaries
from tests.builders import row_index, small_log


def ids(df):
    return [r["id"] for r in df.select("id").collect()]


def test_last_confirmation_and_rulesets(spark):
    ops = small_log(spark)
    assert row_index(ids(rules.last_confirmation(ops))) == [8, 11]
    assert row_index(ids(rules.rulesets(ops))) == [4, 6, 10]
    assert rules.last_confirmation(ops).columns[0] == "r"


def test_rules_at_moment_cut_is_inclusive_and_cut_first(spark):
    ops = small_log(spark)
    assert ids(rules.all_rulesets_at_moment(ops, Decimal("99.9999"))) == []
    assert row_index(ids(rules.all_rulesets_at_moment(ops, Decimal("102.0000")))) == [1, 4]
    assert row_index(ids(rules.all_rulesets_at_moment(ops, "102.0001"))) == [4, 6]
    assert row_index(ids(rules.all_rulesets_at_moment(ops, 999999999999))) == [4, 6, 10]
    assert ids(rules.all_rulesets_at_moment(ops, None)) == []


def test_asof_join_probing_vote_orders(spark):
    ops = small_log(spark)
    got = {r["id"]: r["ruleset_id"] for r in joins.voteorder_rules(ops).collect()}
    by_row = {row_index([k])[0]: (row_index([v])[0] if v is not None else None) for k, v in got.items()}
    assert by_row == {2: 1, 7: 4, 9: None}


def test_asof_join_across_buckets(spark):
    ops = small_log(spark)
    narrow = {r["id"]: r["ruleset_id"] for r in joins.voteorder_rules(ops, width=1).collect()}
    wide = {r["id"]: r["ruleset_id"] for r in joins.voteorder_rules(ops).collect()}
    assert narrow == wide


def test_daily_counts(spark):
    ops = small_log(spark)
    got = [(r["date"].date().isoformat(), r["count"]) for r in summaries.operations_per_day(ops).collect()]
    assert got == [("2024-01-04", 4), ("2024-01-02", 3), ("2024-01-01", 4)]


def test_delegator_and_voter_summaries(spark):
    ops = small_log(spark)
    d = {r["delegator"]: r for r in summaries.delegators(ops).collect()}
    assert {k: (v["operations_count"], v["voters_count"], v["voteorders"], v["confirmed_voteorders"]) for k, v in d.items()} == {
        "ann": (8, 2, 2, 2),
        "dan": (2, 2, 1, 0),
        "fay": (1, 1, 0, 1),
    }
    assert d["dan"]["last_confirmation"] is None and d["fay"]["last_voteorder"] is None
    v = {r["voter"]: r for r in summaries.voters(ops).collect()}
    assert {k: (x["operations_count"], x["delegators_count"], x["voteorders"], x["confirmed_voteorders"]) for k, x in v.items()} == {
        "bob": (7, 3, 2, 2),
        "cyd": (3, 1, 1, 1),
        "eve": (1, 1, 0, 0),
    }
    assert summaries.delegators_voters(ops).count() == 5


def test_stats_and_empty_log(spark):
    ops = small_log(spark)
    assert tuple(summaries.stats(ops).first()) == (11, 2, 2)
    empty = ops.limit(0)
    assert tuple(summaries.stats(empty).first()) == (0, 0, 0)
    assert summaries.count_rows(empty).first()["count"] == 0


def test_recent_window_is_strict_and_newest_first(spark):
    ops = small_log(spark)
    got = row_index(ids(relational.recent_operations(ops, dt.datetime(2024, 1, 5))))
    assert got == [7, 8, 9, 10, 11]
    ordered = [r["id"] for r in relational.recent_operations(ops, dt.datetime(2024, 1, 5)).collect()]
    assert [row_index([i])[0] for i in ordered] == [11, 10, 9, 8, 7]


def test_activity_checks(spark):
    ops = small_log(spark)
    got = {r["check"]: r["passed"] for r in health.activity_checks(ops, dt.datetime(2024, 1, 5)).collect()}
    assert got == {"volume": True, "rejections": False, "confirmations": True}


def test_counts_sum_to_total(spark):
    ops = small_log(spark)
    total = ops.count()
    for summary in (summaries.delegators(ops), summaries.voters(ops), summaries.delegators_voters(ops)):
        assert summary.agg({"operations_count": "sum"}).first()[0] == total
    assert summaries.operations_per_day(ops).agg({"count": "sum"}).first()[0] == total


def test_history_views(spark):
    ops = small_log(spark)
    history = ids(rules.ruleset_history(ops))
    assert [row_index([i])[0] for i in history] == [10, 6, 5, 4, 1]
    versions = {(r["delegator"], r["voter"], r["n"]): r["id"] for r in rules.ruleset_versions(ops).collect()}
    assert row_index([versions[("ann", "bob", 1)]]) == [6]
    assert row_index([versions[("ann", "bob", 3)]]) == [1]
    empty = rules.current_empty_rulesets(ops).collect()
    assert [(r["delegator"], r["voter"]) for r in empty] == [("ann", "bob")]


def test_number_newest_first_is_bucket_independent(spark):
    ops = small_log(spark).where("operation_type = 'set_rules'")
    from ledgerlens.operators.timeline import number_newest_first

    a = sorted((r["id"], r["n"]) for r in number_newest_first(ops, ["delegator", "voter"], width=1).collect())
    b = sorted((r["id"], r["n"]) for r in number_newest_first(ops, ["delegator", "voter"]).collect())
    assert a == b


def test_account_operations_normalizes_names(spark):
    ops = small_log(spark)
    # Hand-typed names, made up for the test.
    watch = spark.createDataFrame([(" ANN ", None), ("ann", None), ("zed", None)], "account string, label string")
    got = row_index(ids(joins.account_operations(ops, watch)))
    assert got == [1, 2, 3, 4, 5, 6, 7, 8]


def test_pattern_treats_backslash_literally(spark):
    df = spark.createDataFrame([("a\\b",), ("ab",), ("A\\B",)], "voter string")
    assert [r[0] for r in relational.filter_pattern(df, "voter", "a\\%").collect()] == ["a\\b"]
    assert sorted(r[0] for r in relational.filter_pattern(df, "voter", "a\\_", ignore_case=True).collect()) == ["A\\B", "a\\b"]
    assert [r[0] for r in relational.filter_pattern(df, "voter", "a_").collect()] == ["ab"]


def test_publish_table_functions_job_makes_them_callable(spark, data_dir):
    from ledgerlens.plans import jobs

    assert jobs.publish_table_functions(spark, f"{data_dir}/sf0.001").columns
    found = spark.sql("SELECT * FROM rulesets_by_delegator_at_moment(delegator => 'nobody', moment => 80000000)")
    assert found.count() == 0

"""The physical plans have the shape the operators are designed for."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return f"{data_dir}/sf0.001"


READ_JOBS = [
    "count_rows", "operations_per_day", "operations_per_day_by_type", "delegators", "voters", "delegators_voters",
    "stats", "top_delegators", "accounts_both_roles", "daily_active_accounts", "rejection_rate_by_delegator",
    "duplicate_operations_audit", "payload_accepted_flags", "last_confirmation", "rulesets", "ruleset_history",
    "all_rulesets_at_moment", "rulesets_for_pair_at_moment", "rulesets_for_voter_at_moment",
    "rulesets_by_delegator_at_moment", "ruleset_versions", "current_empty_rulesets", "pair_version_counts",
    "rulesets_at_day_ends", "asof_join_rulesets", "voteorders_without_rules", "account_operations",
    "select_columns", "filter_eq", "filter_lt", "filter_gt", "filter_lte", "filter_and", "filter_neq_gte",
    "filter_in", "filter_pattern", "filter_null", "filter_or_not", "order_by", "paginate", "top_rows",
    "recent_operations", "scan_operations_until", "upsert_properties", "get_property", "typed_properties",
    "lag_timeline", "buffering_episodes", "health_volume", "health_rejections", "health_confirmations",
    "health_lag", "health_freshness", "health_sources", "health_head_distance", "health_report",
    "health_daily_history", "merge_block_feeds", "extract_operations", "audit_blocks", "block_gap_report",
    "block_lag", "feed_disagreement", "late_blocks", "quarantine_report", "log_constraint_violations",
    "rulesets_changed_between", "rejection_rate_by_voter", "stale_permissions",
]


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_and_no_cartesian(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_point_in_time_pushes_cut_and_limits_before_shuffle(spark, folder):
    plan = plan_of(jobs.rulesets_by_delegator_at_moment(spark, folder))
    assert "EqualTo(operation_type,set_rules)" in plan
    assert "EqualTo(delegator,halbrisator-york)" in plan
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "LessThanOrEqual(moment" in pushed
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summaries_skip_the_payload_column(spark, folder):
    plan = plan_of(jobs.delegators(spark, folder))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "json_str" not in read_schema


def test_asof_join_has_no_nested_loop(spark, folder):
    for name in ("asof_join_rulesets", "voteorders_without_rules", "account_operations", "rulesets_at_day_ends"):
        assert "NestedLoopJoin" not in plan_of(getattr(jobs, name)(spark, folder))


def test_scan_until_reaches_parquet(spark, folder):
    plan = plan_of(jobs.scan_operations_until(spark, folder))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "block_num" in pushed and "moment" in pushed


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_block_plans_shuffle_little(spark, data_dir):
    from ledgerlens.operators.blocks import feed_disagreement
    from ledgerlens.sources import blocks as block_sources
    from ledgerlens.sources import tables

    landed = tables.read_chain_blocks(spark, f"{data_dir}/sf0.001/chain_blocks.parquet")
    assert exchanges(feed_disagreement(landed)) == 1
    ops = tables.read_operations(spark, f"{data_dir}/sf0.001/operations.parquet")
    assert exchanges(ops.repartitionByRange("moment", "id").dropDuplicates(["moment", "id"])) == 1
    merged = block_sources.merged_protocol_operations(landed)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in merged.splitlines() if "Exchange" in line]
    assert shuffled and not any("transactions" in line for line in shuffled)

"""Randomized checks of the range-split algorithms against brute force.

Each generated log is tiny; bucket widths of 1 and 3 force every key's
history across many ranges, so the cross-range carries are exercised.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import blocks as block_ops
from ledgerlens.operators import joins, properties, rules
from ledgerlens.operators.timeline import index_in_order, number_newest_first
from ledgerlens.schema import OPERATIONS_SCHEMA, PROPERTIES_LOG_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

op_strategy = st.tuples(
    st.integers(0, 12),  # block
    st.integers(0, 2),  # transaction
    st.integers(0, 1),  # operation
    st.sampled_from(["a", "b"]),
    st.sampled_from(["x", "y"]),
    st.sampled_from(["set_rules", "send_voteorder"]),
    st.booleans(),  # store twice
)


def build(spark, specs):
    rows, seen = [], set()
    for block, tx, op, d, v, kind, twice in specs:
        key = (block, tx, op)
        if key in seen:
            continue
        seen.add(key)
        row = (
            block * 100_000_000 + tx * 10_000 + op,
            block,
            tx,
            "t" * 40,
            dt.datetime(2024, 1, 1) + dt.timedelta(hours=block),
            Decimal(block) + Decimal(tx) / Decimal(10000),
            v,
            d,
            kind,
            '{"rulesets":[]}' if kind == "set_rules" else '{"permlink":"p"}',
        )
        rows.extend([row, row] if twice else [row])
    return rows, spark.createDataFrame(rows, OPERATIONS_SCHEMA)


@SETTINGS
@given(st.lists(op_strategy, max_size=25), st.sampled_from([1, 3, 1000]), st.sampled_from([2, 5, 2_000_000]))
def test_asof_matches_brute_force(spark, specs, width, target):
    rows, ops = build(spark, specs)
    versions = [r for r in rows if r[8] == "set_rules"]
    expected = []
    for p in (r for r in rows if r[8] == "send_voteorder"):
        cands = [v for v in versions if (v[7], v[6]) == (p[7], p[6]) and v[5] <= p[5]]
        best = max(cands, key=lambda v: (v[5], v[0]), default=None)
        expected.append((p[0], best[0] if best else None))
    got = [(r["id"], r["ruleset_id"]) for r in joins.voteorder_rules(ops, width=width, target_rows=target).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@SETTINGS
@given(st.lists(op_strategy, max_size=25), st.sampled_from([1, 3, 1000]), st.sampled_from([2, 5, 2_000_000]))
def test_version_numbers_match_brute_force(spark, specs, width, target):
    rows, ops = build(spark, specs)
    versions = ops.where("operation_type = 'set_rules'")
    got = sorted((r["delegator"], r["voter"], r["id"], r["n"]) for r in number_newest_first(versions, ["delegator", "voter"], width=width, target_rows=target).collect())
    expected = []
    for pair in {(r[7], r[6]) for r in rows if r[8] == "set_rules"}:
        hist = sorted((r for r in rows if r[8] == "set_rules" and (r[7], r[6]) == pair), key=lambda r: (r[5], r[0]), reverse=True)
        expected.extend((pair[0], pair[1], r[0], n) for n, r in enumerate(hist, start=1))
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(op_strategy, max_size=25), st.integers(0, 13))
def test_views_agree_with_each_other(spark, specs, cut):
    rows, ops = build(spark, specs)
    def ids(df):
        return sorted(r["id"] for r in df.collect())
    everything = rules.all_rulesets_at_moment(ops, cut)
    assert ids(rules.all_rulesets_at_moment(ops, 999999999999)) == ids(rules.rulesets(ops))
    assert ids(rules.rulesets_by_delegator_at_moment(ops, "a", cut)) == ids(everything.where("delegator = 'a'"))
    assert ids(rules.rulesets_for_voter_at_moment(ops, "x", cut)) == ids(everything.where("voter = 'x'"))
    assert ids(rules.rulesets_for_pair_at_moment(ops, "a", "x", cut)) == ids(everything.where("delegator = 'a' and voter = 'x'"))


@SETTINGS
@given(st.sets(st.integers(0, 60), min_size=1, max_size=30), st.sampled_from([1, 4, 1000]))
def test_gap_report_matches_brute_force(spark, present, width):
    df = spark.createDataFrame([(n,) for n in present], "block_num int")
    lo, hi = min(present), max(present)
    runs, start = [], None
    for n in range(lo, hi + 1):
        if n not in present and start is None:
            start = n
        if n in present and start is not None:
            runs.append((start, n - 1, n - start))
            start = None
    got = sorted(tuple(r) for r in block_ops.block_gap_report(df, width).collect())
    assert got == runs


@SETTINGS
@given(st.sets(st.integers(0, 40), min_size=1, max_size=25), st.integers(0, 40))
def test_cursor_matches_brute_force(spark, present, start):
    df = spark.createDataFrame([(n,) for n in present], "block_num int")
    expected = None
    if start in present:
        expected = start
        while expected + 1 in present:
            expected += 1
    assert block_ops.gap_free_cursor(df, start).first()[0] == expected


@SETTINGS
@given(st.lists(st.sampled_from(["true", "false", None, "x"]), max_size=20), st.sampled_from([1, 3, 1000]))
def test_buffering_runs_match_brute_force(spark, values, width):
    rows = [(i * 2 + 1, "buffering", v, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, PROPERTIES_LOG_SCHEMA)
    runs, current = [], []
    for seq, _, v, _ in rows:
        if v == "true":
            current.append(seq)
        elif current:
            runs.append((current[0], current[-1], len(current)))
            current = []
    if current:
        runs.append((current[0], current[-1], len(current)))
    got = sorted((r["start_seq"], r["end_seq"], r["readings"]) for r in properties.buffering_episodes(log, width).collect())
    assert got == runs
    positions = sorted((r["seq"], r["idx"]) for r in index_in_order(log, "seq", "idx", width).collect())
    assert positions == [(seq, i) for i, (seq, *_rest) in enumerate(rows)]


def test_hot_keys_get_narrower_ranges(spark):
    from ledgerlens.operators.timeline import with_ranges

    # One hot key with 200 rows over moments 0..199, one cold key with 2 rows.
    rows = [("hot", Decimal(i)) for i in range(200)] + [("cold", Decimal(0)), ("cold", Decimal(150))]
    df = spark.createDataFrame(rows, "k string, moment decimal(14,4)")
    ranged = with_ranges(df, ["k"], width=1000, target_rows=20, hot_share=0.5)
    from pyspark.sql import functions as F

    counted = ranged.groupBy("k").agg(F.count_distinct("_bucket").alias("n"))
    buckets = {r["k"]: r["n"] for r in counted.collect()}
    assert buckets["cold"] == 1
    assert 8 <= buckets["hot"] <= 12


def test_numbering_keeps_null_keys(spark):
    rows = [(None, Decimal(1), 1), (None, Decimal(2), 2), ("k", Decimal(1), 3)]
    df = spark.createDataFrame(rows, "k string, moment decimal(14,4), id bigint")
    got = sorted((r["id"], r["n"]) for r in number_newest_first(df, ["k"], width=1).collect())
    assert got == [(1, 2), (2, 1), (3, 1)]


day_op = st.tuples(
    st.integers(0, 12),  # block
    st.integers(0, 2),  # transaction
    st.sampled_from(["a", "b"]),
    st.sampled_from(["x", "y"]),
    st.sampled_from(["set_rules", "send_voteorder"]),
    st.integers(0, 5 * 24),  # hour of the block time, not ordered with the block
)


@SETTINGS
@given(st.lists(day_op, min_size=1, max_size=20))
def test_day_end_rules_match_brute_force(spark, specs):
    rows, seen = [], set()
    for block, tx, d, v, kind, hour in specs:
        if (block, tx) in seen:
            continue
        seen.add((block, tx))
        payload = '{"rulesets":[]}' if (block + tx) % 2 else '{"rulesets":["r"]}'
        rows.append((
            block * 100_000_000 + tx * 10_000, block, tx, "t" * 40,
            dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour),
            Decimal(block) + Decimal(tx) / Decimal(10000), v, d, kind, payload,
        ))
    ops = spark.createDataFrame(rows, OPERATIONS_SCHEMA)
    first = min(r[4].date() for r in rows)
    last = max(r[4].date() for r in rows)
    expected = []
    day = first
    while day <= last:
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        cut = max((r[5] for r in rows if r[4] < midnight), default=None)
        if cut is not None:
            for pair in {(r[7], r[6]) for r in rows if r[8] == "set_rules"}:
                cands = [r for r in rows if r[8] == "set_rules" and (r[7], r[6]) == pair and r[5] <= cut]
                if cands:
                    best = max(cands, key=lambda r: (r[5], r[0]))
                    expected.append((day, pair[0], pair[1], best[0], best[9] == '{"rulesets":[]}'))
        day += dt.timedelta(days=1)
    got = [(r["day"], r["delegator"], r["voter"], r["id"], r["empty"]) for r in rules.rulesets_at_day_ends(ops).collect()]
    assert sorted(got) == sorted(expected)


def test_hot_pair_is_spread_over_bounded_ranges(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.timeline import with_ranges

    # A made-up log where one pair holds 9,000 of 10,000 rows.
    hot = spark.range(9000).select(F.lit("hot").alias("d"), F.lit("v").alias("v"), (F.col("id") * 3).cast("decimal(14,4)").alias("moment"))
    cold = spark.range(1000).select(
        F.concat(F.lit("c"), (F.col("id") % 50).cast("string")).alias("d"), F.lit("v").alias("v"), (F.col("id") * 7).cast("decimal(14,4)").alias("moment")
    )
    ranged = with_ranges(hot.unionByName(cold), ["d", "v"], width=1_000_000, target_rows=500)
    sizes = ranged.groupBy("d", "v", "_bucket").count()
    hot_sizes = [r["count"] for r in sizes.where("d = 'hot'").collect()]
    assert len(hot_sizes) >= 15 and max(hot_sizes) <= 1000
    assert sizes.where("d != 'hot'").agg(F.max("count")).first()[0] == 20

"""Boundary cases of the checks and of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import encode_moment, leading_integer, payload_accepted
from ledgerlens.operators import blocks, health, properties
from tests.builders import op_row, props_log
from ledgerlens.schema import OPERATIONS_SCHEMA

# Logs, payloads and property values below are made up for the tests.
NOW = dt.datetime(2024, 1, 5)


def check(df, name):
    row = [r for r in df.collect() if r["check"] == name]
    assert len(row) == 1
    return row[0]


def log(spark, rows):
    return spark.createDataFrame(rows, OPERATIONS_SCHEMA)


def confirms(n_accepted, n_rejected, n_orders=0):
    rows, b = [], 200
    for i in range(n_accepted):
        rows.append(op_row(b + i, 0, 0, "2024-01-04 12:00:00", "d", "v", "confirm_vote", '{"accepted":true}'))
    for i in range(n_rejected):
        rows.append(op_row(b + 100 + i, 0, 0, "2024-01-04 12:00:00", "d", "v", "confirm_vote", '{"accepted":false}'))
    for i in range(n_orders):
        rows.append(op_row(b + 200 + i, 0, 0, "2024-01-04 12:00:00", "d", "v", "send_voteorder", '{"permlink":"p"}'))
    return rows


@pytest.mark.parametrize("n,passed", [(4, True), (3, False)])
def test_volume(spark, n, passed):
    assert check(health.activity_checks(log(spark, confirms(n, 0)), NOW), "volume")["passed"] is passed


@pytest.mark.parametrize("acc,rej,orders,passed", [(2, 2, 0, True), (1, 3, 0, False), (0, 0, 4, True)])
def test_rejections(spark, acc, rej, orders, passed):
    assert check(health.activity_checks(log(spark, confirms(acc, rej, orders)), NOW), "rejections")["passed"] is passed


def test_empty_window_fails_activity_checks(spark):
    out = {r["check"]: r["passed"] for r in health.activity_checks(log(spark, []), NOW).collect()}
    assert out == {"volume": False, "rejections": False, "confirmations": False}


@pytest.mark.parametrize("acc,orders,passed", [(3, 5, True), (2, 5, False)])
def test_confirmations(spark, acc, orders, passed):
    assert check(health.activity_checks(log(spark, confirms(acc, 0, orders)), NOW), "confirmations")["passed"] is passed


def current(spark, pairs):
    return properties.upsert_properties(props_log(spark, pairs))


@pytest.mark.parametrize("lag,passed", [("19", True), ("20", False), (" 7s", True), ("x", False), (None, False)])
def test_lag(spark, lag, passed):
    row = check(health.health_lag(current(spark, [("lag", lag)])), "lag")
    assert row["passed"] is passed


def test_lag_missing_key_fails(spark):
    row = check(health.health_lag(current(spark, [("other", "1")])), "lag")
    assert row["passed"] is False and row["observed"] is None


@pytest.mark.parametrize("written,passed", [("2024-01-04T23:55:00.001Z", True), ("2024-01-04T23:55:00.000Z", False)])
def test_freshness(spark, written, passed):
    row = check(health.health_freshness(current(spark, [("lag_update_time", written)]), NOW), "freshness")
    assert row["passed"] is passed


@pytest.mark.parametrize("value,passed", [('["a","b"]', True), ('["a"]', False), ("{}", False), ("oops", False)])
def test_sources(spark, value, passed):
    assert check(health.health_sources(current(spark, [("block_sources", value)])), "sources")["passed"] is passed


@pytest.mark.parametrize("cursor,passed", [("92", True), ("91", False), ("none", False)])
def test_head_distance(spark, cursor, passed):
    landed = spark.createDataFrame([(110,)], "block_num int")
    row = check(health.health_head_distance(current(spark, [("last_processed_block", cursor)]), landed), "head_distance")
    assert row["passed"] is passed


@pytest.mark.parametrize(
    "payload,accepted",
    [
        ('{"accepted":true}', True),
        ('{"accepted":1}', True),
        ('{"accepted":"false"}', True),
        ('{"accepted":[]}', True),
        ('{"accepted":false}', False),
        ('{"accepted":0}', False),
        ('{"accepted":-0.0}', False),
        ('{"accepted":""}', False),
        ('{"accepted":null}', False),
        ("{}", False),
        ('{"accepted":', False),
        ("[1]", False),
    ],
)
def test_payload_truthiness(spark, payload, accepted):
    df = spark.createDataFrame([(payload,)], "json_str string")
    assert df.select(payload_accepted("json_str")).first()[0] is accepted


@pytest.mark.parametrize(
    "seconds,lag,buffering",
    [(-5, 0, False), (2.999, 0, False), (3, 3, False), (200.999, 200, False), (201, 201, True)],
)
def test_block_lag(spark, seconds, lag, buffering):
    now = dt.datetime(2024, 1, 5)
    when = (now - dt.timedelta(seconds=seconds)).isoformat(timespec="microseconds")
    landed = spark.createDataFrame([(50, "feed-a", now, when)], "block_num int, feed string, landed_at timestamp, timestamp string")
    row = blocks.block_lag(landed, now).first()
    assert (row["lag"], row["buffering"]) == (lag, buffering)


def test_moment_encoding_pads_transaction(spark):
    df = spark.createDataFrame([(23029285, 38), (100, 2), (100, 10)], "b int, t int")
    got = [str(r[0]) for r in df.select(encode_moment("b", "t")).collect()]
    assert got == ["23029285.0038", "100.0002", "100.0010"]


def test_leading_integer(spark):
    df = spark.createDataFrame([(" 12s",), ("x1",), ("",), (None,), ("99999999999999999999999",)], "v string")
    assert [r[0] for r in df.select(leading_integer("v")).collect()] == [12, None, None, None, None]


def test_typed_properties_nulls(spark):
    state = properties.typed_properties(current(spark, [("lag", ""), ("buffering", "maybe"), ("block_sources", '["a"]')])).first()
    assert state["lag"] is None and state["buffering"] is None and state["block_sources"] == ["a"]
    assert state["last_processed_block"] is None


def test_upsert_keeps_null_last_write(spark):
    log_ = props_log(spark, [("k", "1"), ("k", None), ("j", None)])
    got = {r["key"]: (r["value"], r["seq"]) for r in properties.upsert_properties(log_).collect()}
    assert got == {"k": (None, 2), "j": (None, 3)}


def test_buffering_episodes_and_lag_timeline(spark):
    pairs = [("buffering", "true"), ("lag", "300"), ("buffering", "true"), ("buffering", None), ("buffering", "true"), ("lag", "5"), ("buffering", "false")]
    log_ = props_log(spark, pairs)
    eps = [(r["start_seq"], r["end_seq"], r["readings"]) for r in properties.buffering_episodes(log_, width=2).orderBy("start_seq").collect()]
    assert eps == [(1, 3, 2), (5, 5, 1)]
    timeline = [(r["seq"], r["lag"], r["buffering"]) for r in properties.lag_timeline(log_, width=2).orderBy("seq").collect()]
    assert timeline == [(2, 300, True), (6, 5, True)]


def test_capped_window_sees_only_newest_rows(spark):
    # Ten confirmations in the window; a cap of 4 keeps only the newest four.
    rows = confirms(6, 4)
    capped = {r["check"]: r["observed"] for r in health.activity_checks(log(spark, rows), NOW, max_rows=4).collect()}
    whole = {r["check"]: r["observed"] for r in health.activity_checks(log(spark, rows), NOW).collect()}
    assert whole["volume"] == 10 and capped["volume"] == 4
    # The rejections sit in the newest blocks, so the capped window holds all four.
    assert capped["rejections"] == 4 and whole["rejections"] == 4


@pytest.mark.parametrize("rest", [" x", "}", "] x", '{"accepted":true}', ",1"])
def test_json_with_trailing_text_is_broken(spark, rest):
    from ledgerlens.functions.columns import parse_json, payload_accepted
    from ledgerlens.operators.properties import json_string_array

    df = spark.createDataFrame([('{"accepted":true}', '["a"]'), ('{"accepted":true}' + rest, '["a"]' + rest)], "j string, a string")
    got = df.select(payload_accepted("j"), parse_json("j").isNotNull(), json_string_array(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(True, True, ["a"]), (False, False, None)]


def test_instants_need_date_time_and_zone(spark):
    from ledgerlens.functions.columns import parse_instant

    texts = ["2024-01-04T23:59:00.000Z", "2024-01-04T23:59:00Z", "2024-01-05T00:59:00+01:00", "12:30", "2024", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t").cast("long"))
    assert [r[0] for r in df.collect()] == [1704412740] * 3 + [None] * 4


@pytest.mark.parametrize("name", ["filter_eq", "filter_lt", "filter_gt", "filter_lte", "filter_neq", "filter_gte"])
@pytest.mark.parametrize("value", [70000, -70000, 2**40, 2**70, 3])
def test_small_integer_columns_compare_with_any_number(spark, name, value):
    import operator

    from ledgerlens.operators.relational import comparison

    compare = {"eq": operator.eq, "lt": operator.lt, "gt": operator.gt, "lte": operator.le, "neq": operator.ne, "gte": operator.ge}
    kind = name.removeprefix("filter_")
    df = spark.createDataFrame([(n,) for n in (-5, 3, 9)], "n short")
    got = [r.n for r in df.where(comparison(df, "n", kind, value)).collect()]
    assert got == [n for n in (-5, 3, 9) if compare[kind](n, value)]

"""Ingestion of hand-built blocks: merge, positions, classification, quarantine, cursor, streams."""

from __future__ import annotations

import datetime as dt
import pytest
from ledgerlens.schema import CHAIN_BLOCKS_SCHEMA
from tests.conftest import rows_of
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators import blocks as block_ops
from ledgerlens.plans import ingest
from ledgerlens.schema import OPERATIONS_SCHEMA
from ledgerlens.sources.blocks import extract_operations, merge_block_feeds
from ledgerlens.streaming import ingest as stream_ingest
from tests.builders import block, blocks_df, custom_json, op_row, props_log

# Every account name, block and payload below is made up for the test.
RULES = {"rulesets": []}
ORDER = {"permlink": "p", "weight": 100}
CONFIRM = {"order_ref": "x", "accepted": True}
VOTE = ("vote", "", '{"voter":"x"}', [], [])


def landed(spark):
    rows = [
        block(100, "feed-b", "2024-01-01 00:00:05", [[custom_json("ann", "bob", RULES)], [custom_json("ann", "bob", ORDER)]]),
        block(100, "feed-a", "2024-01-01 00:00:06", [[custom_json("ann", "bob", RULES)]]),
        block(
            101,
            "feed-a",
            "2024-01-01 00:00:09",
            [
                [VOTE, custom_json("ann", "cyd", ORDER)],
                [custom_json("", "", '{"delegator":"ann","voter":')],
                [custom_json("a" * 17, "bob", CONFIRM)],
                [custom_json("ann", "bob", {"hello": 1})],
                [custom_json("ann", "bob", RULES, protocol="Delegation")],
                [custom_json("ann", "bob", '{"delegator":5,"voter":"bob","command":{}}')],
            ],
            when="2024-01-01T00:00:03",
        ),
        block(103, "feed-a", "2024-01-01 00:00:15", [[custom_json("dan", "eve", CONFIRM)]], when="2024-01-01T00:00:09"),
        block(104, "feed-b", "2024-01-01 00:00:16", [], when="2024-01-01T00:00:12"),
        block(105, "feed-b", "2024-01-01 00:00:19", [[custom_json("dan", "eve", ORDER)]], when=None),
    ]
    return blocks_df(spark, rows)


def test_merge_prefers_feed_a(spark):
    merged = {r["block_num"]: r["feed"] for r in merge_block_feeds(landed(spark)).collect()}
    assert merged == {100: "feed-a", 101: "feed-a", 103: "feed-a", 104: "feed-b", 105: "feed-b"}


def test_extract_keeps_positions_of_foreign_operations(spark):
    got = {(r["block_num"], r["transaction_num"], r["operation_num"]) for r in extract_operations(landed(spark)).collect()}
    assert (101, 0, 1) in got
    assert (101, 1, 0) not in got
    assert (101, 4, 0) not in got
    assert (100, 1, 0) not in got


def test_quarantine_reasons(spark):
    got = {(r["block_num"], r["transaction_num"]): r["reason"] for r in ingest.quarantine_report(landed(spark)).collect()}
    assert got == {
        (101, 1): "bad_json",
        (101, 2): "account_length",
        (101, 3): "unrecognized",
        (101, 5): "bad_json",
        (105, 0): "bad_time",
    }


def test_ingest_skips_stored_ids_and_types_rows(spark):
    stored = spark.createDataFrame(
        [op_row(100, 0, 0, "2024-01-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')], OPERATIONS_SCHEMA
    )
    rows = {r["id"]: r for r in ingest.plan_ingest(landed(spark), stored).rows.collect()}
    assert sorted(rows) == [101_0000_0001, 103_0000_0000]
    order = rows[101_0000_0001]
    assert (order["operation_type"], str(order["moment"]), order["delegator"], order["voter"]) == (
        "send_voteorder",
        "101.0000",
        "ann",
        "cyd",
    )
    assert rows[103_0000_0000]["operation_type"] == "confirm_vote"


def test_cursor_stops_at_first_gap(spark):
    blocks = landed(spark)
    props = props_log(spark, [("last_processed_block", "99")])
    assert ingest.cursor_after(blocks, props).first()[0] == 101
    assert block_ops.gap_free_cursor(blocks, 103).first()[0] == 105
    assert block_ops.gap_free_cursor(blocks, 102).first()[0] is None


def test_gap_report_across_ranges(spark):
    blocks = spark.createDataFrame([(n,) for n in [1, 2, 5, 6, 9, 20, 21, 22, 40]], "block_num int")
    for width in (1, 3, 1_000_000):
        got = sorted(tuple(r) for r in block_ops.block_gap_report(blocks, width).collect())
        assert got == [(3, 4, 2), (7, 8, 2), (10, 19, 10), (23, 39, 17)]


def _land(spark, df, folder, name):
    staging = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    import glob
    import shutil

    part = glob.glob(f"{staging}/*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_stream_equals_batch_across_restart_and_replay(spark):
    blocks = landed(spark)
    stored_dir = tempfile.mkdtemp(prefix="stored-")
    stored = spark.createDataFrame(
        [op_row(100, 0, 0, "2024-01-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')], OPERATIONS_SCHEMA
    )
    stored.write.mode("overwrite").parquet(f"{stored_dir}/log")
    expected = sorted(r["id"] for r in ingest.plan_ingest(blocks, stored).rows.collect())

    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    import os

    os.makedirs(landing)
    first = blocks.where("block_num <= 101 and feed = 'feed-a'")
    second = blocks.where("block_num > 101")
    replay = blocks.where("block_num = 101")
    rounds = [[("a", first)], [("b", second), ("c", replay)]]
    for i, batch in enumerate(rounds):
        for name, df in batch:
            _land(spark, df, landing, name)
        stream = stream_ingest.landed_blocks_stream(spark, landing, max_files_per_trigger=1)
        query = stream_ingest.start_ingest_stream(
            stream,
            f"{root}/log",
            f"{root}/checkpoint",
            f"{root}/quarantine",
            stored_paths=[f"{stored_dir}/log"],
            properties_path=f"{root}/props",
            start_block=100 if i == 0 else 104,
        )
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(r["id"] for r in stream_ingest.read_log(spark, f"{root}/log").collect())
    assert got == expected
    cursor = spark.read.parquet(f"{root}/props").where("key = 'last_processed_block'").agg(F.max("seq")).first()[0]
    assert cursor is not None


def test_validate_operations_reports_every_reason(spark):
    good = op_row(100, 2, 0, "2024-01-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')
    long_name = op_row(100, 3, 0, "2024-01-01 00:00:00", "a" * 17, "bob", "set_rules", "{}")
    bad_type = op_row(100, 4, 0, "2024-01-01 00:00:00", "ann", "bob", "vote", "{}")
    wrong_moment = good[:5] + (good[5] + 1,) + good[6:]
    wrong_id = (good[0] + 10_000,) + good[1:]
    rows = spark.createDataFrame([good, long_name, bad_type, wrong_moment, wrong_id], OPERATIONS_SCHEMA)
    valid, rejected = ingest.validate_operations(rows)
    assert [r["id"] for r in valid.collect()] == [good[0]]
    reasons = sorted(tuple(r["reasons"]) for r in rejected.collect())
    assert reasons == [("account_length",), ("id_mismatch",), ("moment_mismatch",), ("operation_type",)]


def test_drop_unrecognized_splits(spark):
    from ledgerlens.sources.blocks import protocol_operations

    classified = ingest.classify_operations(protocol_operations(merge_block_feeds(landed(spark))))
    kept, dropped = ingest.drop_unrecognized(classified)
    assert kept.count() + dropped.count() == classified.count()
    assert dropped.where("reason = 'unrecognized'").count() == 1


def test_union_feeds_stamps_feed_names(spark):
    from ledgerlens.sources.blocks import union_feeds

    blocks = landed(spark).drop("feed")
    stacked = union_feeds({"feed-a": blocks.where("block_num = 100"), "feed-c": blocks.where("block_num = 103")})
    assert sorted((r["block_num"], r["feed"]) for r in stacked.select("block_num", "feed").collect()) == [
        (100, "feed-a"),
        (100, "feed-a"),
        (103, "feed-c"),
    ]


@pytest.mark.parametrize("order", [["feed-b", "feed-a"], ["feed-a", "feed-b"]])
def test_differing_copies_landing_apart_equal_batch_ingestion(spark, order, tmp_path):
    """Made-up copies of one block with different operations, delivered in separate micro-batches."""
    rules = '{"delegator":"ann","voter":"%s","command":{"rulesets":[]}}'

    def copy(feed, when, jsons):
        operations = [("custom_json", "delegation", j, [], []) for j in jsons]
        return (7, feed, dt.datetime(2024, 1, 1, 0, 0, 9), "00000007", "00000006", when, "w", [(7, 7, "t" * 40, operations)])

    copies = {
        "feed-a": copy("feed-a", "2024-01-01T00:00:03", [rules % "one", rules % "two"]),
        "feed-b": copy("feed-b", None, [rules % "one", rules % "six", "broken"]),
    }
    blocks = spark.createDataFrame(list(copies.values()), CHAIN_BLOCKS_SCHEMA)
    expected = ingest.plan_ingest(blocks)
    landing = tmp_path / "landing"
    landing.mkdir()
    for _ in range(2):  # the second turn restarts the stream
        if order:
            for feed in order[:1]:
                _land(spark, spark.createDataFrame([copies[feed]], CHAIN_BLOCKS_SCHEMA), str(landing), feed)
            order = order[1:]
        query = stream_ingest.start_ingest_stream(
            stream_ingest.landed_blocks_stream(spark, str(landing)), f"{tmp_path}/log", f"{tmp_path}/checkpoint", f"{tmp_path}/refused"
        )
        query.awaitTermination()
        assert query.exception() is None
    assert rows_of(stream_ingest.read_log(spark, f"{tmp_path}/log").collect()) == rows_of(expected.rows.collect())
    refused = stream_ingest.read_quarantine(spark, f"{tmp_path}/refused", f"{tmp_path}/log")
    assert rows_of(refused.select(*expected.quarantine.columns).collect()) == rows_of(expected.quarantine.collect())

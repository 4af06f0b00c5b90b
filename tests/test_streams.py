"""Streams equal their batch views after restarts, repeated rows and late rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from ledgerlens.operators import rules, summaries
from ledgerlens.schema import OPERATIONS_SCHEMA
from ledgerlens.streaming import ingest as stream_ingest
from ledgerlens.streaming import views
from tests.builders import SMALL_LOG, op_row


def _land(spark, rows, folder, name):
    staging = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame(rows, OPERATIONS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    shutil.copy(glob.glob(f"{staging}/*.parquet")[0], f"{folder}/{name}.parquet")


def _run_rounds(spark, rounds, start):
    """Land each round's files, then run the stream started by ``start`` to completion."""
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    for i, files in enumerate(rounds):
        for j, rows in enumerate(files):
            _land(spark, rows, landing, f"r{i}-{j}")
        query = start(views.log_stream(spark, landing, max_files_per_trigger=1), root)
        query.awaitTermination()
        assert query.exception() is None
    return root


# The small log arrives in three rounds; the second repeats two rows and the
# third brings an old row late (the earliest rule change) plus a repeat.
ROUNDS = [
    [SMALL_LOG[1:4], SMALL_LOG[4:7]],
    [SMALL_LOG[7:9] + [SMALL_LOG[2]], [SMALL_LOG[9], SMALL_LOG[5]]],
    [[SMALL_LOG[10], SMALL_LOG[0]], [SMALL_LOG[3]]],
]


def test_dedup_stream_passes_each_operation_once(spark):
    root = _run_rounds(spark, ROUNDS, lambda s, r: views.start_dedup_stream(s, f"{r}/out", f"{r}/checkpoint"))
    got = sorted(r["id"] for r in stream_ingest.read_log(spark, f"{root}/out").collect())
    assert got == sorted(r[0] for r in SMALL_LOG)


def test_latest_state_stream_equals_batch_views(spark):
    root = _run_rounds(spark, ROUNDS, lambda s, r: views.start_latest_state_stream(s, f"{r}/state", f"{r}/checkpoint"))
    state = views.read_changelog(spark, f"{root}/state", views.LATEST_STATE_KEYS, views.LATEST_STATE_SCHEMA)
    got = sorted((r["kind"], r["delegator"], r["voter"], r["id"]) for r in state.collect())
    ops = spark.createDataFrame(SMALL_LOG, OPERATIONS_SCHEMA)
    expected = sorted(
        [("rules", r["delegator"], r["voter"], r["id"]) for r in rules.rulesets(ops).collect()]
        + [("confirmation", r["delegator"], "", r["id"]) for r in rules.last_confirmation(ops).collect()]
    )
    assert got == expected


def test_daily_counts_stream_counts_repeats_and_late_rows(spark):
    root = _run_rounds(spark, ROUNDS, lambda s, r: views.start_daily_counts_stream(s, f"{r}/counts", f"{r}/checkpoint"))
    counts = views.read_changelog(spark, f"{root}/counts", ["date"], views.DAILY_COUNTS_SCHEMA)
    got = sorted((r["date"], r["count"]) for r in counts.collect())
    stored = [row for files in ROUNDS for rows in files for row in rows]
    expected = sorted(
        (r["date"], r["count"]) for r in summaries.operations_per_day(spark.createDataFrame(stored, OPERATIONS_SCHEMA)).collect()
    )
    assert got == expected


def test_progress_stream_publishes_cursor_and_lag(spark):
    import datetime as dt

    from ledgerlens.functions.columns import timestamp_value
    from ledgerlens.operators import properties
    from ledgerlens.sources import tables
    from tests.builders import block, blocks_df

    # Made-up landed blocks: 100 and 101 land, 102 is missing, 150 lands late.
    rows = [
        block(100, "feed-a", "2024-01-01 00:00:05", [], when="2024-01-01T00:00:00"),
        block(101, "feed-b", "2024-01-01 00:00:08", [], when="2024-01-01T00:00:03"),
        block(150, "feed-a", "2024-01-01 00:03:00", [], when="2024-01-01T00:02:30"),
    ]
    root = tempfile.mkdtemp(prefix="progress-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    staging = tempfile.mkdtemp(prefix="land-")
    blocks_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(staging)
    shutil.copy(glob.glob(f"{staging}/*.parquet")[0], f"{landing}/blocks.parquet")
    clock = timestamp_value(dt.datetime(2024, 1, 1, 0, 5))
    query = stream_ingest.start_ingest_stream(
        stream_ingest.landed_blocks_stream(spark, landing),
        f"{root}/log",
        f"{root}/checkpoint",
        f"{root}/quarantine",
        start_block=100,
        properties_path=f"{root}/props",
        clock=clock,
    )
    query.awaitTermination()
    assert query.exception() is None
    state = properties.typed_properties(properties.upsert_properties(tables.read_properties_log(spark, f"{root}/props"))).first()
    assert state["last_processed_block"] == 101
    # Blocks 100 (300 s behind) and 150 (150 s behind) are sampled; 150 is written last.
    assert (state["lag"], state["buffering"]) == (150, False)
    current = properties.upsert_properties(tables.read_properties_log(spark, f"{root}/props"))
    written = {r["key"]: r["value"] for r in current.collect()}
    assert written["lag_update_time"] == "2024-01-01T00:05:00.000Z"
    assert written["lag_description"] == stream_ingest.LAG_DESCRIPTION


def test_ingest_stores_delivered_copies_in_one_file_per_block_range(spark, tmp_path):
    from tests.builders import block, blocks_df

    # Made-up landed blocks in five ranges of block numbers, read by tasks that hold blocks of all ranges.
    numbers = [100_000 * bucket + i for bucket in range(5) for i in range(40)]
    batch = blocks_df(spark, [block(n, "feed-a", "2024-01-01 00:00:05", [], when="2024-01-01T00:00:00") for n in numbers])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with tables of many large partitions
    try:
        stream_ingest.ingest_batch(batch, f"{tmp_path}/log", f"{tmp_path}/quarantine", [], None)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(f"{tmp_path}/log_copies").count() == len(numbers)
    assert len(glob.glob(f"{tmp_path}/log_copies/block_bucket=*/*.parquet")) == 5


def test_stream_session_keeps_caller_settings(spark):
    from ledgerlens import session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    isolated = session.stream_session(spark, state_partitions=3)
    assert isolated.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert isolated.sparkContext is spark.sparkContext


def test_streams_read_tables_stored_as_part_files(spark, data_dir, tmp_path):
    from ledgerlens.plans import jobs
    from tests.conftest import TABLES, rows_of

    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        jobs.stream_ingest,
        jobs.stream_dedup_replayed_blocks,
        jobs.stream_latest_state,
        jobs.stream_daily_counts,
        jobs.stream_progress_cursor,
    ):
        single = rows_of(job(spark, f"{data_dir}/sf0.001").collect())
        assert single and rows_of(job(spark, str(tmp_path)).collect()) == single, job.__name__


def _linked(block, tx, when, op_type, payload="{}", pair=("ann", "bob"), op=0):
    from tests.builders import op_row

    return op_row(block, tx, op, when, *pair, op_type, payload)


def _answer(block, when, order, pair=("ann", "bob")):
    return _linked(block, 0, when, "confirm_vote", f'{{"order_ref":"{order[3]}"}}', pair)


def test_overdue_orders_raise_and_withdraw_alerts(spark):
    """Made-up orders and answers arriving late, out of order, twice and across restarts."""
    from ledgerlens.streaming import overdue

    order = [_linked(100 + i, 0, f"2024-01-01 23:5{i}:00", "send_voteorder", f'{{"permlink":"p{i}"}}') for i in range(6)]
    noon = _linked(900, 0, "2024-01-02 12:00:00", "set_rules")
    rounds = [
        # Order 0 is answered, 1 not, 2 only after eleven minutes; the clock then passes midnight.
        [[order[0], order[1], order[2]], [_answer(110, "2024-01-01 23:55:00", order[0])]],
        [[_answer(300, "2024-01-02 00:03:01", order[2]), order[1]], [order[1], noon]],
        # Answers sent in time arrive late, before (3) and after (1) their order; order 4 is answered by another pair.
        [[_answer(111, "2024-01-01 23:59:00", order[3]), _answer(112, "2024-01-02 00:01:00", order[1])]],
        [[order[3], order[4]], [_answer(113, "2024-01-01 23:58:00", order[4], ("ann", "eve")), order[5]]],
    ]
    standing = []

    def start(stream, root):
        if os.path.exists(f"{root}/watch"):
            standing.append({r["id"] for r in overdue.read_alerts(spark, f"{root}/watch").collect()})
        return overdue.start_overdue_stream(stream, f"{root}/watch", f"{root}/checkpoint")

    root = _run_rounds(spark, rounds, start)
    standing.append({r["id"] for r in overdue.read_alerts(spark, f"{root}/watch").collect()})
    ids = [o[0] for o in order]
    assert standing == [set(), {ids[1], ids[2]}, {ids[2]}, {ids[2], ids[4], ids[5]}]
    changes = [(r["id"], r["raised"]) for r in spark.read.parquet(f"{root}/watch/alerts").collect()]
    assert len(changes) == len(set(changes)) == 5


def test_overdue_batch_that_runs_again_raises_nothing_twice(spark, tmp_path):
    from ledgerlens.streaming import overdue

    rows = [_linked(100, 0, "2024-01-01 10:00:00", "send_voteorder"), _linked(900, 0, "2024-01-01 12:00:00", "set_rules")]
    batch = spark.createDataFrame(rows, OPERATIONS_SCHEMA)
    for batch_id in (0, 0, 1):
        overdue.watch_batch(batch, batch_id, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 1
    assert overdue.read_alerts(spark, str(tmp_path)).count() == 1


def test_overdue_stream_stores_few_files_for_many_days(spark, tmp_path):
    from ledgerlens.streaming import overdue

    days, orders = 12, 40
    rows = [
        _linked(1000 * d + i, 0, f"2024-01-{d + 1:02} 10:00:00", "send_voteorder") for d in range(days) for i in range(orders)
    ]
    batch = spark.createDataFrame(rows, OPERATIONS_SCHEMA).repartition(8)
    overdue.watch_batch(batch, 0, str(tmp_path))
    # Orders of the last day are still open.
    assert overdue.read_alerts(spark, str(tmp_path)).count() == (days - 1) * orders
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table in ("entries", "alerts"):
        assert len(glob.glob(f"{tmp_path}/{table}/day=*/*.parquet")) < days + tasks


def test_an_old_block_beside_new_ones_leaves_the_ranges_between_unread(spark, tmp_path):
    old, between, new = (
        op_row(n, 0, 0, "2024-01-01 00:00:00", "ann", "bob", "set_rules", "{}") for n in (100, 300_000, 900_000)
    )
    out = f"{tmp_path}/out"
    views.dedup_batch(spark.createDataFrame([old, between], OPERATIONS_SCHEMA), out)
    # A damaged range shows whether it is read.
    for file in glob.glob(f"{out}/*/block_bucket=3/*"):
        os.remove(file)
    for crc in glob.glob(f"{out}/*/block_bucket=3/.*.crc"):
        os.remove(crc)
    with open(f"{glob.glob(f'{out}/*/block_bucket=3')[0]}/part-0.parquet", "wb") as damaged:
        damaged.write(b"damaged")
    views.dedup_batch(spark.createDataFrame([old, new, new], OPERATIONS_SCHEMA), out)
    stored = spark.read.schema(OPERATIONS_SCHEMA).parquet(out).where("block_bucket <> 3")
    assert sorted(r["id"] for r in stored.collect()) == [old[0], new[0]]

"""Summaries that follow a streamed log, and running counts of active accounts (rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens import session
from ledgerlens.operators import summaries
from ledgerlens.schema import OPERATIONS_SCHEMA
from ledgerlens.streaming import summaries as live
from ledgerlens.streaming.views import log_stream
from tests.builders import SMALL_LOG, op_row
from tests.conftest import rows_of


def test_summaries_equal_the_batch_views_after_every_restart(spark, tmp_path):
    landing, path = f"{tmp_path}/log", f"{tmp_path}/pairs"
    assert live.read_summaries(spark, path).count() == 0
    # Late rows, a stored repeat in one file and another in a later one.
    parts = [SMALL_LOG[6:], SMALL_LOG[:4] + SMALL_LOG[2:3], SMALL_LOG[4:6] + SMALL_LOG[:1]]
    for i in range(len(parts)):
        spark.createDataFrame(parts[i], OPERATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = log_stream(session.stream_session(spark, 2), landing)
        live.start_summaries_stream(stream, path, f"{tmp_path}/checkpoint").awaitTermination()
        ops = spark.createDataFrame(sum(parts[: i + 1], []), OPERATIONS_SCHEMA)
        found = live.read_summaries(spark, path)
        for kind, expected in (("delegator", summaries.delegators(ops)), ("voter", summaries.voters(ops))):
            rows = found.where(found.kind == kind).drop("kind", "voter" if kind == "delegator" else "delegator")
            assert rows_of(rows.collect()) == rows_of(expected.collect())
        pairs = found.where("kind = 'pair'").drop("kind", "counterparties")
        assert rows_of(pairs.collect()) == rows_of(summaries.delegators_voters(ops).collect())
        assert live.read_totals(spark, path).collect() == summaries.stats(ops).collect()


def test_a_repeated_micro_batch_counts_once(spark, tmp_path):
    landing, path = f"{tmp_path}/log", f"{tmp_path}/pairs"
    spark.createDataFrame(SMALL_LOG, OPERATIONS_SCHEMA).write.parquet(landing)
    # The second stream has lost its checkpoint right after its rows were written, so it writes them again.
    for checkpoint in ("first", "second"):
        stream = log_stream(session.stream_session(spark, 2), landing)
        live.start_summaries_stream(stream, path, f"{tmp_path}/{checkpoint}").awaitTermination()
    assert live.read_totals(spark, path).first()["operations"] == len(SMALL_LOG)


def test_active_accounts_equal_a_plain_count_of_every_window(spark):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(40):
        day = start + dt.timedelta(days=rng.choice([0, 1, 2, 3, 4, 9, 10, 11, 25, 26, 40]))
        rows.append(op_row(100 + i, 0, 0, f"{day} 12:00:00", rng.choice("abcd"), rng.choice("cdefgh"), "set_rules", "{}"))
    found = summaries.active_accounts(spark.createDataFrame(rows, OPERATIONS_SCHEMA), 5)
    days = sorted({r[4].date() for r in rows})
    expected = []
    for n in range((days[-1] - days[0]).days + 1):
        day = days[0] + dt.timedelta(days=n)
        window = [r for r in rows if 0 <= (day - r[4].date()).days < 5]
        delegators, voters = {r[7] for r in window}, {r[6] for r in window}
        expected.append((day, len(delegators), len(voters), len(delegators | voters)))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert summaries.active_accounts(spark.createDataFrame([], OPERATIONS_SCHEMA)).count() == 0

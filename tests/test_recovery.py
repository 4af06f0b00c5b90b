"""Mending, restoring and comparing stored logs (every block, account and damage is made up for the test)."""

from __future__ import annotations

import glob
import os

import pytest

from ledgerlens.operators.properties import upsert_properties
from ledgerlens.plans import recovery, repair
from ledgerlens.plans.ingest import plan_ingest
from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA
from ledgerlens.sources import sinks
from ledgerlens.sources.sinks import write_log_table
from ledgerlens.sources.tables import read_operations
from tests.builders import block, blocks_df, custom_json, op_row, props_log
from tests.conftest import rows_of


def chain(spark, numbers):
    """One block per number, with one vote order in two transactions each."""
    rows = []
    for n in numbers:
        txs = [[custom_json("ann", "bob", {"permlink": f"p{n}-{i}", "weight": n})] for i in range(2)]
        rows.append(block(n, "feed-a", "2024-01-01 00:00:05", txs))
    return blocks_df(spark, rows)


def test_repair_mends_only_changed_ranges(spark, tmp_path):
    far = 7_000_000
    blocks = chain(spark, [100, 101, 102, 300_100, 300_101])
    good = {r["id"]: tuple(r) for r in plan_ingest(blocks).rows.select(*LOG_COLUMNS).collect()}
    order = sorted(good)
    wrong = list(good[order[1]])
    wrong[LOG_COLUMNS.index("voter")] = "eve"
    spaced = list(good[order[2]])
    spaced[-1] = '{ "weight": 101,  "permlink": "p101-0" }'
    unfounded = op_row(102, 5, 0, "2024-01-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')
    elsewhere = op_row(far, 0, 0, "2024-03-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')
    untouched = op_row(500_000, 0, 0, "2024-02-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}')
    # Stored: a wrong voter, other spacing, a copy, an operation no block holds, two copies in a block that never landed.
    stored = [tuple(wrong), tuple(spaced), good[order[3]], good[order[3]], unfounded, elsewhere, elsewhere, untouched]
    stored += [good[i] for i in order[6:]]
    log = f"{tmp_path}/log"
    write_log_table(spark.createDataFrame(stored, OPERATIONS_SCHEMA), log)
    before = set(glob.glob(f"{log}/*/*.parquet"))

    done = {r["id"]: (r["action"], r["copies"]) for r in repair.repair_log(log, blocks, f"{tmp_path}/aside").collect()}
    assert done == {
        order[0]: ("add", 0),
        order[1]: ("replace", 1),
        order[3]: ("drop_copies", 2),
        order[4]: ("add", 0),
        order[5]: ("add", 0),
        unfounded[0]: ("remove", 1),
        elsewhere[0]: ("drop_copies", 2),
    }
    mended = rows_of(read_operations(spark, log).collect())
    expected = {**good, order[2]: tuple(spaced), elsewhere[0]: elsewhere, untouched[0]: untouched}
    assert mended == rows_of(spark.createDataFrame(list(expected.values()), OPERATIONS_SCHEMA).collect())

    kept = before & set(glob.glob(f"{log}/*/*.parquet"))
    assert {os.path.basename(os.path.dirname(f)) for f in kept} == {"block_bucket=3", "block_bucket=5"}
    aside = spark.read.parquet(*glob.glob(f"{tmp_path}/aside/*/rows"))
    assert sorted((r["id"], r["action"]) for r in aside.collect()) == [(order[1], "replace"), (unfounded[0], "remove")]
    assert repair.repair_log(log, blocks, f"{tmp_path}/aside").count() == 0


def test_repair_of_an_empty_log_compares_nothing(spark, tmp_path):
    write_log_table(spark.createDataFrame([], OPERATIONS_SCHEMA), f"{tmp_path}/log")
    assert repair.repair_log(f"{tmp_path}/log", chain(spark, [1, 2]), f"{tmp_path}/aside").count() == 0


def _snapshot(spark, root):
    """A snapshot taken after block 101, with one operation stored twice."""
    rows = plan_ingest(chain(spark, [100, 101])).rows
    twice = rows.unionByName(rows.limit(1))
    props = props_log(spark, [("last_processed_block", "99"), ("lag", "3"), ("last_processed_block", "101")])
    sinks.export_snapshot({"operations": twice, "properties_log": props}, root, "monday")
    return f"{root}/monday", twice


def test_restore_catches_up_behind_the_cursor(spark, tmp_path):
    snapshot, saved = _snapshot(spark, str(tmp_path))
    files = sorted(glob.glob(f"{snapshot}/**", recursive=True))
    blocks = chain(spark, [101, 102, 103, 105])
    expected = saved.unionByName(plan_ingest(chain(spark, [102, 103, 105])).rows)
    # A second recovery to the same place gives the same log and keeps the first one aside.
    for run in range(1, 3):
        log = recovery.restore_log(spark, snapshot, blocks, f"{tmp_path}/ledger")
        assert rows_of(log.collect()) == rows_of(expected.collect())
        assert len(glob.glob(f"{tmp_path}/ledger*")) == run
    current = upsert_properties(recovery.restored_properties(spark, f"{tmp_path}/ledger"))
    assert {r["key"]: r["value"] for r in current.collect()} == {"last_processed_block": "103", "lag": "3"}
    assert sorted(glob.glob(f"{snapshot}/**", recursive=True)) == files


def test_restore_without_newer_blocks_gives_the_snapshot(spark, tmp_path):
    snapshot, saved = _snapshot(spark, str(tmp_path))
    log = recovery.restore_log(spark, snapshot, chain(spark, [100, 101]), f"{tmp_path}/ledger")
    assert rows_of(log.collect()) == rows_of(saved.collect())


def test_damaged_snapshots_are_refused(spark, tmp_path):
    for damage in ("lost part", "lost table", "no manifest"):
        root = tmp_path / damage.replace(" ", "-")
        snapshot, _ = _snapshot(spark, str(root))
        # Damage made up for the test: files moved out of the snapshot.
        part = {"lost part": "operations/part-*.parquet", "lost table": "properties_log", "no manifest": "manifest"}[damage]
        moved = max(glob.glob(f"{snapshot}/{part}"), key=os.path.getsize)
        os.rename(moved, f"{root}/moved")
        with pytest.raises(recovery.DamagedSnapshot):
            recovery.restore_log(spark, snapshot, chain(spark, [102]), f"{root}/ledger")
        assert not glob.glob(f"{root}/ledger*")

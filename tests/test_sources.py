"""Reading the log from several locations, with cuts that prune partitions."""

from __future__ import annotations

import tempfile

from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA
from ledgerlens.sources import sinks, tables
from tests.builders import op_row, small_log


def test_read_original_and_appended_logs_with_cut(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    root = tempfile.mkdtemp(prefix="logs-")
    original = small_log(spark)
    original.write.parquet(f"{root}/operations.parquet")
    # Made-up rows appended by a later ingestion, in a far block range.
    later = spark.createDataFrame(
        [
            op_row(250_000, 0, 0, "2024-02-01 00:00:00", "ann", "bob", "set_rules", '{"rulesets":["z"]}'),
            op_row(350_000, 1, 0, "2024-03-01 00:00:00", "dan", "eve", "confirm_vote", '{"order_ref":1}'),
        ],
        OPERATIONS_SCHEMA,
    )
    written = sinks.append_operations(later, f"{root}/ingested")
    assert sorted(r["id"] for r in written.collect()) == sorted(r[0] for r in later.collect())

    both = tables.read_operations(spark, f"{root}/operations.parquet", f"{root}/ingested")
    assert both.columns == LOG_COLUMNS and both.count() == original.count() + 2

    cut = tables.read_operations(spark, f"{root}/operations.parquet", f"{root}/ingested", max_moment=300_000)
    assert cut.count() == original.count() + 1
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "block_bucket" in plan.split("PartitionFilters: ")[-1].split("]")[0]

    recent = tables.read_operations(spark, f"{root}/ingested", min_block=300_000)
    assert [r["block_num"] for r in recent.collect()] == [350_000]


def test_block_range_read(spark, data_dir):
    path = tables.table_path(f"{data_dir}/sf0.001", "chain_blocks")
    every = tables.read_chain_blocks(spark, path)
    lo = every.agg({"block_num": "min"}).first()[0]
    some = tables.read_chain_blocks(spark, path, start_block=lo + 5, end_block=lo + 10)
    assert {r["block_num"] for r in some.collect()} == {
        r["block_num"] for r in every.where(f"block_num between {lo + 5} and {lo + 10}").collect()
    }


def test_log_table_rewrite_replaces_only_when_complete(spark):
    import glob
    import os

    root = tempfile.mkdtemp(prefix="compact-")
    target = f"{root}/clean"
    first = sinks.write_log_table(small_log(spark), target, dedupe=True)
    assert first.count() == small_log(spark).count()
    # A second rewrite from a log holding every row twice keeps one copy of each.
    doubled = small_log(spark).unionByName(small_log(spark))
    second = sinks.write_log_table(doubled, target, dedupe=True)
    assert sorted(r["id"] for r in second.collect()) == sorted(r["id"] for r in small_log(spark).collect())
    # The old table was moved aside, not deleted, and no staging folder is left.
    assert len(glob.glob(f"{root}/clean.replaced-*")) == 1
    assert not glob.glob(f"{root}/clean.staging-*")
    assert os.path.exists(f"{target}/_SUCCESS")

"""Comparing snapshots of the log (every difference is made up for the test)."""

from __future__ import annotations

import glob
import os

from ledgerlens.plans import snapshots
from ledgerlens.schema import OPERATIONS_SCHEMA
from ledgerlens.sources.sinks import export_snapshot
from tests.builders import SMALL_LOG, op_row


def saved(spark, root, label, rows):
    export_snapshot({"operations": spark.createDataFrame(rows, OPERATIONS_SCHEMA)}, str(root), label)
    return f"{root}/{label}"


def changes(spark, earlier, later):
    return {r["id"]: (r["block_num"], r["change"]) for r in snapshots.compare_snapshots(spark, earlier, later).collect()}


def test_every_kind_of_difference_is_found(spark, tmp_path):
    far = op_row(900_000, 0, 0, "2024-02-01 00:00:00", "ann", "bob", "set_rules", "{}")
    spaced = SMALL_LOG[3][:-1] + (SMALL_LOG[3][-1] + " ",)
    swapped = SMALL_LOG[8][:6] + (None, "bob") + SMALL_LOG[8][8:]
    other = SMALL_LOG[8][:6] + ("bob", None) + SMALL_LOG[8][8:]
    earlier = saved(spark, tmp_path, "monday", [*SMALL_LOG[:8], swapped, *SMALL_LOG[9:], SMALL_LOG[5]])
    later = saved(spark, tmp_path, "tuesday", [far, *SMALL_LOG[1:3], spaced, *SMALL_LOG[4:8], other, *SMALL_LOG[9:]])
    expected = {
        far[0]: (900_000, "added"),
        SMALL_LOG[0][0]: (100, "removed"),
        spaced[0]: (101, "changed"),
        SMALL_LOG[5][0]: (102, "changed"),
        other[0]: (104, "changed"),
    }
    assert changes(spark, earlier, later) == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(spark, later, earlier) == {i: (b, turned[c]) for i, (b, c) in expected.items()}


def test_equal_snapshots_are_compared_by_their_digests_alone(spark, tmp_path):
    copies = [saved(spark, tmp_path, "a", SMALL_LOG), saved(spark, tmp_path, "b", SMALL_LOG[::-1])]
    assert changes(spark, *copies) == {}
    for copy in copies:
        # With damaged tables, only a comparison that does not read them still works.
        for file in glob.glob(f"{copy}/operations/*.parquet"):
            with open(file, "wb") as damaged:
                damaged.write(b"damaged")
            crc = f"{copy}/operations/.{os.path.basename(file)}.crc"
            if os.path.exists(crc):
                os.remove(crc)
    assert changes(spark, *copies) == {}


def test_an_empty_snapshot_lacks_every_operation(spark, tmp_path):
    earlier, later = saved(spark, tmp_path, "a", []), saved(spark, tmp_path, "b", SMALL_LOG)
    assert {c for _, c in changes(spark, earlier, later).values()} == {"added"}
    assert changes(spark, earlier, earlier) == {}

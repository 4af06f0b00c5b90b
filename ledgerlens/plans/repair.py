"""Mending a stored log against the landed blocks it came from.

Retries leave operations stored twice; lost writes leave them out.  The
comparison covers every landed block up to the newest stored one and names one
action per operation.  The repair rewrites only the block ranges that need it.
New files are complete before they join a range and the old ones leave it, so
no stored row is ever out of reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import block_time, parse_json
from ledgerlens.plans.ingest import plan_ingest
from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA
from ledgerlens.sources.blocks import PROTOCOL_ID, copy_preference
from ledgerlens.sources.sinks import BLOCK_BUCKET_WIDTH, block_bucket, file_system
from ledgerlens.sources.tables import read_operations

ACTIONS = ["add", "remove", "replace", "drop_copies"]


def same_json(left: Column, right: Column) -> Column:
    """Whether two texts are equal, or hold equal JSON values whatever the order of keys and the spacing."""
    # Variants write their keys in sorted order.
    values = [F.to_json(parse_json(c)) for c in (left, right)]
    return (left == right) | F.coalesce(values[0] == values[1], F.lit(False))


def compared_blocks(blocks: DataFrame, newest_stored: int) -> DataFrame:
    """Numbers of landed blocks up to ``newest_stored`` whose kept copy has a time that parses."""
    kept = blocks.where(F.col("block_num") <= newest_stored).groupBy("block_num").agg(
        F.min_by("timestamp", copy_preference()).alias("made")
    )
    return kept.where(block_time("made").isNotNull()).select("block_num")


def compare_log(stored: DataFrame, blocks: DataFrame, protocol_id: str = PROTOCOL_ID) -> DataFrame:
    """Operations to mend: ``id, block_num, action, copies`` and the ``expected`` log row.

    Actions, the first that applies: ``add`` (in a block, not stored),
    ``remove`` (stored for a compared block that does not hold it),
    ``replace`` (a stored copy differs from the block), ``drop_copies``
    (stored more than once; in any block).  ``copies`` counts stored rows.
    """
    newest = stored.agg(F.max("block_num")).first()[0]
    newest = -1 if newest is None else newest
    compared = compared_blocks(blocks, newest)
    landed = plan_ingest(blocks.where(F.col("block_num") <= newest), None, protocol_id).rows
    expected = landed.join(compared, "block_num", "left_semi").select("id", F.struct(*LOG_COLUMNS).alias("expected"))

    # Copies are equal but for a damaged one; counting the different rows first keeps a much repeated one small.
    rows = stored.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    joined = rows.join(expected, "id", "full")
    differs = ~same_json(F.col("json_str"), F.col("expected.json_str"))
    for name in LOG_COLUMNS[1:-1]:
        differs = differs | ~F.col(name).eqNullSafe(F.col(f"expected.{name}"))
    checked = joined.groupBy("id").agg(
        F.coalesce(F.min("block_num"), F.min("expected.block_num")).alias("block_num"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("copies"),
        F.max(F.coalesce(differs, F.lit(True))).alias("differs"),
        F.any_value("expected").alias("expected"),
    )
    held = compared.withColumn("compared", F.lit(True))
    placed = checked.join(held, "block_num", "left").withColumn("compared", F.coalesce("compared", F.lit(False)))
    action = (
        F.when(F.col("copies") == 0, "add")
        .when(F.col("compared") & F.col("expected").isNull(), "remove")
        .when(F.col("compared") & F.col("differs"), "replace")
        .when(F.col("copies") > 1, "drop_copies")
    )
    return placed.withColumn("action", action).where("action is not null").select(
        "id", "block_num", "action", "copies", "expected"
    )


def mended_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The log after ``changes``: new and corrected rows from the blocks, all others as stored, each id once."""
    kept = stored.join(changes.where(F.col("action") != "drop_copies").select("id"), "id", "left_anti")
    fresh = changes.where(F.col("action").isin("add", "replace")).select("expected.*")
    return kept.select(*LOG_COLUMNS).dropDuplicates(["id"]).unionByName(fresh)


def _move_files(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    system, _ = file_system(spark, source)
    system.mkdirs(file_system(spark, target)[1])
    for name in names:
        if not system.rename(file_system(spark, f"{source}/{name}")[1], file_system(spark, f"{target}/{name}")[1]):
            raise RuntimeError(f"could not move {name} from {source} to {target}")


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    system, path = file_system(spark, folder)
    names = [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []
    return [name for name in names if name.endswith(".parquet")]


def repair_log(log_path: str, blocks: DataFrame, aside: str, protocol_id: str = PROTOCOL_ID) -> DataFrame:
    """Mend the log table at ``log_path`` in place; returns what was done (``id, block_num, action, copies``).

    ``log_path`` is a table written by :func:`ledgerlens.sources.sinks.write_log_table`.
    Ranges without a change keep their files.  The list of changes, every
    removed or replaced row and the old files of changed ranges go to a fresh
    folder under ``aside``.  A run that stops half-way leaves some rows twice,
    which the next run mends.
    """
    spark = blocks.sparkSession
    run = f"{aside.rstrip('/')}/repair-{uuid.uuid4().hex[:12]}"
    stored = read_operations(spark, log_path)
    compare_log(stored, blocks, protocol_id).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    ranges = [r["bucket"] for r in changes.select(block_bucket().alias("bucket")).distinct().collect()]
    if ranges:
        partitioned = spark.read.schema(OPERATIONS_SCHEMA).parquet(log_path)
        touched = partitioned.where(F.col("block_bucket").isin(ranges)).select(*LOG_COLUMNS)
        gone = changes.where(F.col("action").isin("remove", "replace")).select("id", "action")
        touched.join(gone, "id").write.parquet(f"{run}/rows")
        mended = mended_rows(touched, changes)
        (
            mended.repartitionByRange("moment", "id")
            .withColumn("block_bucket", block_bucket(BLOCK_BUCKET_WIDTH))
            .sortWithinPartitions("block_bucket", "moment", "id")
            .write.partitionBy("block_bucket")
            .parquet(f"{run}/mended")
        )
        for number in sorted(ranges):
            folder = f"block_bucket={number}"
            old = _data_files(spark, f"{log_path}/{folder}")
            _move_files(spark, f"{run}/mended/{folder}", f"{log_path}/{folder}", _data_files(spark, f"{run}/mended/{folder}"))
            _move_files(spark, f"{log_path}/{folder}", f"{run}/replaced/{folder}", old)
    return changes.select("id", "block_num", "action", "copies")

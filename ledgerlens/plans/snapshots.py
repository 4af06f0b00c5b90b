"""Comparing two snapshots of the log by digests of block ranges.

A snapshot's first comparison stores digests beside its tables: one for each
small range of blocks.  Digests of large ranges are sums over them.  Large
ranges that differ bound the scans, small ones pick the rows, and only those are
compared.  Equal snapshots with stored digests are not read at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA
from ledgerlens.sources.sinks import BLOCK_BUCKET_WIDTH, in_block_ranges, path_exists, put_in_place

RANGE_BLOCKS = 1_000
DIGEST_SCHEMA = "small long, rows long, first decimal(38,0), second decimal(38,0)"
SUMS = ["rows", "first", "second"]


def _small_range() -> Column:
    return F.floor(F.col("block_num") / RANGE_BLOCKS)


def range_digests(ops: DataFrame) -> DataFrame:
    """Per range of :data:`RANGE_BLOCKS` blocks: rows and two sums of row hashes, the same in any row order."""
    # Hashes pass over nulls, so the places of nulls are hashed as well.
    values = [*LOG_COLUMNS, *[F.col(c).isNull() for c in LOG_COLUMNS]]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("decimal(38,0)") for seed in (1, 2)]
    return ops.groupBy(_small_range().alias("small")).agg(
        F.count(F.lit(1)).alias("rows"), hashes[0].alias("first"), hashes[1].alias("second")
    )


def _operations(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.schema(OPERATIONS_SCHEMA).parquet(f"{snapshot}/operations")


def snapshot_digests(spark: SparkSession, snapshot: str) -> DataFrame:
    """The stored digests of a snapshot's operations; taken and stored if it has none yet."""
    stored = f"{snapshot.rstrip('/')}/digests"
    if not path_exists(spark, stored):
        staging = f"{stored}.staging-{uuid.uuid4().hex[:12]}"
        range_digests(_operations(spark, snapshot)).write.parquet(staging)
        put_in_place(spark, staging, stored)
    return spark.read.schema(DIGEST_SCHEMA).parquet(stored)


def _differing(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Keys whose digests differ, or that only one side has."""
    same = F.lit(True)
    for c in SUMS:
        same = same & F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}"))
    joined = earlier.alias("e").join(later.alias("l"), F.col(f"e.{key}").eqNullSafe(F.col(f"l.{key}")), "full")
    return joined.where(~same).select(F.coalesce(f"e.{key}", f"l.{key}").alias(key))


def compare_snapshots(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Operations that differ between two snapshots written by ``export_snapshot``: ``id, block_num, change``.

    ``change`` is ``added`` (only in the later one), ``removed`` (only in the
    earlier one) or ``changed`` (in both, with another value in any column or
    another number of stored copies).
    """
    digests = [snapshot_digests(spark, snapshot) for snapshot in (earlier, later)]
    large = F.floor(F.col("small") * RANGE_BLOCKS / BLOCK_BUCKET_WIDTH).alias("large")
    sums = [d.groupBy(large).agg(*[F.sum(c).alias(c) for c in SUMS]) for d in digests]
    # One number per BLOCK_BUCKET_WIDTH blocks of the chain at most.
    within = in_block_ranges(row["large"] for row in _differing(*sums, "large").collect())
    small = _differing(*digests, "small")
    sides = [
        _operations(spark, snapshot)
        .where(within)
        .withColumn("small", _small_range())
        .join(small, "small", "left_semi")
        .select(*LOG_COLUMNS, F.lit(is_later).alias("is_later"))
        for snapshot, is_later in ((earlier, False), (later, True))
    ]
    # Copies are counted before they meet by id.
    rows = sides[0].unionByName(sides[1]).groupBy(*LOG_COLUMNS).agg(
        F.count_if(~F.col("is_later")).alias("before"), F.count_if("is_later").alias("after")
    )
    compared = rows.groupBy("id").agg(
        F.coalesce(F.max(F.when(F.col("after") > 0, F.col("block_num"))), F.max("block_num")).alias("block_num"),
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
        F.max(F.col("before") != F.col("after")).alias("differs"),
    )
    change = F.when(F.col("before") == 0, "added").when(F.col("after") == 0, "removed").otherwise("changed")
    return compared.where("differs").select("id", "block_num", change.alias("change"))

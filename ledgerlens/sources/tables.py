"""Explicit-schema readers for the stored tables.

A table is a Parquet file or folder named ``<table>.parquet`` inside a tables
folder, or any folder written by :mod:`ledgerlens.sources.sinks`.  Readers
select only the declared columns, so Catalyst prunes every other column at
the scan, and filters applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import moment_cut
from ledgerlens.schema import (
    CHAIN_BLOCKS_SCHEMA,
    LOG_COLUMNS,
    OPERATIONS_SCHEMA,
    PROPERTIES_LOG_SCHEMA,
    WATCHLIST_SCHEMA,
)
from ledgerlens.session import configure
from ledgerlens.sources.sinks import BLOCK_BUCKET_WIDTH



def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, schema, *paths: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(schema).parquet(*paths)


def read_operations(spark: SparkSession, *paths: str, max_moment=None, min_block: int | None = None) -> DataFrame:
    """The stored log from one or more locations, as the ten log columns.

    Locations may be the original table or folders appended by ingestion
    (partitioned by ``block_bucket``).  With ``max_moment`` only rows at or
    before that moment are read: the bound is also applied to ``block_num``
    (a moment's integer part is its block), which the Parquet reader can use
    for row-group skipping and which prunes ``block_bucket`` partitions.
    With ``min_block`` only rows of that block or later are read, pruned the
    same way.
    """
    if not paths:
        raise ValueError("read_operations needs at least one location")
    frames = []
    for path in paths:
        df = _read(spark, OPERATIONS_SCHEMA, path)
        partitioned = "block_bucket" in df.columns
        if max_moment is not None:
            cut = moment_cut(max_moment)
            if partitioned:
                df = df.where(F.col("block_bucket") <= F.floor(cut / BLOCK_BUCKET_WIDTH))
            df = df.where(F.col("block_num") <= F.floor(cut)).where(F.col("moment") <= cut)
        if min_block is not None:
            if partitioned:
                df = df.where(F.col("block_bucket") >= F.lit(int(min_block) // BLOCK_BUCKET_WIDTH))
            df = df.where(F.col("block_num") >= F.lit(int(min_block)))
        frames.append(df.select(*LOG_COLUMNS))
    ops = frames[0]
    for other in frames[1:]:
        ops = ops.unionByName(other)
    return ops


def read_chain_blocks(spark: SparkSession, path: str, start_block: int | None = None, end_block: int | None = None) -> DataFrame:
    """Landed raw blocks, one row per block per feed that delivered it.

    ``start_block`` and ``end_block`` (inclusive) bound the block numbers
    read; the bounds reach the Parquet scan.  The start block is read whole.
    """
    blocks = _read(spark, CHAIN_BLOCKS_SCHEMA, path)
    if start_block is not None:
        blocks = blocks.where(F.col("block_num") >= F.lit(int(start_block)))
    if end_block is not None:
        blocks = blocks.where(F.col("block_num") <= F.lit(int(end_block)))
    return blocks


def read_properties_log(spark: SparkSession, path: str) -> DataFrame:
    """The ingester's key/value change log (``seq, key, value, written_at``)."""
    return _read(spark, PROPERTIES_LOG_SCHEMA, path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Accounts someone asked to follow, as typed by hand."""
    return _read(spark, WATCHLIST_SCHEMA, path)

"""Recovering a lost log from a snapshot and the blocks landed since."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import leading_integer
from ledgerlens.operators.properties import upsert_properties
from ledgerlens.plans.ingest import run_ingest
from ledgerlens.schema import OPERATIONS_SCHEMA, PROPERTIES_LOG_SCHEMA
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_operations, read_properties_log

TABLES = {"operations": OPERATIONS_SCHEMA, "properties_log": PROPERTIES_LOG_SCHEMA}


class DamagedSnapshot(ValueError):
    """A snapshot that lacks its manifest or a table, or holds other row counts than it should."""


def open_snapshot(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """The tables of a snapshot written by :func:`ledgerlens.sources.sinks.export_snapshot`, once their row counts agree."""
    manifest = f"{snapshot}/{sinks.MANIFEST}"
    if not sinks.path_exists(spark, f"{manifest}/_SUCCESS"):
        raise DamagedSnapshot(f"{snapshot} has no manifest: it was never completed")
    promised = {row["table"]: row["rows"] for row in spark.read.schema(sinks.MANIFEST_SCHEMA).json(manifest).collect()}
    opened = {}
    for name, schema in TABLES.items():
        path = f"{snapshot}/{name}"
        if name not in promised or not sinks.path_exists(spark, path):
            raise DamagedSnapshot(f"{snapshot} has no table {name}")
        opened[name] = spark.read.schema(schema).parquet(path)
        found = opened[name].count()
        if found != promised[name]:
            raise DamagedSnapshot(f"{path} holds {found} rows instead of {promised[name]}")
    return opened


def restore_log(spark: SparkSession, snapshot: str, blocks: DataFrame, target: str) -> DataFrame:
    """Rebuild the log and the properties change log under ``target``; returns the log.

    The snapshot's rows are taken as they are, repeats included.  Landed
    ``blocks`` behind its cursor are then ingested, the refused operations go
    to ``<target>/quarantine`` and the cursor moves over the blocks caught up.
    Everything is built beside ``target`` and put in place when complete; what
    was there before is kept.  The snapshot is only read.
    """
    saved = open_snapshot(spark, snapshot)
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    sinks.append_operations(saved["operations"], f"{staging}/operations")
    saved["properties_log"].write.parquet(f"{staging}/properties_log")

    written = upsert_properties(saved["properties_log"]).where(F.col("key") == "last_processed_block")
    cursor = written.agg(F.max(leading_integer("value"))).first()[0]
    behind = blocks if cursor is None else blocks.where(F.col("block_num") > cursor)
    first = behind.agg(F.min("block_num")).first()[0]
    if first is not None:
        run_ingest(
            behind,
            read_operations(spark, f"{staging}/operations", min_block=first),
            f"{staging}/operations",
            f"{staging}/quarantine",
            saved["properties_log"],
            f"{staging}/properties_log",
        )
    sinks.put_in_place(spark, staging, target)
    return read_operations(spark, f"{target}/operations")


def restored_properties(spark: SparkSession, target: str) -> DataFrame:
    """The properties change log that :func:`restore_log` rebuilt."""
    return read_properties_log(spark, f"{target}/properties_log")

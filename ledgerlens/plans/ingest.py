"""Batch ingestion: landed blocks -> validated log rows, quarantine and cursor.

Steps, all narrow except the feed merge and the final anti-join:

1. keep one copy per block number (preferred feed first, earliest landed);
2. flatten transactions and operations with their positions, keep the
   protocol's operations (``custom_json`` with the protocol id);
3. classify each command by the keys it has and validate the row;
4. set refused rows aside with the first reason that applies;
5. shape accepted rows into the ten log columns and drop ids already stored.

Only the stored rows at or above the first incoming block are read for the
anti-join (the bound reaches the Parquet scan), so re-ingesting an
overlapping range never rescans the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import block_time, encode_moment, leading_integer, operation_id, parse_json
from ledgerlens.operators.blocks import gap_free_cursor
from ledgerlens.operators.properties import upsert_properties
from ledgerlens.schema import CONFIRM_VOTE, LOG_COLUMNS, SEND_VOTEORDER, SET_RULES
from ledgerlens.sources.blocks import PROTOCOL_ID, merged_protocol_operations, protocol_operations
from ledgerlens.sources.sinks import append_operations, append_properties, write_quarantine

# Account names the log accepts: 1 to 16 characters.
MAX_ACCOUNT_LENGTH = 16
# Transaction and operation positions must fit the four digits ids give them.
MAX_POSITION = 9999

# Command keys tested in order; the first present decides the operation type.
COMMAND_TYPES = [("rulesets", SET_RULES), ("permlink", SEND_VOTEORDER), ("order_ref", CONFIRM_VOTE)]

REASONS = ["bad_json", "unrecognized", "account_length", "bad_time", "position_range"]


def _json_kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def classify_operations(protocol_ops: DataFrame, guards: list[tuple[str, str]] | None = None) -> DataFrame:
    """Decode, type and validate positioned protocol operations.

    Adds ``delegator``, ``voter``, ``command``, ``timestamp``,
    ``operation_type`` and ``reason`` (null for an accepted row, else the
    first of ``bad_json``, ``unrecognized``, ``account_length``,
    ``bad_time``, ``position_range`` that applies).  ``guards`` lists
    ``(command key, operation type)`` tests in order; the first key the
    command has decides the type (default: ``COMMAND_TYPES``).
    """
    doc = parse_json("json")
    well_formed = F.coalesce(
        (_json_kind(doc, "$.delegator") == "STRING")
        & (_json_kind(doc, "$.voter") == "STRING")
        & _json_kind(doc, "$.command").startswith("OBJECT"),
        F.lit(False),
    )
    op_type = F.lit(None).cast("string")
    for key, name in reversed(guards or COMMAND_TYPES):
        op_type = F.when(F.try_variant_get(doc, f"$.command.{key}", "variant").isNotNull(), F.lit(name)).otherwise(op_type)
    delegator = F.try_variant_get(doc, "$.delegator", "string")
    voter = F.try_variant_get(doc, "$.voter", "string")

    def _account_ok(c: Column) -> Column:
        return F.length(c).between(1, MAX_ACCOUNT_LENGTH)

    ts = block_time(F.col("block_timestamp"))
    reason = (
        F.when(~well_formed, F.lit("bad_json"))
        .when(op_type.isNull(), F.lit("unrecognized"))
        .when(~(_account_ok(delegator) & _account_ok(voter)), F.lit("account_length"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(
            (F.col("transaction_num") > MAX_POSITION) | (F.col("operation_num") > MAX_POSITION),
            F.lit("position_range"),
        )
    )
    return protocol_ops.select(
        "*",
        delegator.alias("delegator"),
        voter.alias("voter"),
        F.get_json_object("json", "$.command").alias("command"),
        ts.alias("timestamp"),
        F.when(well_formed, op_type).alias("operation_type"),
        reason.alias("reason"),
    )


def drop_unrecognized(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified operations into (typed, unrecognized) ones."""
    typed = F.col("operation_type").isNotNull()
    return classified.where(typed), classified.where(~typed)


def normalize_operations(classified: DataFrame) -> DataFrame:
    """Accepted rows shaped into the ten log columns."""
    accepted = classified.where(F.col("reason").isNull())
    return accepted.select(
        operation_id("block_num", "transaction_num", "operation_num").alias("id"),
        F.col("block_num").cast("int").alias("block_num"),
        F.col("transaction_num").cast("smallint").alias("transaction_num"),
        "transaction_id",
        "timestamp",
        encode_moment("block_num", "transaction_num").alias("moment"),
        "voter",
        "delegator",
        "operation_type",
        F.col("command").alias("json_str"),
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Refused rows: positions, reason and the raw JSON as it landed."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("block_num").cast("int").alias("block_num"),
        F.col("transaction_num").cast("int").alias("transaction_num"),
        F.col("operation_num").cast("int").alias("operation_num"),
        "reason",
        "transaction_id",
        "json",
    )


def constraint_violations() -> Column:
    """Reasons a log-shaped row breaks the log table's constraints (empty when none).

    Checked: no column null, ``transaction_id`` at most 40 characters,
    accounts of 1 to 16 characters, a known operation type, positions
    within 0..9999 (four digits of the id), and ``id`` and ``moment``
    consistent with the row's position.
    """
    from ledgerlens.schema import OPERATION_TYPES

    null_any = F.lit(False)
    for c in LOG_COLUMNS:
        null_any = null_any | F.col(c).isNull()

    def _bad_account(c: str) -> Column:
        return ~F.length(F.col(c)).between(1, MAX_ACCOUNT_LENGTH)

    tx = F.col("transaction_num").cast("long")
    op_num = F.col("id") % F.lit(10000)
    checks = [
        ("null_column", null_any),
        ("transaction_id_length", F.length("transaction_id") > 40),
        ("account_length", _bad_account("delegator") | _bad_account("voter")),
        ("operation_type", ~F.col("operation_type").isin(*OPERATION_TYPES)),
        ("position_range", (tx < 0) | (tx > MAX_POSITION)),
        ("id_mismatch", (F.expr("id div 10000") != F.col("block_num").cast("long") * 10000 + tx) | (op_num < 0)),
        ("moment_mismatch", F.col("moment") != encode_moment("block_num", "transaction_num")),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def validate_operations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log-shaped rows into (valid rows, rejected rows with ``reasons``)."""
    checked = rows.withColumn("reasons", constraint_violations())
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return valid, rejected


@dataclass
class IngestPlan:
    """The DataFrames of one ingestion: new log rows, refused rows and both before they were parted."""

    rows: DataFrame
    quarantine: DataFrame
    classified: DataFrame


def plan_ingest(
    blocks: DataFrame,
    stored: DataFrame | None = None,
    protocol_id: str = PROTOCOL_ID,
    merge: bool = True,
    cache: bool = False,
    first_block: int | None = None,
) -> IngestPlan:
    """Plan the ingestion of landed ``blocks`` against the ``stored`` log.

    With ``cache`` the classified operations are persisted, because the new
    rows and the quarantine both read them; call ``classified.unpersist()``
    when both are written.  ``first_block`` (the smallest incoming block
    number, when the caller knows it) bounds the stored rows compared.
    """
    found = merged_protocol_operations(blocks, protocol_id) if merge else protocol_operations(blocks, protocol_id)
    classified = classify_operations(found)
    if cache:
        classified = classified.persist()
    rows = normalize_operations(classified)
    if stored is not None:
        # Resolved now, so the bound reaches the stored log's Parquet scan.
        if first_block is None:
            first_block = blocks.agg(F.min("block_num")).first()[0]
        if first_block is None:
            first_block = 0
        # Distinct ids: stored copies collapse map-side before the shuffle.
        known = stored.where(F.col("block_num") >= F.lit(first_block)).select("id").distinct()
        rows = rows.join(known, "id", "left_anti")
    return IngestPlan(rows=rows.select(*LOG_COLUMNS), quarantine=quarantine_rows(classified), classified=classified)


def quarantine_report(blocks: DataFrame, protocol_id: str = PROTOCOL_ID) -> DataFrame:
    """Protocol operations ingestion refuses, with positions and the first reason."""
    plan = plan_ingest(blocks, None, protocol_id)
    return plan.quarantine.select("block_num", "transaction_num", "operation_num", "reason")


def cursor_after(blocks: DataFrame, properties: DataFrame | None) -> DataFrame:
    """Where the cursor ``last_processed_block`` moves after ``blocks`` landed.

    The run is taken from the block after the current cursor (or from the
    first landed block when there is none); one row, null when the run
    cannot start.
    """
    numbers = blocks.select("block_num")
    start = numbers.agg(F.min("block_num")).scalar().cast("long")
    if properties is not None:
        current = upsert_properties(properties).where(F.col("key") == "last_processed_block")
        stored_cursor = current.agg(F.max(leading_integer("value"))).scalar()
        start = F.coalesce(stored_cursor + 1, start)
    return gap_free_cursor(numbers, start)


def run_ingest(
    blocks: DataFrame,
    stored: DataFrame,
    log_path: str,
    quarantine_path: str,
    properties: DataFrame | None = None,
    properties_path: str | None = None,
    protocol_id: str = PROTOCOL_ID,
) -> DataFrame:
    """Ingest ``blocks``: append new rows to ``log_path``, refused rows to
    ``quarantine_path`` and, with a properties log, the advanced cursor.

    Returns the rows this run appended, read back from what was written.
    """
    plan = plan_ingest(blocks, stored, protocol_id, cache=True)
    try:
        written = append_operations(plan.rows, log_path)
        write_quarantine(plan.quarantine, quarantine_path)
    finally:
        plan.classified.unpersist()
    if properties_path is not None:
        # The merge keeps every block number, so the raw landed blocks give
        # the same run without re-running the merge.
        cursor = cursor_after(blocks, properties).where(F.col("last_processed_block").isNotNull())
        changes = cursor.select(F.lit("last_processed_block").alias("key"), F.col("last_processed_block").cast("string").alias("value"))
        append_properties(changes, properties, properties_path)
    return written

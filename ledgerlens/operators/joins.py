"""Joins of the log with itself and with account lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import rulesets_empty
from ledgerlens.operators.timeline import DEFAULT_BUCKET_WIDTH, TARGET_RANGE_ROWS, asof_attach
from ledgerlens.schema import LOG_COLUMNS, SEND_VOTEORDER, SET_RULES

# Largest account list we broadcast; beyond it the join shuffles both sides.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def asof_join_rulesets(
    probes: DataFrame, ops: DataFrame, width: int = DEFAULT_BUCKET_WIDTH, target_rows: int = TARGET_RANGE_ROWS
) -> DataFrame:
    """Attach to each probe the rules its (delegator, voter) pair had at the probe's moment.

    Left, backward and inclusive: the ``set_rules`` row of the same pair with
    the largest moment at or before the probe's (ties to the largest id).
    One output row per probe row: the probe's columns plus ``ruleset_id``,
    ``ruleset_moment`` and ``ruleset_json`` (nulls when no rules existed).
    """
    versions = ops.where(F.col("operation_type") == SET_RULES).select("delegator", "voter", "id", "moment", "json_str")
    attached = asof_attach(
        probes, versions, ["delegator", "voter"], ("id", "moment", "json_str"), "ruleset_", width, target_rows
    )
    return attached.withColumnRenamed("ruleset_json_str", "ruleset_json")


def voteorder_rules(ops: DataFrame, width: int = DEFAULT_BUCKET_WIDTH, target_rows: int = TARGET_RANGE_ROWS) -> DataFrame:
    """Every stored ``send_voteorder`` row with the rules in force for its pair."""
    probes = ops.where(F.col("operation_type") == SEND_VOTEORDER).select(*LOG_COLUMNS)
    return asof_join_rulesets(probes, ops, width, target_rows)


def voteorders_without_rules(ops: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Vote orders sent while their pair had no rules, or only an empty rule list.

    ``reason`` is ``'no_rules'`` or ``'empty_rules'``.  Each rules payload is
    parsed once, as its version enters the join, and only a flag travels
    with it; the payload text is never shuffled or parsed per vote order.
    """
    probes = ops.where(F.col("operation_type") == SEND_VOTEORDER).select(*LOG_COLUMNS)
    versions = ops.where(F.col("operation_type") == SET_RULES).select(
        "delegator", "voter", "id", "moment", rulesets_empty("json_str").alias("empty")
    )
    attached = asof_attach(probes, versions, ["delegator", "voter"], ("id", "empty"), "ruleset_", width)
    reason = F.when(F.col("ruleset_id").isNull(), F.lit("no_rules")).when(F.col("ruleset_empty"), F.lit("empty_rules"))
    return attached.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")


def normalized_account(col) -> F.Column:
    """Account text as typed by hand, made comparable: trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def account_operations(ops: DataFrame, accounts: DataFrame, column: str = "account") -> DataFrame:
    """Log rows whose delegator or voter is one of ``accounts`` (each row once).

    Names match after trimming and lower-casing on both sides; repeated
    names in the list do not multiply rows and stored repeats stay.  Two
    left equi-joins against the distinct names, instead of one join on
    ``a OR b`` (which Spark could only run as a nested loop).  The name list
    is broadcast when its size is checked to be small.
    """
    names = accounts.select(normalized_account(column).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    names = bounded_broadcast(names)
    as_delegator = names.select(F.col("_name").alias("_d_name"), F.lit(True).alias("_d_hit"))
    as_voter = names.select(F.col("_name").alias("_v_name"), F.lit(True).alias("_v_hit"))
    tagged = (
        ops.withColumn("_d_key", normalized_account("delegator"))
        .withColumn("_v_key", normalized_account("voter"))
        .join(as_delegator, F.col("_d_key") == F.col("_d_name"), "left")
        .join(as_voter, F.col("_v_key") == F.col("_v_name"), "left")
    )
    return tagged.where(F.col("_d_hit") | F.col("_v_hit")).select(*LOG_COLUMNS)

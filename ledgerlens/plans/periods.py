"""A stored table of the period in which each version of a pair's rules was in force.

Appends only ever shorten a period: a new version ends the one before it, and a
late one splits the period it falls into.  So an append writes just the rows
that it changes, and of several rows of one version the one that ends first
holds.  Nothing is rewritten, the same append twice adds no row, and one
that stopped half-way is completed by running it again.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import moment_cut
from ledgerlens.operators.timeline import DEFAULT_BUCKET_WIDTH, TARGET_RANGE_ROWS, latest_per_key, with_ranges
from ledgerlens.schema import SET_RULES
from ledgerlens.sources.sinks import path_exists, put_in_place

PAIR = ["delegator", "voter"]
PERIOD_SCHEMA = (
    "delegator string, voter string, valid_from decimal(14,4), valid_until decimal(14,4), id bigint, json_str string"
)
PERIOD_COLUMNS = ["delegator", "voter", "valid_from", "valid_until", "id", "json_str"]


def rule_periods(
    versions: DataFrame, width: int = DEFAULT_BUCKET_WIDTH, target_rows: int = TARGET_RANGE_ROWS
) -> DataFrame:
    """Periods of rule versions (``delegator, voter, moment, id, json_str``); null ``valid_until`` means still in force.

    Of a pair's versions at one moment only that with the largest id was ever
    in force.  A pair's history is cut into ranges, so that a busy pair does
    not end up in one task; each range's last version takes its end from a
    table of one row per pair and range.
    """
    newest = versions.groupBy(*PAIR, "moment").agg(F.max(F.struct("id", "json_str")).alias("version"))
    ranged = with_ranges(newest, PAIR, "moment", width, "range", target_rows=target_rows)
    firsts = ranged.groupBy(*PAIR, "range").agg(F.min("moment").alias("first"))
    later = firsts.select(*PAIR, "range", F.lead("first").over(Window.partitionBy(*PAIR).orderBy("range")).alias("later"))
    following = F.lead("moment").over(Window.partitionBy(*PAIR, "range").orderBy("moment"))
    same_range = [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*PAIR, "range"]]
    return ranged.withColumn("following", following).alias("v").join(later.alias("r"), same_range).select(
        "v.delegator",
        "v.voter",
        F.col("moment").alias("valid_from"),
        F.coalesce("following", "later").alias("valid_until"),
        "version.id",
        "version.json_str",
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], PERIOD_SCHEMA)
    return spark.read.schema(PERIOD_SCHEMA).parquet(path)


def _settled(rows: DataFrame) -> DataFrame:
    """Each version once, with its earliest end; versions replaced at their own moment are left out."""
    ended = rows.groupBy("id").agg(
        *[F.any_value(c).alias(c) for c in ("delegator", "voter", "valid_from", "json_str")],
        F.min("valid_until").alias("valid_until"),
    )
    return ended.where("valid_until is null or valid_until > valid_from").select(*PERIOD_COLUMNS)


def extend_periods(ops: DataFrame, path: str) -> None:
    """Bring log rows into the table of periods at ``path``, in any order and however often they come."""
    spark = ops.sparkSession
    fresh = ops.where(F.col("operation_type") == SET_RULES).select(*PAIR, "moment", "id", "json_str")
    stored = _stored(spark, path)
    touched = fresh.select(*PAIR).distinct()
    known = _settled(stored.join(touched, PAIR, "left_semi")).persist()
    try:
        versions = fresh.unionByName(known.select(*PAIR, F.col("valid_from").alias("moment"), "id", "json_str"))
        periods = rule_periods(versions)
        same = (F.col("p.id") == F.col("k.id")) & F.col("p.valid_until").eqNullSafe(F.col("k.valid_until"))
        changed = periods.alias("p").join(known.alias("k"), same, "left_anti")
        # A stored version with a rival of the same moment and a larger id was never in force: its period is empty.
        replaced = known.join(periods.select("id"), "id", "left_anti").withColumn("valid_until", F.col("valid_from"))
        rows = changed.unionByName(replaced.select(*PERIOD_COLUMNS))
        rows.repartitionByRange("valid_from", "id").sortWithinPartitions("valid_from").write.mode("append").parquet(path)
    finally:
        known.unpersist()


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Every version that was ever in force, with its period."""
    return _settled(_stored(spark, path))


def rules_at(spark: SparkSession, path: str, moment) -> DataFrame:
    """The versions in force at ``moment``, one per pair that had rules by then.

    The scan skips periods that were over by then.  Of the rest, the pair's
    latest start holds, also where an older row does not know its end yet.
    """
    cut = moment_cut(moment)
    open_then = _stored(spark, path).where(F.col("valid_from") <= cut)
    open_then = open_then.where(F.col("valid_until").isNull() | (F.col("valid_until") > cut))
    return latest_per_key(open_then, PAIR, ("valid_from", "id")).select(*PAIR, "valid_from", "id", "json_str")


def compact_periods(spark: SparkSession, path: str) -> None:
    """Rewrite the table with one row per version; the old files stay beside it under a ``.replaced-`` name."""
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    read_periods(spark, path).repartitionByRange("valid_from", "id").sortWithinPartitions("valid_from").write.parquet(staging)
    put_in_place(spark, staging, path)

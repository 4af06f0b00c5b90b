"""Incrementally maintained views over the log as a stream.

Spark refuses ``row_number`` and exact distinct counts on streams, so the
latest-state view keeps one ``max_by`` per key in the state store, and the
daily counts keep one counter per day.  Both publish their changed rows
after every micro-batch to a change-log folder (``batch_id`` + row), and
readers take each key's row from the highest batch: an upsert by key that
needs no table format with MERGE support.

The replay filter keeps no state at all: each micro-batch removes ids the
output already holds (restricted to the batch's block range) and ids
repeated inside the batch, so a late copy of an old operation is dropped
while a late first arrival is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.schema import CONFIRM_VOTE, LOG_COLUMNS, OPERATIONS_SCHEMA, SET_RULES
from ledgerlens.session import configure
from ledgerlens.sources.sinks import append_operations, block_bucket, in_block_ranges
from ledgerlens.streaming.ingest import MAX_FILES_PER_TRIGGER, path_exists


def log_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The stored log read as a stream of files in ``folder`` (explicit schema)."""
    configure(spark)
    reader = spark.readStream.schema(OPERATIONS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*LOG_COLUMNS)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# -- replayed blocks -------------------------------------------------------------

def dedup_batch(batch: DataFrame, out_path: str) -> None:
    """Append the batch's operations whose id the output does not hold yet."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        # One number per block range: few, and only these ranges of the output are read.
        held = batch.where("block_num is not null").select(block_bucket().alias("range")).distinct()
        ranges = [row["range"] for row in held.collect()]
        if not ranges:
            return
        fresh = batch.dropDuplicates(["id"])
        if path_exists(spark, out_path):
            seen = spark.read.schema(OPERATIONS_SCHEMA).parquet(out_path)
            if "block_bucket" in seen.columns:
                seen = seen.where(F.col("block_bucket").isin(ranges))
            seen = seen.where(in_block_ranges(ranges)).select("id").distinct()
            fresh = fresh.join(seen, "id", "left_anti")
        append_operations(fresh, out_path)
    finally:
        batch.unpersist()


def start_dedup_stream(ops_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each operation (by ``id``) to ``out_path`` once, across batches and restarts."""
    writer = ops_stream.writeStream.foreachBatch(lambda b, _i: dedup_batch(b, out_path)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start()


# -- change-log sinks ------------------------------------------------------------

def _changelog_writer(path: str):
    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return _write


def start_changelog(updates: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation and append the rows that each micro-batch changes to ``path``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(_changelog_writer(path))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """Current rows of a change-log folder: per key, the row of the highest batch.

    ``schema`` (a StructType or DDL text) names the columns returned.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    window = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_pick", F.row_number().over(window)).where("_pick = 1")
    return latest.select(*schema.fieldNames())


# -- latest state ---------------------------------------------------------------

LATEST_STATE_KEYS = ["kind", "delegator", "voter"]
LATEST_STATE_SCHEMA = "kind string, delegator string, voter string, id bigint, moment decimal(14,4), voter_of_row string"
DAILY_COUNTS_SCHEMA = "count bigint, date timestamp"


def latest_state_updates(ops_stream: DataFrame) -> DataFrame:
    """Per key, the newest row by (moment, id): rules per pair, last confirmation per delegator.

    ``kind`` is ``'rules'`` (key: delegator, voter) or ``'confirmation'``
    (key: delegator, with voter ``''``).  The state holds one row per key and
    never expires: old rules stay in force however old they are.
    """
    tagged = ops_stream.where(F.col("operation_type").isin(SET_RULES, CONFIRM_VOTE)).select(
        F.when(F.col("operation_type") == SET_RULES, F.lit("rules")).otherwise(F.lit("confirmation")).alias("kind"),
        "delegator",
        F.when(F.col("operation_type") == SET_RULES, F.col("voter")).otherwise(F.lit("")).alias("voter"),
        F.struct("moment", "id").alias("_order"),
        F.struct("id", "moment", F.col("voter").alias("voter_of_row")).alias("_row"),
    )
    best = tagged.groupBy(*LATEST_STATE_KEYS).agg(F.max_by("_row", "_order").alias("_best"))
    return best.select(*LATEST_STATE_KEYS, "_best.id", "_best.moment", "_best.voter_of_row")


def start_latest_state_stream(ops_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest-state view current; changed keys are appended to ``out_path``."""
    return start_changelog(latest_state_updates(ops_stream), out_path, checkpoint, trigger)


# -- daily counts -------------------------------------------------------------------

def daily_count_updates(ops_stream: DataFrame) -> DataFrame:
    """Rows per UTC day; late rows for earlier days update their day's count."""
    return ops_stream.groupBy(F.date_trunc("day", "timestamp").alias("date")).agg(F.count(F.lit(1)).alias("count"))


def start_daily_counts_stream(ops_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-day counts current; changed days are appended to ``out_path``."""
    return start_changelog(daily_count_updates(ops_stream).select("count", "date"), out_path, checkpoint, trigger)

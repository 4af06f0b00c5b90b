"""Streaming ingestion of landed block files into the log.

Block files land in a folder (one file per delivery batch, from any feed).
A checkpointed file-stream source picks up each new file once; every
micro-batch runs the batch ingestion plan and appends its rows to the log
table, its refused rows to the quarantine and, once its rows are committed,
publishes the ``last_processed_block`` cursor and the lag readings in the
properties change log.

Repeats are handled without a watermark, so nothing is lost to lateness:
each micro-batch compares its rows with what is stored for its block range
(partition pruning on ``block_bucket``), so one that is re-run after a failure
appends nothing twice.  Copies of a block with differing content may land in
different micro-batches.  The log keeps the rows of each with a digest of the
copy, and :func:`read_log` shows those of the copy that batch ingestion would
have chosen, whatever the order of landing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.columns import block_time, format_instant
from ledgerlens.operators.blocks import lag_seconds
from ledgerlens.plans.ingest import plan_ingest
from ledgerlens.schema import CHAIN_BLOCKS_SCHEMA, LOG_COLUMNS, OPERATIONS_SCHEMA, PROPERTIES_LOG_SCHEMA
from ledgerlens.session import configure
from ledgerlens.sources.blocks import copy_preference, merge_block_feeds
from ledgerlens.sources.sinks import BLOCK_BUCKET_WIDTH, append_operations, block_bucket, path_exists, write_quarantine

LAG_EVERY, BUFFERING_LAG = 50, 200
"""Blocks between lag readings, and seconds of lag above which blocks are buffered."""

REFUSED = "block_num int, transaction_num int, operation_num int, reason string, transaction_id string, json string"
START_MARKER = "ledgerlens_start_block"
# Files taken per micro-batch by default: a backlog is caught up in bounded
# batches instead of one batch holding everything that landed.
MAX_FILES_PER_TRIGGER = 1000


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file-name filter that stream the Parquet table at ``path``.

    A table is a folder of part files or a single file; Spark streams only
    folders, so a file is named by a filter on the folder that holds it.
    """
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(location).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


def landed_blocks_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A streaming DataFrame of block files landing in ``folder`` (explicit schema).

    At most ``max_files_per_trigger`` files enter one micro-batch (``None``
    for no limit).
    """
    configure(spark)
    reader = spark.readStream.schema(CHAIN_BLOCKS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def pinned_start_block(spark: SparkSession, checkpoint: str, start_block: int | None) -> int | None:
    """The start block of a stream, fixed by its first run.

    The first run records ``start_block`` beside its checkpoint; a restart
    with an existing checkpoint reads the recorded value back and ignores a
    changed argument, so a resumed stream never skips or repeats blocks.
    """
    marker = f"{checkpoint.rstrip('/')}/{START_MARKER}"
    if path_exists(spark, marker):
        row = spark.read.schema("start_block long").json(marker).first()
        return None if row is None else row["start_block"]
    spark.createDataFrame([(start_block,)], "start_block long").coalesce(1).write.json(marker)
    return start_block


def _stored_log(spark: SparkSession, paths: list[str], lo: int, hi: int) -> DataFrame | None:
    """Stored rows of blocks ``lo..hi``; partition folders outside the range are pruned."""
    frames = []
    for path in paths:
        if path_exists(spark, path):
            df = spark.read.schema(OPERATIONS_SCHEMA).parquet(path)
            if "block_bucket" in df.columns:
                df = df.where(F.col("block_bucket").between(lo // BLOCK_BUCKET_WIDTH, hi // BLOCK_BUCKET_WIDTH))
            frames.append(df.where(F.col("block_num").between(lo, hi)).select(*LOG_COLUMNS))
    return reduce(DataFrame.unionByName, frames) if frames else None


# -- delivered copies of blocks -------------------------------------------------------

def _copies_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_copies"


def _with_copy(merged: DataFrame) -> DataFrame:
    """Add ``copy``, a digest of the block's content, and ``preference``, its place among all copies."""
    content = F.to_json(F.struct("timestamp", "transactions"))
    return merged.withColumns({"copy": F.sha2(content, 256), "preference": copy_preference()})


def keep_winning_copies(rows: DataFrame, log_path: str) -> DataFrame:
    """Drop rows of block copies that a preferred copy with other content has replaced.

    ``rows`` are stored rows with ``block_num`` and ``copy``.  Only blocks
    delivered with differing content take part in the join.
    """
    spark = rows.sparkSession
    if not path_exists(spark, _copies_path(log_path)):
        return rows
    copies = spark.read.parquet(_copies_path(log_path)).groupBy(F.col("block_num").alias("contested")).agg(
        F.min_by("copy", "preference").alias("winner"), F.min("copy").alias("least"), F.max("copy").alias("most")
    )
    contested = copies.where("least <> most").select("contested", "winner")
    joined = rows.join(contested, F.col("block_num") == F.col("contested"), "left")
    return joined.where(F.col("winner").isNull() | (F.col("winner") == F.col("copy"))).select(*rows.columns)


def _unseen(rows: DataFrame, path: str, keys: list[str], lo: int, hi: int) -> DataFrame:
    """Rows whose keys the folder at ``path`` does not hold yet for blocks ``lo..hi``."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    named = StructType([field for field in rows.schema.fields if field.name in {*keys, "block_num"}])
    seen = spark.read.schema(named).parquet(path)
    if "block_bucket" in seen.columns:
        seen = seen.where(F.col("block_bucket").between(lo // BLOCK_BUCKET_WIDTH, hi // BLOCK_BUCKET_WIDTH))
    seen = seen.where(F.col("block_num").between(lo, hi)).select(*keys).distinct()
    return rows.join(seen, keys, "left_anti").select(*rows.columns)


# -- properties published by the stream ------------------------------------------------

PUBLISHED = ["lag", "lag_update_time", "lag_description", "buffering", "last_processed_block"]
RUNS = "low long, high long"
SEQ_STEP = 10
"""The sequence number of a property write is its block number times this, plus the key's place in ``PUBLISHED``."""


# Fixed text the ingester writes beside every lag reading.
LAG_DESCRIPTION = (
    "Lag field shows a delay between current timestamp and the timestamp of last processed block in seconds."
)


def lag_property_changes(blocks: DataFrame, clock: Column | None = None) -> DataFrame:
    """``block_num, key, value`` of the lag readings for every block number divisible by 50.

    ``clock`` is "now", by default the current time; it may be a column of
    ``blocks``.  Of several copies of a block the one with the earliest clock
    counts, then the one with the smaller lag; copies whose time does not
    parse give no reading.
    """
    now = F.current_timestamp() if clock is None else clock
    timed = blocks.where(F.col("block_num") % LAG_EVERY == 0).select(
        "block_num", now.alias("now"), block_time("timestamp").alias("made")
    )
    lag = lag_seconds(F.col("now"), F.col("made"))
    reading = timed.where("now is not null and made is not null").groupBy("block_num").agg(
        F.min(F.struct("now", lag.alias("lag"))).alias("r")
    )
    values = {
        "lag": F.col("r.lag").cast("string"),
        "lag_update_time": format_instant("r.now"),
        "lag_description": F.lit(LAG_DESCRIPTION),
        "buffering": (F.col("r.lag") > BUFFERING_LAG).cast("string"),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in values.items()])
    return reading.select("block_num", F.inline(pairs))


def _publish(changes: DataFrame, properties_path: str) -> None:
    """Append ``block_num, key, value`` rows to the properties change log, each (block, key) once.

    Numbers follow from block and key, so no ordering of all rows is needed
    and a repeated micro-batch finds its writes already there.
    """
    spark = changes.sparkSession
    place = F.array_position(F.array(*map(F.lit, PUBLISHED)), F.col("key")) - 1
    numbered = changes.select(
        (F.col("block_num").cast("long") * SEQ_STEP + place).alias("seq"),
        "key",
        "value",
        F.current_timestamp().alias("written_at"),
    )
    if path_exists(spark, properties_path):
        written = spark.read.schema(PROPERTIES_LOG_SCHEMA).parquet(properties_path).select("seq")
        numbered = numbered.join(written, "seq", "left_anti").select("seq", "key", "value", "written_at")
    numbered.write.mode("append").parquet(properties_path)


def _advance_runs(blocks: DataFrame, state_path: str, batch_id: int) -> DataFrame:
    """Runs of landed block numbers (``low, high``) after this micro-batch, stored beside the checkpoint.

    The state has one row per unbroken run, however many blocks landed.
    """
    spark = blocks.sparkSession
    target, before = f"{state_path}/batch-{batch_id}", f"{state_path}/batch-{batch_id - 1}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        numbers = blocks.select("block_num").distinct()
        follows = numbers.select((F.col("block_num") + 1).alias("block_num"))
        leads = numbers.select((F.col("block_num") - 1).alias("block_num"))
        edges = numbers.join(follows, "block_num", "left_anti").select("block_num", F.lit(1).alias("open"))
        edges = edges.union(numbers.join(leads, "block_num", "left_anti").select(F.col("block_num") + 1, F.lit(-1)))
        if path_exists(spark, before):
            old = spark.read.schema(RUNS).parquet(before)
            edges = edges.union(old.select("low", F.lit(1))).union(old.select(F.col("high") + 1, F.lit(-1)))
        # Edges are few: two per run.  A run ends where as many runs closed as opened.
        changes = edges.groupBy("block_num").agg(F.sum("open").alias("open")).where("open <> 0")
        order = Window.orderBy("block_num")
        depth = changes.withColumn("depth", F.sum("open").over(order)).withColumn("was", F.col("depth") - F.col("open"))
        ends = depth.where("depth = 0 or was = 0").withColumn("high", F.lead("block_num").over(order) - 1)
        runs = ends.where("was = 0").select(F.col("block_num").cast("long").alias("low"), F.col("high").cast("long").alias("high"))
        runs.coalesce(1).write.mode("append").parquet(target)
    return spark.read.schema(RUNS).parquet(target)


def ingest_batch(
    batch: DataFrame,
    log_path: str,
    quarantine_path: str,
    stored_paths: list[str],
    start_block: int | None,
    properties_path: str | None = None,
    state_path: str | None = None,
    batch_id: int = 0,
    clock: Column | None = None,
) -> None:
    """Ingest one micro-batch of landed blocks (idempotent when re-run).

    Stores the operations first, then the delivered copies, then the cursor,
    then the lag readings, so nothing published runs ahead of the log.
    """
    spark = batch.sparkSession
    batch = batch.where(F.col("block_num").isNotNull())
    if start_block is not None:
        batch = batch.where(F.col("block_num") >= F.lit(start_block))
    batch = batch.persist()
    try:
        lo, hi = batch.agg(F.min("block_num"), F.max("block_num")).first()
        if lo is not None:
            merged = _with_copy(merge_block_feeds(batch))
            fresh = _unseen(merged, _copies_path(log_path), ["block_num", "copy"], lo, hi).persist()
            copy_of = fresh.select("block_num", "copy")
            plan = plan_ingest(fresh, _stored_log(spark, stored_paths, lo, hi), merge=False, cache=True, first_block=lo)
            try:
                rows = plan.rows.join(copy_of, "block_num")
                append_operations(_unseen(rows, log_path, ["id", "copy"], lo, hi), log_path, extra=("copy",))
                refused = plan.quarantine.join(copy_of, "block_num")
                places = ["block_num", "transaction_num", "operation_num", "copy"]
                write_quarantine(_unseen(refused, quarantine_path, places, lo, hi), quarantine_path)
            finally:
                plan.classified.unpersist()
                fresh.unpersist()
            delivered = merged.select("block_num", "copy", "preference").withColumn("block_bucket", block_bucket())
            # One task writes a block range, which holds few narrow rows: one file each, not one from every task.
            delivered = delivered.repartition("block_bucket")
            delivered.write.mode("append").partitionBy("block_bucket").parquet(_copies_path(log_path))
        if properties_path is not None:
            runs = _advance_runs(batch, state_path, batch_id)
            first = F.min("low") if start_block is None else F.lit(start_block)
            begin = runs.agg(first.cast("long")).first()[0]
            cursor = runs.where(F.lit(begin).between(F.col("low"), F.col("high")))
            value = F.col("high").cast("string").alias("value")
            _publish(cursor.select(F.col("high").alias("block_num"), F.lit("last_processed_block").alias("key"), value), properties_path)
            _publish(lag_property_changes(batch, clock), properties_path)
    finally:
        batch.unpersist()


def start_ingest_stream(
    blocks_stream: DataFrame,
    log_path: str,
    checkpoint: str,
    quarantine_path: str,
    stored_paths: list[str] | None = None,
    start_block: int | None = None,
    properties_path: str | None = None,
    trigger: dict | None = None,
    clock: Column | None = None,
) -> StreamingQuery:
    """Start continuous ingestion of ``blocks_stream`` into the log at ``log_path``.

    ``stored_paths`` are logs written before (checked for ids already
    stored).  ``trigger`` is passed to ``DataStreamWriter.trigger``:
    ``{"availableNow": True}`` to catch up and stop, ``{"processingTime":
    "10 seconds"}`` to follow the chain.  With ``properties_path`` each
    committed micro-batch then publishes the cursor ``last_processed_block``
    (the end of the gap-free run from the start block) and the lag readings;
    ``clock`` is "now" for these, by default the current time.
    """
    spark = blocks_stream.sparkSession
    start = pinned_start_block(spark, checkpoint, start_block)
    stored = list(stored_paths or [])
    state_path = f"{checkpoint.rstrip('/')}_landed_runs"

    def _each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, log_path, quarantine_path, stored, start, properties_path, state_path, batch_id, clock)

    writer = blocks_stream.writeStream.foreachBatch(_each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The rows a stream appended to ``log_path`` (empty when none yet), of each block's winning copy."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], OPERATIONS_SCHEMA)
    schema = StructType([*OPERATIONS_SCHEMA.fields, StructField("copy", StringType())])
    rows = spark.read.schema(schema).parquet(log_path).select(*LOG_COLUMNS, "copy")
    return keep_winning_copies(rows, log_path).select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str, log_path: str) -> DataFrame:
    """The operations a stream refused, of each block's winning copy."""
    rows = spark.read.schema(f"{REFUSED}, copy string").parquet(quarantine_path).drop("ingest_run")
    return keep_winning_copies(rows, log_path).drop("copy")

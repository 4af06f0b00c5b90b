"""Audits of the landed raw blocks and of the ingestion cursor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import block_time, timestamp_value
from ledgerlens.sources.blocks import PREFERRED_FEED

# Width, in blocks, of the ranges used to pair the two ends of block gaps.
GAP_BUCKET_WIDTH = 1_000_000


def audit_blocks(blocks: DataFrame) -> DataFrame:
    """One row per landed copy: transaction count, consistent numbering, parsable time.

    ``numbers_match`` is true when every transaction carries the block's own
    number (true for an empty block, false when one is null or different);
    ``time_valid`` is true when the block time is real ISO text.
    """
    return blocks.select(
        "block_num",
        "feed",
        "landed_at",
        F.size("transactions").cast("int").alias("transactions"),
        F.coalesce(
            F.forall("transactions", lambda t: F.coalesce(t["block_num"] == F.col("block_num"), F.lit(False))),
            F.lit(False),
        ).alias("numbers_match"),
        block_time("timestamp").isNotNull().alias("time_valid"),
    )


def late_blocks(blocks: DataFrame, delay_seconds: float = 600) -> DataFrame:
    """Copies that landed more than ``delay_seconds`` after their block time."""
    parsed = blocks.select("block_num", "feed", "landed_at", block_time("timestamp").alias("_t")).where(
        F.col("_t").isNotNull()
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("_t")).cast("double") / F.lit(1_000_000.0)
    return parsed.select("block_num", "feed", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > F.lit(float(delay_seconds))
    )


def seconds_behind(now: Column, ts: Column) -> Column:
    """Whole seconds from ``ts`` to ``now``, floored, computed on exact microseconds."""
    micros = (F.unix_micros(now) - F.unix_micros(ts)).cast("decimal(20,0)")
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def lag_seconds(now: Column, ts: Column) -> Column:
    """Ingestion lag: seconds behind, with anything under 3 (negatives too) as 0."""
    behind = seconds_behind(now, ts)
    return F.when(behind < 3, F.lit(0).cast("long")).otherwise(behind)


def block_lag(blocks: DataFrame, now, every: int = 50, buffering_above: int = 200) -> DataFrame:
    """Lag and buffering for each block whose number is divisible by ``every``.

    Only copies whose time parses count; a block's feeds collapse to one row
    (the preferred feed's copy, else the earliest landed).
    """
    sampled = blocks.where(F.col("block_num") % every == 0).select(
        "block_num", "feed", "landed_at", block_time("timestamp").alias("_t")
    ).where(F.col("_t").isNotNull())
    order = Window.partitionBy("block_num").orderBy(
        F.when(F.col("feed") == PREFERRED_FEED, 0).otherwise(1), F.col("feed"), F.col("landed_at")
    )
    one = sampled.withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    lag = lag_seconds(timestamp_value(now), F.col("_t"))
    return one.select("block_num", lag.alias("lag"), (lag > buffering_above).alias("buffering"))


def feed_disagreement(blocks: DataFrame, feeds: tuple[str, str] = ("feed-a", "feed-b")) -> DataFrame:
    """Blocks delivered by both feeds whose copies differ.

    ``differs`` lists, sorted, which of ``block_id``, ``previous``,
    ``timestamp`` and ``transactions`` differ (null equals only null).  Each
    feed's earliest landed copy is compared; one aggregation per block.
    """
    fields = ["block_id", "previous", "timestamp", "transactions"]
    # Transactions shrink to a digest where they are read.
    digest = F.sha2(F.to_json("transactions"), 256).alias("transactions")
    narrow = blocks.select("block_num", "feed", "landed_at", "block_id", "previous", "timestamp", digest)

    def earliest(feed: str) -> Column:
        ours = F.col("feed") == feed
        return F.min_by(F.when(ours, F.struct(*fields)), F.when(ours, F.struct(F.col("landed_at").isNull(), "landed_at")))

    paired = (
        narrow.groupBy("block_num")
        .agg(earliest(feeds[0]).alias("_a"), earliest(feeds[1]).alias("_b"))
        .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    )
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"_a.{f}").eqNullSafe(F.col(f"_b.{f}")), F.lit(f)) for f in sorted(fields)])
    )
    return paired.select("block_num", diffs.alias("differs")).where(F.size("differs") > 0)


def block_gap_report(blocks: DataFrame, width: int = GAP_BUCKET_WIDTH) -> DataFrame:
    """Maximal runs of block numbers no feed delivered, between the first and last landed block.

    A gap starts after a present block whose successor is absent and ends
    before a present block whose predecessor is absent; both sets come from
    anti-joins of the distinct block numbers with themselves shifted by one.
    Each start is paired with the first end at or after it, inside block
    ranges of ``width`` and, across ranges, through a tiny per-range table.
    """
    present = blocks.select("block_num").where(F.col("block_num").isNotNull()).distinct()
    lo = present.agg(F.min("block_num")).scalar()
    hi = present.agg(F.max("block_num")).scalar()
    shifted_down = present.select((F.col("block_num") - 1).alias("block_num"))
    shifted_up = present.select((F.col("block_num") + 1).alias("block_num"))
    starts = (
        present.join(shifted_down, "block_num", "left_anti")
        .where(F.col("block_num") < hi)
        .select((F.col("block_num") + 1).alias("v"), F.lit(0).alias("kind"))
    )
    ends = (
        present.join(shifted_up, "block_num", "left_anti")
        .where(F.col("block_num") > lo)
        .select((F.col("block_num") - 1).alias("v"), F.lit(1).alias("kind"))
    )
    marks = starts.unionByName(ends).withColumn("_bucket", F.floor(F.col("v") / width))
    following = Window.partitionBy("_bucket").orderBy("v", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = marks.withColumn("_end", F.first(F.when(F.col("kind") == 1, F.col("v")), ignorenulls=True).over(following))
    open_starts = local.where(F.col("kind") == 0)
    # Starts whose end lies in a later range: the smallest end of any later
    # range, from a table with one row per range (a few rows per million blocks).
    range_ends = marks.where(F.col("kind") == 1).groupBy("_bucket").agg(F.min("v").alias("_min_end"))
    start_ranges = open_starts.select("_bucket").distinct().withColumn("_min_end", F.lit(None).cast("long"))
    later = Window.orderBy("_bucket").rangeBetween(1, Window.unboundedFollowing)
    carried = (
        range_ends.unionByName(start_ranges)
        .withColumn("_next_end", F.min("_min_end").over(later))
        .groupBy("_bucket")
        .agg(F.first("_next_end").alias("_next_end"))
    )
    resolved = open_starts.join(carried, "_bucket", "left").select(
        F.col("v").cast("int").alias("first_missing"),
        F.coalesce(F.col("_end"), F.col("_next_end")).cast("int").alias("last_missing"),
    )
    return resolved.withColumn("blocks", (F.col("last_missing") - F.col("first_missing") + 1).cast("int"))


def gap_free_cursor(block_numbers: DataFrame, start) -> DataFrame:
    """One row ``last_processed_block``: end of the unbroken run of blocks from ``start``.

    The largest b >= start such that every number from start to b is
    present; null when ``start`` itself is absent.  Computed as the smallest
    present block at or after ``start`` whose successor is absent (an
    anti-join of the distinct numbers with themselves shifted by one), so no
    global ordering is needed.
    """
    start_col = F.lit(start) if not isinstance(start, Column) else start
    present = block_numbers.select(F.col("block_num").cast("long").alias("block_num")).where(
        F.col("block_num") >= start_col
    ).distinct()
    successors = present.select((F.col("block_num") - 1).alias("block_num"))
    run_ends = present.join(successors, "block_num", "left_anti").select("block_num", F.lit("end").alias("_tag"))
    tagged = present.select("block_num", F.lit("present").alias("_tag")).unionByName(run_ends)
    return tagged.agg(
        F.when(
            F.max(F.when((F.col("_tag") == "present") & (F.col("block_num") == start_col), 1)) == 1,
            F.min(F.when(F.col("_tag") == "end", F.col("block_num"))),
        ).cast("long").alias("last_processed_block")
    )

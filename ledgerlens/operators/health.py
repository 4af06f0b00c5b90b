"""Health checks of ingestion and activity, as queries.

Every check returns rows ``check, observed, threshold, passed`` so checks
union into one report.  ``passed`` is never null: an empty activity window
fails the activity checks, and a missing or unparsable property fails its
check with a null ``observed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import payload_accepted, timestamp_value, to_day
from ledgerlens.operators.properties import typed_properties
from ledgerlens.operators.relational import recent_operations
from ledgerlens.schema import CONFIRM_VOTE, SEND_VOTEORDER

WINDOW = "3 days"
MIN_VOLUME = 4
MAX_REJECTION_SHARE = 0.5
MIN_CONFIRMATION_SHARE = 0.6
MAX_LAG_SECONDS = 20
MAX_READING_AGE_SECONDS = 300
MIN_SOURCES = 1
MAX_HEAD_DISTANCE = 18


def _row(check: str, observed: Column, threshold: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        observed.cast("double").alias("observed"),
        threshold.cast("double").alias("threshold"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _rows(df: DataFrame, *rows: Column) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _activity_counts(window: DataFrame) -> DataFrame:
    is_confirm = F.col("operation_type") == CONFIRM_VOTE
    return window.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_confirm).alias("confirms"),
        F.count_if(is_confirm & ~payload_accepted("json_str")).alias("rejections"),
        F.count_if(F.col("operation_type") == SEND_VOTEORDER).alias("orders"),
    )


def _activity_rows(counts: DataFrame) -> list[Column]:
    rows, confirms, rejections, orders = (F.col(c) for c in ("rows", "confirms", "rejections", "orders"))
    some = rows > 0
    rej_limit = F.lit(MAX_REJECTION_SHARE) * confirms
    conf_limit = F.lit(MIN_CONFIRMATION_SHARE) * orders
    return [
        _row("volume", rows, F.lit(MIN_VOLUME), rows >= MIN_VOLUME),
        _row("rejections", rejections, rej_limit, some & (rejections <= rej_limit)),
        _row("confirmations", confirms, conf_limit, some & (confirms >= conf_limit)),
    ]


def activity_checks(ops: DataFrame, now, max_rows: int | None = None) -> DataFrame:
    """Volume, rejection and confirmation checks over rows stamped after ``now - 3 days``.

    One aggregation pass computes all three.  With ``max_rows`` only the
    newest rows of the window are looked at, as a capped API response would.
    """
    window = recent_operations(ops, now, WINDOW, max_rows)
    return _activity_rows_for(_activity_counts(window))


def _activity_rows_for(counts: DataFrame) -> DataFrame:
    return _rows(counts, *_activity_rows(counts))


def health_volume(ops: DataFrame, now, max_rows: int | None = None) -> DataFrame:
    """Passes with at least 4 rows in the window."""
    return _check(ops, now, max_rows, "volume")


def health_rejections(ops: DataFrame, now, max_rows: int | None = None) -> DataFrame:
    """Passes when rejections are at most half the confirmations (rows but no confirmations pass)."""
    return _check(ops, now, max_rows, "rejections")


def health_confirmations(ops: DataFrame, now, max_rows: int | None = None) -> DataFrame:
    """Passes when confirmations are at least 60% of the vote orders."""
    return _check(ops, now, max_rows, "confirmations")


def _check(ops: DataFrame, now, max_rows, name: str) -> DataFrame:
    counts = _activity_counts(recent_operations(ops, now, WINDOW, max_rows))
    return _activity_rows_for(counts).where(F.col("check") == name)


def _property_rows(state: DataFrame, now: Column, head: Column) -> list[Column]:
    lag = F.col("lag")
    age = (F.unix_micros(now) - F.unix_micros(F.col("lag_update_time"))).cast("double") / F.lit(1_000_000.0)
    sources = F.size(F.col("block_sources"))
    distance = head.cast("long") - F.col("last_processed_block")
    return [
        _row("lag", lag, F.lit(MAX_LAG_SECONDS), lag < MAX_LAG_SECONDS),
        _row("freshness", age, F.lit(MAX_READING_AGE_SECONDS), age < MAX_READING_AGE_SECONDS),
        _row("sources", sources, F.lit(MIN_SOURCES), sources > MIN_SOURCES),
        _row("head_distance", distance, F.lit(MAX_HEAD_DISTANCE), distance <= MAX_HEAD_DISTANCE),
    ]


def property_checks(current: DataFrame, now, head: Column | None = None) -> DataFrame:
    """Lag, freshness, sources and head-distance checks on the current properties.

    ``head`` is the highest landed block (a Column, e.g. a scalar subquery);
    without it the head-distance check is left out.
    """
    state = typed_properties(current)
    rows = _property_rows(state, timestamp_value(now), head if head is not None else F.lit(None))
    out = _rows(state, *rows)
    if head is None:
        out = out.where(F.col("check") != "head_distance")
    return out


def head_block(blocks: DataFrame) -> Column:
    """The highest landed block number, as a scalar subquery Column."""
    return blocks.agg(F.max("block_num")).scalar()


def health_lag(current: DataFrame) -> DataFrame:
    """Passes when the published lag is under 20 seconds."""
    return property_checks(current, F.current_timestamp()).where(F.col("check") == "lag")


def health_freshness(current: DataFrame, now) -> DataFrame:
    """Passes when the lag reading is less than 300 seconds old."""
    return property_checks(current, now).where(F.col("check") == "freshness")


def health_sources(current: DataFrame) -> DataFrame:
    """Passes with more than one block feed."""
    return property_checks(current, F.current_timestamp()).where(F.col("check") == "sources")


def health_head_distance(current: DataFrame, blocks: DataFrame) -> DataFrame:
    """Passes when the cursor is at most 18 blocks behind the highest landed block."""
    return property_checks(current, F.current_timestamp(), head_block(blocks)).where(
        F.col("check") == "head_distance"
    )


def health_report(ops: DataFrame, current: DataFrame, blocks: DataFrame, now, max_rows: int | None = None) -> DataFrame:
    """All seven checks in one report."""
    counts = _activity_counts(recent_operations(ops, now, WINDOW, max_rows))
    return _activity_rows_for(counts).unionByName(property_checks(current, now, head_block(blocks)))


def health_daily_history(ops: DataFrame) -> DataFrame:
    """The three activity checks replayed at every midnight of the log's history.

    For day D, ``now`` is the midnight ending D and the window is every row
    stamped after ``now - 3 days`` (no upper bound).  A row at time t is in
    the window of every day up to ``last_day(t)``: the day two days after its
    own, or one day after when t is exactly midnight.  Counts per
    ``last_day`` are aggregated once, and each day's window is a suffix sum
    over the small day table, so the log is scanned once.
    """
    ts = F.col("timestamp")
    own = to_day(ts)
    at_midnight = ts == F.to_timestamp(own)
    last_day = F.when(at_midnight, F.date_add(own, 1)).otherwise(F.date_add(own, 2))
    is_confirm = F.col("operation_type") == CONFIRM_VOTE
    per_last = ops.groupBy(last_day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_confirm).alias("confirms"),
        F.count_if(is_confirm & ~payload_accepted("json_str")).alias("rejections"),
        F.count_if(F.col("operation_type") == SEND_VOTEORDER).alias("orders"),
    )
    first_day = ops.agg(F.min(own)).scalar()
    final_day = ops.agg(F.max(own)).scalar()
    calendar = ops.sparkSession.range(1).select(F.explode(F.sequence(first_day, final_day)).alias("day"))
    suffix = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(per_last, "day", "full_outer")
    sums = joined.select(
        "day",
        *[F.coalesce(F.sum(c).over(suffix), F.lit(0)).alias(c) for c in ("rows", "confirms", "rejections", "orders")],
    ).where(F.col("day").between(first_day, final_day))
    rows = _activity_rows(sums)
    return sums.select("day", F.explode(F.array(*rows)).alias("_r")).select("day", "_r.*")

"""Activity summaries over the log.

All are single-pass hash aggregations with map-side partial aggregation, so
a hot key is pre-aggregated in every map task before the shuffle.  Exact
distinct counts (``voters_count``, ``delegators_count``, ``stats``) plan as
a two-level aggregation keyed first by (key, counted value), which spreads a
hot key's distinct values over all reducers.  Every stored row counts,
repeats included, and names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import payload_accepted, to_day
from ledgerlens.schema import CONFIRM_VOTE, SEND_VOTEORDER


def _is_order() -> Column:
    return F.col("operation_type") == SEND_VOTEORDER


def _is_confirm() -> Column:
    return F.col("operation_type") == CONFIRM_VOTE


def _activity_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("operations_count"),
        F.max("moment").alias("latest_moment"),
        F.min("moment").alias("first_moment"),
        F.max("timestamp").alias("latest_timestamp"),
        F.min("timestamp").alias("first_timestamp"),
    ]


def _order_columns() -> list[Column]:
    return [
        F.count_if(_is_order()).alias("voteorders"),
        F.count_if(_is_confirm()).alias("confirmed_voteorders"),
        F.max(F.when(_is_order(), F.col("moment"))).alias("last_voteorder"),
        F.max(F.when(_is_confirm(), F.col("moment"))).alias("last_confirmation"),
    ]


def activity_summary(ops: DataFrame, keys: list[str], distinct_of: str | None = None, distinct_name: str | None = None) -> DataFrame:
    """Counts, first/last moments and timestamps, vote orders and confirmations per key.

    With ``distinct_of``, also the exact number of distinct values of that
    column (over all operation types) as ``distinct_name``, placed after the
    timestamps.  Confirmations include rejections.
    """
    aggs = _activity_columns()
    if distinct_of is not None:
        aggs.append(F.count_distinct(distinct_of).alias(distinct_name or f"{distinct_of}s_count"))
    aggs.extend(_order_columns())
    return ops.groupBy(*keys).agg(*aggs)


def delegators(ops: DataFrame) -> DataFrame:
    """Activity per delegator, with the number of distinct voters."""
    return activity_summary(ops, ["delegator"], "voter", "voters_count")


def voters(ops: DataFrame) -> DataFrame:
    """Activity per voter, with the number of distinct delegators."""
    return activity_summary(ops, ["voter"], "delegator", "delegators_count")


def delegators_voters(ops: DataFrame) -> DataFrame:
    """Activity per (delegator, voter) pair; (a, b) and (b, a) are different pairs."""
    return activity_summary(ops, ["delegator", "voter"])


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column ``count``: the number of rows (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def stats(ops: DataFrame) -> DataFrame:
    """One row: all operations, and the delegators and voters with a confirmation.

    One scan: the distinct counts only see names of ``confirm_vote`` rows
    (rejections included).
    """
    return ops.agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_distinct(F.when(_is_confirm(), F.col("delegator"))).alias("delegators"),
        F.count_distinct(F.when(_is_confirm(), F.col("voter"))).alias("voters"),
    )


def operations_per_day(ops: DataFrame) -> DataFrame:
    """Rows per UTC day, newest day first; ``date`` is the day's midnight. Idle days are absent."""
    return (
        ops.groupBy(F.date_trunc("day", "timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("count", "date")
        .orderBy(F.col("date").desc())
    )


def operations_per_day_by_type(ops: DataFrame) -> DataFrame:
    """Rows per UTC day and operation type."""
    return ops.groupBy(F.date_trunc("day", "timestamp").alias("date"), "operation_type").agg(
        F.count(F.lit(1)).alias("count")
    )


def daily_active_accounts(ops: DataFrame) -> DataFrame:
    """Per UTC day: distinct delegators, distinct voters and rows."""
    return ops.groupBy(to_day("timestamp").alias("day")).agg(
        F.count_distinct("delegator").alias("delegators"),
        F.count_distinct("voter").alias("voters"),
        F.count(F.lit(1)).alias("operations"),
    )


def top_delegators(ops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` delegators with the most rows, ties by name; with their rank 1..k.

    The per-delegator counts are aggregated first, so the final top-k sort
    sees one row per delegator and runs as a bounded ``TakeOrderedAndProject``.
    """
    counts = ops.groupBy("delegator").agg(F.count(F.lit(1)).alias("operations_count"))
    top = counts.orderBy(F.col("operations_count").desc(), F.col("delegator").asc()).limit(k)
    rank = Window.orderBy(F.col("operations_count").desc(), F.col("delegator").asc())
    return top.select(F.row_number().over(rank).alias("rank"), "delegator", "operations_count")


def accounts_both_roles(ops: DataFrame) -> DataFrame:
    """Accounts seen both as delegator and as voter, with their rows in each role.

    Each row contributes to two (account, role) counters, aggregated map-side;
    no join of the log with itself.
    """
    roles = ops.select(
        F.explode(
            F.array(
                F.struct(F.col("delegator").alias("account"), F.lit(1).alias("d"), F.lit(0).alias("v")),
                F.struct(F.col("voter").alias("account"), F.lit(0).alias("d"), F.lit(1).alias("v")),
            )
        ).alias("r")
    )
    per_account = roles.groupBy(F.col("r.account").alias("account")).agg(
        F.sum("r.d").cast("long").alias("as_delegator"), F.sum("r.v").cast("long").alias("as_voter")
    )
    return per_account.where((F.col("as_delegator") > 0) & (F.col("as_voter") > 0) & F.col("account").isNotNull())


def _rejection_rate(ops: DataFrame, role: str) -> DataFrame:
    confirms = ops.where(_is_confirm())
    return (
        confirms.groupBy(role)
        .agg(
            F.count(F.lit(1)).alias("confirmations"),
            F.count_if(~payload_accepted("json_str")).alias("rejections"),
        )
        .withColumn("rejection_rate", F.col("rejections").cast("double") / F.col("confirmations").cast("double"))
    )


def rejection_rate_by_delegator(ops: DataFrame) -> DataFrame:
    """Per delegator with confirmations: confirmations, rejections and their ratio."""
    return _rejection_rate(ops, "delegator")


def duplicate_operations_audit(ops: DataFrame) -> DataFrame:
    """Ids stored more than once, with their block and number of copies."""
    return (
        ops.groupBy("id")
        .agg(F.first("block_num").alias("block_num"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rejection_rate_by_voter(ops: DataFrame) -> DataFrame:
    """Per voter with confirmations: confirmations of its orders, rejections and their ratio.

    The voter-side view of :func:`rejection_rate_by_delegator`: a voter whose
    orders are often rejected is sending orders its rules do not allow.
    """
    return _rejection_rate(ops, "voter")


def operations_per_block_range(ops: DataFrame, size: int = 100_000) -> DataFrame:
    """Stored rows, blocks with rows and payload bytes per range of ``size`` block numbers.

    Ranges run from the first to the last stored block without gaps; one
    without rows has zeros.
    """
    counted = ops.groupBy(F.floor(F.col("block_num") / size).alias("range")).agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_distinct("block_num").alias("blocks"),
        F.sum(F.octet_length("json_str").cast("long")).alias("payload_bytes"),
    )
    bounds = ops.agg(F.floor(F.min("block_num") / size).alias("low"), F.floor(F.max("block_num") / size).alias("high"))
    ranges = bounds.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("range"))
    first = F.col("range") * size
    return ranges.join(counted, "range", "left").select(
        first.cast("int").alias("first_block"),
        (first + size - 1).cast("int").alias("last_block"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("operations", "blocks", "payload_bytes")],
    )


def answered_orders(once: DataFrame, value: Column) -> DataFrame:
    """Vote orders with ``value`` of their answer as ``answer``, null without one.

    An order's answer is the first later confirmation of the same pair whose
    ``order_ref`` names the order's transaction.  ``once`` holds each
    operation once.
    """
    columns = ["delegator", "voter", "transaction_id", "moment", "timestamp", "json_str"]
    orders = once.where(F.col("operation_type") == SEND_VOTEORDER).select("id", *columns)
    answers = once.where(_is_confirm()).select(
        F.col("delegator").alias("by"),
        F.col("voter").alias("to"),
        F.get_json_object("json_str", "$.order_ref").alias("order_ref"),
        F.struct("moment", "id", value.alias("value")).alias("answer"),
    )
    named = (
        (F.col("delegator") == F.col("by"))
        & (F.col("voter") == F.col("to"))
        & (F.col("transaction_id") == F.col("order_ref"))
        & (F.col("answer.moment") > F.col("moment"))
    )
    return orders.join(answers, named, "left").groupBy("id").agg(
        *[F.first(c).alias(c) for c in columns], F.min("answer")["value"].alias("answer")
    )


def confirmation_delays(ops: DataFrame) -> DataFrame:
    """Per delegator: vote orders, those answered, and how long answers took.

    Percentiles are delays that occurred, never values in between.
    """
    first = answered_orders(ops.dropDuplicates(["id"]), F.col("timestamp"))
    delay = F.col("answer").cast("double") - F.col("timestamp").cast("double")
    return first.select("delegator", delay.alias("delay")).groupBy("delegator").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delay").alias("answered"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_seconds"),
        F.max("delay").alias("slowest_seconds"),
    )


def active_accounts(ops: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC day of the log: distinct delegators, voters and accounts of the last ``days`` days, that day included.

    Each active day of an account covers itself and the days after it.  An
    account joins the count where such a cover begins and leaves where it ends
    without a new active day, so the exact counts are running sums over one
    row per day, without joining the log to its windows.
    """
    seen = ops.groupBy(to_day("timestamp").alias("day"), "delegator", "voter").agg(F.count(F.lit(1)))
    roles = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(c).alias("name")) for role, c in
          (("delegators", "delegator"), ("voters", "voter"), ("accounts", "delegator"), ("accounts", "voter"))]
    )
    active = seen.select("day", F.explode(roles).alias("r")).select("day", "r.*").where("name is not null").distinct()
    history = Window.partitionBy("role", "name").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(history)) > days, F.lit(True))
    ends = F.coalesce(F.date_diff(F.lead("day").over(history), "day") > days, F.lit(True))
    covers = active.withColumns({"joins": begins.cast("long"), "leaves": -ends.cast("long")})
    joining = F.struct("day", F.col("joins").alias("change"))
    leaving = F.struct(F.date_add("day", days).alias("day"), F.col("leaves").alias("change"))
    changes = covers.select("role", F.explode(F.array(joining, leaving)).alias("c"))
    names = ("delegators", "voters", "accounts")
    daily = changes.groupBy("c.day").agg(*[F.sum(F.when(F.col("role") == n, F.col("c.change"))).alias(n) for n in names])
    span = ops.agg(F.min(to_day("timestamp")).alias("first"), F.max(to_day("timestamp")).alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    )

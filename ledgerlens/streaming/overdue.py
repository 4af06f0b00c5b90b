"""Alerts on vote orders that stay unanswered for too long, while log rows stream in.

The clock is the newest block time seen so far.  Each micro-batch looks at the
orders whose time ran out since the last one, and at late orders whose time
had run out already.  It raises an alert for those without an answer in time,
and takes back earlier alerts whose answer was sent in time but arrived late.

Nothing is dropped for lateness, so there is no watermark.  Orders and answers
are stored by the day of their block time.  An answer in time is at most the
limit younger than its order, so a micro-batch reads only the days that it
needs, however long the log is.  Every step may be repeated: a micro-batch that
runs again after a failure finds its own rows and writes none twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import timestamp_from_micros
from ledgerlens.schema import CONFIRM_VOTE, SEND_VOTEORDER
from ledgerlens.streaming.ingest import path_exists

DEFAULT_LIMIT_SECONDS = 600
DAY = 86_400_000_000
"""Microseconds of a day."""

ALERT_COLUMNS = ["id", "transaction_id", "delegator", "voter", "timestamp", "due_at"]
_ALERT = "id long, transaction_id string, delegator string, voter string, timestamp timestamp, due_at timestamp"
ALERT_SCHEMA = f"{_ALERT}, raised boolean, batch_id long, day date"
ENTRY_SCHEMA = (
    "id long, is_order boolean, order_ref string, delegator string, voter string, moment decimal(14,4), "
    "timestamp timestamp, day date"
)
CLOCK_SCHEMA = "clock timestamp, batch_id long"


def _entries(rows: DataFrame) -> DataFrame:
    """Orders and answers of log rows, each once, under the transaction they are about."""
    is_order = F.col("operation_type") == SEND_VOTEORDER
    ref = F.when(is_order, F.col("transaction_id")).otherwise(F.get_json_object("json_str", "$.order_ref"))
    return (
        rows.where(F.col("operation_type").isin(SEND_VOTEORDER, CONFIRM_VOTE))
        .dropDuplicates(["id"])
        .select("id", is_order.alias("is_order"), ref.alias("order_ref"), "delegator", "voter", "moment", "timestamp")
        .withColumn("day", F.to_date("timestamp"))
    )


def _stored(spark: SparkSession, path: str, schema: str, days: list[dt.date] | None = None) -> DataFrame:
    """A table of this stream (empty if nothing is stored yet), of the given days only."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table if days is None else table.where(F.col("day").isin(days))


def _append(rows: DataFrame, path: str) -> None:
    """Add rows to a table of this stream.

    Each task writes a range of days, so there are about as many files as days
    and tasks, not one for every day in every task.  A day of many rows is
    split over several tasks.  The ranges are found in a first pass, so
    ``rows`` should be persisted.
    """
    rows.repartitionByRange("day", "id").write.mode("append").partitionBy("day").parquet(path)


def _days(entries: DataFrame, before: int = 0, after: int = 0) -> list[dt.date]:
    """The days of some entries, and of times up to so many seconds before or after them."""
    shifts = F.array(*[F.to_date(F.col("timestamp") + F.make_dt_interval(secs=F.lit(s))) for s in {-before, 0, after}])
    spans = entries.select(F.explode(F.sequence(F.array_min(shifts), F.array_max(shifts))).alias("day"))
    return [row["day"] for row in spans.distinct().collect()]


def _answered_in_time(limit: int) -> Column:
    """Joins orders ``o`` with answers ``a`` that came in time."""
    same = [F.col(f"o.{c}") == F.col(f"a.{c}") for c in ("order_ref", "delegator", "voter")]
    in_time = F.col("a.timestamp") <= F.col("o.timestamp") + F.make_dt_interval(secs=F.lit(limit))
    return same[0] & same[1] & same[2] & (F.col("a.moment") > F.col("o.moment")) & in_time


def watch_batch(batch: DataFrame, batch_id: int, path: str, limit: int = DEFAULT_LIMIT_SECONDS) -> None:
    """Store a micro-batch of log rows under ``path``, raise alerts that fell due and withdraw answered ones."""
    spark = batch.sparkSession
    entries_path, alerts_path, clock_path = (f"{path}/{name}" for name in ("entries", "alerts", "clock"))
    earlier = F.col("batch_id") < batch_id
    before = _stored(spark, clock_path, CLOCK_SCHEMA).where(earlier).agg(F.unix_micros(F.max("clock"))).first()[0]
    batch = batch.persist()
    fresh = _entries(batch).persist()
    try:
        newest = batch.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        if newest is None:
            return
        now = newest if before is None else max(newest, before)
        _append(fresh, entries_path)
        allowed = limit * 1_000_000

        # Orders that fell due with this micro-batch: late ones, and stored ones since the last clock.
        due = fresh.where("is_order").where(F.col("timestamp") < timestamp_from_micros(now - allowed))
        if before is not None and now > before:
            low, high = before - allowed, now - allowed
            days = [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in range(low // DAY, high // DAY + 1)]
            waiting = _stored(spark, entries_path, ENTRY_SCHEMA, days).where("is_order")
            waiting = waiting.where((F.col("timestamp") >= timestamp_from_micros(low)) & (F.col("timestamp") < timestamp_from_micros(high)))
            due = due.unionByName(waiting)
        due = due.dropDuplicates(["id"]).persist()
        answers = _stored(spark, entries_path, ENTRY_SCHEMA, _days(due, after=limit)).where("not is_order")
        overdue = due.alias("o").join(answers.alias("a"), _answered_in_time(limit), "left_anti")
        due_at = F.col("timestamp") + F.make_dt_interval(secs=F.lit(limit))
        raised = overdue.select(
            "id", F.col("order_ref").alias("transaction_id"), "delegator", "voter", "timestamp", due_at.alias("due_at"),
            F.lit(True).alias("raised"), F.lit(batch_id).cast("long").alias("batch_id"), "day",
        )

        # Alerts of earlier micro-batches that an answer of this one proves wrong.
        late = fresh.where("not is_order")
        known = _stored(spark, alerts_path, ALERT_SCHEMA, _days(late, before=limit))
        standing = _current(known.where(earlier)).withColumns({"order_ref": F.col("transaction_id")})
        orders = _stored(spark, entries_path, ENTRY_SCHEMA, _days(late, before=limit)).where("is_order").select("id", "moment")
        standing = standing.join(orders.distinct(), "id")
        withdrawn = standing.alias("o").join(late.alias("a"), _answered_in_time(limit), "left_semi")
        withdrawn = withdrawn.select(
            *ALERT_COLUMNS, F.lit(False).alias("raised"), F.lit(batch_id).cast("long").alias("batch_id"), "day"
        )

        # A stored repeat of an order raises no second alert, nor does a micro-batch that runs again.
        changed = raised.unionByName(withdrawn)
        seen = _stored(spark, alerts_path, ALERT_SCHEMA, _days(due.select("timestamp").union(late.select("timestamp")), before=limit))
        seen = seen.select("id", "raised").distinct()
        news = changed.join(seen, ["id", "raised"], "left_anti").select(*changed.columns).persist()
        _append(news, alerts_path)
        news.unpersist()
        due.unpersist()
        clock = spark.range(1).select(timestamp_from_micros(now).alias("clock"), F.lit(batch_id).cast("long").alias("batch_id"))
        clock.coalesce(1).write.mode("append").parquet(clock_path)
    finally:
        fresh.unpersist()
        batch.unpersist()


def _current(alerts: DataFrame) -> DataFrame:
    """Alerts that stand: raised and not taken back since."""
    newest = Window.partitionBy("id").orderBy(F.desc("batch_id"), "raised")
    return alerts.withColumn("_n", F.row_number().over(newest)).where("_n = 1 and raised").drop("_n")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand now: ``id, transaction_id, delegator, voter, timestamp, due_at``."""
    return _current(_stored(spark, f"{path}/alerts", ALERT_SCHEMA)).select(*ALERT_COLUMNS)


def start_overdue_stream(
    ops_stream: DataFrame, path: str, checkpoint: str, limit: int = DEFAULT_LIMIT_SECONDS, trigger: dict | None = None
) -> StreamingQuery:
    """Watch a stream of log rows whose confirmations name their vote orders.

    An order is answered in time by a later confirmation of the same pair, at
    most ``limit`` seconds after it; a rejection is an answer.  Alerts are
    readable with :func:`read_alerts` while the stream runs; every change of
    them stays in ``<path>/alerts``.
    """
    writer = ops_stream.writeStream.foreachBatch(lambda rows, n: watch_batch(rows, n, path, limit))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()

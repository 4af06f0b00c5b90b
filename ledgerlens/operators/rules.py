"""Rules views: current rules, rules at a moment, versions and history.

A delegator grants a voter rules with ``set_rules``; each such row replaces
the pair's previous rules whole.  "Current" and "at moment M" are always
decided by the logical clock ``moment`` (ties to the larger ``id``), never by
wall-clock ``timestamp``.  Point-in-time queries cut the history at M
*before* picking the newest row, so a pair that changed after M still shows
the version it had at M.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import moment_cut, rulesets_empty, timestamp_value, to_day
from ledgerlens.operators.timeline import asof_attach, latest_per_key, number_newest_first
from ledgerlens.schema import CONFIRM_VOTE, LOG_COLUMNS, SEND_VOTEORDER, SET_RULES

PAIR = ("delegator", "voter")

# Largest day calendar (one row per day of the log) that is broadcast.
MAX_BROADCAST_DAYS = 200_000
DAY_END_SCHEMA = "day date, delegator string, voter string, id bigint, moment decimal(14,4), empty boolean"


class _Unset:
    def __repr__(self) -> str:
        return "<unset>"


UNSET = _Unset()


def _of_type(ops: DataFrame, operation_type: str) -> DataFrame:
    return ops.where(F.col("operation_type") == operation_type)


def last_confirmation(ops: DataFrame) -> DataFrame:
    """Newest ``confirm_vote`` row per delegator, led by its rank ``r`` (always 1)."""
    latest = latest_per_key(_of_type(ops, CONFIRM_VOTE), ["delegator"])
    return latest.select(F.lit(1).cast("long").alias("r"), *LOG_COLUMNS)


def rulesets(ops: DataFrame) -> DataFrame:
    """Current rules per (delegator, voter): the newest ``set_rules`` row.

    The payload is not inspected, so an empty rule list is still the pair's
    current row.
    """
    return latest_per_key(_of_type(ops, SET_RULES), PAIR).select(*LOG_COLUMNS)


def ruleset_history(ops: DataFrame) -> DataFrame:
    """Every stored ``set_rules`` row, newest moment first, ties by id descending."""
    return _of_type(ops, SET_RULES).orderBy(F.col("moment").desc(), F.col("id").desc()).select(*LOG_COLUMNS)


def rulesets_at_moment(ops: DataFrame, moment, delegator=UNSET, voter=UNSET) -> DataFrame:
    """Rules in force at ``moment`` for every pair, optionally for one delegator and/or voter.

    Cut first (``moment <= M``, inclusive, exact decimal), then take the
    newest row per pair.  A null argument yields no rows.  Key filters are
    applied before the window so they reach the Parquet scan.
    """
    cut = moment_cut(moment)
    rules = _of_type(ops, SET_RULES)
    if delegator is not UNSET:
        rules = rules.where(F.col("delegator") == F.lit(delegator).cast("string"))
    if voter is not UNSET:
        rules = rules.where(F.col("voter") == F.lit(voter).cast("string"))
    rules = rules.where(F.col("moment") <= cut)
    return latest_per_key(rules, PAIR).select(*LOG_COLUMNS)


def all_rulesets_at_moment(ops: DataFrame, moment) -> DataFrame:
    """Rules in force for every pair at ``moment``."""
    return rulesets_at_moment(ops, moment)


def rulesets_for_pair_at_moment(ops: DataFrame, delegator, voter, moment) -> DataFrame:
    """Rules ``delegator`` had granted ``voter`` at ``moment``: zero or one row."""
    return rulesets_at_moment(ops, moment, delegator=delegator, voter=voter)


def rulesets_for_voter_at_moment(ops: DataFrame, voter, moment) -> DataFrame:
    """Rules every delegator had granted ``voter`` at ``moment``; a row per delegator."""
    return rulesets_at_moment(ops, moment, voter=voter)


def rulesets_by_delegator_at_moment(ops: DataFrame, delegator, moment) -> DataFrame:
    """Rules ``delegator`` had granted each of its voters at ``moment``; a row per voter."""
    return rulesets_at_moment(ops, moment, delegator=delegator)


def ruleset_versions(ops: DataFrame, moment=UNSET) -> DataFrame:
    """Number each pair's rule versions newest first (``n = 1``) over the whole history.

    Without ``moment``: one row per ``set_rules`` row.  With ``moment``: per
    pair, the version in force at that moment (largest moment at or before
    it) with the number it has in the whole history.  Output
    ``delegator, voter, moment, id, n``.
    """
    numbered = number_newest_first(_of_type(ops, SET_RULES).select(*PAIR, "moment", "id"), PAIR)
    if moment is not UNSET:
        numbered = numbered.where(F.col("moment") <= moment_cut(moment))
        window = Window.partitionBy(*PAIR).orderBy(F.col("n").asc())
        numbered = numbered.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")
    return numbered.select(*PAIR, "moment", "id", "n")


def current_empty_rulesets(ops: DataFrame) -> DataFrame:
    """Pairs whose current rules are an empty list (permissions revoked)."""
    current = rulesets(ops)
    return current.where(rulesets_empty("json_str")).select(*PAIR, "id", "moment")


def pair_version_counts(ops: DataFrame) -> DataFrame:
    """How often each pair's rules changed (distinct ids) and the first and last change."""
    return (
        _of_type(ops, SET_RULES)
        .groupBy(*PAIR)
        .agg(
            F.count_distinct("id").alias("versions"),
            F.min("moment").alias("first_change"),
            F.max("moment").alias("last_change"),
        )
    )


def rulesets_at_day_ends(ops: DataFrame) -> DataFrame:
    """Rules in force for every pair at the end of each UTC day of the log.

    For day D the cut is the largest moment of any row stamped before the
    next midnight; every pair's version in force at that cut is reported with
    ``empty`` telling whether its rule list is empty.

    Plan: the day table (one row per calendar day of the log, found by an
    aggregate) gives each day its cut, a running maximum.  Each version
    becomes eligible on the first day whose cut reaches its moment; since
    cuts never decrease, later-eligible versions have larger moments, so per
    (pair, eligibility day) only the newest version matters.  Those change
    points (at most one per pair and day) are spread over the days until the
    pair's next change point.  Output size is exactly the result size; no
    pair-by-day cross product is formed.
    """
    day = to_day("timestamp")
    per_day = ops.groupBy(day.alias("day")).agg(F.max("moment").alias("_day_max"))
    # The log's span in days, resolved now: it sizes the calendar, which is
    # broadcast only when it is checked to be small.
    first_value, last_value = per_day.agg(F.min("day"), F.max("day")).first()
    if first_value is None:
        return ops.sparkSession.createDataFrame([], DAY_END_SCHEMA)
    first_day, last_day = F.lit(first_value), F.lit(last_value)
    span_days = (last_value - first_value).days + 1
    calendar = per_day.sparkSession.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("day"))
    ordered = Window.orderBy("day")
    days = (
        calendar.join(per_day, "day", "left")
        .withColumn("cut", F.max("_day_max").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_prev_cut", F.lag("cut").over(ordered))
        .select("day", F.datediff("day", first_day).alias("day_idx"), "cut", "_prev_cut")
    )
    # One broadcast of the whole day table, joined as is everywhere, so Spark
    # builds it once and reuses the exchange.
    if span_days <= MAX_BROADCAST_DAYS:
        days = F.broadcast(days)
    versions = _of_type(ops, SET_RULES).select(*PAIR, "id", "moment", "json_str", to_day("timestamp").alias("_vday"))
    located = (
        versions.alias("v")
        .join(days.alias("own"), F.col("v._vday") == F.col("own.day"), "left")
        .select("v.*", F.col("own.day_idx").alias("_own_idx"), F.col("own._prev_cut").alias("_prev_cut"))
    )
    # Common case: the previous day's cut is below the version's moment, so
    # the version is eligible on its own day.  Otherwise (block times out of
    # order) it is eligible on the first day whose cut reaches its moment: a
    # forward as-of lookup, run as a backward one on negated moments (ties go
    # to the earliest day through a negated day index).  No nested loop.
    direct = located.where(F.col("_prev_cut").isNull() | (F.col("_prev_cut") < F.col("moment"))).withColumn(
        "_from_idx", F.col("_own_idx")
    )
    slow = located.where(F.col("_prev_cut") >= F.col("moment"))
    eligible = direct
    # The lookup only runs when such versions exist (one early-exit check).
    if not slow.isEmpty():
        slow_probes = slow.withColumnRenamed("moment", "_moment").withColumn("moment", -F.col("_moment"))
        day_points = days.select(
            (-F.col("cut")).alias("moment"), (-F.col("day_idx")).cast("long").alias("id"), "day_idx"
        )
        searched = (
            asof_attach(slow_probes, day_points, [], ("day_idx",), "first_")
            .drop("moment")
            .withColumnRenamed("_moment", "moment")
            .withColumnRenamed("first_day_idx", "_from_idx")
        )
        eligible = direct.unionByName(searched.select(*direct.columns))
    change_points = latest_per_key(eligible, [*PAIR, "_from_idx"])
    last_idx = F.datediff(last_day, first_day)
    nxt = Window.partitionBy(*PAIR).orderBy("_from_idx")
    # The payload is parsed once per change point, before the rows are
    # spread over the days.
    spans = change_points.withColumn("_to_idx", F.lead("_from_idx").over(nxt) - 1).withColumn(
        "empty", rulesets_empty("json_str")
    )
    spread = spans.select(
        *PAIR,
        "id",
        "moment",
        "empty",
        F.explode(F.sequence("_from_idx", F.coalesce(F.col("_to_idx"), last_idx))).alias("day_idx"),
    )
    return (
        spread.alias("r")
        .join(days.alias("out"), F.col("r.day_idx") == F.col("out.day_idx"))
        .select(F.col("out.day").alias("day"), *[F.col(f"r.{c}") for c in (*PAIR, "id", "moment", "empty")])
    )


def rulesets_changed_between(ops: DataFrame, since, until) -> DataFrame:
    """Pairs whose rules in force at ``until`` differ from those at ``since``.

    One aggregation over the ``set_rules`` rows up to ``until``: per pair,
    the newest (moment, id) at or before each cut (a struct maximum, so the
    partial aggregate keeps one row per pair per map task).  Output
    ``delegator, voter, before_id, before_moment, after_id, after_moment``;
    the ``before_`` columns are null for pairs that had no rules at ``since``.
    """
    first, last = moment_cut(since), moment_cut(until)
    rules = _of_type(ops, SET_RULES).where(F.col("moment") <= last)
    version = F.struct("moment", "id")
    per_pair = rules.groupBy(*PAIR).agg(
        F.max(F.when(F.col("moment") <= first, version)).alias("_before"),
        F.max(version).alias("_after"),
    )
    changed = per_pair.where(F.col("_before").isNull() | (F.col("_before.id") != F.col("_after.id")))
    return changed.select(
        *PAIR,
        F.col("_before.id").alias("before_id"),
        F.col("_before.moment").alias("before_moment"),
        F.col("_after.id").alias("after_id"),
        F.col("_after.moment").alias("after_moment"),
    )


def stale_permissions(ops: DataFrame, now, idle: str = "30 days") -> DataFrame:
    """Pairs whose current rules grant something but whose voter sent no order for ``idle``.

    Current rules are the pair's newest ``set_rules`` row with a non-empty
    rule list; the pair is stale when its newest vote order (any time, null
    if none) is not after ``now - idle``.  Both sides are per-pair results
    (top-1 and an aggregate), joined on the pair.  Output ``delegator,
    voter, rules_id, rules_moment, last_voteorder_at``.
    """
    granted = rulesets(ops).where(~rulesets_empty("json_str")).select(
        *PAIR, F.col("id").alias("rules_id"), F.col("moment").alias("rules_moment")
    )
    orders = _of_type(ops, SEND_VOTEORDER).groupBy(*PAIR).agg(F.max("timestamp").alias("last_voteorder_at"))
    since = timestamp_value(now) - F.expr(f"INTERVAL {idle}")
    joined = granted.join(orders, list(PAIR), "left")
    return joined.where(F.col("last_voteorder_at").isNull() | (F.col("last_voteorder_at") <= since)).select(
        *PAIR, "rules_id", "rules_moment", "last_voteorder_at"
    )

"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``operations.parquet``, ``chain_blocks.parquet``,
``properties_log.parquet`` and ``watchlist.parquet``.  Parameters a caller
would pass (a moment, an account, a clock) have documented defaults here:

* the moment of the point-in-time queries is ``DEFAULT_MOMENT``;
* the accounts are ``DEFAULT_DELEGATOR`` and ``DEFAULT_VOTER``;
* "now" is read from the data: the newest stored operation for activity
  queries, the newest property write for ingestion-state checks and the
  newest landing for block lag -- as a monitor running right after the
  ingester would see it.

Jobs that write put their output in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.functions.columns import leading_integer, payload_accepted, timestamp_from_micros
from ledgerlens.operators import blocks as block_ops
from ledgerlens.operators import chain, decisions, health, joins, properties, relational, rules, summaries
from ledgerlens.plans import catalog, ingest, periods, repair
from ledgerlens.schema import CONFIRM_VOTE, LOG_COLUMNS, PROPERTIES_LOG_SCHEMA, SET_RULES
from ledgerlens.sources import blocks as block_sources
from ledgerlens.sources import sinks, tables
from ledgerlens.streaming import ingest as stream_ingest_ops
from ledgerlens.streaming import overdue, views
from ledgerlens.streaming import summaries as live_summaries

DEFAULT_MOMENT = Decimal("80000000")
DEFAULT_DELEGATOR = "halbrisator-york"
DEFAULT_VOTER = "ertnornu"
CHANGE_SINCE = Decimal("78000000")
SNAPSHOT_LABEL = "snapshot"


def _ops(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_operations(spark, tables.table_path(d, "operations"))


def _blocks(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_chain_blocks(spark, tables.table_path(d, "chain_blocks"))


def _props(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_properties_log(spark, tables.table_path(d, "properties_log"))


def _current(spark: SparkSession, d: str) -> DataFrame:
    return properties.upsert_properties(_props(spark, d))


def latest_instant(df: DataFrame, column: str):
    """The newest value of a timestamp column, resolved now into a literal.

    One small aggregate runs eagerly so that filters built on the clock are
    plain literals that reach the Parquet scan (row-group skipping), which a
    scalar subquery would not.
    """
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return timestamp_from_micros(micros)


def activity_now(ops: DataFrame):
    """The monitor's clock for activity checks: the newest stored operation's time."""
    return latest_instant(ops, "timestamp")


def ingestion_now(props: DataFrame):
    """The monitor's clock for ingestion-state checks: the newest property write."""
    return latest_instant(props, "written_at")


# -- log views and summaries ------------------------------------------------

def count_rows(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the stored log, repeats included."""
    return summaries.count_rows(_ops(spark, d))


def operations_per_day(spark: SparkSession, d: str) -> DataFrame:
    """Rows per UTC day, newest day first; idle days absent."""
    return summaries.operations_per_day(_ops(spark, d))


def operations_per_day_by_type(spark: SparkSession, d: str) -> DataFrame:
    """Rows per UTC day and operation type, for activity charts."""
    return summaries.operations_per_day_by_type(_ops(spark, d))


def operations_per_block_range(spark: SparkSession, d: str) -> DataFrame:
    """Rows, blocks and payload bytes per range of 100,000 block numbers."""
    return summaries.operations_per_block_range(_ops(spark, d))


def confirmation_delays(spark: SparkSession, d: str) -> DataFrame:
    """How completely and how fast each delegator's daemon answers, from the log whose confirmations name their orders."""
    return summaries.confirmation_delays(tables.read_operations(spark, tables.table_path(d, "linked_operations")))


def audit_daemon_decisions(spark: SparkSession, d: str) -> DataFrame:
    """Vote orders checked against the rules in force and against their daemon's answer."""
    return decisions.audit_daemon_decisions(tables.read_operations(spark, tables.table_path(d, "linked_operations")))


def votes_by_author(spark: SparkSession, d: str) -> DataFrame:
    """Where each delegator's voting power went, over the log whose confirmations name their orders."""
    return decisions.votes_by_author(tables.read_operations(spark, tables.table_path(d, "linked_operations")))


def delegators(spark: SparkSession, d: str) -> DataFrame:
    """Activity summary per delegator."""
    return summaries.delegators(_ops(spark, d))


def voters(spark: SparkSession, d: str) -> DataFrame:
    """Activity summary per voter."""
    return summaries.voters(_ops(spark, d))


def delegators_voters(spark: SparkSession, d: str) -> DataFrame:
    """Activity summary per (delegator, voter) pair."""
    return summaries.delegators_voters(_ops(spark, d))


def stats(spark: SparkSession, d: str) -> DataFrame:
    """One row: all rows, and delegators and voters with a confirmation."""
    return summaries.stats(_ops(spark, d))


def top_delegators(spark: SparkSession, d: str) -> DataFrame:
    """The ten delegators with the most rows, ranked."""
    return summaries.top_delegators(_ops(spark, d), 10)


def accounts_both_roles(spark: SparkSession, d: str) -> DataFrame:
    """Accounts seen both as delegator and as voter, with their rows in each role."""
    return summaries.accounts_both_roles(_ops(spark, d))


def daily_active_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct delegators and voters, and rows, per UTC day."""
    return summaries.daily_active_accounts(_ops(spark, d))


def active_accounts_30_days(spark: SparkSession, d: str) -> DataFrame:
    """Distinct delegators, voters and accounts of the last 30 days, for every UTC day."""
    return summaries.active_accounts(_ops(spark, d), 30)


def rejection_rate_by_delegator(spark: SparkSession, d: str) -> DataFrame:
    """Confirmations, rejections and their ratio per delegator."""
    return summaries.rejection_rate_by_delegator(_ops(spark, d))


def rejection_rate_by_voter(spark: SparkSession, d: str) -> DataFrame:
    """Confirmations, rejections and their ratio per voter."""
    return summaries.rejection_rate_by_voter(_ops(spark, d))


def duplicate_operations_audit(spark: SparkSession, d: str) -> DataFrame:
    """Operations stored more than once, with their number of copies."""
    return summaries.duplicate_operations_audit(_ops(spark, d))


def log_constraint_violations(spark: SparkSession, d: str) -> DataFrame:
    """Stored rows that break the log table's constraints, with every reason."""
    _, rejected = ingest.validate_operations(_ops(spark, d))
    return rejected.select("id", "block_num", "reasons")


def payload_accepted_flags(spark: SparkSession, d: str) -> DataFrame:
    """Whether each stored confirmation accepted its vote order."""
    ops = _ops(spark, d)
    return ops.where(F.col("operation_type") == CONFIRM_VOTE).select("id", payload_accepted("json_str").alias("accepted"))


# -- rules ------------------------------------------------------------------

def last_confirmation(spark: SparkSession, d: str) -> DataFrame:
    """Newest confirmation per delegator, as a full log row."""
    return rules.last_confirmation(_ops(spark, d))


def rulesets(spark: SparkSession, d: str) -> DataFrame:
    """Current rules per pair (newest set_rules row, even an empty list)."""
    return rules.rulesets(_ops(spark, d))


def ruleset_history(spark: SparkSession, d: str) -> DataFrame:
    """Every stored rules change, newest first."""
    return rules.ruleset_history(_ops(spark, d))


def all_rulesets_at_moment(spark: SparkSession, d: str) -> DataFrame:
    """Rules in force for every pair at ``DEFAULT_MOMENT``."""
    return rules.all_rulesets_at_moment(_ops(spark, d), DEFAULT_MOMENT)


def rulesets_for_pair_at_moment(spark: SparkSession, d: str) -> DataFrame:
    """Rules ``DEFAULT_DELEGATOR`` granted ``DEFAULT_VOTER`` at ``DEFAULT_MOMENT``."""
    return rules.rulesets_for_pair_at_moment(_ops(spark, d), DEFAULT_DELEGATOR, DEFAULT_VOTER, DEFAULT_MOMENT)


def rulesets_for_voter_at_moment(spark: SparkSession, d: str) -> DataFrame:
    """Rules every delegator granted ``DEFAULT_VOTER`` at ``DEFAULT_MOMENT``."""
    return rules.rulesets_for_voter_at_moment(_ops(spark, d), DEFAULT_VOTER, DEFAULT_MOMENT)


def rulesets_by_delegator_at_moment(spark: SparkSession, d: str) -> DataFrame:
    """Rules ``DEFAULT_DELEGATOR`` granted each voter at ``DEFAULT_MOMENT``."""
    return rules.rulesets_by_delegator_at_moment(_ops(spark, d), DEFAULT_DELEGATOR, DEFAULT_MOMENT)


def ruleset_versions(spark: SparkSession, d: str) -> DataFrame:
    """Version numbers of each pair's rules, keeping the version in force at ``DEFAULT_MOMENT``."""
    return rules.ruleset_versions(_ops(spark, d), DEFAULT_MOMENT)


def rulesets_changed_between(spark: SparkSession, d: str) -> DataFrame:
    """Pairs whose rules changed between ``CHANGE_SINCE`` and ``DEFAULT_MOMENT``."""
    return rules.rulesets_changed_between(_ops(spark, d), CHANGE_SINCE, DEFAULT_MOMENT)


def stale_permissions(spark: SparkSession, d: str) -> DataFrame:
    """Pairs with granted rules and no vote order in the 30 days before the newest operation."""
    ops = _ops(spark, d)
    return rules.stale_permissions(ops, activity_now(ops), "30 days")


def current_empty_rulesets(spark: SparkSession, d: str) -> DataFrame:
    """Pairs whose current rules are an empty list."""
    return rules.current_empty_rulesets(_ops(spark, d))


def pair_version_counts(spark: SparkSession, d: str) -> DataFrame:
    """How often each pair's rules changed, and when first and last."""
    return rules.pair_version_counts(_ops(spark, d))


def rulesets_at_day_ends(spark: SparkSession, d: str) -> DataFrame:
    """Rules in force for every pair at the end of each UTC day of the log."""
    return rules.rulesets_at_day_ends(_ops(spark, d))


def asof_join_rulesets(spark: SparkSession, d: str) -> DataFrame:
    """Every vote order with the rules its pair had at the order's moment."""
    return joins.voteorder_rules(_ops(spark, d))


def voteorders_without_rules(spark: SparkSession, d: str) -> DataFrame:
    """Vote orders sent without rules in force, or with an empty rule list."""
    return joins.voteorders_without_rules(_ops(spark, d))


def account_operations(spark: SparkSession, d: str) -> DataFrame:
    """Operations in which a watched account is delegator or voter."""
    watch = tables.read_watchlist(spark, tables.table_path(d, "watchlist"))
    return joins.account_operations(_ops(spark, d), watch)


# -- read API: select, filter, order, page ------------------------------------

def select_columns(spark: SparkSession, d: str) -> DataFrame:
    """Block, delegator, voter and operation type of every stored row."""
    return relational.select_columns(_ops(spark, d), ["block_num", "delegator", "voter", "operation_type"])


def filter_eq(spark: SparkSession, d: str) -> DataFrame:
    """Stored ``set_rules`` rows."""
    return relational.filter_eq(_ops(spark, d), "operation_type", SET_RULES)


def filter_lt(spark: SparkSession, d: str) -> DataFrame:
    """Rows with a moment below 75000000.5."""
    return relational.filter_lt(_ops(spark, d), "moment", Decimal("75000000.5"))


def filter_gt(spark: SparkSession, d: str) -> DataFrame:
    """Rows of blocks after 80000000."""
    return relational.filter_gt(_ops(spark, d), "block_num", 80000000)


def filter_lte(spark: SparkSession, d: str) -> DataFrame:
    """Rows at or before ``DEFAULT_MOMENT`` (the inclusive as-of cut)."""
    return relational.filter_lte(_ops(spark, d), "moment", DEFAULT_MOMENT)


def filter_and(spark: SparkSession, d: str) -> DataFrame:
    """Confirmations with a moment in [72000000, 78000000)."""
    return relational.filter_and(
        _ops(spark, d),
        ("operation_type", "=", CONFIRM_VOTE),
        ("moment", ">=", Decimal("72000000")),
        ("moment", "<", Decimal("78000000")),
    )


def filter_neq_gte(spark: SparkSession, d: str) -> DataFrame:
    """Rows whose transaction position is at least 5."""
    return relational.filter_neq_gte(_ops(spark, d), "transaction_num", "gte", 5)


def filter_in(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the default delegator or voter acting as delegator."""
    return relational.filter_in(_ops(spark, d), "delegator", [DEFAULT_DELEGATOR, DEFAULT_VOTER, DEFAULT_DELEGATOR, None])


def filter_pattern(spark: SparkSession, d: str) -> DataFrame:
    """Rows whose voter starts with ``hal`` in any case."""
    return relational.filter_pattern(_ops(spark, d), "voter", "HAL%", ignore_case=True)


def filter_null(spark: SparkSession, d: str) -> DataFrame:
    """Delegators that never confirmed a vote order."""
    summary = summaries.delegators(_ops(spark, d))
    return relational.filter_null(summary, "last_confirmation", True).select(
        "delegator", "operations_count", "last_confirmation"
    )


def filter_or_not(spark: SparkSession, d: str) -> DataFrame:
    """Rules changes, or rows whose transaction position is not below 3."""
    ops = _ops(spark, d)
    predicate = (F.col("operation_type") == SET_RULES) | ~(F.col("transaction_num") < 3)
    return relational.filter_or_not(ops, predicate)


def order_by(spark: SparkSession, d: str) -> DataFrame:
    """The log by operation type, then newest moment first."""
    return relational.order_by(_ops(spark, d), [("operation_type", "asc"), ("moment", "desc")])


def paginate(spark: SparkSession, d: str) -> DataFrame:
    """Rows 201-300 of the log, newest moment first."""
    return relational.paginate(_ops(spark, d), [("moment", "desc")], limit=100, offset=200)


def top_rows(spark: SparkSession, d: str) -> DataFrame:
    """The 1000 newest rows of the log."""
    return relational.top_rows(_ops(spark, d), [("moment", "desc")])


def recent_operations(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the three days before the newest operation, newest first."""
    ops = _ops(spark, d)
    return relational.recent_operations(ops, activity_now(ops))


def scan_operations_until(spark: SparkSession, d: str) -> DataFrame:
    """The log as of ``DEFAULT_MOMENT``."""
    return tables.read_operations(spark, tables.table_path(d, "operations"), max_moment=DEFAULT_MOMENT)


# -- properties -----------------------------------------------------------------

def upsert_properties(spark: SparkSession, d: str) -> DataFrame:
    """Current value and seq of every ingestion property."""
    return _current(spark, d)


def get_property(spark: SparkSession, d: str) -> DataFrame:
    """Current values of the lag and cursor properties."""
    return properties.get_property(_current(spark, d), ["lag", "last_processed_block", "no_such_key", "lag"])


def typed_properties(spark: SparkSession, d: str) -> DataFrame:
    """The current ingestion state as one typed row."""
    return properties.typed_properties(_current(spark, d))


def lag_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Every published lag reading with the buffering state before it."""
    return properties.lag_timeline(_props(spark, d))


def buffering_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Runs of consecutive buffering readings that were true."""
    return properties.buffering_episodes(_props(spark, d))


# -- health -------------------------------------------------------------------------

def health_volume(spark: SparkSession, d: str) -> DataFrame:
    """At least four operations in the three days before the newest one."""
    ops = _ops(spark, d)
    return health.health_volume(ops, activity_now(ops))


def health_rejections(spark: SparkSession, d: str) -> DataFrame:
    """Recent rejections at most half of recent confirmations."""
    ops = _ops(spark, d)
    return health.health_rejections(ops, activity_now(ops))


def health_confirmations(spark: SparkSession, d: str) -> DataFrame:
    """Recent confirmations at least 60% of recent vote orders."""
    ops = _ops(spark, d)
    return health.health_confirmations(ops, activity_now(ops))


def health_lag(spark: SparkSession, d: str) -> DataFrame:
    """The published lag is under 20 seconds."""
    return health.health_lag(_current(spark, d))


def health_freshness(spark: SparkSession, d: str) -> DataFrame:
    """The lag reading is under 300 seconds old at the newest property write."""
    props = _props(spark, d)
    return health.health_freshness(properties.upsert_properties(props), ingestion_now(props))


def health_sources(spark: SparkSession, d: str) -> DataFrame:
    """Ingestion reads more than one block feed."""
    return health.health_sources(_current(spark, d))


def health_head_distance(spark: SparkSession, d: str) -> DataFrame:
    """The cursor is at most 18 blocks behind the highest landed block."""
    return health.health_head_distance(_current(spark, d), _blocks(spark, d))


def health_report(spark: SparkSession, d: str) -> DataFrame:
    """All seven checks at the time of the newest property write."""
    props = _props(spark, d)
    return health.health_report(_ops(spark, d), properties.upsert_properties(props), _blocks(spark, d), ingestion_now(props))


def health_daily_history(spark: SparkSession, d: str) -> DataFrame:
    """The three activity checks replayed at every midnight of the log."""
    return health.health_daily_history(_ops(spark, d))


# -- landed blocks ----------------------------------------------------------------

def merge_block_feeds(spark: SparkSession, d: str) -> DataFrame:
    """One copy of each landed block, preferring feed-a."""
    return block_sources.merge_block_feeds(_blocks(spark, d)).drop("transactions")


def extract_operations(spark: SparkSession, d: str) -> DataFrame:
    """Protocol operations of the landed blocks with their positions."""
    return block_sources.extract_operations(_blocks(spark, d))


def audit_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Transaction count, numbering and time validity of every landed copy."""
    return block_ops.audit_blocks(_blocks(spark, d))


def block_gap_report(spark: SparkSession, d: str) -> DataFrame:
    """Ranges of block numbers no feed delivered."""
    return block_ops.block_gap_report(_blocks(spark, d))


def block_lag(spark: SparkSession, d: str) -> DataFrame:
    """Lag and buffering of every 50th landed block at the newest landing."""
    blocks = _blocks(spark, d)
    return block_ops.block_lag(blocks, latest_instant(blocks, "landed_at"))


def feed_disagreement(spark: SparkSession, d: str) -> DataFrame:
    """Blocks whose feed-a and feed-b copies differ."""
    return block_ops.feed_disagreement(_blocks(spark, d))


def late_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Landed copies that arrived more than 600 seconds after their block time."""
    return block_ops.late_blocks(_blocks(spark, d), 600)


def quarantine_report(spark: SparkSession, d: str) -> DataFrame:
    """Refused protocol operations, written with their raw JSON to a quarantine folder."""
    out = session.run_dir(spark, "quarantine")
    refused = ingest.plan_ingest(_blocks(spark, d)).quarantine
    written = sinks.write_quarantine(refused, f"{out}/quarantine")
    return written.select("block_num", "transaction_num", "operation_num", "reason")


# -- jobs that write ---------------------------------------------------------------

def ingest_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Ingest the landed blocks against the stored log into a fresh log folder."""
    out = session.run_dir(spark, "ingest")
    blocks = _blocks(spark, d)
    first_block = blocks.agg(F.min("block_num")).first()[0]
    stored = tables.read_operations(spark, tables.table_path(d, "operations"), min_block=first_block)
    return ingest.run_ingest(
        blocks,
        stored,
        f"{out}/operations",
        f"{out}/quarantine",
        _props(spark, d),
        f"{out}/properties_log",
    )


def compact_operations(spark: SparkSession, d: str) -> DataFrame:
    """Rewrite the log without repeats, ordered by (moment, id), as a clean table."""
    out = session.run_dir(spark, "compact")
    return sinks.write_log_table(_ops(spark, d), f"{out}/operations", dedupe=True).orderBy("moment", "id")


def repair_log(spark: SparkSession, d: str) -> DataFrame:
    """Mend a copy of the stored log against the landed blocks; every operation added, removed, replaced or freed of copies."""
    out = session.run_dir(spark, "repair")
    sinks.write_log_table(_ops(spark, d), f"{out}/operations")
    return repair.repair_log(f"{out}/operations", _blocks(spark, d), f"{out}/aside")


def ruleset_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Store the period of every rule version of the log as a table."""
    path = f"{session.run_dir(spark, 'rule-periods')}/periods"
    periods.extend_periods(_ops(spark, d), path)
    return periods.read_periods(spark, path)


def canonical_chain(spark: SparkSession, d: str) -> DataFrame:
    """The one chain of the landed blocks; blocks off it are stored aside with their operations."""
    out = session.run_dir(spark, "chain")
    blocks = _blocks(spark, d)
    chain.canonical_chain(blocks).write.parquet(f"{out}/chain")
    found = spark.read.parquet(f"{out}/chain")
    chain.off_chain(blocks, found).write.parquet(f"{out}/off_chain")
    return found


def export_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot both logs under a folder labelled with today's UTC date."""
    out = session.run_dir(spark, "snapshot")
    label = f"{SNAPSHOT_LABEL}-{dt.datetime.now(dt.timezone.utc).date().isoformat()}"
    return sinks.export_snapshot({"operations": _ops(spark, d), "properties_log": _props(spark, d)}, out, label)


def export_json(spark: SparkSession, d: str) -> DataFrame:
    """The stored log written as JSON lines, read back."""
    out = session.run_dir(spark, "export-json")
    return sinks.export_json(_ops(spark, d).select(*LOG_COLUMNS), f"{out}/operations")


def publish_views(spark: SparkSession, d: str) -> DataFrame:
    """Publish the tables and views for SQL readers; report their sizes."""
    names = catalog.publish_views(spark, _ops(spark, d), _props(spark, d))
    return catalog.view_sizes(spark, names)


def publish_table_functions(spark: SparkSession, d: str) -> DataFrame:
    """Publish the point-in-time SQL functions and call each with the defaults."""
    catalog.publish_views(spark, _ops(spark, d), _props(spark, d))
    catalog.publish_table_functions(spark)
    m = str(DEFAULT_MOMENT)
    calls = [
        f"SELECT 'rulesets_by_delegator_for_voter_at_moment' AS name, * FROM rulesets_by_delegator_for_voter_at_moment(delegator => '{DEFAULT_DELEGATOR}', voter => '{DEFAULT_VOTER}', moment => {m})",
        f"SELECT 'rulesets_by_all_delegators_for_voter_at_moment' AS name, * FROM rulesets_by_all_delegators_for_voter_at_moment(voter => '{DEFAULT_VOTER}', moment => {m})",
        f"SELECT 'rulesets_by_delegator_at_moment' AS name, * FROM rulesets_by_delegator_at_moment(delegator => '{DEFAULT_DELEGATOR}', moment => {m})",
        f"SELECT 'all_rulesets' AS name, * FROM all_rulesets(moment => {m})",
    ]
    return spark.sql(" UNION ALL ".join(calls))


# -- streams (run to completion over what has landed, then read back) ---------------

def _files(spark: SparkSession, d: str, table: str) -> tuple[str, str]:
    return stream_ingest_ops.table_files(spark, tables.table_path(d, table))


def _await(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Ingest the landed block files as a stream into a fresh log folder."""
    out = session.run_dir(spark, "stream-ingest")
    blocks = stream_ingest_ops.landed_blocks_stream(spark, *_files(spark, d, "chain_blocks"))
    query = stream_ingest_ops.start_ingest_stream(
        blocks,
        f"{out}/operations",
        f"{out}/checkpoint",
        f"{out}/quarantine",
        stored_paths=[tables.table_path(d, "operations")],
        properties_path=f"{out}/properties_log",
    )
    _await(query)
    return stream_ingest_ops.read_log(spark, f"{out}/operations")


def stream_dedup_replayed_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Stream the stored log and pass every operation once."""
    out = session.run_dir(spark, "stream-dedup")
    query = views.start_dedup_stream(views.log_stream(spark, *_files(spark, d, "operations")), f"{out}/operations", f"{out}/checkpoint")
    _await(query)
    return stream_ingest_ops.read_log(spark, f"{out}/operations")


def stream_latest_state(spark: SparkSession, d: str) -> DataFrame:
    """Stream the stored log and keep each pair's rules and each delegator's last confirmation."""
    out = session.run_dir(spark, "stream-latest")
    stream = views.log_stream(session.stream_session(spark), *_files(spark, d, "operations"))
    query = views.start_latest_state_stream(stream, f"{out}/state", f"{out}/checkpoint")
    _await(query)
    return views.read_changelog(spark, f"{out}/state", views.LATEST_STATE_KEYS, views.LATEST_STATE_SCHEMA)


def stream_daily_counts(spark: SparkSession, d: str) -> DataFrame:
    """Stream the stored log and keep the per-day counts."""
    out = session.run_dir(spark, "stream-daily")
    stream = views.log_stream(session.stream_session(spark), *_files(spark, d, "operations"))
    query = views.start_daily_counts_stream(stream, f"{out}/counts", f"{out}/checkpoint")
    _await(query)
    return views.read_changelog(spark, f"{out}/counts", ["date"], views.DAILY_COUNTS_SCHEMA)


def stream_activity_summaries(spark: SparkSession, d: str) -> DataFrame:
    """Stream the stored log and keep the summaries per delegator, voter and pair."""
    out = session.run_dir(spark, "stream-summaries")
    stream = views.log_stream(session.stream_session(spark), *_files(spark, d, "operations"))
    _await(live_summaries.start_summaries_stream(stream, f"{out}/pairs", f"{out}/checkpoint"))
    return live_summaries.read_summaries(spark, f"{out}/pairs")


def stream_overdue_orders(spark: SparkSession, d: str) -> DataFrame:
    """Stream the log whose confirmations name their orders; orders left unanswered for over ten minutes."""
    out = session.run_dir(spark, "overdue-orders")
    stream = views.log_stream(spark, *_files(spark, d, "linked_operations"))
    _await(overdue.start_overdue_stream(stream, f"{out}/watch", f"{out}/checkpoint"))
    return overdue.read_alerts(spark, f"{out}/watch")


def _published(spark: SparkSession, d: str, job: str, clock=None) -> DataFrame:
    """Run the whole ingestion stream and return the properties change log it wrote."""
    out = session.run_dir(spark, job)
    first = _blocks(spark, d).agg(F.min("block_num")).first()[0]
    query = stream_ingest_ops.start_ingest_stream(
        stream_ingest_ops.landed_blocks_stream(spark, *_files(spark, d, "chain_blocks")),
        f"{out}/operations",
        f"{out}/checkpoint",
        f"{out}/quarantine",
        stored_paths=[tables.table_path(d, "operations")],
        start_block=first,
        properties_path=f"{out}/properties_log",
        clock=clock,
    )
    _await(query)
    if not stream_ingest_ops.path_exists(spark, f"{out}/properties_log"):
        return spark.createDataFrame([], PROPERTIES_LOG_SCHEMA)
    return tables.read_properties_log(spark, f"{out}/properties_log")


def run_ingester(spark: SparkSession, d: str) -> DataFrame:
    """Run ingestion with each copy's landing time as the clock; the cursor and lag readings it published."""
    written = _published(spark, d, "ingester", F.col("landed_at"))
    block = F.expr(f"seq div {stream_ingest_ops.SEQ_STEP}").cast("int").alias("block_num")
    readings = written.where(F.col("key").isin("lag", "lag_update_time", "buffering")).select(block, "key", "value")
    cursor = written.where(F.col("key") == "last_processed_block").groupBy("key").agg(F.max_by("value", "seq").alias("value"))
    return readings.unionByName(cursor.select(F.col("value").cast("int").alias("block_num"), "key", "value"))


def stream_progress_cursor(spark: SparkSession, d: str) -> DataFrame:
    """The gap-free cursor that the ingestion stream published after storing its rows."""
    current = properties.upsert_properties(_published(spark, d, "stream-cursor"))
    cursor = current.where(F.col("key") == "last_processed_block").agg(F.max(leading_integer("value"))).scalar()
    return spark.range(1).select(cursor.cast("long").alias("last_processed_block"))

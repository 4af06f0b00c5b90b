"""ledgerlens: Spark-native analytics over an append-only operation log.

The log records the operations of a vote-delegation protocol carried on a
blockchain: delegators set rules for voters (``set_rules``), voters send vote
orders (``send_voteorder``) and the delegators' daemons confirm or reject them
(``confirm_vote``).  The package turns landed raw blocks into that log, keeps
it clean, and answers questions about it with plain DataFrame functions:

* ``ledgerlens.sources``   -- explicit-schema readers, feed merging, block
  flattening and sinks (append, snapshot, JSON export).
* ``ledgerlens.functions`` -- column expressions (moment encoding, ids,
  JavaScript truthiness of payload fields, time parsing).
* ``ledgerlens.operators`` -- views and reports: latest state, point-in-time
  rules, as-of joins, activity summaries, filters and paging, block audits,
  property state and health checks.
* ``ledgerlens.plans``     -- batch jobs over a folder of tables (ingestion,
  compaction, SQL catalog) with their reference SQL.
* ``ledgerlens.streaming`` -- Structured Streaming versions of ingestion and
  of the incrementally maintained views.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

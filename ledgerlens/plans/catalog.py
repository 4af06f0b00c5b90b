"""Publish the log to SQL readers: tables, views and point-in-time table functions.

Views are session temp views over the DataFrame functions, so they are
always current (nothing is materialized) and publishing again just replaces
them.  The point-in-time queries become SQL table functions with named
arguments, e.g.
``SELECT * FROM rulesets_by_delegator_at_moment(delegator => 'ann', moment => 102)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import rules, summaries
from ledgerlens.operators.properties import upsert_properties

VIEW_NAMES = [
    "operations",
    "properties",
    "last_confirmation",
    "rulesets",
    "operations_per_day",
    "delegators",
    "voters",
    "delegators_voters",
    "stats",
]

_LOG_TABLE_TYPE = (
    "id BIGINT, block_num INT, transaction_num SMALLINT, transaction_id STRING, "
    "`timestamp` TIMESTAMP, moment DECIMAL(14,4), voter STRING, delegator STRING, "
    "operation_type STRING, json_str STRING"
)

_PICK = """
SELECT id, block_num, transaction_num, transaction_id, `timestamp`, moment, voter, delegator,
       operation_type, json_str
FROM (
  SELECT o.*, row_number() OVER (PARTITION BY o.delegator, o.voter ORDER BY o.moment DESC, o.id DESC) AS pick
  FROM operations o
  WHERE o.operation_type = 'set_rules' AND o.moment <= {fn}.moment {extra}
)
WHERE pick = 1
"""

TABLE_FUNCTIONS = {
    "rulesets_by_delegator_for_voter_at_moment": (
        "delegator STRING, voter STRING, moment DECIMAL(38,18)",
        "AND o.delegator = {fn}.delegator AND o.voter = {fn}.voter",
    ),
    "rulesets_by_all_delegators_for_voter_at_moment": (
        "voter STRING, moment DECIMAL(38,18)",
        "AND o.voter = {fn}.voter",
    ),
    "rulesets_by_delegator_at_moment": (
        "delegator STRING, moment DECIMAL(38,18)",
        "AND o.delegator = {fn}.delegator",
    ),
    "all_rulesets": ("moment DECIMAL(38,18)", ""),
}


def publish_views(spark: SparkSession, ops: DataFrame, properties_log: DataFrame) -> list[str]:
    """Register the log, the current properties and the seven views as temp views."""
    views = {
        "operations": ops,
        "properties": upsert_properties(properties_log).select("key", "value"),
        "last_confirmation": rules.last_confirmation(ops),
        "rulesets": rules.rulesets(ops),
        "operations_per_day": summaries.operations_per_day(ops),
        "delegators": summaries.delegators(ops),
        "voters": summaries.voters(ops),
        "delegators_voters": summaries.delegators_voters(ops),
        "stats": summaries.stats(ops),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_table_functions(spark: SparkSession) -> list[str]:
    """Create the four point-in-time SQL table functions over the ``operations`` view.

    Each cuts the history at ``moment`` (inclusive, exact decimal) before
    picking the newest ``set_rules`` row per pair; a null argument returns
    no rows.  Call :func:`publish_views` (or register ``operations``) first.
    """
    for fn, (params, extra) in TABLE_FUNCTIONS.items():
        body = _PICK.format(fn=fn, extra=extra.format(fn=fn))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}({params}) "
            f"RETURNS TABLE ({_LOG_TABLE_TYPE}) RETURN {body}"
        )
    return list(TABLE_FUNCTIONS)


def view_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """``name, rows`` for published relations: reads every one of them."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

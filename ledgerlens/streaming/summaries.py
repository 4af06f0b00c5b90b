"""Activity summaries and totals kept current while log rows stream in.

The stream keeps one running summary per (delegator, voter) pair in its state.
Everything else follows exactly from those rows: a delegator's distinct voters
are its pairs, and its counts and moments are sums and extremes over them.  So
no set of names is held in any state, and readers go through one row per pair
and changed micro-batch instead of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.summaries import delegators_voters
from ledgerlens.streaming.views import read_changelog, start_changelog

PAIR = ["delegator", "voter"]
PAIR_SCHEMA = (
    "delegator string, voter string, operations_count bigint, latest_moment decimal(14,4), first_moment decimal(14,4), "
    "latest_timestamp timestamp, first_timestamp timestamp, voteorders bigint, confirmed_voteorders bigint, "
    "last_voteorder decimal(14,4), last_confirmation decimal(14,4)"
)


def start_summaries_stream(
    ops_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the summaries under ``path`` current; every stored row counts, however late it arrives.

    The pairs that a micro-batch changes are appended with its number.  A
    micro-batch that runs again after a failure writes the same rows under the
    same number, so readers count nothing twice.
    """
    return start_changelog(delegators_voters(ops_stream), path, checkpoint, trigger)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Summaries of every delegator, voter and pair in one list, as of the last finished micro-batch.

    ``kind`` is ``delegator`` (with voter ``''``), ``voter`` (with delegator
    ``''``) or ``pair``.  ``counterparties`` is the exact number of distinct
    names on the other side, null for a pair.
    """
    pairs = read_changelog(spark, path, PAIR, PAIR_SCHEMA)
    grouped = pairs.groupingSets([["delegator"], ["voter"], PAIR], *PAIR).agg(
        F.grouping("delegator").alias("no_delegator"),
        F.grouping("voter").alias("no_voter"),
        F.sum("operations_count").alias("operations_count"),
        F.max("latest_moment").alias("latest_moment"),
        F.min("first_moment").alias("first_moment"),
        F.max("latest_timestamp").alias("latest_timestamp"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("voteorders").alias("voteorders"),
        F.sum("confirmed_voteorders").alias("confirmed_voteorders"),
        F.max("last_voteorder").alias("last_voteorder"),
        F.max("last_confirmation").alias("last_confirmation"),
    )
    kind = F.when(F.col("no_voter") == 1, "delegator").when(F.col("no_delegator") == 1, "voter").otherwise("pair")
    return grouped.select(
        kind.alias("kind"),
        F.when(F.col("no_delegator") == 1, "").otherwise(F.col("delegator")).alias("delegator"),
        F.when(F.col("no_voter") == 1, "").otherwise(F.col("voter")).alias("voter"),
        "operations_count",
        "latest_moment",
        "first_moment",
        "latest_timestamp",
        "first_timestamp",
        F.when(kind != "pair", F.col("pairs")).alias("counterparties"),
        "voteorders",
        "confirmed_voteorders",
        "last_voteorder",
        "last_confirmation",
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row: all operations, and the delegators and voters with a confirmation, as ``summaries.stats`` gives them."""
    confirmed = F.col("confirmed_voteorders") > 0
    return read_changelog(spark, path, PAIR, PAIR_SCHEMA).agg(
        F.coalesce(F.sum("operations_count"), F.lit(0)).alias("operations"),
        F.count_distinct(F.when(confirmed, F.col("delegator"))).alias("delegators"),
        F.count_distinct(F.when(confirmed, F.col("voter"))).alias("voters"),
    )

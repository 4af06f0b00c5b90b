"""The ingester's key/value state, kept as an append-only change log.

Each write is a row ``(seq, key, value, written_at)``; the current value of a
key is its row with the highest ``seq``, even when that value is null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import leading_integer, parse_instant, parse_json
from ledgerlens.operators.timeline import asof_attach, index_in_order

# The keys the ingester writes, in the column order of the typed state row.
KNOWN_KEYS = [
    "db_initialization",
    "block_sources",
    "last_processed_block",
    "lag",
    "lag_update_time",
    "lag_description",
    "buffering",
]

SEQ_BUCKET_WIDTH = 1_000_000


def upsert_properties(changes: DataFrame) -> DataFrame:
    """Current ``key, value, seq`` per key: the value of the highest ``seq`` wins, nulls included.

    An insert-or-update by key expressed as one aggregation; the partial
    aggregate keeps one row per key per map task, so a key written every
    block costs nothing extra in the shuffle.
    """
    return changes.groupBy("key").agg(
        F.max_by("value", "seq").alias("value"),
        F.max("seq").alias("seq"),
    )


def get_property(current: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``key, value`` of the requested keys present in the current state (exact match)."""
    wanted = [k for k in dict.fromkeys(keys) if k is not None]
    if not wanted:
        return current.where(F.lit(False)).select("key", "value")
    return current.where(F.col("key").isin(wanted)).select("key", "value")


def _nonempty(col):
    return F.when(F.trim(col) != "", col)


def json_string_array(col):
    """A JSON array of strings; null for anything that is not a JSON array."""
    items = F.try_variant_get(parse_json(col), "$", "array<string>")
    return items


def parse_flag(col):
    """``'true'`` -> true, ``'false'`` -> false, anything else -> null."""
    return F.when(col == "true", F.lit(True)).when(col == "false", F.lit(False))


def typed_properties(current: DataFrame) -> DataFrame:
    """One typed row of the current state, read from the text values.

    Pivoting is a single aggregate over the (tiny) current-state table; a
    missing key, a null, empty or unparsable value gives null.
    """
    raw = {k: F.first(F.when(F.col("key") == k, F.col("value")), ignorenulls=True) for k in KNOWN_KEYS}
    row = current.agg(*[raw[k].alias(k) for k in KNOWN_KEYS])
    return row.select(
        _nonempty(F.col("db_initialization")).alias("db_initialization"),
        json_string_array(F.col("block_sources")).alias("block_sources"),
        leading_integer("last_processed_block").alias("last_processed_block"),
        leading_integer("lag").alias("lag"),
        parse_instant(F.col("lag_update_time")).alias("lag_update_time"),
        _nonempty(F.col("lag_description")).alias("lag_description"),
        parse_flag(F.col("buffering")).alias("buffering"),
    )


def lag_timeline(changes: DataFrame, width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Every ``lag`` write typed, with the buffering state last written before it.

    ``buffering`` is the latest ``buffering`` write with a smaller ``seq``
    (an as-of lookup along ``seq``), parsed as a flag.  Rows come in ``seq``
    order.
    """
    lags = changes.where(F.col("key") == "lag").select(
        "seq", "written_at", leading_integer("value").alias("lag"), F.col("seq").alias("moment")
    )
    flags = changes.where(F.col("key") == "buffering").select(
        F.col("seq").alias("id"), F.col("seq").alias("moment"), parse_flag(F.col("value")).alias("flag")
    )
    attached = asof_attach(lags, flags, [], ("flag",), "buffering_", width)
    return attached.select("seq", "written_at", "lag", F.col("buffering_flag").alias("buffering")).orderBy("seq")


def buffering_episodes(changes: DataFrame, width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Maximal runs of consecutive ``buffering = 'true'`` writes (in ``seq`` order).

    Gaps and islands without a global sort: every buffering write gets its
    position in the series, every true write its position among true writes,
    and the difference is constant along a run.
    """
    flags = changes.where(F.col("key") == "buffering").select(
        "seq", "written_at", F.coalesce(F.col("value") == "true", F.lit(False)).alias("_on")
    )
    indexed = index_in_order(flags, "seq", "_pos", width)
    on = index_in_order(indexed.where("_on"), "seq", "_on_pos", width)
    runs = on.groupBy((F.col("_pos") - F.col("_on_pos")).alias("_run")).agg(
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.min_by("written_at", "seq").alias("started"),
        F.max_by("written_at", "seq").alias("ended"),
        F.count(F.lit(1)).alias("readings"),
    )
    return runs.select("start_seq", "end_seq", "started", "ended", "readings")

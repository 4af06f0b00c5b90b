"""From landed raw blocks to protocol operations.

Several feeds deliver the same chain; a block can land from each of them,
more than once, or late.  :func:`merge_block_feeds` keeps one copy per block
number and :func:`extract_operations` flattens that copy's transactions and
operations with their positions, keeping the protocol's operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import block_time, parse_json

PREFERRED_FEED = "feed-a"
PROTOCOL_KIND = "custom_json"
PROTOCOL_ID = "delegation"


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack block DataFrames delivered by named feeds, stamping ``feed`` with the name."""
    frames = [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    if not frames:
        raise ValueError("union_feeds needs at least one feed")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def copy_preference(preferred_feed: str = PREFERRED_FEED) -> Column:
    """A value that is smallest for the copy of a block to keep: preferred feed, feed name, landing time, id."""
    keys = [F.when(F.col("feed") == preferred_feed, 0).otherwise(1).alias("other_feed")]
    for name in ("feed", "landed_at", "block_id"):
        keys += [F.col(name).isNull().alias(f"no_{name}"), name]  # nulls last
    return F.struct(*keys)


def merge_block_feeds(blocks: DataFrame, preferred_feed: str = PREFERRED_FEED) -> DataFrame:
    """One copy per ``block_num``: the preferred feed's copy, else the others'.

    Within a feed the earliest landed copy wins.  A top-1-per-group
    ``row_number`` lets Spark drop losing copies before the shuffle
    (partial ``WindowGroupLimit``); every group holds only a block's few
    copies, so no key can be hot.
    """
    order = Window.partitionBy("block_num").orderBy(
        F.when(F.col("feed") == preferred_feed, 0).otherwise(1),
        F.col("feed").asc_nulls_last(),
        F.col("landed_at").asc_nulls_last(),
        F.col("block_id").asc_nulls_last(),
    )
    return (
        blocks.withColumn("_copy", F.row_number().over(order))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def flatten_block_operations(blocks: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every operation of every transaction with 0-based positions.

    Positions are taken before any filtering, so foreign operations keep
    their slots.  Output: block columns, ``transaction_num``,
    ``operation_num``, ``transaction_id`` and the operation struct ``op``,
    with the block columns named in ``carry`` in front.
    """
    txs = blocks.select(
        *carry,
        "block_num",
        F.col("timestamp").alias("block_timestamp"),
        F.posexplode("transactions").alias("transaction_num", "tx"),
    )
    return txs.select(
        *carry,
        "block_num",
        "block_timestamp",
        "transaction_num",
        F.col("tx.transaction_id").alias("transaction_id"),
        F.posexplode("tx.operations").alias("operation_num", "op"),
    )


def protocol_operations(blocks: DataFrame, protocol_id: str = PROTOCOL_ID, carry: tuple[str, ...] = ()) -> DataFrame:
    """Positioned operations of kind ``custom_json`` whose id is exactly ``protocol_id``."""
    flat = flatten_block_operations(blocks, carry)
    return flat.where((F.col("op.kind") == PROTOCOL_KIND) & (F.col("op.id") == protocol_id)).select(
        *carry,
        "block_num",
        "block_timestamp",
        "transaction_num",
        "operation_num",
        "transaction_id",
        F.col("op.json").alias("json"),
    )


def merged_protocol_operations(blocks: DataFrame, protocol_id: str = PROTOCOL_ID) -> DataFrame:
    """Protocol operations of one copy per block, as if the feeds had been merged first.

    Blocks are flattened where they are read.  Only the protocol's operations
    and a narrow table of each block's best copy are shuffled, never whole
    transactions.
    """
    found = protocol_operations(blocks.withColumn("_copy", copy_preference()), protocol_id, ("_copy",))
    winners = blocks.groupBy(F.col("block_num").alias("_number")).agg(F.min(copy_preference()).alias("_winner"))
    kept = found.join(winners, (F.col("block_num") == F.col("_number")) & F.col("_copy").eqNullSafe(F.col("_winner")))
    # A copy that landed twice gives its operations twice.
    once = kept.dropDuplicates(["block_num", "transaction_num", "operation_num"])
    return once.drop("_copy", "_number", "_winner")


def extract_operations(blocks: DataFrame, protocol_id: str = PROTOCOL_ID, merge: bool = True) -> DataFrame:
    """Flatten blocks to the protocol's operations, before classification.

    One row per protocol operation whose JSON parses to an object:
    ``block_num, transaction_num, operation_num, transaction_id, timestamp,
    voter, delegator, command``.  ``timestamp`` is the block time read as UTC
    (null when it does not parse); ``voter`` and ``delegator`` are the JSON
    fields as text; ``command`` is the command as compact JSON text.
    With ``merge`` the blocks are first reduced to one copy per number.
    """
    ops = merged_protocol_operations(blocks, protocol_id) if merge else protocol_operations(blocks, protocol_id)
    doc = parse_json("json")
    return ops.where(F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))).select(
        "block_num",
        F.col("transaction_num").cast("int").alias("transaction_num"),
        F.col("operation_num").cast("int").alias("operation_num"),
        "transaction_id",
        block_time("block_timestamp").alias("timestamp"),
        F.get_json_object("json", "$.voter").alias("voter"),
        F.get_json_object("json", "$.delegator").alias("delegator"),
        command_text("json").alias("command"),
    )


def command_text(json: str | Column) -> Column:
    """The ``command`` field of a parsed payload as compact JSON text.

    Objects and arrays keep their key order; a string command is quoted, so
    the text always parses back to the same JSON value.
    """
    text = F.col(json) if isinstance(json, str) else json
    command = F.try_variant_get(parse_json(text), "$.command", "variant")
    raw = F.get_json_object(text, "$.command")
    return F.when(F.schema_of_variant(command) == "STRING", F.to_json(command)).otherwise(raw)

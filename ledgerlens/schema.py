"""Schemas of the stored tables and of the landed raw blocks.

Readers always pass these schemas explicitly: no inference, so a scan of a
100 TB table never touches data to learn its shape, and a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of the stored log, in the order every log-shaped result keeps.
LOG_COLUMNS = [
    "id",
    "block_num",
    "transaction_num",
    "transaction_id",
    "timestamp",
    "moment",
    "voter",
    "delegator",
    "operation_type",
    "json_str",
]

# The three operation types, in the rank order used when sorting by type.
OPERATION_TYPES = ["set_rules", "send_voteorder", "confirm_vote"]
SET_RULES, SEND_VOTEORDER, CONFIRM_VOTE = OPERATION_TYPES

MOMENT_TYPE = T.DecimalType(14, 4)

OPERATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("block_num", T.IntegerType()),
        T.StructField("transaction_num", T.ShortType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("moment", MOMENT_TYPE),
        T.StructField("voter", T.StringType()),
        T.StructField("delegator", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("json_str", T.StringType()),
    ]
)

BLOCK_OPERATION = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("required_auths", T.ArrayType(T.StringType())),
        T.StructField("required_posting_auths", T.ArrayType(T.StringType())),
    ]
)

BLOCK_TRANSACTION = T.StructType(
    [
        T.StructField("ref_block_num", T.IntegerType()),
        T.StructField("block_num", T.IntegerType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("operations", T.ArrayType(BLOCK_OPERATION)),
    ]
)

CHAIN_BLOCKS_SCHEMA = T.StructType(
    [
        T.StructField("block_num", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("block_id", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("witness", T.StringType()),
        T.StructField("transactions", T.ArrayType(BLOCK_TRANSACTION)),
    ]
)

PROPERTIES_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)

# Output of flattening blocks, before classification.
EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("block_num", T.IntegerType()),
        T.StructField("transaction_num", T.IntegerType()),
        T.StructField("operation_num", T.IntegerType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("voter", T.StringType()),
        T.StructField("delegator", T.StringType()),
        T.StructField("command", T.StringType()),
    ]
)

HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

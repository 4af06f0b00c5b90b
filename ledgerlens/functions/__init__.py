"""Column expressions shared by the operators; all built-in, JVM-side."""

from ledgerlens.functions.columns import (
    block_time,
    encode_moment,
    format_instant,
    leading_integer,
    moment_cut,
    operation_id,
    parse_instant,
    parse_json,
    payload_accepted,
    rulesets_empty,
    to_day,
)

__all__ = [
    "block_time",
    "encode_moment",
    "format_instant",
    "leading_integer",
    "moment_cut",
    "operation_id",
    "parse_instant",
    "parse_json",
    "payload_accepted",
    "rulesets_empty",
    "to_day",
]

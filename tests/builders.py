"""Small hand-built inputs for tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.schema import CHAIN_BLOCKS_SCHEMA, OPERATIONS_SCHEMA, PROPERTIES_LOG_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def op_row(block, tx, op, when, delegator, voter, op_type, payload):
    """One log row with id and moment derived from its position."""
    return (
        block * 100_000_000 + tx * 10_000 + op,
        block,
        tx,
        f"{block:08x}{tx:04x}".ljust(40, "0"),
        ts(when),
        Decimal(block) + Decimal(tx) / Decimal(10000),
        voter,
        delegator,
        op_type,
        payload,
    )


# The small log: rows 2 and 3 test moment padding, 4 and 5 straddle midnight,
# 5 and 6 tie on moment, and 3 January is idle.
SMALL_LOG = [
    op_row(100, 0, 0, "2024-01-01 10:00:00", "ann", "bob", "set_rules", '{"rulesets":["a"]}'),
    op_row(100, 2, 0, "2024-01-01 10:00:00", "ann", "bob", "send_voteorder", '{"permlink":"p1"}'),
    op_row(100, 10, 0, "2024-01-01 10:00:00", "ann", "bob", "confirm_vote", '{"order_ref":1,"accepted":true}'),
    op_row(101, 0, 0, "2024-01-01 23:59:59", "ann", "cyd", "set_rules", '{"rulesets":["b"]}'),
    op_row(102, 1, 0, "2024-01-02 00:00:00", "ann", "bob", "set_rules", '{"rulesets":["c"]}'),
    op_row(102, 1, 1, "2024-01-02 00:00:00", "ann", "bob", "set_rules", '{"rulesets":[]}'),
    op_row(103, 0, 0, "2024-01-02 08:00:00", "ann", "cyd", "send_voteorder", '{"permlink":"p2"}'),
    op_row(104, 0, 0, "2024-01-04 09:00:00", "ann", "cyd", "confirm_vote", '{"order_ref":2,"accepted":false}'),
    op_row(104, 1, 0, "2024-01-04 09:00:00", "dan", "bob", "send_voteorder", '{"permlink":"p3"}'),
    op_row(105, 0, 0, "2024-01-04 12:00:00", "dan", "eve", "set_rules", '{"rulesets":["d"]}'),
    op_row(106, 0, 0, "2024-01-04 13:00:00", "fay", "bob", "confirm_vote", '{"order_ref":9}'),
]


def small_log(spark):
    return spark.createDataFrame(SMALL_LOG, OPERATIONS_SCHEMA)


def row_index(ids) -> list[int]:
    """1-based row numbers of SMALL_LOG for a collection of ids."""
    by_id = {r[0]: i + 1 for i, r in enumerate(SMALL_LOG)}
    return sorted(by_id[i] for i in ids)


# Twelve rule versions of one pair, in the order they were stored.
GOLDEN_MOMENTS = [
    "22491682.0015", "22589333.0020", "22589395.0003", "23072882.0046",
    "23073411.0048", "23073422.0006", "23125447.0043", "23125686.0004",
    "23191940.0019", "23570848.0011", "23884604.0027", "23884905.0031",
]


def golden_history(spark):
    rows = []
    for i, m in enumerate(GOLDEN_MOMENTS):
        block, frac = m.split(".")
        rows.append(
            op_row(int(block), int(frac), 0, "2018-09-01 00:00:00", "giver", "taker", "set_rules", f'{{"rulesets":["v{i}"]}}')
        )
    return spark.createDataFrame(rows, OPERATIONS_SCHEMA)


def props_log(spark, pairs, start_seq=1, when="2024-01-04 23:00:00"):
    rows = [(start_seq + i, k, v, ts(when)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, PROPERTIES_LOG_SCHEMA)


def custom_json(delegator, voter, command, protocol="delegation", kind="custom_json"):
    import json

    body = command if isinstance(command, str) else json.dumps({"delegator": delegator, "voter": voter, "command": command})
    return (kind, protocol, body, [], [delegator])


def block(num, feed, landed, txs, when="2024-01-01T00:00:00", block_id=None):
    transactions = [(num % 65536, num, f"tx{num}-{i}".ljust(40, "0"), ops) for i, ops in enumerate(txs)]
    return (num, feed, ts(landed), block_id or f"{num:08x}".ljust(40, "a"), f"{num - 1:08x}".ljust(40, "a"), when, "w", transactions)


def blocks_df(spark, rows):
    return spark.createDataFrame(rows, CHAIN_BLOCKS_SCHEMA)

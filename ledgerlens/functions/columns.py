"""Scalar column functions.

Each returns a :class:`pyspark.sql.Column` built from Spark built-ins, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block times are zone-less ISO text meaning UTC, with an optional fraction.
BLOCK_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"
# Instants written back out: milliseconds and a literal Z (UTC session).
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Instants read: a date, a time to the second or finer, and a zone.
ZONED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_CUT_TYPE = "decimal(38,18)"
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def moment_cut(value) -> Column:
    """An exact decimal cut-off for comparisons with ``moment``.

    Callers pass values such as ``999999999999`` ("now") that do not fit the
    column's ``decimal(14,4)``; a wide decimal literal keeps the comparison
    exact instead of failing the cast or falling back to doubles.  ``None``
    stays a null literal, so a null cut matches nothing.
    """
    if isinstance(value, Column):
        return value.cast(_CUT_TYPE)
    if value is None:
        return F.lit(None).cast(_CUT_TYPE)
    if isinstance(value, float):
        value = repr(value)
    return F.lit(Decimal(str(value))).cast(_CUT_TYPE)


def timestamp_value(value) -> Column:
    """A timestamp Column from a Column, a datetime or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        # Aware datetimes are exact instants; naive ones are read as UTC.
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = (value - _EPOCH) // _dt.timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))
    return F.lit(str(value)).cast("timestamp")


def timestamp_from_micros(micros) -> Column:
    """A timestamp literal from microseconds since the epoch (null for None)."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def encode_moment(block_num="block_num", transaction_num="transaction_num") -> Column:
    """The logical clock: ``block_num + transaction_num / 10000`` as ``decimal(14,4)``.

    (23029285, 38) becomes 23029285.0038.  Exact decimal arithmetic; no
    string padding and no floating point.
    """
    block = F.col(block_num) if isinstance(block_num, str) else block_num
    tx = F.col(transaction_num) if isinstance(transaction_num, str) else transaction_num
    scaled = block.cast("long") * F.lit(10000) + tx.cast("long")
    return (scaled.cast("decimal(18,0)") / F.lit(Decimal(10000))).cast("decimal(14,4)")


def operation_id(block_num="block_num", transaction_num="transaction_num", operation_num="operation_num") -> Column:
    """``block_num * 10^8 + transaction_num * 10^4 + operation_num`` as a long.

    Grows in log order and is stable when a block is ingested again, so a
    replayed block reproduces the same ids.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (block_num, transaction_num, operation_num)]
    return cols[0].cast("long") * F.lit(100000000) + cols[1].cast("long") * F.lit(10000) + cols[2].cast("long")


def block_time(text="timestamp") -> Column:
    """Zone-less ISO block time read as UTC; null when missing or not a real instant."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(BLOCK_TIME_PATTERN))


def parse_instant(text) -> Column:
    """An ISO-8601 instant such as ``2024-01-04T23:59:00.000Z``; null for any other text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(ZONED_TIME_PATTERN))


def format_instant(ts) -> Column:
    """ISO-8601 text with milliseconds and ``Z`` (the session runs in UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, INSTANT_PATTERN)


def to_day(ts="timestamp") -> Column:
    """The UTC calendar day of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def leading_integer(text) -> Column:
    """The integer formed by the leading digits after optional white space.

    ``" 12s"`` gives 12; text without leading digits, a null or an overflow
    gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(col, r"^\s*(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_json(text) -> Column:
    """The text as a variant; null unless the whole text is one JSON value.

    Spark's parser stops behind the first value and ignores what follows.
    Read as the first of two array elements, a value with anything behind it
    no longer gives exactly two.
    """
    col = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"end"]')))
    whole = (F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2) & (
        F.try_variant_get(pair, "$[1]", "string") == "end"
    )
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def payload_accepted(json_str="json_str") -> Column:
    """Whether the payload's ``accepted`` field is truthy in the JavaScript sense.

    Falsy: a missing field, ``null``, ``false``, any zero (``0``, ``0.0``,
    ``-0.0``) and the empty string; text that does not parse as a JSON object
    counts as falsy too.  Everything else is truthy, the string ``"false"``
    included.
    """
    col = F.col(json_str) if isinstance(json_str, str) else json_str
    doc = parse_json(col)
    field = F.try_variant_get(doc, "$.accepted", "variant")
    kind = F.schema_of_variant(field)
    as_number = F.try_variant_get(field, "$", "double")
    as_text = F.try_variant_get(field, "$", "string")
    truthy = (
        F.when(field.isNull() | (kind == "VOID"), F.lit(False))
        .when((kind == "BOOLEAN") | kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), as_number != 0)
        .when(kind == "STRING", F.length(as_text) > 0)
        .otherwise(F.lit(True))
    )
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, F.coalesce(truthy, F.lit(False))).otherwise(F.lit(False))


def rulesets_empty(json_str="json_str") -> Column:
    """True when the payload's ``rulesets`` key holds an empty JSON array."""
    col = F.col(json_str) if isinstance(json_str, str) else json_str
    rules = F.try_variant_get(parse_json(col), "$.rulesets", "array<variant>")
    return F.coalesce(F.size(rules) == 0, F.lit(False))

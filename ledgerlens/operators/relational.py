"""Select, filter, order and page any relation: the read API of the log.

Arguments are Python values or Columns; there is no query-string parser.
Literals are typed from the column they are compared with, so decimals
compare exactly (never as text or doubles), timestamps as instants and text
by code point.  Every filter is an ordinary ``where``, so Catalyst pushes it
into the Parquet scan when it touches a stored column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import moment_cut, timestamp_value
from ledgerlens.schema import LOG_COLUMNS, OPERATION_TYPES

PAGE_MAX_ROWS = 1000

_COMPARISONS = {
    "=": lambda c, v: c == v,
    "eq": lambda c, v: c == v,
    "<>": lambda c, v: c != v,
    "!=": lambda c, v: c != v,
    "neq": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "lt": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "lte": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    "gt": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "gte": lambda c, v: c >= v,
}


def typed_value(df: DataFrame, column: str, value) -> Column:
    """A literal typed for comparison with ``df[column]``.

    Decimals get a wide exact decimal (values wider than the column still
    compare exactly); whole numbers stay as wide as they are, so a small
    integer column is widened and never overflows; timestamps accept datetimes
    or ISO text; other values are cast to the column's type.  Columns pass through.
    """
    if isinstance(value, Column):
        return value
    dtype = df.schema[column].dataType
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.IntegralType) and not isinstance(value, bool):
        if isinstance(value, int) or (isinstance(value, Decimal) and value == value.to_integral_value()):
            return F.lit(int(value) if abs(int(value)) < 2**63 else Decimal(int(value)))
        return moment_cut(value)
    if isinstance(dtype, T.DecimalType):
        return moment_cut(value)
    if isinstance(dtype, T.TimestampType):
        return timestamp_value(value)
    if isinstance(dtype, T.StringType):
        return F.lit(str(value))
    return F.lit(value).cast(dtype)


def comparison(df: DataFrame, column: str, op: str, value) -> Column:
    """The predicate ``column <op> value`` with SQL three-valued logic."""
    try:
        build = _COMPARISONS[op]
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}") from None
    return build(F.col(column), typed_value(df, column, value))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def filter_eq(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(comparison(df, column, "=", value))


def filter_lt(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is strictly below ``value``."""
    return df.where(comparison(df, column, "<", value))


def filter_gt(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is strictly above ``value``."""
    return df.where(comparison(df, column, ">", value))


def filter_lte(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is at or below ``value`` (the inclusive as-of cut)."""
    return df.where(comparison(df, column, "<=", value))


def filter_neq_gte(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows whose ``column`` differs from (``op='neq'``) or is at least (``'gte'``) ``value``."""
    if op not in ("neq", "gte"):
        raise ValueError("op must be 'neq' or 'gte'")
    return df.where(comparison(df, column, op, value))


def filter_and(df: DataFrame, *predicates) -> DataFrame:
    """Rows meeting every predicate; each is a Column or a ``(column, op, value)`` triple.

    No predicates keeps every row.
    """
    result = df
    for pred in predicates:
        cond = pred if isinstance(pred, Column) else comparison(df, *pred)
        result = result.where(cond)
    return result


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``.

    Repeats in the list do not repeat rows; a null in the list matches
    nothing; an empty list keeps nothing.
    """
    wanted = [v for v in dict.fromkeys(values) if v is not None]
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin([typed_value(df, column, v) for v in wanted]))


def filter_pattern(df: DataFrame, column: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """Rows whose text ``column`` matches a ``%``/``_`` wildcard pattern as a whole.

    Only ``%`` and ``_`` are special; every other character, a backslash
    included, matches itself.
    """
    col = F.col(column)
    literal_backslashes = pattern.replace("\\", "\\\\")
    return df.where(col.ilike(literal_backslashes) if ignore_case else col.like(literal_backslashes))


def filter_null(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    """Rows whose ``column`` is null (or, with ``is_null=False``, not null)."""
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def filter_or_not(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which a predicate built with ``|`` and ``~`` is true (unknown is dropped)."""
    return df.where(predicate)


def sort_key(column: str, direction: str = "asc") -> Column:
    """One sort key: nulls above every value; ``operation_type`` in protocol order."""
    col = F.col(column)
    if column == "operation_type":
        col = F.array_position(F.array(*[F.lit(t) for t in OPERATION_TYPES]), col)
        col = F.when(col > 0, col)
    if direction.lower().startswith("desc"):
        return col.desc_nulls_first()
    return col.asc_nulls_last()


def order_by(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort on ``[(column, 'asc'|'desc'), ...]``.

    Rows equal on every key may come in any order; ``id`` is appended as a
    last key (when present) so the range partitioning behind the sort can
    split a run of equal keys, e.g. a third of the log sharing one
    ``operation_type``, across tasks.
    """
    keys = _with_unique_tail(order, "asc") if "id" in df.columns else list(order)
    return df.orderBy(*[sort_key(c, d) for c, d in keys])


def _with_unique_tail(order: Sequence[tuple[str, str]], tail: str) -> list[tuple[str, str]]:
    keys = list(order)
    if not any(c == "id" for c, _ in keys):
        keys.append(("id", tail))
    return keys


def paginate(df: DataFrame, order: Sequence[tuple[str, str]], limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of a stable order (the keys, then ``id`` ascending).

    Spark plans this as one bounded top-(offset+limit) sort per task; for
    deep pages prefer a ``filter_gt`` on the last seen key.
    """
    keys = _with_unique_tail(order, "asc")
    return df.orderBy(*[sort_key(c, d) for c, d in keys]).offset(offset).limit(limit)


def top_rows(df: DataFrame, order: Sequence[tuple[str, str]], k: int | None = None, max_rows: int = PAGE_MAX_ROWS) -> DataFrame:
    """The first ``min(k, max_rows)`` rows of an order (ties by ``id`` descending)."""
    n = max_rows if k is None else min(k, max_rows)
    keys = _with_unique_tail(order, "desc")
    return df.orderBy(*[sort_key(c, d) for c, d in keys]).limit(n)


def recent_operations(ops: DataFrame, now, period: str = "3 days", max_rows: int | None = None) -> DataFrame:
    """Rows stamped strictly after ``now - period``, newest moment first (ties by id).

    No upper bound on time.  With ``max_rows``, only that many of the newest.
    """
    since = timestamp_value(now) - F.expr(f"INTERVAL {period}")
    recent = ops.where(F.col("timestamp") > since).orderBy(F.col("moment").desc(), F.col("id").desc())
    if max_rows is not None:
        recent = recent.limit(max_rows)
    return recent.select(*[c for c in LOG_COLUMNS if c in ops.columns])

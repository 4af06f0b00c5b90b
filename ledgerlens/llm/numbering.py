"""Running totals over a whole table, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def with_start(df: DataFrame, order: str, size: str, within: tuple[str, ...] = (), output: str = "start") -> DataFrame:
    """Add ``output``: the sum of ``size`` over the earlier rows of the same group.

    Rows are dealt into ranges of ``order`` (a unique column) and each range
    is summed by itself; only one row per range and group is then ordered as
    a whole.  A group holding most of the rows is therefore spread over all
    ranges.  Null group values form a group.  ``df`` should be narrow: it is
    written once.
    """
    ranged = stored(df.repartitionByRange(order).withColumn("range_no", F.spark_partition_id()), "ranges")
    keys = ["range_no", *within]
    totals = ranged.groupBy(*keys).agg(F.sum(size).alias("range_total"), F.min(order).alias("range_first"))
    earlier = Window.partitionBy(*within).orderBy("range_first").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(k).alias(f"total_{k}") for k in keys],
        F.coalesce(F.sum("range_total").over(earlier), F.lit(0)).alias("range_start"),
    )
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("inside_start", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"total_{k}"))
    joined = summed.join(totals, same)
    return joined.select(*df.columns, (F.col("inside_start") + F.col("range_start")).cast("long").alias(output))

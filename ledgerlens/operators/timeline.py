"""Ordered-history primitives over the logical clock ``moment``.

Three building blocks carry every "latest", "version number" and "as of"
question about the log:

* :func:`latest_per_key` -- newest row per key (top-1 ``row_number``, which
  Spark runs as a partial ``WindowGroupLimit`` before the shuffle, so even a
  key holding a third of the log sends one row per map task).
* :func:`number_newest_first` -- the position of every row in its key's
  history, newest first, over the whole history.
* :func:`asof_attach` -- for every probe row, the newest version of the same
  key at or before the probe's moment.

The last two need an order over a key's *whole* history.  A plain window
partitioned by the key would put a hot key's entire history into one task,
so both split every key's history into moment ranges ("buckets"): the
expensive work is windowed per (key, bucket), and only a tiny per-bucket
summary (one row per key and bucket) is windowed per key to carry counts or
versions across bucket boundaries.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width, in moment units (= blocks), of the history ranges keyed histories are
# split into.  At one block every 3 seconds this is about a week of chain.
DEFAULT_BUCKET_WIDTH = 200_000


# A key is hot when it holds at least this share of the rows; there can be at
# most 1 / HOT_SHARE such keys, which bounds the table of hot keys broadcast.
HOT_SHARE = 0.001
# Rows aimed at per (hot key, range) when a hot key's ranges are narrowed.
TARGET_RANGE_ROWS = 2_000_000


def with_ranges(
    df: DataFrame,
    keys: Sequence[str],
    moment: str = "moment",
    width: int = DEFAULT_BUCKET_WIDTH,
    name: str = "_bucket",
    hot_share: float = HOT_SHARE,
    target_rows: int = TARGET_RANGE_ROWS,
) -> DataFrame:
    """Add ``name``: the history range of each row within its key.

    Ranges are ``width`` moment units wide, except for hot keys (holding at
    least ``hot_share`` of all rows), whose ranges are narrowed so that each
    holds about ``target_rows`` rows at the key's average density.  Finding
    hot keys is one aggregation (partial per task); the hot-key table has at
    most ``1 / hot_share`` rows by construction and is broadcast, so the log
    itself is not shuffled for it.
    """
    col = F.col(moment)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(col).alias("_lo"), F.max(col).alias("_hi")
    )
    total = per_key.agg(F.sum("_rows")).scalar()
    span = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
    hot = per_key.where(F.col("_rows").cast("double") >= total.cast("double") * F.lit(hot_share)).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys],
        F.least(F.lit(float(width)), span * F.lit(float(target_rows)) / F.col("_rows").cast("double")).alias("_width"),
    )
    if not keys:
        # A single series is one key: its width is a scalar.
        width_col = F.coalesce(hot.agg(F.min("_width")).scalar(), F.lit(float(width)))
        return df.withColumn(name, F.floor(col.cast("double") / width_col).cast("long"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_hot_{k}"))
    joined = df.join(F.broadcast(hot), cond, "left")
    width_col = F.coalesce(F.col("_width"), F.lit(float(width)))
    return joined.withColumn(name, F.floor(col.cast("double") / width_col).cast("long")).drop(
        "_width", *[f"_hot_{k}" for k in keys]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("moment", "id")) -> DataFrame:
    """Newest row per key: largest ``moment``, ties to the largest ``id``."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def number_newest_first(
    df: DataFrame,
    keys: Sequence[str],
    name: str = "n",
    width: int = DEFAULT_BUCKET_WIDTH,
    target_rows: int = TARGET_RANGE_ROWS,
) -> DataFrame:
    """Add ``name``: 1 for each key's newest row by (moment, id), 2 for the next...

    Rows with equal (moment, id) each take their own number.  Exact over the
    whole history and safe for hot keys: rows are numbered inside
    (key, bucket) and offset by the number of rows in the key's later
    buckets, which comes from a per-bucket count table.
    """
    bucket = "_bucket"
    # Copies (rows equal in every column) are collapsed map-side into one row
    # with a count before any shuffle, numbered as a block, then restored.
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    staged = with_ranges(grouped, keys, "moment", width, bucket, target_rows=target_rows)
    counts = staged.groupBy(*keys, bucket).agg(F.sum("_copies").alias("_rows"))
    newer = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket, F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("_offset")
    )
    local = (
        Window.partitionBy(*keys, bucket)
        .orderBy(F.col("moment").desc(), F.col("id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = staged.withColumn("_upto", F.sum("_copies").over(local))
    # Null-safe key match, so rows with a null key are numbered too.
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in [*keys, bucket]]
    joined = numbered.alias("r").join(offsets.alias("o"), on=cond, how="inner")
    last = F.col("o._offset") + F.col("r._upto")
    first = last - F.col("r._copies") + 1
    return joined.select(
        *[F.col(f"r.{c}") for c in df.columns],
        F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(name),
    )


def asof_attach(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = ("id", "moment", "json_str"),
    prefix: str = "version_",
    width: int = DEFAULT_BUCKET_WIDTH,
    target_rows: int = TARGET_RANGE_ROWS,
) -> DataFrame:
    """Left, backward, inclusive as-of join on ``moment`` within ``keys``.

    Every probe row is kept once and gets ``prefix + c`` for each of
    ``version_cols`` from the version of its key with the largest moment at
    or before the probe's moment (a version at the same moment counts), ties
    to the largest ``id``; nulls when there is none.

    Plan: probes and versions are unioned and windowed per (key, bucket),
    carrying the last version forward (``last(..., ignorenulls)`` over a
    running frame).  Probes whose bucket holds no earlier version take the
    newest version of the key's earlier buckets, found by windowing a table
    of one row per (key, bucket).  No range join, no pair explosion, and a
    hot key is spread over its buckets.
    """
    bucket = "_bucket"
    probe_cols = probes.columns
    # Copies of a probe (rows equal in every column) share one answer: they
    # are collapsed map-side before any shuffle and restored at the end.
    # Repeated versions are dropped the same way.
    probes = probes.groupBy(*probe_cols).agg(F.count(F.lit(1)).alias("_copies"))
    versions = versions.dropDuplicates([*keys, "moment", "id"])
    vstruct = F.struct(*[F.col(c).alias(c) for c in version_cols])
    tagged_probes = probes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("moment").alias("_m"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_vid"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
        F.lit(None).cast(versions.select(vstruct.alias("v")).schema["v"].dataType).alias("_ver"),
        F.col("_copies"),
    )
    tagged_versions = versions.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("moment").alias("_m"),
        F.lit(0).alias("_kind"),
        F.col("id").alias("_vid"),
        F.lit(None).cast(tagged_probes.schema["_probe"].dataType).alias("_probe"),
        vstruct.alias("_ver"),
        F.lit(0).cast("long").alias("_copies"),
    )
    kcols = [f"_k_{k}" for k in keys]
    both = with_ranges(tagged_probes.unionByName(tagged_versions), kcols, "_m", width, bucket, target_rows=target_rows)
    running = (
        Window.partitionBy(*kcols, bucket)
        .orderBy("_m", "_kind", "_vid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = both.withColumn("_local", F.last("_ver", ignorenulls=True).over(running))
    probed = local.where(F.col("_kind") == 1).select(*kcols, bucket, "_probe", "_local", "_copies")

    # One row per (key, bucket): the bucket's newest version and whether it
    # holds probes.  Spark aggregates this map-side straight from the scan
    # (the window is not needed for it), so only one row per key and bucket
    # per task is shuffled.
    summary = local.groupBy(*kcols, bucket).agg(
        F.max(F.when(F.col("_kind") == 0, F.struct("_m", "_vid", "_ver"))).alias("_top"),
        F.max("_kind").alias("_has_probe"),
    )
    earlier = Window.partitionBy(*kcols).orderBy(bucket).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.withColumn("_carry", F.last(F.col("_top._ver"), ignorenulls=True).over(earlier))
        .where(F.col("_has_probe") == 1)
        .select(*kcols, bucket, "_carry")
    )
    cond = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*kcols, bucket]]
    joined = probed.alias("p").join(carried.alias("c"), on=cond, how="left").select(
        F.col("p._probe").alias("_probe"),
        F.coalesce(F.col("p._local"), F.col("c._carry")).alias("_v"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("p._copies"))).alias("_copy"),
    )
    return joined.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *[F.col(f"_v.{c}").alias(prefix + c) for c in version_cols],
    )


def index_in_order(
    df: DataFrame, order_col: str, name: str = "idx", width: int = 1_000_000, target_rows: int = TARGET_RANGE_ROWS
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in one series ordered by ``order_col``.

    ``order_col`` must be unique and numeric.  The series is cut into ranges
    of at most ``width`` (narrower when that would hold more than about
    ``target_rows`` rows); rows are numbered inside their range and offset by the row
    count of all earlier ranges (a window over one row per range), so the
    whole series never passes through one task.
    """
    bucket = "_bucket"
    staged = with_ranges(df, [], order_col, width, bucket, target_rows=target_rows)
    counts = staged.groupBy(bucket).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(bucket).orderBy(order_col)
    numbered = staged.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(offsets, bucket, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("long"))
        .drop(bucket, "_local", "_offset")
    )

"""Writers: log appends, property changes, quarantine, snapshots and exports.

Every writer returns what it wrote *read back from storage*, never the lazy
plan that produced it: re-running a plan after its own output landed (an
anti-join against the log it just appended to, say) would give a different
answer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA, PROPERTIES_LOG_SCHEMA

# Width of the block ranges the log is partitioned by on disk.
BLOCK_BUCKET_WIDTH = 100_000
MANIFEST, MANIFEST_SCHEMA = "manifest", "table string, rows long"
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def block_bucket(width: int = BLOCK_BUCKET_WIDTH):
    return (F.col("block_num") / F.lit(width)).cast("long")


def in_block_ranges(numbers: Iterable[int], width: int = BLOCK_BUCKET_WIDTH) -> Column:
    """Whether ``block_num`` lies in one of the ranges with these numbers; neighbours become one comparison."""
    spans: list[list[int]] = []
    for number in sorted(numbers):
        if spans and spans[-1][1] == number - 1:
            spans[-1][1] = number
        else:
            spans.append([number, number])
    within = F.lit(False)
    for low, high in spans:
        within = within | F.col("block_num").between(low * width, (high + 1) * width - 1)
    return within


def _run_folder(path: str) -> str:
    return f"{path.rstrip('/')}/ingest_run={uuid.uuid4().hex[:16]}"


def append_operations(
    rows: DataFrame, path: str, width: int = BLOCK_BUCKET_WIDTH, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Append log rows under ``path`` as one committed run folder, partitioned by block range.

    Rows are range-partitioned on ``block_num`` and sorted by clock inside
    each file, so a run writes few files per block range and Parquet
    statistics on ``moment`` stay tight.  Readers of ``path`` see every run;
    a failed run leaves no committed files.  ``extra`` columns are stored
    beside those of the log.  Returns the rows of this run.
    """
    target = _run_folder(path)
    (
        rows.select(*LOG_COLUMNS, *extra)
        # Contiguous block ranges per task: each task writes into one or two
        # block-range folders instead of one file in every folder it touches.
        .repartitionByRange("block_num", "id")
        .withColumn("block_bucket", block_bucket(width))
        .sortWithinPartitions("block_bucket", "moment", "id")
        .write.mode("errorifexists")
        .partitionBy("block_bucket")
        .parquet(target)
    )
    return rows.sparkSession.read.schema(OPERATIONS_SCHEMA).parquet(target).select(*LOG_COLUMNS)


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Append refused rows (positions, reason, raw JSON) under ``path``."""
    target = _run_folder(path)
    rows.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.parquet(target)


def append_properties(changes: DataFrame, existing: DataFrame | None, path: str, order: str | None = None) -> DataFrame:
    """Append ``key, value`` changes to a properties change log with fresh ``seq`` numbers.

    New numbers continue after the highest ``seq`` of ``existing``, in the
    order of ``order`` (then key) when given, so later changes win.  The
    change batch is small (a handful of keys per block written), so
    numbering it with an unpartitioned window is cheap.
    """
    base = F.lit(0).cast("long")
    if existing is not None:
        base = F.coalesce(existing.agg(F.max("seq")).scalar(), base)
    sequence = Window.orderBy(*([order] if order else []), "key")
    numbered = changes.withColumn("seq", base + F.row_number().over(sequence).cast("long")).select(
        "seq", "key", "value", F.current_timestamp().alias("written_at")
    )
    numbered.write.mode("append").parquet(path)
    return changes.sparkSession.read.schema(PROPERTIES_LOG_SCHEMA).parquet(path)


def export_snapshot(tables: dict[str, DataFrame], root: str, label: str) -> DataFrame:
    """Write each table in full under ``root/label/<name>`` and report rows written.

    An existing snapshot with the same label is never overwritten: the
    write fails instead.  The report (``table, rows``) counts the copies
    read back from storage.  It is stored last, as the snapshot's manifest: a
    snapshot without one is not complete.
    """
    spark: SparkSession | None = None
    reports = []
    for name, df in tables.items():
        target = f"{root.rstrip('/')}/{label}/{name}"
        df.write.mode("errorifexists").parquet(target)
        spark = df.sparkSession
        copy = spark.read.schema(df.schema).parquet(target)
        reports.append(copy.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    if spark is None:
        raise ValueError("export_snapshot needs at least one table")
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    manifest = f"{root.rstrip('/')}/{label}/{MANIFEST}"
    report.coalesce(1).write.mode("errorifexists").json(manifest)
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest)


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by column name, nulls kept as ``null``.

    Numbers stay numbers (decimals keep their exact digits), timestamps are
    ISO-8601 text of the same instant.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": EXPORT_TIMESTAMP_FORMAT}
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("line"))


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines (text files) under ``path``; returns the lines written."""
    json_lines(df).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "line")


def file_system(spark: SparkSession, path: str):
    """The (possibly distributed) file system that holds ``path``, and the path for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    fs, location = file_system(spark, path)
    return bool(fs.exists(location))


def put_in_place(spark: SparkSession, staging: str, target: str) -> None:
    """Rename the complete folder ``staging`` to ``target``; an old one stays beside it under a ``.replaced-`` name."""
    fs, target_path = file_system(spark, target)
    _, staging_path = file_system(spark, staging)
    aside = None
    if fs.exists(target_path):
        _, aside = file_system(spark, f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")
        if not fs.rename(target_path, aside):
            raise RuntimeError(f"could not move the old folder at {target} aside")
    if not fs.rename(staging_path, target_path):
        if aside is not None:
            fs.rename(aside, target_path)
        raise RuntimeError(f"could not move the new folder into {target}")


def write_log_table(rows: DataFrame, target: str, width: int = BLOCK_BUCKET_WIDTH, dedupe: bool = False) -> DataFrame:
    """Write a clean log table at ``target``, replacing any old one only once complete.

    With ``dedupe`` stored repeats (rows equal in id, hence in moment) are
    dropped inside the ranges that the table is written in.
    Rows are range-partitioned on (moment, id) and sorted, so files hold
    contiguous clock ranges and Parquet min/max statistics skip well on
    ``moment`` cuts; folders are partitioned by block range.  The new table
    is written beside the target and renamed into place after its write
    committed; an old table is kept aside under a ``.replaced-`` name.
    """
    spark = rows.sparkSession
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*LOG_COLUMNS)
    ranged = rows.repartitionByRange("moment", "id")
    if dedupe:
        # Copies lie in one range already: no second shuffle.
        ranged = ranged.dropDuplicates(["moment", "id"])
    (
        ranged.withColumn("block_bucket", block_bucket(width))
        .sortWithinPartitions("block_bucket", "moment", "id")
        .write.mode("errorifexists")
        .partitionBy("block_bucket")
        .parquet(staging)
    )
    put_in_place(spark, staging, target)
    return spark.read.schema(OPERATIONS_SCHEMA).parquet(target).select(*LOG_COLUMNS)

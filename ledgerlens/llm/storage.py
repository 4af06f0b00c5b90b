"""Reading input tables and writing intermediate ones.

Intermediate tables are Parquet folders under the session's shared folder
(``spark.checkpoint.dir``), so every executor can read them and a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import ledgerlens
from ledgerlens import session

ARROW_ROWS = 2000
"""Rows per batch sent to Python: long texts then stay within a worker's memory."""


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, as ``--py-files`` would.

    Their Python workers import it.  Nothing is sent when it is installed or
    on ``PYTHONPATH``, or was sent before to this application.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(ledgerlens.__file__)))
    known = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    application = spark.sparkContext.applicationId
    if root in known or "site-packages" in root or application in _sent_to:
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "ledgerlens"), "zip", root, "ledgerlens")
    spark.sparkContext.addPyFile(archive)
    _sent_to.add(application)


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators, and their code on the executors."""
    session.configure(spark)
    send_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<name>.parquet``; other columns are not read."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Cuts the lineage: what follows reads the table instead of computing it again.
    """
    spark = df.sparkSession
    path = session.run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_per_task(df: DataFrame, most_tasks: int = 10_000) -> DataFrame:
    """Deal the rows of a stored table, each of which means much work, over as many tasks."""
    return df.repartition(max(1, min(most_tasks, df.count())))

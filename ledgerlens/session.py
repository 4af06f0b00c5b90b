"""Session settings and the shared folder that jobs write under.

Every job calls :func:`configure` first.  It pins the session time zone to
UTC (days, block times and ISO instants are all UTC) and turns on adaptive
execution so shuffle partitions are coalesced and skewed joins are split at
run time.  Jobs that write (ingestion, compaction, exports, streams) write
under the cluster's shared ``spark.checkpoint.dir``; a job never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every ledgerlens job relies on."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh temporary folder is set as the checkpoint folder.  On a cluster an
    unset folder is an error: writing jobs need a folder every executor can
    reach, and a machine-local one would lose data.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; ledgerlens writes job output and "
            "stream checkpoints under that shared folder"
        )
    return str(path).rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when the session names none.

    For local runs and tests; on a cluster the configured shared folder wins.
    """
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}-{uuid.uuid4().hex[:12]}"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for a stateful stream, with its own SQL settings.

    A stateful stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts.  This returns a
    new session on the same Spark context (the caller's settings are left
    alone) whose shuffle partitions equal ``state_partitions``, by default
    the cluster's default parallelism (its total task slots).
    """
    isolated = configure(spark.newSession())
    count = state_partitions or spark.sparkContext.defaultParallelism
    isolated.conf.set("spark.sql.shuffle.partitions", str(max(1, int(count))))
    return isolated

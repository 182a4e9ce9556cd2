"""Session settings and the shared work folder.

Jobs that write (fact loads, dimension snapshots, change tables) write below
the folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps carry no zone, so the session zone
# must be fixed; ANSI mode makes decimal overflow fail instead of wrapping;
# adaptive execution re-plans joins from runtime sizes and splits skewed
# partitions (one product or store may hold a large share of all sales).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse jobs depend on to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "shelfwise", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the session has none (a local test run), a fresh scratch folder is
    created and registered as the checkpoint folder, so later calls agree.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A folder no earlier run has used, below the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job_name}/{uuid.uuid4().hex}"


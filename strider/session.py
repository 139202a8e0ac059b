"""Session settings and the shared working folder.

Jobs that write intermediate tables (stream checkpoints, stored rankings,
window stores) put them under the folder the cluster names in
``spark.checkpoint.dir``.  A session that does not name one gets a fresh
private folder only when it runs in local mode; on a cluster that is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (timestamps are instants),
# adaptive execution (runtime coalescing, skew-join splitting and
# size-checked broadcast conversion) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strider") -> SparkSession:
    """Build a local session with the settings the jobs expect (tests, demos)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is created and registered as the checkpoint
    folder; on a cluster an unset value raises.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            current = spark.sparkContext.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="strider-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    path = os.path.join(shared_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one expensive result (decoded payloads, an as-of join) feeds
    several branches of a plan: without it each branch would recompute it.
    A reliable checkpoint survives the loss of executors and keeps the
    frame's partitioning, so a following window on the same keys needs no
    new shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

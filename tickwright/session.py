"""Session settings and the shared work folder.

Jobs that write tables (staged payloads, landing, dimension, facts, rejects) put them
under one shared folder: the session's ``spark.checkpoint.dir``. On a cluster that
setting names storage every executor can reach; a local session without it gets a
fresh temporary folder, which is fine because driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry. AQE coalesces small shuffle partitions,
# splits skewed join partitions and turns small sort-merge joins into broadcast joins at
# run time; UTC keeps timestamp rendering independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # JSON objects with a repeated member name are read last-wins (see functions.json).
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tickwright",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # Driver and executors share this one JVM in local mode.
        settings["spark.driver.memory"] = "8g"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session may fall back to a new temporary folder; a cluster session without the
    setting is an error, since a machine-local path is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tickwright-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

"""Session settings and the shared work folder.

Jobs that stage tables (upserts, retention splits, streaming checkpoints) write
them under the folder named by ``spark.checkpoint.dir``, which on a cluster is
shared storage every executor can reach. Only a local-mode session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fxlake session wants: UTC clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fxlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with fxlake's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Every fxlake computation assumes a UTC session clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a new
    temporary folder, registered as its checkpoint folder for the rest of the
    session; a cluster session without it is an error, since a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.removeprefix("file:")
    own = spark.conf.get("fxlake.workDir", None)
    if own:
        return own
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fxlake jobs")
    folder = tempfile.mkdtemp(prefix="fxlake-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set("fxlake.workDir", folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the work folder."""
    path = os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path

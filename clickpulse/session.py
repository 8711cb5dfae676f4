"""Spark session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for the log's text
# times, adaptive execution for join strategy, partition coalescing and
# skew-join splitting (one user can own a tenth of all actions).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clickpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime job settings to an existing session.

    Only SQL settings that can change at runtime are touched; the session time
    zone must be UTC because the log's times are UTC wall-clock text.
    """
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state, stream checkpoints and written tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session (tests, a laptop) gets a fresh temporary folder when the
    setting is absent; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickpulse jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder under :func:`work_root` for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def new_task_id() -> str:
    """Identifier tagging every report row written by one run."""
    return uuid.uuid4().hex

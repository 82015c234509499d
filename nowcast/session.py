"""Session helpers: a configured SparkSession and the shared scratch folder.

Jobs that write intermediate tables (stream checkpoints, staged copies, saved models) put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage that every executor can reach; it is read from the session and never
replaced. Only a local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "nowcast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (session conf or SparkContext). When it is unset and
    the session runs in local mode, a fresh private folder is created and registered;
    a cluster session without the setting is an error, because a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="nowcast-checkpoint-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir creates a unique subfolder; use it so that runs never collide.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df):
    """Materialise a DataFrame into the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint it survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as the query is done, while the block runs.

    For loops that write every step's result to shared storage: otherwise the executors' disks
    hold the shuffles of all steps so far. A query that is run a second time shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def files_kept_open(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Write tables partitioned by a few values without sorting by them, while the block runs.

    Each task keeps up to ``files`` files open at once; only beyond that are its rows sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)

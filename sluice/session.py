"""Session construction and shared scratch locations.

Jobs that write intermediate or output folders on behalf of a query need a
location every executor can reach. The cluster names that location in
``spark.checkpoint.dir``; it is read from the session. Only a local-mode
session without that setting (a laptop or a test run) gets a private
temporary folder, created once per session.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Local mode runs every task in the driver JVM; Spark's 1 GB default
    # leaves it short of heap once many jobs have run.
    "spark.driver.memory": "12g",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sluice") -> SparkSession:
    """A local-mode session with settings suited to small inputs and tests.

    Cluster deployments configure their own session; every function in this
    package works with any session.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "so that checkpoints and job outputs survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint location."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/sluice-{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Spark serves the archive to every executor, so functions that run in
    Python there work without ``--py-files``. Done once per session.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sluice_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="sluice-package-"), "sluice_package")
    sc.addPyFile(shutil.make_archive(archive, "zip", root, "sluice"))
    sc._sluice_shipped = True

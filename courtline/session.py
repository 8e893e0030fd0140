"""Spark session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). The setting is
read from the session; only a local-mode session without it gets a private
temporary folder, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins and
# shuffle sizes at run time (broadcast when a side turns out small, split skewed
# partitions, coalesce small ones); timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Python call-site capture for error messages costs several JVM round
    # trips per Column call; job plans are built from many of them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCK = threading.Lock()


def build_session(
    app_name: str = "courtline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster session without one: a machine-local folder would not
    be visible to other executors and would be lost with its machine.
    """
    with _LOCK:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running courtline jobs")
        local = tempfile.mkdtemp(prefix="courtline-")
        spark.conf.set("spark.checkpoint.dir", local)
        sc.setCheckpointDir(local)
        return local


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint folder for tables the jobs write."""
    return "/".join([checkpoint_dir(spark), "courtline", *parts])


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run pandas functions inside tasks pickle them by reference to
    this package, so executors must be able to import it. When the package is
    not installed on the cluster, a zip of it is added to the session once
    (``SparkContext.addPyFile``), which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="courtline-code-"), "courtline.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _SHIPPED.add(key)

"""Session settings and the shared working folder for checkpoints and landed tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    # Every time in the data model is UTC; pin the session zone so that
    # to_date, hour and the timestamp casts never depend on the host.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Feed rows take about thirty times their shuffled size while a task sorts them,
# so partitions are kept small unless the session has a size of its own.
_PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")

_SHIPPED: set[str] = set()
_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Grouped pandas functions and ``mapInPandas`` solvers are pickled by
    reference, so workers must import ``gridcast``.  The package is zipped
    once per SparkContext and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="gridcast-pkg-")
    path = os.path.join(folder, "gridcast.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(path, "w") as zf:
        for base, _, files in os.walk(_PACKAGE_DIR):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(token)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on (idempotent)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(_PARTITION_SIZE[0], None) is None:
        spark.conf.set(*_PARTITION_SIZE)
    ship_package(spark)
    return spark


def build_session(app_name: str = "gridcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``driver_memory`` matters in local mode, where the driver JVM runs every
    task; it only takes effect when no JVM has been started yet.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false") \
                     .config("spark.ui.showConsoleProgress", "false")
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and landed tables.

    The cluster names it in ``spark.checkpoint.dir`` (or the SparkContext
    checkpoint directory).  Only a local-mode session without that setting
    gets a fresh private folder, which is then registered as its checkpoint
    directory; a cluster session without it is a configuration error, since a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="gridcast-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the working folder for one run of one job."""
    base = work_dir(spark)
    token = uuid.uuid4().hex[:12]
    return os.path.join(base, f"{name}-{token}") if "://" not in base else f"{base}/{name}-{token}"

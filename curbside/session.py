"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that persist state (stores, staging files, models, stream checkpoints)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local session without it gets a
fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "curbside", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and zoneless-safe defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for persisted job output, taken from ``spark.checkpoint.dir``.

    The session's setting wins. A local session without one gets a new private
    folder, set as its checkpoint directory; a cluster session without one is
    an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="curbside-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the work folder, e.g. for a store that later runs replace."""
    return "/".join([work_dir(spark), "curbside", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the work folder for one run's output."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
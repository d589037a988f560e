"""Spark session settings and shared storage locations.

Jobs never pick machine-local scratch space: lineage cuts and job outputs go
under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a real cluster).  Only when that setting is missing, as in a local
test session, is a directory chosen by the caller installed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "civicflow", extra: dict | None = None) -> SparkSession:
    """Session with the settings every job here assumes.

    ANSI mode stays as configured (on by default); expressions use try_* forms.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Jobs build wide projections from many column expressions; skip the
        # per-call call-site capture that costs several JVM round trips each.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session's cluster."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call ensure_checkpoint_dir with one in a local session)")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder itself (the context adds a per-run subfolder for its
    own checkpoints; job outputs live beside those, so a new session finds them)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]


def output_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for a job's written tables, below the shared checkpoint folder.

    With ``fresh`` the folder is unique to this call; otherwise it is stable
    across sessions, so a rerun or restart finds the state it left.
    """
    checkpoint_root(spark)
    root = shared_root(spark)
    if fresh:
        return f"{root}/civicflow-out/{name}-{uuid.uuid4().hex[:12]}"
    return f"{root}/civicflow-out/{name}"


def path_status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None when there is none; other errors are raised."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(location) if files.exists(location) else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and drop its lineage.

    Used where two later jobs must see exactly the same rows (for example a
    range-sorted table whose partition numbers feed both counts and ranks), and
    to keep iterative jobs from growing their plans.  Executor loss after this
    point does not recompute the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

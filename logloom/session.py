"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logloom") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at runtime; the session zone is UTC so rendered times never depend on the
    machine running the job.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Lineage cuts (checkpoint()) are deleted once their DataFrame is garbage collected.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, stream outputs and lineage cuts go below it, so they
    live on storage every executor can reach. Raises when the session names
    no such folder: a machine-local fallback would break on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streams and lineage cuts need a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/logloom/{label}-{uuid.uuid4().hex[:12]}"


def write_scratch(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free its shuffle files at once, not when the driver next collects its garbage."""
    conf, option = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(option, None)
    conf.set(option, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(option)
        else:
            conf.set(option, before)

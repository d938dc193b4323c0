"""Spark session helpers: a local session for tools and tests, and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "churnwise", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings every job here relies on (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The session setting wins.  ``fallback`` is used only when the session names none
    (local tools and tests); a local-mode session with neither gets a fresh folder on
    this machine, which is only safe because local mode has no other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not configured and sc.master.startswith("local"):
        import tempfile

        configured = tempfile.mkdtemp(prefix="churnwise-checkpoints-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's intermediate tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/churnwise-{name}-{uuid.uuid4().hex[:12]}"


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it runs from a source checkout.

    On a cluster the package is installed on the executors; from a checkout, the folder
    that holds it is added to the workers' ``PYTHONPATH`` (Spark merges it with its own).
    """
    import os

    import churnwise

    parent = os.path.dirname(os.path.dirname(os.path.abspath(churnwise.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, parent])

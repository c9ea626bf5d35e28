"""Session helpers: a local session for tests and tools, and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "kilim", work_dir: str | None = None) -> SparkSession:
    """A session on this machine, configured the way the jobs expect (UTC, AQE, no web UI).

    Intermediate tables go to ``work_dir``, by default a new temporary folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", work_dir or tempfile.mkdtemp(prefix="kilim-"))
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which the driver and all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared root; ``unique`` appends a fresh id so runs never collide."""
    path = os.path.join(shared_root(spark), *parts)
    if unique:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def materialize(df, name: str = "stage"):
    """Compute ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one intermediate feeds several branches of a job, so its inputs are read and
    parsed once. The written table also cuts the lineage: a lost executor re-reads it instead
    of recomputing everything before it. (An RDD checkpoint would compute the rows twice,
    once to count and once to save, unless they were also cached.)
    """
    spark = df.sparkSession
    path = work_path(spark, "stages", name, unique=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

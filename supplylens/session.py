"""Session helpers: a local session builder and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "supplylens"):
    """A local session tuned for small data: few shuffle partitions, AQE, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh temporary folder is made
    and set as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="supplylens-")
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/supplylens/{job}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, computed once and written below the shared folder, for plans that read it repeatedly."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)

"""Intermediate results that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.session import run_dir, shared_dir

#: Ids of rows that are sent to every task instead of shuffling the texts they select: 16 MB.
SMALL_IDS = 2_000_000


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send this session's rows to Python in small batches: texts can be long, and workers are many."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the cluster's shared checkpoint folder."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written as a table to the shared folder, so that readers take only their columns."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_ids(frame: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """Rows of ``frame`` whose ``key`` is in ``ids``, without a shuffle if ``ids`` is small."""
    ids = checkpointed(ids.select(key).distinct())
    if ids.count() <= SMALL_IDS:
        ids = F.broadcast(ids)
    return frame.join(ids, key, how).select(frame.columns)


def without_ids(frame: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``frame`` whose ``key`` is not in ``ids``."""
    return with_ids(frame, ids, "left_anti", key)

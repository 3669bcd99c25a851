"""Spreading CPU-heavy work over all cores when the input arrives in few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 16_000_000  # text that one task parses, about


def spread(df: DataFrame, text: str | None = None, min_partitions: int | None = None, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default:
    the cluster's default parallelism) when it has fewer, else return it as is.

    Parsing JSON text is CPU-bound. Parquet shrinks such text to a small part of
    its size, so that a split may hold many minutes of work, and one large row
    group is read by a single task. When ``text`` names the column to parse, there
    are therefore as many partitions as give each about ``task_bytes`` of it; adding
    up the lengths takes a scan of that column. Meant for freshly read inputs: for a
    scan the partition count comes from planning alone, without running a job.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if text is not None:
        size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
        target = max(target, -(-size // task_bytes))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

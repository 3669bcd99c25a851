"""Reliable materialisation for plans that must not be recomputed differently."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the shared checkpoint folder named in
    ``spark.checkpoint.dir``; raise when none is configured.

    Checkpoints go to shared storage so that a lost executor costs a
    recomputation of nothing: the data is read back from the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (configured via ``spark.checkpoint.dir``)."""
    return ensure_checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back with a cut lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> str:
    """Write ``df`` as a Parquet table below the checkpoint folder and return its path."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and read it back.

    For loops: a checkpoint keeps what the optimizer has derived about the columns, which grows with every round until
    planning takes longer than the work. A table starts afresh, its size is known, and later steps read only the columns
    that they need. Rows may come back in other partitions.
    """
    return df.sparkSession.read.schema(df.schema).parquet(stage(df))

"""Joins, set operations and small aggregates over whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.text import row_fingerprint

FINGERPRINT = "id_check"


def add_fingerprint(df: DataFrame, columns: list[str], name: str = FINGERPRINT) -> DataFrame:
    """Add ``id_check`` = MD5 of ``columns`` joined by ':' (NULLs skipped)."""
    return df.withColumn(name, row_fingerprint(*columns))


def join_on_fingerprint(left: DataFrame, right: DataFrame, how: str = "inner",
                        name: str = FINGERPRINT) -> DataFrame:
    """Equi-join two frames that both carry a fingerprint column, keeping it."""
    return left.join(right, name, how)


def new_rows(left: DataFrame, right: DataFrame, name: str = FINGERPRINT) -> DataFrame:
    """Left rows whose fingerprint is absent on the right, fingerprint dropped.

    A left anti join keeps left duplicates; only the fingerprint column of
    the right side is read.
    """
    return left.join(right.select(name), name, "left_anti").drop(name)


def orphan_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                key_type: str = "bigint") -> DataFrame:
    """Left rows whose text key, read as ``key_type``, matches no right key.

    ``try_cast`` after trimming turns text that is not a whole number into
    NULL instead of failing the job under ANSI mode; such rows never match
    and so are orphans.
    """
    parsed = F.trim(F.col(left_key)).try_cast(key_type)
    keyed = left.withColumn("_orphan_key", parsed)
    r = right.select(F.col(right_key).alias("_orphan_match"))
    return (keyed.join(r, keyed["_orphan_key"] == r["_orphan_match"], "left_anti")
                 .drop("_orphan_key"))


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name (absent columns as NULL) and remove duplicates.

    One ``distinct`` over the whole union: partial aggregation runs before
    the shuffle, so duplicates inside a partition never cross the network.
    """
    if not frames:
        raise ValueError("union_distinct needs at least one frame")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.distinct()


def distinct_domain(df: DataFrame, column: str | Column) -> DataFrame:
    """Distinct values of one column, NULL counted as a value."""
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c).distinct()


def max_key(df: DataFrame, key: str, name: str = "max_key") -> DataFrame:
    """Largest key as a one-row frame; 0 when the frame is empty."""
    return df.agg(F.coalesce(F.max(F.col(key)).cast("bigint"), F.lit(0).cast("bigint")).alias(name))


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, in no defined order (a preview)."""
    return df.limit(n)


def hash_sample(df: DataFrame, key: str | Column, fraction: float) -> DataFrame:
    """Repeatable sample: keep a row when the first 8 hex digits of the MD5 of
    its key (as text) fall below ``fraction`` of 16^8.

    The decision depends on the key alone, so every run and every
    partitioning keeps the same rows, and repeated rows stay together.
    """
    c = F.col(key) if isinstance(key, str) else key
    threshold = round(fraction * 16 ** 8)
    bucket = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")
    return df.where(bucket < F.lit(threshold))

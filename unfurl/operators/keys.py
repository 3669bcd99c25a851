"""Surrogate keys: consecutive keys in a global order, and unique sparse ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unfurl.operators.lineage import materialize

_INDEX_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def assign_dense_keys(df: DataFrame, order_by: str, key: str = "key", offset=0,
                      num_partitions: int | None = None, group_by: str | None = None) -> DataFrame:
    """Add ``key`` = offset + 1, 2, 3 ... in ascending order of ``order_by``,
    NULL first, strings compared by their UTF-8 bytes.

    With ``group_by``, keys restart in every group and ``offset`` may be a
    mapping from group value to that group's offset.

    A global ``row_number()`` window would move every row into one task.
    Instead the rows are range-partitioned and sorted within partitions,
    then materialised so that sampled range bounds cannot change on a
    retry. Each row's position inside its partition comes from
    ``monotonically_increasing_id``; a running sum over per-partition (and
    per-group) counts, one small row per partition and group, broadcast,
    turns positions into global keys. No step holds more than one partition
    of data, and a group holding most rows is spread over many partitions.
    """
    order = [F.col(order_by).asc_nulls_first()]
    if group_by:
        order = [F.col(group_by).asc_nulls_first()] + order
    # without a fixed count, adaptive execution may merge neighbouring ranges
    ranged = df.repartitionByRange(*order) if num_partitions is None \
        else df.repartitionByRange(num_partitions, *order)
    ranged = materialize(ranged.sortWithinPartitions(*order))

    mid = F.monotonically_increasing_id()
    tagged = ranged.select("*", F.shiftright(mid, _INDEX_BITS).alias("_part"),
                           mid.bitwiseAND((1 << _INDEX_BITS) - 1).alias("_pos"))
    grp = [F.col(group_by).alias("_grp")] if group_by else [F.lit(0).alias("_grp")]
    counts = tagged.groupBy("_part", *grp).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_grp").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition and group: its size is bounded by partitions x groups
    before = counts.select("_part", "_grp", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    keyed = tagged.withColumn("_grp", grp[0]).join(F.broadcast(before), ["_part", "_grp"])
    if isinstance(offset, dict):
        base = F.lit(0).cast("bigint")
        for g, v in offset.items():
            base = F.when(F.col("_grp") == F.lit(g), F.lit(v).cast("bigint")).otherwise(base)
    else:
        base = F.lit(offset).cast("bigint")
    value = base + F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return keyed.select(*[F.col(c) for c in df.columns], value.alias(key))


def assign_sparse_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique bigint per row; values are not consecutive and may change between runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


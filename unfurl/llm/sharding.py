"""Uniform shuffles into shards of exact size.

A global shuffle moves every row once. How many rows each input partition sends to each shard is a matrix that, in a
uniform shuffle, follows a multivariate hypergeometric law; drawing the matrix first fixes every shard's size exactly.
Each partition then permutes its own rows to pick which ones go where, the rows are exchanged, and each shard permutes
what it received.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from unfurl.operators.lineage import materialize
from unfurl.sources.tables import read_table

BLOCK_ROWS = 200_000  # rows that one task orders within a shard, about


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good items among ``drawn`` from an urn of ``good + bad``, for urns of any size.

    The probabilities around the mean are built up from the ratios of neighbours; what lies beyond 40 standard
    deviations is too unlikely to be represented.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mean = drawn * good / total
    width = 40 * (mean * (1 - good / total) + 1) ** 0.5
    low, high = max(low, int(mean - width)), min(high, int(mean + width) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many rows each partition (given by its row count) sends to each shard.

    Row sums are the partitions' counts; column sums are the shards' sizes, which differ by one at most.
    """
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for p, n in enumerate(rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            sent = draw_hypergeometric(rng, room[s], rest, n)
            matrix[p, s] = sent
            room[s] -= sent
            n -= sent
    return matrix


def shuffle_to_shards(rows: DataFrame, shards: int = 16, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... within each shard) to every row.

    Shards differ by one row at most. All orders are equally likely, whatever the rows hold: NULLs, repeated rows and
    large texts count as one row each. The input is written to the checkpoint folder once, so that a retried task
    draws for the same rows; only partition counts reach the driver. Columns with one of the two names are replaced.
    """
    rows = materialize(rows.drop("shard", "slot"))
    placed = rows.withColumn("_part", F.spark_partition_id())
    counts = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    parts = sorted(counts)
    matrix = dict(zip(parts, communication_matrix([counts[p] for p in parts], shards, np.random.default_rng(seed))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, tuple[np.random.Generator, np.ndarray, int]] = {}
        for batch in batches:
            part_of = batch.column(batch.num_columns - 1).to_numpy()
            shard, key = np.empty(len(part_of), np.int32), np.empty(len(part_of), np.int64)
            for part in np.unique(part_of).tolist():
                if part not in state:
                    rng = np.random.default_rng([seed, part])
                    state[part] = rng, rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[part])), 0
                rng, order, done = state[part]
                here = np.flatnonzero(part_of == part)
                shard[here] = order[done:done + len(here)]
                key[here] = rng.integers(0, 2**63 - 1, len(here))
                state[part] = rng, order, done + len(here)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shard), pa.array(key)],
                                             names=[*batch.schema.names[:-1], "shard", "_key"])

    blocks = max(1, round(sum(counts.values()) / shards / block_rows))

    def dealt_columns(names: list[str]) -> DataFrame:
        """The rows with these columns and where they go; a row's draws depend on its place in its partition alone."""
        some = placed.select(*[F.col(f"`{c}`") for c in names], "_part")
        schema = StructType([*some.schema.fields[:-1], StructField("shard", IntegerType()), StructField("_key", LongType())])
        return some.mapInArrow(deal, schema).withColumn("_block", F.col("_key") % blocks)

    dealt = dealt_columns(rows.columns)
    # a shard's order is that of its blocks, each ordered by its random keys
    inside = Window.partitionBy("shard", "_block").orderBy("_key")
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt_columns([]).groupBy("shard", "_block").agg(F.count("*").alias("_n")) \
        .select("shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return dealt.withColumn("_place", F.row_number().over(inside) - 1).join(starts, ["shard", "_block"]) \
        .select(*[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("_start") + F.col("_place")).alias("slot"))


def sharded_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in ``root/documents``, with the size in bytes and the checksum of the text there."""
    body = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(read_table(spark, root, "documents")).select(
        "doc_id", (F.octet_length(body) + 1).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Structured Streaming versions of the incremental jobs.

Every sink is a ``foreachBatch`` writer that is safe to replay: rows are
written into the table partition named after the micro-batch id with
``INSERT OVERWRITE ... PARTITION``, so a batch that runs again after a
failure replaces its own output instead of adding to it. Progress lives in the query's
checkpoint location, so a stopped stream resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unfurl.functions.dates import utc_hour_start
from unfurl.functions.json import is_json_text
from unfurl.operators.parallel import spread
from unfurl.plans.conversations import payload_key
from unfurl.plans.sbom import DEFAULT_AS_OF, sbom_dependencies
from unfurl.plans.sbom_reports import file_problems
from unfurl.plans.warehouse import DIMENSIONS, load_dimension, stored_max_key
from unfurl.sources.tables import overwrite_partition

BATCH = "batch_id"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    overwrite_partition(df, table, {BATCH: int(batch_id)}, {BATCH: "bigint"})


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_sbom_dependencies(landed: DataFrame, table: str, quarantine_table: str, checkpoint: str,
                             as_of=DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Landed SBOM files (a streaming frame) to dependency rows in ``table``.

    Unreadable files are written to ``quarantine_table`` and give no rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, "content").persist()
        _write_batch(sbom_dependencies(batch, as_of), table, batch_id)
        _write_batch(file_problems(batch), quarantine_table, batch_id)
        batch.unpersist()

    return _start(landed, handle, checkpoint, "sbom_dependencies", available_now)


def dependency_rows(spark: SparkSession, table: str) -> DataFrame:
    """All dependency rows written by the stream."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BATCH)


def stream_library_dimension(landed: DataFrame, database: str | None, checkpoint: str,
                             as_of=DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Keep ``dim_library`` current: each batch appends its unseen library
    names with keys after the maximum stored at that moment.

    A replayed batch finds its names stored and adds nothing. Run one such
    stream (or batch load) per dimension at a time.
    """
    table, key, name, src = DIMENSIONS["library"]
    qualified = f"{database}.{table}" if database else table

    def handle(batch: DataFrame, batch_id: int) -> None:
        deps = sbom_dependencies(batch, as_of)
        load_dimension(deps.select(F.col(src).alias("value")), qualified, key, name).count()

    return _start(landed, handle, checkpoint, "library_dimension", available_now)


def library_rows_after(spark: SparkSession, table: str, key: str, max_before: int) -> DataFrame:
    """Dimension rows appended after the stored maximum ``max_before``."""
    spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col(key) > F.lit(max_before))


def stream_first_deliveries(events: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Track the earliest delivery of every distinct payload.

    The state keeps, per payload key, the smallest ``(received_at,
    event_seq)`` seen so far, with no watermark, so a row arriving late
    still replaces a later delivery. Each batch appends the keys whose
    first delivery changed; ``first_deliveries_so_far`` reads the result.
    """
    first = events.groupBy(payload_key().alias("payload_key")).agg(
        F.min(F.struct("received_at", "event_seq", "topic")).alias("first"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    return _start(first, handle, checkpoint, "first_deliveries", available_now, "update")


def first_deliveries_so_far(spark: SparkSession, table: str) -> DataFrame:
    """One row per distinct payload: its first delivery's event_seq, received_at and topic."""
    spark.catalog.refreshTable(table)
    latest = spark.table(table).groupBy("payload_key").agg(F.min("first").alias("first"))
    return latest.select("first.event_seq", "first.received_at", "first.topic")


def stream_hourly_counts(events: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Messages, invalid payloads and retries per UTC hour of receipt.

    No watermark: a late row still updates its hour. The state is one row
    per hour, so each batch rewrites the complete (small) result.
    """
    counts = events.groupBy(utc_hour_start("received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum((~is_json_text("payload")).cast("bigint")).alias("n_invalid"),
        F.sum((F.col("topic") == "analytics.conversations.retry").cast("bigint")).alias("n_retry"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").saveAsTable(table)

    return _start(counts, handle, checkpoint, "hourly_counts", available_now, "complete")


def library_max_key(spark: SparkSession, database: str | None) -> int:
    """Highest stored key of the library dimension; 0 when missing."""
    table, key, _, _ = DIMENSIONS["library"]
    return stored_max_key(spark, f"{database}.{table}" if database else table, key)

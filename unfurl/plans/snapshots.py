"""Monitoring snapshots: flattening the nested records and daily cost per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.dates import utc_date
from unfurl.operators import nested
from unfurl.operators.columns import clean_column_names
from unfurl.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_snapshots")


def clean_column_names_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with every top-level name made a plain identifier."""
    return clean_column_names(_snapshots(spark, root))


def flatten_structs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with the ``service`` struct spread into columns; row count unchanged."""
    return nested.flatten_structs(_snapshots(spark, root))


def explode_arrays_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with ``series`` and ``labels`` outer-exploded, crossing each other."""
    return nested.explode_arrays(_snapshots(spark, root))


def explode_maps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag of each snapshot as ``key=value`` text."""
    return nested.explode_maps(_snapshots(spark, root).select("snapshot_id", "tags"))


def flatten_snapshots_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots flattened completely: one flat row per point, label and tag."""
    return nested.flatten(_snapshots(spark, root))


def host_cost_daily(snapshots: DataFrame) -> DataFrame:
    """Snapshot count and summed cost per host and UTC day.

    Partial aggregation runs before the shuffle, so a hot host sends one
    row per task and day rather than all its snapshots.
    """
    return (snapshots.groupBy("host_name", utc_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"), F.sum("cost_usd").alias("cost_usd")))


def host_cost_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot count and cost per host and UTC day."""
    return host_cost_daily(_snapshots(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results

TAG_ENTRIES_SQL = """
SELECT m.snapshot_id, concat_ws('=', t.e.key, t.e.value) AS tags
FROM metric_snapshots m
LEFT JOIN LATERAL (SELECT unnest(map_entries(m.tags)) AS e) t ON true
"""

FLAT_SNAPSHOTS_SQL = """
SELECT m.snapshot_id, m.host_name, m.captured_at, m.cost_usd,
       m.service.name AS service_name, m.service.region AS service_region,
       m.service.owner.team AS service_owner_team, m.service.owner.email AS service_owner_email,
       s.s.metric AS series_metric, s.s.unit AS series_unit,
       p.p.ts AS series_points_ts, p.p.value AS series_points_value,
       l2.l2 AS labels, concat_ws('=', t.e.key, t.e.value) AS tags
FROM metric_snapshots m
LEFT JOIN LATERAL (SELECT unnest(m.series) AS s) s ON true
LEFT JOIN LATERAL (SELECT unnest(s.s.points) AS p) p ON true
LEFT JOIN LATERAL (SELECT unnest(m.labels) AS l1) l1 ON true
LEFT JOIN LATERAL (SELECT unnest(l1.l1) AS l2) l2 ON true
LEFT JOIN LATERAL (SELECT unnest(map_entries(m.tags)) AS e) t ON true
"""

HOST_COST_DAILY_SQL = """
SELECT host_name, (captured_at AT TIME ZONE 'UTC')::date AS day,
       count(*) AS n_snapshots, sum(cost_usd) AS cost_usd
FROM metric_snapshots GROUP BY ALL
"""

"""Queries whose results are approximate or not unique, checked against exact values."""

import duckdb
from pyspark.sql import functions as F

from unfurl.plans import conversations, sbom, sbom_reports, snapshots, warehouse


def test_approx_distinct_libraries_within_error(spark, sf001):
    got = {r.repository_full_name: r.approx_libraries
           for r in sbom_reports.approx_libraries_from_tables(spark, sf001).collect()}
    exact = dict(duckdb.connect().execute(f"""
        SELECT d.name, count(DISTINCT CASE WHEN p.name <> d.name THEN p.name END)
        FROM '{sf001}/sbom_documents.parquet' d LEFT JOIN LATERAL (SELECT unnest(d.packages) AS p) u ON true
        WHERE d.name IS NOT NULL GROUP BY d.name""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact.items()]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.25


def test_duration_quantiles_are_observed_values_near_exact_ranks(spark, sf001):
    durations = conversations.conversation_durations_from_tables(spark, sf001) \
        .where(F.col("duration_seconds").isNotNull()) \
        .select(F.to_date(F.col("conversation_start")).alias("day"), "duration_seconds").collect()
    per_day = {}
    for r in durations:
        per_day.setdefault(r.day, []).append(r.duration_seconds)
    out = conversations.duration_quantiles_from_tables(spark, sf001).collect()
    assert {r.day for r in out} == set(per_day)
    for r in out:
        values = sorted(per_day[r.day])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values)) + 1


def test_explode_arrays_row_count(spark, sf001):
    out = snapshots.explode_arrays_from_tables(spark, sf001)
    assert out.schema["labels"].dataType.simpleString() == "string"
    snaps = spark.read.parquet(f"{sf001}/metric_snapshots.parquet").collect()

    def expected(s):
        series = max(1, len(s.series or []))
        labels = sum(max(1, len(x or [])) for x in s.labels) if s.labels else 1
        return series * labels

    assert out.count() == sum(expected(s) for s in snaps)


def test_flatten_structs_keeps_rows_and_values(spark, sf001):
    out = snapshots.flatten_structs_from_tables(spark, sf001)
    assert out.columns[:8] == ["snapshot_id", "host_name", "captured_at", "cost_usd", "service_name",
                               "service_region", "service_owner_team", "service_owner_email"]
    src = {r.snapshot_id: r.service for r in spark.read.parquet(f"{sf001}/metric_snapshots.parquet").collect()}
    for r in out.collect():
        s = src[r.snapshot_id]
        assert r.service_name == (s.name if s else None)
        assert r.service_owner_team == (s.owner.team if s and s.owner else None)


def test_preview_rows_come_from_the_table(spark, sf001):
    rows = sbom.limit_rows_from_tables(spark, sf001).collect()
    assert len(rows) == 100
    table = {tuple(r) for r in spark.read.parquet(f"{sf001}/sbom_documents.parquet").drop("packages").collect()}
    assert all(tuple(r) in table for r in rows)


def test_sparse_ids_one_per_repository(spark, sf001):
    rows = warehouse.sparse_repository_ids_from_tables(spark, sf001).collect()
    names = {r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT name FROM '{sf001}/sbom_documents.parquet'").fetchall()}
    assert {r.repository_full_name for r in rows} == names and len(rows) == len(names)
    assert len({r.id for r in rows}) == len(rows)

import datetime
import json

from pyspark.sql import functions as F

from unfurl.plans import conversations, sbom
from unfurl.streaming import jobs

from test_sbom import DOC_A, DOC_B, DOC_C, LANDED


def _write_chunks(spark, base, rows, schema, chunks, start=0):
    for i, part in enumerate(chunks, start):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{base}/in/{i:03d}")


def test_dependency_stream_survives_a_restart(spark, database, tmp_path):
    # made-up landed files for the test; "{broken" is deliberately unreadable
    texts = [json.dumps(DOC_A), json.dumps(DOC_B), "{broken", json.dumps(DOC_C), json.dumps(DOC_A)]
    rows = [(f"stage/{i}.json", LANDED, t) for i, t in enumerate(texts)]
    schema = "file_path string, landed_at timestamp, content string"
    base = str(tmp_path)
    _write_chunks(spark, base, rows, schema, [[0, 1]])

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")

    table, quarantine = f"{database}.deps", f"{database}.quarantine"
    jobs.stream_sbom_dependencies(stream(), table, quarantine, f"{base}/ckpt").awaitTermination()
    # more files land while the stream is stopped; the restart picks them up once
    _write_chunks(spark, base, rows, schema, [[2, 3], [4]], start=1)
    jobs.stream_sbom_dependencies(stream(), table, quarantine, f"{base}/ckpt").awaitTermination()
    jobs.stream_sbom_dependencies(stream(), table, quarantine, f"{base}/ckpt").awaitTermination()
    got = sorted(map(tuple, jobs.dependency_rows(spark, table).collect()))
    want = sorted(map(tuple, sbom.sbom_dependencies(spark.createDataFrame(rows, schema)).collect()))
    assert got == want and len(got) == 11
    spark.catalog.refreshTable(quarantine)
    assert [r.reason for r in spark.table(quarantine).collect()] == ["invalid_json"]


def test_replayed_batch_replaces_its_output(spark, database):
    df = spark.createDataFrame([("1",)], "x string")
    jobs._write_batch(df, f"{database}.out", 0)
    jobs._write_batch(df, f"{database}.out", 0)
    jobs._write_batch(df, f"{database}.out", 1)
    assert spark.table(f"{database}.out").count() == 2


def test_first_delivery_wins_even_when_late(spark, database, tmp_path):
    schema = "event_seq long, received_at timestamp, topic string, payload string"
    def t(h):
        return datetime.datetime(2025, 1, 1, h)

    rows = [(1, t(5), "a", "p"), (2, t(6), "a", "q"), (3, t(1), "b", "p"), (4, t(7), "a", "p")]
    base = str(tmp_path)
    _write_chunks(spark, base, rows, schema, [[0, 1], [2], [3]])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    jobs.stream_first_deliveries(stream, f"{database}.first", f"{base}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in jobs.first_deliveries_so_far(spark, f"{database}.first").collect())
    batch = conversations.dedupe_events(spark.createDataFrame(rows, schema)).drop("deliveries")
    assert got == sorted(tuple(r) for r in batch.collect())
    assert [r[0] for r in got] == [2, 3]


def test_hourly_counts(spark, database, tmp_path):
    schema = "event_seq long, received_at timestamp, topic string, payload string"
    import datetime as dt
    rows = [(1, dt.datetime(2025, 1, 1, 5, 10), "analytics.conversations", "{}"),
            (2, dt.datetime(2025, 1, 1, 5, 50), "analytics.conversations.retry", "oops"),
            (3, dt.datetime(2025, 1, 1, 7, 0), "analytics.conversations", "[]"),
            (4, dt.datetime(2025, 1, 1, 5, 20), "analytics.conversations", "{")]
    base = str(tmp_path)
    _write_chunks(spark, base, rows, schema, [[0, 1], [2], [3]])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    jobs.stream_hourly_counts(stream, f"{database}.hours", f"{base}/ckpt").awaitTermination()
    spark.catalog.refreshTable(f"{database}.hours")
    got = sorted((r.window_start.hour, r.n_messages, r.n_invalid, r.n_retry)
                 for r in spark.table(f"{database}.hours").collect())
    assert got == [(5, 3, 2, 1), (7, 1, 0, 0)]


def test_library_stream_adds_each_name_once_across_restarts(spark, database, tmp_path):
    # made-up landed files for the test; the second batch repeats a library of the first
    docs = [{"name": "acme/a", "packages": [{"name": "npm:x"}, {"name": "npm:y"}]},
            {"name": "acme/b", "packages": [{"name": "npm:y"}, {"name": "pip:z"}, {"name": "deb"}]}]
    rows = [(f"stage/{i}.json", LANDED, json.dumps(d)) for i, d in enumerate(docs)]
    schema = "file_path string, landed_at timestamp, content string"
    spark.createDataFrame([(5, "x")], "library_id long, library_name string") \
        .write.saveAsTable(f"{database}.dim_library")
    base = str(tmp_path)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")

    _write_chunks(spark, base, rows, schema, [[0]])
    jobs.stream_library_dimension(stream(), database, f"{base}/ckpt").awaitTermination()
    _write_chunks(spark, base, rows, schema, [[1]], start=1)
    jobs.stream_library_dimension(stream(), database, f"{base}/ckpt").awaitTermination()
    jobs.stream_library_dimension(stream(), database, f"{base}/ckpt").awaitTermination()
    added = jobs.library_rows_after(spark, f"{database}.dim_library", "library_id", 5).collect()
    assert sorted(map(repr, (r.library_name for r in added))) == sorted(map(repr, ["y", "z", None]))
    assert sorted(r.library_id for r in added) == [6, 7, 8]


def test_landing_tree_stream(spark, database, tmp_path):
    # made-up SBOM files for the test, one of them in a sub-folder
    from unfurl.sources.landing import stream_landing_tree
    (tmp_path / "landing" / "org").mkdir(parents=True)
    (tmp_path / "landing" / "org" / "a.json").write_text(json.dumps(DOC_A, indent=2))
    (tmp_path / "landing" / "b.json").write_text(json.dumps(DOC_B))
    files = stream_landing_tree(spark, str(tmp_path / "landing"))
    jobs.stream_sbom_dependencies(files, f"{database}.deps", f"{database}.bad", str(tmp_path / "ckpt")).awaitTermination()
    got = jobs.dependency_rows(spark, f"{database}.deps").collect()
    assert len(got) == 6 and {r.repository for r in got} == {"shop", "api"}

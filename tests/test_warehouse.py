import json

import pytest
from pyspark.sql import functions as F

from unfurl.plans import warehouse
from unfurl.plans.sbom_reports import quarantine_files
from unfurl.sources.tables import append_table, scan_table

from test_sbom import DOC_A, DOC_B, DOC_C, landed


@pytest.fixture
def files(spark):
    return landed(spark, [json.dumps(DOC_A, indent=2), json.dumps(DOC_B), json.dumps(DOC_C)])


def _stored(spark, database, rows):
    spark.createDataFrame(rows, "library_id long, library_name string") \
        .write.saveAsTable(f"{database}.dim_library")


def _loaded(df):
    return sorted(((r.library_id, r.library_name) for r in df.collect()), key=repr)


def test_first_load_into_missing_table(spark, database, files):
    out = warehouse.load_library_dimension(files, database)
    assert _loaded(out) == sorted([(1, None), (2, "flask"), (3, "left-pad"), (4, "org.demo")], key=repr)


def test_load_into_empty_table(spark, database, files):
    _stored(spark, database, [])
    warehouse.load_library_dimension(files, database).count()
    assert sorted(r.library_id for r in spark.table(f"{database}.dim_library").collect()) == [1, 2, 3, 4]


def test_load_after_stored_rows(spark, database, files):
    _stored(spark, database, [(7, "flask")])
    out = warehouse.load_library_dimension(files, database)
    assert _loaded(out) == sorted([(8, None), (9, "left-pad"), (10, "org.demo")], key=repr)


def test_empty_name_is_not_null(spark, database, files):
    _stored(spark, database, [(1, "")])
    out = warehouse.load_library_dimension(files, database)
    assert sorted(r.library_id for r in out.collect()) == [2, 3, 4, 5]


def test_rerun_adds_nothing(spark, database, files):
    warehouse.load_library_dimension(files, database).count()
    assert warehouse.load_library_dimension(files, database).count() == 0
    assert spark.table(f"{database}.dim_library").count() == 4


def test_fact_rerun_replaces_its_partition(spark, database, files):
    first = warehouse.build_dimensions_and_fact(files, database).count()
    again = warehouse.build_dimensions_and_fact(files, database).count()
    assert first == again == 6
    assert spark.table(f"{database}.fact_dependency").count() == 6
    keys = spark.table(f"{database}.fact_dependency").where(F.col("library_id").isNull()).count()
    assert keys == 0


def test_refresh_restarted_after_a_stop_matches_one_run(spark, database, files):
    # a stop after the library load: only dim_library was written
    warehouse.load_library_dimension(files, database).count()
    warehouse.refresh_warehouse(files, database).collect()
    other = f"{database}_clean"
    spark.sql(f"CREATE DATABASE {other}")
    warehouse.refresh_warehouse(files, other).collect()
    for t in ["dim_repository", "dim_library", "dim_manager", "dim_license", "fact_dependency"]:
        a = sorted(map(repr, spark.table(f"{database}.{t}").collect()))
        b = sorted(map(repr, spark.table(f"{other}.{t}").collect()))
        assert a == b, t
    second = {r.table_name: r.rows_added for r in warehouse.refresh_warehouse(files, other).collect()}
    assert second == {"dim_repository": 0, "dim_library": 0, "dim_manager": 0, "dim_license": 0,
                      "fact_dependency": 6}


def test_scan_missing_table_is_empty_and_typed(spark, database):
    df = warehouse.read_dimension(spark, f"{database}.dim_library")
    assert df.count() == 0 and df.columns == ["library_id", "library_name"]


def test_append_matches_columns_by_name(spark, database):
    t = f"{database}.rows"
    a = spark.createDataFrame([("1", "x")], "version string, period string")
    append_table(a, t, partition_by=("period",))
    append_table(spark.createDataFrame([("x", "2")], "period string, version string"), t)
    got = sorted(tuple(r) for r in spark.table(t).select("version", "period").collect())
    assert got == [("1", "x"), ("2", "x")]


def test_quarantine_keeps_bad_files_once(spark, database):
    # made-up file contents for the test: empty, truncated and with trailing text
    files = landed(spark, [json.dumps(DOC_B), "", '{"name": "x"', json.dumps(DOC_C) + " trailing"])
    good = quarantine_files(files, f"{database}.quarantine")
    assert good.count() == 1
    quarantine_files(files, f"{database}.quarantine")
    reasons = sorted(r.reason for r in spark.table(f"{database}.quarantine").collect())
    assert reasons == ["empty", "invalid_json", "trailing_content"]


def test_max_key_of_empty_frame(spark):
    from unfurl.operators.relational import max_key
    empty = scan_table(spark, "nowhere.dim", warehouse.dimension_schema("k", "n"))
    assert max_key(empty, "k").first()[0] == 0


def test_refresh_logs_its_start_and_finish(spark, database, files, caplog):
    import logging
    with caplog.at_level(logging.INFO, logger="unfurl.plans.warehouse"):
        warehouse.refresh_warehouse(files, database).collect()
    messages = [r.getMessage() for r in caplog.records]
    assert any("started" in m for m in messages) and any("finished" in m for m in messages)

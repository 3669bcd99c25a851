"""Writes that can be repeated: an append under a run's id, and counts that are kept by day."""
from unfurl.sources.tables import append_once


def test_a_second_run_with_the_same_id_adds_nothing(spark, database):
    table, rows = f"{database}.rows", spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "x long, y string")
    assert append_once(rows, table, "it's 1")
    assert not append_once(rows, table, "it's 1")
    assert append_once(rows.limit(1).select("y", "x"), table, "2")
    assert spark.table(table).groupBy("run_id").count().orderBy("run_id").collect() == [("2", 1), ("it's 1", 3)]
    assert spark.table(table).where("run_id = '2'").select("x", "y").collect() == [(1, "a")]

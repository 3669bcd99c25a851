"""Repair of names that are stored under several keys, also when it is stopped halfway."""

import pytest

from unfurl.plans import key_repair
from unfurl.plans.warehouse import DIMENSIONS

NAMES = {1: None, 2: "", 3: "a", 4: "b", 7: "a", 8: None, 9: "a", 12: "c"}
KEPT = {7: 3, 8: 1, 9: 3}


@pytest.fixture
def warehouse(spark, database):
    for label, (table, key, name, _) in DIMENSIONS.items():
        rows = [(k, n) for k, n in NAMES.items() if label != "manager" or k not in KEPT]  # managers are in order
        spark.createDataFrame(rows, f"{key} long, {name} string").write.saveAsTable(f"{database}.{table}")
    facts = [(r, 7, x, 99, f"1.{r}", day) for r in NAMES for x in (1, 9, 50) for day in ("20250105", "20250112")] * 2
    facts += [(3, 3, 4, 12, None, "20250119")]
    spark.createDataFrame(facts, "repository_id long, manager_id long, library_id long, license_id long, version string, day_stamp string") \
        .write.partitionBy("day_stamp").saveAsTable(f"{database}.fact_dependency")
    return facts


def check(spark, database, facts):
    columns = ("repository_id", "manager_id", "library_id", "license_id", "version", "day_stamp")
    stored = sorted((tuple(r) for r in spark.table(f"{database}.fact_dependency").select(*columns).collect()), key=repr)
    assert stored == sorted(((KEPT.get(r, r), m, KEPT.get(x, x), c, v, d) for r, m, x, c, v, d in facts), key=repr)
    for table, key, name, _ in DIMENSIONS.values():
        assert {tuple(r) for r in spark.table(f"{database}.{table}").select(key, name).collect()} == {(k, n) for k, n in NAMES.items() if k not in KEPT}
        assert spark.table(f"{database}.{table}").count() == len(NAMES) - len(KEPT)


def test_repair_and_second_run(spark, database, warehouse):
    key_repair.repair_dimension_keys(spark, database).count()
    check(spark, database, warehouse)
    files = set(spark.table(f"{database}.fact_dependency").inputFiles())
    key_repair.repair_dimension_keys(spark, database).count()
    check(spark, database, warehouse)
    assert set(spark.table(f"{database}.fact_dependency").inputFiles()) == files
    assert not [t for t in spark.catalog.listTables(database) if t.name.startswith("key_repair_")]


def test_repair_goes_on_after_any_stop(spark, database, warehouse, monkeypatch):
    note = key_repair.append_table
    stops = 0

    class Stopped(Exception):
        pass

    def run(fails):
        """Run until the given number of steps has been noted; the next step is done, but not noted."""
        left = [fails]

        def noting(*args):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            note(*args)

        monkeypatch.setattr(key_repair, "append_table", noting)
        key_repair.repair_dimension_keys(spark, database)

    while True:  # each run notes one step more, then stops after doing the next
        try:
            run(1)
        except Stopped:
            stops += 1
            assert spark.table(f"{database}.key_repairs").count() == stops
        else:
            break
    assert stops == 9  # ten steps: find, two each for the facts and three dimensions, and the end
    check(spark, database, warehouse)


def test_lost_half_of_a_table_comes_back(spark, database, warehouse, monkeypatch):
    """A stop while a table is replaced may leave it without some of its rows."""
    note = key_repair.append_table

    def noting(rows, table):
        if rows.first()["step"] == "replace fact_dependency":
            raise RuntimeError("stopped")
        note(rows, table)

    monkeypatch.setattr(key_repair, "append_table", noting)
    with pytest.raises(RuntimeError):
        key_repair.repair_dimension_keys(spark, database)
    spark.sql(f"ALTER TABLE {database}.fact_dependency DROP PARTITION (day_stamp = '20250105')")
    monkeypatch.setattr(key_repair, "append_table", note)
    key_repair.repair_dimension_keys(spark, database)
    check(spark, database, warehouse)

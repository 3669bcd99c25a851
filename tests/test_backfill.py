"""Loads of several months at once, and the claim that keeps them apart."""

import json
import threading
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from unfurl.plans import backfill
from unfurl.plans.sbom import sbom_dependencies
from unfurl.plans.warehouse import DIMENSIONS
from unfurl.sources.claims import ClaimLost, claimed

COLUMNS = "file_path string, landed_at timestamp, content string"


def sbom(repository, *packages):
    return json.dumps({"name": f"org/{repository}", "packages": [{"name": n, "versionInfo": "1.10", "licenseConcluded": lic} for n, lic in packages]})


def check(spark, database, landed, stored):
    """Facts name the rows of each file under its month, and every name has one key, the new ones without gaps."""
    facts = Counter(tuple(r) for r in backfill.named_facts(spark, database).collect())
    wanted = Counter()
    months = landed.withColumn("m", backfill.folder_month("file_path"))
    for month in [r["m"] for r in months.select("m").distinct().collect()]:
        rows = sbom_dependencies(months.where(F.col("m").eqNullSafe(F.lit(month).cast("string"))))
        wanted.update((*tuple(r)[:5], month) for r in rows.collect())
    assert facts == wanted
    for table, key, name, _ in DIMENSIONS.values():
        rows = [tuple(r) for r in spark.table(f"{database}.{table}").select(key, name).collect()]
        new = set(rows) - stored
        assert len(rows) == len({n for _, n in rows}) and stored <= set(rows)
        assert sorted(k for k, _ in new) == list(range(8, 8 + len(new)))


def test_months_loaded_at_once_share_their_names(spark, database, monkeypatch):
    stored = {(7, "a"), (2, "")}
    for table, key, name, _ in DIMENSIONS.values():
        spark.createDataFrame(list(stored), f"{key} long, {name} string").write.saveAsTable(f"{database}.{table}")
    shared = [(f"maven:lib{i}", "MIT") for i in range(20)] + [("a:a", None), ("a:", "")]
    files = [(f"stage/x/{month}/{i}.json", None, sbom(f"r{i}", *shared, (f"npm:only{month}", month)))
             for month in ("202501", "202502", "202503", "202504", "other") for i in range(2)]
    files += [files[0], ("202505/f.json", None, sbom("r", ("b:c", "d"))), ("stage/202506/broken.json", None, "{")]
    landed = spark.createDataFrame(files, COLUMNS)

    load = backfill._load_in_session

    def stopping(session, path, month, *args):
        if month == "202502":
            raise OSError("stopped")
        load(session, path, month, *args)

    monkeypatch.setattr(backfill, "_load_in_session", stopping)
    with pytest.raises(OSError, match="stopped"):
        backfill.backfill(landed, database)
    monkeypatch.undo()
    backfill.backfill(landed, database)
    check(spark, database, landed, stored)
    emptied = landed.withColumn("content", F.when(~F.col("file_path").startswith("202505"), F.col("content")))
    backfill.backfill(emptied, database, at_once=2)
    check(spark, database, emptied, stored)


def test_one_holder_at_a_time(spark, tmp_path):
    inside, most = [], []

    def work():
        with claimed(spark, str(tmp_path / "claims"), poll=0.01) as claim:
            inside.append(1)
            most.append(len(inside))
            time.sleep(0.02)
            claim.check()
            inside.pop()

    threads = [threading.Thread(target=work) for _ in range(8)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert most == [1] * 8


def test_a_claim_is_renewed_while_held_and_passed_over_once_its_holder_has_stopped(spark, tmp_path, monkeypatch):
    folder, order = str(tmp_path / "claims"), []

    def wait():
        with claimed(spark, folder, expires=1.5, poll=0.05):
            order.append("second")

    with claimed(spark, folder, expires=1.5) as first:
        waiting = threading.Thread(target=wait)
        waiting.start()
        time.sleep(3)
        order.append("first")
        first.check()
    waiting.join()
    assert order == ["first", "second"]

    monkeypatch.setattr("unfurl.sources.claims._Folder.renew", lambda *_: None)  # as if the holder had stopped
    with claimed(spark, folder, expires=1.5) as stopped:
        wait()
        with pytest.raises(ClaimLost):
            stopped.check()

"""Bring dimension names that are stored under several keys back to one key, in the facts too.

Two loads of one dimension at the same time can both append a new name. The repair changes five tables, and a Parquet table can't be
changed as part of a transaction, so it goes in steps, each of which can be repeated:

1. The surplus keys and those that replace them are written to a table of their own, before anything changes.
2. The changed days of the facts, and each dimension with surplus rows, are written to tables beside the old ones.
3. These copies replace what they were made from. A stop in between loses nothing, as the copies are complete.

The table ``key_repairs`` notes each finished step. A repair that was stopped goes on after its last one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from unfurl.plans.warehouse import DIMENSIONS, FACT_TABLE
from unfurl.sources.tables import append_table, create_table_if_absent, table_exists

log = logging.getLogger(__name__)

JOURNAL = "key_repairs"
_FINISHED = "finished"


def surplus_keys(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Keys whose name is also stored under a smaller one: ``(surplus, kept)``. NULL is a name, and differs from an empty one."""
    first = dimension.groupBy(F.col(name).alias("n")).agg(F.min(key).alias("kept"), F.max(key).alias("last")).where("last > kept")
    return dimension.join(first, dimension[name].eqNullSafe(first["n"])).where(F.col(key) > F.col("kept")) \
        .groupBy(F.col(key).alias("surplus")).agg(F.min("kept").alias("kept"))


def with_kept_keys(facts: DataFrame, surplus: DataFrame) -> DataFrame:
    """Facts with the kept key instead of each surplus one. ``surplus`` holds ``(dimension, surplus, kept)``; other keys stay."""
    for label, (_, key, _, _) in DIMENSIONS.items():
        keys = surplus.where(F.col("dimension") == label).select(F.col("surplus").alias("_surplus"), F.col("kept").alias("_kept"))
        facts = facts.join(keys, F.col(key) == F.col("_surplus"), "left") \
            .withColumn(key, F.coalesce("_kept", key)).drop("_surplus", "_kept")
    return facts


class _Repair:
    """One repair and its finished steps."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark, self.database, self.made = spark, database, []
        schema = StructType([StructField("repair", StringType()), StructField("step", StringType())])
        create_table_if_absent(spark, f"{database}.{JOURNAL}", schema)
        steps: dict[str, set[str]] = {}
        for r in spark.table(f"{database}.{JOURNAL}").collect():  # a few rows for each repair there ever was
            steps.setdefault(r["repair"], set()).add(r["step"])
        self.name = next((name for name, done in steps.items() if _FINISHED not in done), uuid.uuid4().hex[:12])
        self.done = steps.get(self.name, set())
        log.info("key repair %s, %d steps done before", self.name, len(self.done))

    def table(self, name: str) -> str:
        """Name of a table that belongs to this repair."""
        return f"{self.database}.key_repair_{self.name}_{name}"

    def step(self, name: str, act: Callable[[], None]) -> None:
        """Do something unless the journal says that it is done, and note it."""
        if name not in self.done:
            act()
            append_table(self.spark.createDataFrame([(self.name, name)], "repair string, step string"), f"{self.database}.{JOURNAL}")
            self.done.add(name)

    def write(self, name: str, rows: DataFrame) -> None:
        """Write a table of this repair, anew if a stopped run has left a part of it."""
        rows.write.mode("overwrite").saveAsTable(self.table(name))
        self.made.append(self.table(name))

    def replace(self, table: str, rows: Callable[[], DataFrame], partition: str | None = None) -> None:
        """Copy ``rows``, then put the copy in place of ``table``, or of those of its partitions that the copy holds."""
        short = table.split(".")[-1]
        self.step(f"copy {short}", lambda: self.write(short, rows()))

        def put() -> None:
            session = self.spark.newSession()  # with a setting of its own: partitions that the copy lacks stay
            session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            copy = session.table(self.table(short)).select(*session.table(table).columns)
            (copy.hint("rebalance", F.col(partition)) if partition else copy).write.insertInto(table, overwrite=True)
            self.spark.catalog.refreshTable(table)

        self.step(f"replace {short}", put)


def repair_dimension_keys(spark: SparkSession, database: str, fact_table: str = FACT_TABLE) -> DataFrame:
    """Keep the smallest key of every name in the four dimensions of ``database``, and return the repaired facts.

    Facts are rewritten only on days on which they use a surplus key. Each fact leads to the same names as before, repeated facts
    stay, and a second repair changes nothing. No load may run at the same time.
    """
    repair, facts = _Repair(spark, database), f"{database}.{fact_table}"
    dimensions = {label: (f"{database}.{table}", key, name) for label, (table, key, name, _) in DIMENSIONS.items()}

    def find() -> None:
        found = [surplus_keys(spark.table(table), key, name).select(F.lit(label).alias("dimension"), "surplus", "kept")
                 for label, (table, key, name) in dimensions.items()]
        repair.write("surplus", reduce(DataFrame.unionAll, found))

    repair.step("find", find)
    surplus = spark.table(repair.table("surplus"))

    def changed_facts() -> DataFrame:
        stored = spark.table(facts)
        keys = F.array(*[F.struct(F.lit(label).alias("dimension"), F.col(key).alias("surplus")) for label, (_, key, _) in dimensions.items()])
        days = stored.select("day_stamp", F.inline(keys)).distinct().join(surplus, ["dimension", "surplus"], "left_semi").select("day_stamp").distinct()
        return with_kept_keys(stored.join(days, "day_stamp", "left_semi"), surplus)

    affected = {r["dimension"] for r in surplus.select("dimension").distinct().collect()}
    if affected and table_exists(spark, facts):
        repair.replace(facts, changed_facts, "day_stamp")
    for label in sorted(affected):
        table, key, name = dimensions[label]

        def without_surplus(table: str = table, key: str = key, label: str = label) -> DataFrame:
            return spark.table(table).join(surplus.where(F.col("dimension") == label), F.col(key) == F.col("surplus"), "left_anti")

        repair.replace(table, without_surplus)
    repair.step(_FINISHED, lambda: None)
    for table in repair.made:
        spark.sql(f"DROP TABLE {table}")
    return spark.table(facts)


_KEPT_KEYS = {label: f"(SELECT {key}, min({key}) OVER (PARTITION BY {name}) AS kept FROM {table})" for label, (table, key, name, _) in DIMENSIONS.items()}

REPAIRED_FACTS_SQL = f"""
SELECT coalesce(r.kept, repository_id) AS repository_id, coalesce(m.kept, manager_id) AS manager_id, coalesce(l.kept, library_id) AS library_id,
       coalesce(c.kept, license_id) AS license_id, version, day_stamp
FROM dependency_facts LEFT JOIN {_KEPT_KEYS['repository']} r USING (repository_id) LEFT JOIN {_KEPT_KEYS['manager']} m USING (manager_id)
LEFT JOIN {_KEPT_KEYS['library']} l USING (library_id) LEFT JOIN {_KEPT_KEYS['license']} c USING (license_id)
"""

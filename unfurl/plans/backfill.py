"""Loading many months of SBOM files into the warehouse at once.

The months share the four dimensions. Each load works out its own names and facts beside the others, and holds the claim on the
dimensions only while it appends the names that are still missing. So no name gets two keys, whatever order the loads run in.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators.lineage import materialize, stage
from unfurl.plans.sbom import DEPENDENCY_DOCUMENT, dependency_columns, drop_self_references, landed_packages
from unfurl.plans.warehouse import DIMENSIONS, dimension_domains, dimension_schema, dimension_targets, fact_rows, load_dimensions
from unfurl.sources.claims import claimed
from unfurl.sources.tables import create_table_if_absent

log = logging.getLogger(__name__)

MONTHLY_FACTS = "fact_dependency_monthly"
_FACTS = "repository_id long, manager_id long, library_id long, license_id long, version string, period string"


def folder_month(path: Column | str) -> Column:
    """The ``yyyyMM`` folder that holds a file; NULL when its folder has another name."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)([0-9]{6})/[^/]*$", 1), F.lit(""))


def monthly_dependencies(landed: DataFrame) -> DataFrame:
    """Dependency rows of all landed files, with the month of each file's folder as ``period``."""
    packages = drop_self_references(landed_packages(landed, DEPENDENCY_DOCUMENT), "name", "doc_name")
    return dependency_columns(packages.withColumn("period", folder_month("file_path")), keep=("period",))


def load_month(dependencies: DataFrame, month: str | None, database: str, expires: float = 120.0) -> None:
    """Load the rows of one month: missing names into the dimensions, then the month's facts in place of earlier ones.

    Can run beside loads of other months, from other sessions too, and can be repeated after a stop at any point: names that
    are stored already keep their keys, and the facts of a month are replaced as a whole.
    """
    spark = dependencies.sparkSession
    rows = dependencies.where(F.col("period").eqNullSafe(F.lit(month).cast("string")))
    names = materialize(dimension_domains(rows).distinct())
    targets = dimension_targets(database)
    stored = reduce(DataFrame.unionAll, [spark.table(table).select(F.lit(label).alias("label"), F.col(name).alias("name"))
                                         for label, (table, _, name) in targets.items()])
    missing = names.join(stored, (F.col("dimension") == F.col("label")) & F.col("value").eqNullSafe(F.col("name")), "left_anti")
    if not missing.isEmpty():  # stored names stay, so a load that lacks none need not wait for the claim
        location = spark.catalog.getDatabase(database).locationUri
        with claimed(spark, f"{location.rstrip('/')}/_claims", expires) as claim:
            for table, _, _ in targets.values():
                spark.catalog.refreshTable(table)  # other sessions may have appended
            load_dimensions(names, targets, before_append=claim.check)
    facts = fact_rows(rows, spark, database).withColumn("period", F.lit(month).cast("string"))
    facts.write.insertInto(f"{database}.{MONTHLY_FACTS}", overwrite=True)
    log.info("loaded month %s", month)


def _loading_session(spark: SparkSession) -> SparkSession:
    """A session in which an insert replaces only the partitions that it holds. Each insert has a folder of its own until it ends."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


def backfill(landed: DataFrame, database: str, at_once: int = 4, expires: float = 120.0) -> DataFrame:
    """Load every month folder of ``landed`` into ``database``, ``at_once`` months at a time, and return all facts with names.

    Files are parsed once for all months. When a load fails, the others still end; the failure is raised then, and a second
    run repairs it. A month whose files give no rows any more loses its earlier facts.
    """
    spark = landed.sparkSession
    for table, key, name, _ in DIMENSIONS.values():
        create_table_if_absent(spark, f"{database}.{table}", dimension_schema(key, name))
    facts = f"{database}.{MONTHLY_FACTS}"
    create_table_if_absent(spark, facts, spark.createDataFrame([], _FACTS).schema, ("period",))
    parsed = monthly_dependencies(landed)
    path = stage(parsed.hint("rebalance", F.col("period")))  # months together, so that each load skips the others
    rows = spark.read.schema(parsed.schema).parquet(path)
    months = [r["period"] for r in rows.select("period").distinct().collect()]
    folders = {r["month"] for r in landed.select(folder_month("file_path").alias("month")).distinct().collect()}
    with ThreadPoolExecutor(at_once) as pool:
        loads = [pool.submit(_load_in_session, spark, path, month, database, expires) for month in months]
    for load in loads:
        load.result()
    for month in folders - set(months) - {None}:
        spark.sql(f"ALTER TABLE {facts} DROP IF EXISTS PARTITION (period = '{month}')")
    for table in (facts, *(f"{database}.{t}" for t, _, _, _ in DIMENSIONS.values())):
        spark.catalog.refreshTable(table)
    return named_facts(spark, database)


def _load_in_session(spark: SparkSession, path: str, month: str | None, database: str, expires: float) -> None:
    load_month(_loading_session(spark).read.parquet(path), month, database, expires)


def named_facts(spark: SparkSession, database: str) -> DataFrame:
    """The monthly facts with names instead of keys."""
    facts = spark.table(f"{database}.{MONTHLY_FACTS}")
    for table, key, name, column in DIMENSIONS.values():
        facts = facts.join(spark.table(f"{database}.{table}").select(key, F.col(name).alias(column)), key, "left")
    return facts.select("version", "license", "repository", "manager", "library", "period")

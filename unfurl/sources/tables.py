"""Named input tables and catalog tables.

Jobs read their inputs as ``<root>/<name>.parquet``; ``root`` is always an
argument, so the same job runs against any folder or bucket prefix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog holds ``name``."""
    return spark.catalog.tableExists(name)


def scan_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a catalog table, or an empty frame of ``schema`` when it does not exist.

    Only a missing table counts as empty; any other failure propagates.
    """
    if table_exists(spark, name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType,
                           partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Create an empty managed table with ``schema`` unless it already exists."""
    if table_exists(spark, name):
        return
    writer = spark.createDataFrame([], schema).write.format(fmt).mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to catalog table ``name``, creating it when absent.

    Columns are matched by name: the frame is re-selected in the table's
    column order (partition columns last) before the positional insert, so
    a frame whose columns come in another order lands correctly.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, name, df.schema, partition_by)
    target_cols = spark.table(name).columns
    df.select(*[F.col(c) for c in target_cols]).write.insertInto(name)


def overwrite_partition(df: DataFrame, name: str, partition: dict[str, object],
                        partition_types: dict[str, str] | None = None) -> None:
    """Replace one partition of ``name`` with the rows of ``df``.

    ``partition`` maps each partition column to its value; ``df`` holds the
    other columns. The insert names the partition with literal values, so
    only that partition is replaced and a rerun for the same value gives the
    same table. The table is created, partitioned by those columns, when
    absent.
    """
    spark = df.sparkSession
    types = partition_types or {}
    cols = [c for c in df.columns if c not in partition]
    if not table_exists(spark, name):
        shape = df.select(*cols, *[F.lit(v).cast(types.get(k, "string")).alias(k) for k, v in partition.items()])
        create_table_if_absent(spark, name, shape.schema, tuple(partition))
    target = [c for c in spark.table(name).columns if c not in partition]
    view = f"_unfurl_partition_{uuid.uuid4().hex}"
    df.select(*[F.col(c) for c in target]).createOrReplaceTempView(view)
    spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_once(df: DataFrame, name: str, run_id: str, column: str = "run_id") -> bool:
    """Append ``df`` to ``name`` under ``run_id``, unless that run's rows are there already; tell whether rows were added.

    The table is partitioned by ``column``, and the catalog lists a partition only after all its files are in place. So a run
    that was stopped halfway is written again as a whole, and one that ended adds nothing when it is repeated.
    """
    spark = df.sparkSession
    if table_exists(spark, name) and not spark.sql(f"SHOW PARTITIONS {name} PARTITION ({column} = {_sql_literal(run_id)})").isEmpty():
        return False
    overwrite_partition(df, name, {column: run_id})
    return True


def replace_partitions(df: DataFrame, name: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` to ``name`` in place of those partitions that ``df`` has rows for; the others stay.

    The table is created when absent, with an option that makes every overwriting insert work like this.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        spark.createDataFrame([], df.schema).write.option("partitionOverwriteMode", "dynamic").mode("ignore").partitionBy(*partition_by).saveAsTable(name)
    df.select(*[F.col(c) for c in spark.table(name).columns]).write.insertInto(name, overwrite=True)


def _sql_literal(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_parquet_table(df: DataFrame, name: str, path: str,
                        compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier content, and
    create or update the catalog table ``name`` over that path."""
    (df.write.format("parquet").mode("overwrite")
       .option("compression", compression)
       .option("path", path)
       .saveAsTable(name))
    return df.sparkSession.table(name)


def query_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)

"""SBOM warehouse: dimension loads, the dependency fact and the monthly refresh.

Dimensions are append-only tables of ``(<x>_id bigint, <x>_name string)``.
A load appends the names it has not stored yet (exact, NULL matching only
NULL) with keys after the stored maximum, in ascending name order with NULL
first; stored rows never change, so a rerun on the same input appends
nothing. Keep one writer per dimension at a time, since two loads at once
would read the same maximum: ``unfurl.plans.backfill`` does so by a claim.

The fact table holds one row per dependency row with the four dimension
keys, partitioned by ``day_stamp``; a rerun for a day replaces that
partition.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from unfurl.operators.keys import assign_dense_keys, assign_sparse_ids
from unfurl.operators.lineage import materialize
from unfurl.operators.relational import (add_fingerprint, distinct_domain, join_on_fingerprint, max_key,
                                         new_rows, orphan_rows)
from unfurl.plans.sbom import (DEFAULT_AS_OF, DOCUMENT_PACKAGES_SQL, MERGED_DEPENDENCIES_SQL,
                               document_packages, sbom_dependencies, sbom_dependencies_merged)
from unfurl.functions.text import split_token
from unfurl.sources.tables import (append_once, append_table, create_table_if_absent, overwrite_partition,
                                   query_view, read_table, scan_table, write_parquet_table)

log = logging.getLogger(__name__)

# dimension label -> (table, key column, name column, dependency column)
DIMENSIONS = {
    "repository": ("dim_repository", "repository_id", "repository_name", "repository"),
    "library": ("dim_library", "library_id", "library_name", "library"),
    "manager": ("dim_manager", "manager_id", "manager_name", "manager"),
    "license": ("dim_license", "license_id", "license_name", "license"),
}

# Fact table: repository_id, manager_id, library_id, license_id (bigint),
# version (string), partitioned by day_stamp (yyyyMMdd text).
FACT_TABLE = "fact_dependency"


def dimension_schema(key: str, name: str) -> StructType:
    """Schema of a dimension table: bigint key and string name."""
    return StructType([StructField(key, LongType()), StructField(name, StringType())])


def _qualified(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def stored_max_key(spark: SparkSession, table: str, key: str) -> int:
    """Highest stored key of a catalog table; 0 when it is empty or missing."""
    if not spark.catalog.tableExists(table):
        return 0
    return int(max_key(spark.table(table), key).first()[0])


def load_dimensions(values: DataFrame, targets: dict[str, tuple[str, str, str]],
                    before_append: Callable[[], None] = lambda: None) -> DataFrame:
    """Append unseen names to several dimensions in one pass.

    ``values`` holds ``(dimension, value)`` rows; ``targets`` maps each
    dimension label to ``(table, key column, name column)``. Every table
    gets the distinct values it does not store yet (exact, NULL matching
    only NULL) with keys after its stored maximum (0 when empty or
    missing), ascending by name with NULL first. The stored maxima come to
    the driver as one small row per dimension; all dimensions share one
    range partitioning and one checkpoint for their keys. ``before_append``
    is called before each table is changed, and can raise to prevent it.

    Returns the appended rows as ``(dimension, dim_key, name)``, read back
    from the tables.
    """
    spark = values.sparkSession
    stored_parts = []
    for label, (table, key, name) in targets.items():
        create_table_if_absent(spark, table, dimension_schema(key, name))
        stored_parts.append(spark.table(table).select(F.lit(label).alias("dimension"),
                                                      F.col(key).alias("k"), F.col(name).alias("v")))
    stored = reduce(lambda a, b: a.unionByName(b), stored_parts)
    maxima = {r["dimension"]: int(r["m"]) for r in
              stored.groupBy("dimension").agg(F.coalesce(F.max("k"), F.lit(0)).alias("m")).collect()}
    offsets = {label: maxima.get(label, 0) for label in targets}
    domain = values.select("dimension", F.col("value").cast("string").alias("value")).distinct()
    fresh = domain.join(stored, (domain["dimension"] == stored["dimension"]) & domain["value"].eqNullSafe(stored["v"]),
                        "left_anti")
    # every table's append reads the same keyed rows, so they are computed once
    keyed = materialize(assign_dense_keys(fresh, "value", "k", offset=offsets, group_by="dimension"))
    loaded = []
    for label, (table, key, name) in targets.items():
        rows = keyed.where(F.col("dimension") == label).select(F.col("k").alias(key), F.col("value").alias(name))
        before_append()
        append_table(rows, table)
        log.info("loaded dimension %s after key %d", table, offsets[label])
        loaded.append(spark.table(table).where(F.col(key) > F.lit(offsets[label]))
                      .select(F.lit(label).alias("dimension"), F.col(key).alias("dim_key"), F.col(name).alias("name")))
    return reduce(lambda a, b: a.unionByName(b), loaded)


def load_dimension(values: DataFrame, table: str, key: str, name: str,
                   value_col: str = "value") -> DataFrame:
    """Append the distinct ``value_col`` values not yet stored in ``table``
    (see ``load_dimensions``); returns ``(key, name)`` of the appended rows."""
    label = "dimension"
    vals = values.select(F.lit(label).alias("dimension"), F.col(value_col).alias("value"))
    out = load_dimensions(vals, {label: (table, key, name)})
    return out.select(F.col("dim_key").alias(key), F.col("name").alias(name))


def dimension_domains(deps: DataFrame) -> DataFrame:
    """``(dimension, value)`` for all four dimensions in one pass over the rows."""
    pairs = F.array(*[F.struct(F.lit(label).alias("dimension"), F.col(src).alias("value"))
                      for label, (_, _, _, src) in DIMENSIONS.items()])
    return deps.select(F.inline(pairs))


def dimension_targets(database: str | None) -> dict[str, tuple[str, str, str]]:
    """``(table, key column, name column)`` of each dimension in ``database``."""
    return {label: (_qualified(database, table), key, name) for label, (table, key, name, _) in DIMENSIONS.items()}


def build_dimensions(deps: DataFrame, database: str | None = None) -> DataFrame:
    """Load all four dimensions from dependency rows; return the appended rows
    as ``(dimension, dim_key, name)``."""
    return load_dimensions(dimension_domains(deps), dimension_targets(database))


def fact_rows(deps: DataFrame, spark: SparkSession, database: str | None) -> DataFrame:
    """Dependency rows with names replaced by dimension keys (NULL matches NULL).

    Each dimension is reduced to one row per name before the join, so every
    dependency row gives exactly one fact row. A small dimension is
    broadcast by adaptive execution after its size is measured; a large one
    is joined by shuffle, with skewed names split by the skew-join rule.
    """
    out = deps
    for label, (table, key, name, src) in DIMENSIONS.items():
        # one key per name: the smallest, should a stored name repeat
        dim = spark.table(_qualified(database, table)).groupBy(F.col(name).alias(f"_{label}_name")) \
            .agg(F.min(key).alias(key))
        out = out.join(dim, out[src].eqNullSafe(dim[f"_{label}_name"]), "left").drop(f"_{label}_name")
    return out.select("repository_id", "manager_id", "library_id", "license_id", "version")


def build_fact(deps: DataFrame, database: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the fact partition of ``as_of`` (replacing it) and read it back.

    The dimensions must already hold every name; joins are left joins so a
    missing name would show as a NULL key instead of losing the row.
    """
    spark = deps.sparkSession
    day = _dt.date.fromisoformat(str(as_of)).strftime("%Y%m%d")
    table = _qualified(database, FACT_TABLE)
    overwrite_partition(fact_rows(deps, spark, database), table, {"day_stamp": day})
    return spark.table(table).where(F.col("day_stamp") == day)


def build_dimensions_and_fact(landed: DataFrame, database: str | None = None,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dependency rows computed once, then the four dimensions, then the fact."""
    deps = materialize(sbom_dependencies(landed, as_of))
    build_dimensions(deps, database).count()
    return build_fact(deps, database, as_of)


def refresh_warehouse(landed: DataFrame, database: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly run: landed SBOM files to dimensions and the fact partition.

    Safe to restart: dimension loads only add missing names, and the fact
    partition is replaced as a whole, so a stopped run started again ends
    with the same five tables as one uninterrupted run. Returns
    ``(table_name, rows_added)``.
    """
    spark = landed.sparkSession
    run_id = uuid.uuid4().hex[:12]
    log.info("warehouse refresh %s started for %s", run_id, as_of)
    deps = materialize(sbom_dependencies(landed, as_of))
    added = build_dimensions(deps, database).groupBy("dimension").count().collect()
    per_dim = {r["dimension"]: int(r["count"]) for r in added}
    n_fact = build_fact(deps, database, as_of).count()
    rows = [(DIMENSIONS[label][0], per_dim.get(label, 0)) for label in DIMENSIONS]
    rows.append((FACT_TABLE, int(n_fact)))
    log.info("warehouse refresh %s finished: %s", run_id, rows)
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


# ---------------------------------------------------------------- jobs over a table folder

def _read_or_empty(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    try:
        return read_table(spark, root, name)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def max_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Highest stored key of each dimension table; 0 for an empty or missing one."""
    parts = []
    for table, key, name, _ in DIMENSIONS.values():
        df = _read_or_empty(spark, root, table, dimension_schema(key, name))
        parts.append(max_key(df, key).select(F.lit(table).alias("table_name"), "max_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def library_fingerprints_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored libraries with ``id_check``, the fingerprint new rows are compared by."""
    dim = read_table(spark, root, "dim_library")
    return add_fingerprint(dim, ["library_name"]).select("library_id", "library_name", "id_check")


def new_dependency_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dependency rows whose library fingerprint is not stored yet."""
    deps = add_fingerprint(sbom_dependencies_merged(read_table(spark, root, "sbom_documents")), ["library"])
    dim = add_fingerprint(read_table(spark, root, "dim_library"), ["library_name"])
    return new_rows(deps, dim)


def dependencies_with_library_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dependency rows joined to stored libraries on the fingerprint."""
    deps = add_fingerprint(sbom_dependencies_merged(read_table(spark, root, "sbom_documents")), ["library"])
    dim = add_fingerprint(read_table(spark, root, "dim_library"), ["library_name"]).select("library_id", "id_check")
    return join_on_fingerprint(deps, dim).select(
        "version", "license", "repository", "manager", "library", "library_id", "id_check")


def library_tokens(documents: DataFrame) -> DataFrame:
    """Library token (second ':' token) of every package; NULL when missing."""
    return document_packages(documents, ("name",)).select(split_token("name", ":", 1).alias("library_name"))


def dense_library_keys_from_tables(spark: SparkSession, root: str, offset: int = 1000) -> DataFrame:
    """Consecutive keys after ``offset`` for the distinct library names, NULL first."""
    names = distinct_domain(library_tokens(read_table(spark, root, "sbom_documents")), "library_name")
    return assign_dense_keys(names, "library_name", "key", offset=offset)


def sparse_repository_ids_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """A unique id for each distinct document name (NULL included)."""
    docs = read_table(spark, root, "sbom_documents")
    names = distinct_domain(docs, F.col("name").alias("repository_full_name"))
    return assign_sparse_ids(names, "id")


def orphan_staff_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose department text names no department."""
    staff = read_table(spark, root, "staff")
    depts = read_table(spark, root, "departments")
    return orphan_rows(staff, depts, "emp_dept_id", "dept_id")


LIBRARY_USAGE_SQL = """
SELECT manager, library, count(*) AS n_rows, count(DISTINCT repository) AS n_repositories
FROM dependency_rows
GROUP BY manager, library
"""


def library_usage_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and repositories per (manager, library), by SQL over a view of the rows."""
    deps = sbom_dependencies_merged(read_table(spark, root, "sbom_documents"))
    return query_view(deps, "dependency_rows", LIBRARY_USAGE_SQL)


# ---------------------------------------------------------------- jobs that write catalog tables

def load_library_dimension(landed: DataFrame, database: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the libraries of the landed files that ``dim_library`` lacks."""
    table, key, name, src = DIMENSIONS["library"]
    deps = sbom_dependencies(landed, as_of)
    return load_dimension(deps.select(F.col(src).alias("value")), _qualified(database, table), key, name)


def build_dimensions_from_landed(landed: DataFrame, database: str | None = None,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load all four dimensions from one computation of the dependency rows."""
    deps = materialize(sbom_dependencies(landed, as_of))
    return build_dimensions(deps, database)


def append_dependencies(landed: DataFrame, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append dependency rows to ``table`` (partitioned by period) and read it back."""
    deps = sbom_dependencies(landed, as_of)
    append_table(deps, table, partition_by=("period",))
    return deps.sparkSession.table(table).select(*deps.columns)


def append_dependencies_once(landed: DataFrame, table: str, run_id: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append dependency rows to ``table`` under ``run_id`` and read the table back; a repeated run adds nothing."""
    deps = sbom_dependencies(landed, as_of)
    append_once(deps, table, run_id)
    return deps.sparkSession.table(table)


def export_merged_dependencies(documents: DataFrame, table: str, path: str) -> DataFrame:
    """Write merged dependency rows as Snappy Parquet at ``path`` under catalog table ``table``."""
    return write_parquet_table(sbom_dependencies_merged(documents), table, path)


def read_dimension(spark: SparkSession, table: str) -> DataFrame:
    """A stored dimension, or an empty typed frame when it does not exist."""
    label = table.split(".")[-1].removeprefix("dim_")
    _, key, name, _ = DIMENSIONS[label]
    return scan_table(spark, table, dimension_schema(key, name))


# ---------------------------------------------------------------- DuckDB statements of the results


MAX_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, coalesce(max({k}), 0) AS max_key FROM {t}"
    for (t, k, _, _) in DIMENSIONS.values())

LIBRARY_FINGERPRINTS_SQL = """
SELECT library_id, library_name, md5(coalesce(library_name, '')) AS id_check FROM dim_library
"""

NEW_DEPENDENCY_ROWS_SQL = f"""
SELECT version, license, repository, manager, library FROM ({MERGED_DEPENDENCIES_SQL}) d
WHERE md5(coalesce(library, '')) NOT IN (SELECT md5(coalesce(library_name, '')) FROM dim_library)
"""

DEPENDENCIES_WITH_LIBRARY_SQL = f"""
SELECT d.version, d.license, d.repository, d.manager, d.library, l.library_id,
       md5(coalesce(d.library, '')) AS id_check
FROM ({MERGED_DEPENDENCIES_SQL}) d
JOIN dim_library l ON md5(coalesce(d.library, '')) = md5(coalesce(l.library_name, ''))
"""

DENSE_LIBRARY_KEYS_SQL = f"""
SELECT library_name, 1000 + row_number() OVER (ORDER BY library_name NULLS FIRST) AS key
FROM (SELECT DISTINCT string_split(p.name, ':')[2] AS library_name FROM ({DOCUMENT_PACKAGES_SQL}) x) t
"""

ORPHAN_STAFF_SQL = """
SELECT * FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = TRY_CAST(trim(s.emp_dept_id) AS BIGINT))
"""

LIBRARY_USAGE_ORACLE_SQL = LIBRARY_USAGE_SQL.replace("dependency_rows", f"({MERGED_DEPENDENCIES_SQL}) t")

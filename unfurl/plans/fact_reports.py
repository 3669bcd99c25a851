"""Reports over the stored dependency facts of all run days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.sources.tables import read_table


def _stored_names(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """One name for each key, should a key be stored twice."""
    return dimension.groupBy(key).agg(F.min(name).alias(name))


def dependency_history(facts: DataFrame, repositories: DataFrame, libraries: DataFrame) -> DataFrame:
    """Since when and until when each repository has used each library version, and on how many run days.

    The facts are reduced to one row for each (repository, library, version) before names are looked up. Keys without a
    stored name stay, with NULL.
    """
    used = facts.groupBy("repository_id", "library_id", "version").agg(
        F.min("day_stamp").alias("first_day"), F.max("day_stamp").alias("last_day"), F.countDistinct("day_stamp").alias("n_days"))
    return used.join(_stored_names(repositories, "repository_id", "repository_name"), "repository_id", "left") \
        .join(_stored_names(libraries, "library_id", "library_name"), "library_id", "left") \
        .select("repository_id", "repository_name", "library_id", "library_name", "version", "first_day", "last_day", "n_days")


def open_source_usage(facts: DataFrame, managers: DataFrame, licenses: DataFrame) -> DataFrame:
    """Repositories and libraries per month by package manager and license, by each alone, and in all.

    ``level`` says what a row is grouped by; names that it isn't grouped by are NULL, as are unknown ones. What is counted is reduced to distinct
    ids before every step, so a hot repository or manager never gathers its facts in one task.
    """
    ids = F.array(F.struct(F.lit("repository").alias("kind"), F.col("repository_id").alias("id")),
                  F.struct(F.lit("library").alias("kind"), F.col("library_id").alias("id")))
    seen = facts.select(F.substring("day_stamp", 1, 6).alias("month"), "manager_id", "license_id", F.inline(ids)).distinct()
    named = seen.join(_stored_names(managers, "manager_id", "manager_name"), "manager_id", "left") \
        .join(_stored_names(licenses, "license_id", "license_name"), "license_id", "left")

    def level(name: str, *kept: str) -> Column:
        names = [(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in ("manager_name", "license_name")]
        return F.struct(F.lit(name).alias("level"), *names)

    levels = F.array(level("manager_license", "manager_name", "license_name"), level("manager", "manager_name"),
                     level("license", "license_name"), level("total"))
    rows = named.select("month", "kind", "id", F.inline(levels)).distinct()
    return rows.groupBy("level", "month", "manager_name", "license_name").agg(
        F.count_if(F.col("kind") == "repository").alias("n_repositories"), F.count_if(F.col("kind") == "library").alias("n_libraries"))


# ---------------------------------------------------------------- jobs over a table folder


def dependency_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """First and last run day on which each repository used each library version."""
    return dependency_history(*[read_table(spark, root, t) for t in ("dependency_facts", "dim_repository", "dim_library")])


def open_source_usage_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and libraries per month, package manager and license, with subtotals."""
    return open_source_usage(*[read_table(spark, root, t) for t in ("dependency_facts", "dim_manager", "dim_license")])


# ---------------------------------------------------------------- DuckDB statements of the results

DEPENDENCY_HISTORY_SQL = """
SELECT repository_id, repository_name, library_id, library_name, version, first_day, last_day, n_days
FROM (SELECT repository_id, library_id, version, min(day_stamp) AS first_day, max(day_stamp) AS last_day, count(DISTINCT day_stamp) AS n_days
      FROM dependency_facts GROUP BY ALL) f
LEFT JOIN dim_repository USING (repository_id) LEFT JOIN dim_library USING (library_id)
"""

OPEN_SOURCE_USAGE_SQL = """
SELECT CASE grouping(m.manager_name, l.license_name) WHEN 0 THEN 'manager_license' WHEN 1 THEN 'manager' WHEN 2 THEN 'license' ELSE 'total' END AS level,
       substr(day_stamp, 1, 6) AS month, m.manager_name, l.license_name,
       count(DISTINCT repository_id) AS n_repositories, count(DISTINCT library_id) AS n_libraries
FROM dependency_facts LEFT JOIN dim_manager m USING (manager_id) LEFT JOIN dim_license l USING (license_id)
GROUP BY GROUPING SETS ((substr(day_stamp, 1, 6), m.manager_name, l.license_name), (substr(day_stamp, 1, 6), m.manager_name), (substr(day_stamp, 1, 6), l.license_name), (substr(day_stamp, 1, 6)))
"""

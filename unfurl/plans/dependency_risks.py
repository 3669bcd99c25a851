"""What repositories should look at: outdated and vulnerable versions, copyleft licenses, and how far a bad release reaches.

All of these start from parsed SBOM documents. "Current" dependencies are those of a repository's latest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions.licenses import is_copyleft
from unfurl.functions.versions import version_key
from unfurl.operators.graph import bipartite_distances
from unfurl.plans.sbom import package_fields
from unfurl.plans.sbom_reports import CURRENT_DEPENDENCIES_SQL, current_dependencies, repository_packages
from unfurl.sources.tables import read_table


def comparable_dependencies(documents: DataFrame) -> DataFrame:
    """Distinct current (repository, package, version) with the version's sort ``key``; other versions are left out."""
    deps = current_dependencies(documents).select("repository_full_name", "package_name", "version", version_key("version").alias("key"))
    return deps.where("key IS NOT NULL").distinct()


def package_versions(deps: DataFrame) -> DataFrame:
    """The different versions of each package, spelled like the first of several equal ones: ``(package_name, key, version)``."""
    return deps.groupBy("package_name", "key").agg(F.min("version").alias("version"))


def outdated_dependencies(documents: DataFrame) -> DataFrame:
    """Current dependencies on a version below the newest that any repository uses, with the number of versions between.

    Versions are ranked once for each package, not for each repository that uses it.
    """
    deps = comparable_dependencies(documents)
    newest_first = Window.partitionBy("package_name").orderBy(F.desc("key"))
    ranked = package_versions(deps).select("package_name", "key", F.first("version").over(newest_first).alias("newest_version"),
                                           (F.row_number().over(newest_first) - 1).cast("bigint").alias("versions_behind"))
    return deps.join(ranked.where("versions_behind > 0"), ["package_name", "key"]) \
        .select("repository_full_name", "package_name", "version", "newest_version", "versions_behind")


def vulnerable_dependencies(documents: DataFrame, advisories: DataFrame) -> DataFrame:
    """Current dependencies from ``introduced`` up to, but not including, ``fixed_in`` of an advisory for their package.

    ``advisories`` holds ``(package_name, introduced, fixed_in)``; the versions need not be in use anywhere. Ranges are
    compared with the different versions of a package, and only those affected meet the repositories.
    """
    deps = comparable_dependencies(documents)
    ranges = advisories.select("package_name", "introduced", "fixed_in", version_key("introduced").alias("low"),
                               version_key("fixed_in").alias("high")).distinct()
    versions = deps.select("package_name", "key").distinct()
    affected = versions.join(ranges, "package_name").where("low <= key AND key < high").select("package_name", "key", "introduced", "fixed_in")
    return deps.join(affected, ["package_name", "key"]).select("repository_full_name", "package_name", "version", "introduced", "fixed_in")


def copyleft_dependencies(documents: DataFrame) -> DataFrame:
    """Current dependencies that leave no choice but a GPL-family license, and since when the repository has listed them so.

    Each distinct license is read once. ``since`` is the earliest ``created_at`` of the repository's documents that list the
    package with exactly this license, NULL when none of them has a time.
    """
    deps = current_dependencies(documents).select("repository_full_name", "package_name", "license").where("license IS NOT NULL").distinct()
    copyleft = deps.select("license").distinct().where(is_copyleft("license"))
    listed = documents.select(F.col("name").alias("repository_full_name"), "created_at", F.inline(package_fields(("name", "licenseConcluded")))) \
        .select("repository_full_name", "created_at", F.col("name").alias("package_name"), F.col("licenseConcluded").alias("license"))
    since = listed.join(copyleft, "license", "left_semi").groupBy("repository_full_name", "package_name", "license") \
        .agg(F.min("created_at").alias("since"))
    return deps.join(since, ["repository_full_name", "package_name", "license"]).select("repository_full_name", "package_name", "license", "since")


def library_blast_radius(documents: DataFrame, package: str) -> DataFrame:
    """Every repository that ``package`` can reach, with the number of shared libraries on the way; 0 for those that list it."""
    listings = repository_packages(documents)
    start = listings.where(F.col("package_name") == package).select("repository_full_name")
    return bipartite_distances(listings, "repository_full_name", "package_name", start)


# ---------------------------------------------------------------- jobs over a table folder


def outdated_dependencies_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dependencies for which a repository is behind the newest version that any repository uses."""
    return outdated_dependencies(read_table(spark, root, "sbom_documents"))


def copyleft_dependencies_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dependencies that a repository can use only under a GPL-family license, and since when it has had them."""
    return copyleft_dependencies(read_table(spark, root, "sbom_documents"))


def library_blast_radius_from_tables(spark: SparkSession, root: str, package: str = "npm:lodashy") -> DataFrame:
    """Every repository that a bad release of ``package`` can reach, and over how many shared libraries."""
    return library_blast_radius(read_table(spark, root, "sbom_documents"), package)


# ---------------------------------------------------------------- DuckDB statements of the results

_COMPARABLE_SQL = f"""
  SELECT DISTINCT repository_full_name, package_name, version,
    list_transform(string_split(regexp_replace(version, '(\\.0+)+$', ''), '.'), lambda x: {{'n': length(ltrim(x, '0')), 'd': ltrim(x, '0')}}) AS key
  FROM ({CURRENT_DEPENDENCIES_SQL}) c WHERE regexp_full_match(version, '[0-9]+(\\.[0-9]+)*')
"""

OUTDATED_DEPENDENCIES_SQL = f"""
WITH deps AS ({_COMPARABLE_SQL}),
versions AS (SELECT package_name, key, min(version) AS version FROM deps GROUP BY ALL),
ranked AS (SELECT package_name, key, first(version) OVER w AS newest_version, row_number() OVER w - 1 AS versions_behind
           FROM versions WINDOW w AS (PARTITION BY package_name ORDER BY key DESC))
SELECT repository_full_name, package_name, version, newest_version, versions_behind FROM deps JOIN ranked USING (package_name, key)
WHERE versions_behind > 0
"""

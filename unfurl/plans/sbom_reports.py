"""Reports over SBOM documents and the landing zone of SBOM files.

Per-document counts are computed on the package array in place with
higher-order functions (``filter``, ``transform``), so the package list is
never exploded when only counts are needed; aggregations run partially
before each shuffle, so a repository or package that holds a large share of
all rows sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType
from pyspark.sql.window import Window

from unfurl.functions.dates import months_between_periods, utc_period
from unfurl.functions.json import is_json_text, starts_with_object
from unfurl.functions.variant import vtext
from unfurl.operators.graph import bipartite_components
from unfurl.operators.relational import union_distinct
from unfurl.plans.sbom import (CONFORMED_PACKAGES_SQL, DOCUMENT_PACKAGES_SQL, FIRST_DOCUMENT_SQL,
                               MERGED_DEPENDENCIES_SQL, conformed_packages, document_packages, package_fields,
                               sbom_dependencies_merged)
from unfurl.sources.landing import SBOM_DOCUMENT, is_readable, parse_first_object, readable_documents
from unfurl.sources.tables import append_table, read_table, table_exists


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sbom_documents")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sbom_files")


# License values that mean "no license stated".
UNKNOWN = ("NOASSERTION",)


def _count_where(arr: Column, pred) -> Column:
    return F.coalesce(F.array_size(F.filter(arr, pred)), F.lit(0))


def license_compliance(documents: DataFrame) -> DataFrame:
    """Per repository: documents, dependencies, unlicensed and GPL-family dependencies.

    Repeated rows of one ``doc_id`` are the same document and count once.
    Only the package name and license leaves are read from the scan.
    """
    doc_name = F.col("name")
    pk = F.zip_with(F.col("packages.name"), F.col("packages.licenseConcluded"),
                    lambda n, lic: F.struct(n.alias("n"), lic.alias("lic")))

    def dep(p):
        return p["n"].isNotNull() & (p["n"] != doc_name)

    def unlicensed(p):
        return dep(p) & (p["lic"].isNull() | p["lic"].isin(*UNKNOWN))

    def gpl(p):
        return dep(p) & F.coalesce(F.lower(p["lic"]).contains("gpl"), F.lit(False))

    per_doc = documents.where(doc_name.isNotNull()).select(
        "doc_id", "name",
        _count_where(pk, dep).alias("n_dep"),
        _count_where(pk, unlicensed).alias("n_unl"),
        _count_where(pk, gpl).alias("n_gpl"),
    ).dropDuplicates(["doc_id"])
    return per_doc.groupBy(F.col("name").alias("repository_full_name")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n_dep").cast("bigint").alias("n_dependencies"),
        F.sum("n_unl").cast("bigint").alias("n_unlicensed"),
        F.sum("n_gpl").cast("bigint").alias("n_gpl_family"),
    )


def library_version_spread(deps: DataFrame) -> DataFrame:
    """Per (manager, library): distinct versions (sorted) and repositories."""
    return deps.groupBy("manager", "library").agg(
        F.countDistinct("version").alias("n_versions"),
        F.sort_array(F.collect_set("version")).alias("versions"),
        F.countDistinct("repository").alias("n_repositories"),
    )


def repository_packages(documents: DataFrame) -> DataFrame:
    """Distinct (repository, package) pairs, self-references and NULLs excluded."""
    pk = document_packages(documents, ("name",))
    return pk.where(F.col("doc_name").isNotNull() & F.col("name").isNotNull()
                    & (F.col("name") != F.col("doc_name"))) \
        .select(F.col("doc_name").alias("repository_full_name"), F.col("name").alias("package_name")) \
        .distinct()


def top_packages_by_repositories(documents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` packages listed by the most repositories (ties by name)."""
    counts = repository_packages(documents).groupBy("package_name") \
        .agg(F.count(F.lit(1)).alias("n_repositories"))
    top = counts.orderBy(F.col("n_repositories").desc(), F.col("package_name").asc()).limit(k)
    # the window runs over the k rows kept by the top-k, not over the data
    w = F.row_number().over(Window.orderBy(F.col("n_repositories").desc(), F.col("package_name").asc()))
    return top.select(w.cast("int").alias("rank"), "package_name", "n_repositories")


def latest_documents(documents: DataFrame, carry_packages: bool = False) -> DataFrame:
    """Each repository's most recent document: latest ``created_at`` (NULL
    lowest), ties by the larger ``doc_id``.

    The choice is a ``max`` over a struct, so partial aggregation keeps one
    candidate per repository per task and nothing is joined back.
    """
    fields = ["created_at", "doc_id", F.array_size("packages.name").alias("n_packages")]
    if carry_packages:
        fields.append(package_fields(("name", "versionInfo", "licenseConcluded")).alias("packages"))
    best = documents.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("repository_full_name")) \
        .agg(F.max(F.struct(*fields)).alias("d"))
    out = ["repository_full_name", F.col("d.doc_id").alias("doc_id"), F.col("d.created_at").alias("created_at"),
           F.col("d.n_packages").cast("int").alias("n_packages")]
    if carry_packages:
        out.append(F.col("d.packages").alias("packages"))
    return best.select(*out)


def current_dependencies(documents: DataFrame) -> DataFrame:
    """Distinct dependencies listed by each repository's latest document."""
    latest = latest_documents(documents, carry_packages=True)
    pk = latest.select("repository_full_name", F.inline("packages"))
    return pk.where(F.col("name").isNotNull() & (F.col("name") != F.col("repository_full_name"))) \
        .select("repository_full_name", F.col("name").alias("package_name"),
                F.col("versionInfo").alias("version"), F.col("licenseConcluded").alias("license")) \
        .distinct()


def _month_bounds(period: str) -> tuple[Column, Column]:
    y, m = int(period[:4]), int(period[4:])
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    start = F.to_timestamp(F.lit(f"{y:04d}-{m:02d}-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    end = F.to_timestamp(F.lit(f"{ny:04d}-{nm:02d}-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return start, end


def dependency_changes(documents: DataFrame, before: str, after: str) -> DataFrame:
    """Per repository with documents in both months: packages added and removed.

    The month filters are plain ranges on ``created_at`` so they reach the
    Parquet scan as pushed filters.
    """
    b0, b1 = _month_bounds(before)
    a0, a1 = _month_bounds(after)
    ts = F.col("created_at")
    docs = documents.where(F.col("name").isNotNull() & (((ts >= b0) & (ts < b1)) | ((ts >= a0) & (ts < a1))))
    docs = docs.withColumn("month", utc_period("created_at"))
    both = docs.groupBy("name").agg(F.countDistinct("month").alias("n")).where("n = 2").select("name")
    rows = docs.select(F.col("name").alias("repo"), "month", F.explode("packages.name").alias("package_name")) \
        .where(F.col("package_name").isNotNull() & (F.col("package_name") != F.col("repo")))
    flags = rows.groupBy("repo", "package_name").agg(
        F.max((F.col("month") == before).cast("int")).alias("in_before"),
        F.max((F.col("month") == after).cast("int")).alias("in_after"))
    flags = flags.join(both, flags["repo"] == both["name"], "left_semi")
    change = F.when((F.col("in_after") == 1) & (F.col("in_before") == 0), "added") \
        .when((F.col("in_before") == 1) & (F.col("in_after") == 0), "removed")
    return flags.select(F.col("repo").alias("repository_full_name"), "package_name", change.alias("change")) \
        .where(F.col("change").isNotNull())


def late_files(files: DataFrame) -> DataFrame:
    """Files that landed in a later UTC month than their ``yyyyMM`` folder."""
    folder = F.regexp_extract("file_path", r"/([0-9]{6})/[^/]*$", 1)
    landed = utc_period("landed_at")
    out = files.select("file_path", "landed_at", folder.alias("folder_month"), landed.alias("_landed_month")) \
        .where(F.col("folder_month") != "")
    late = months_between_periods(F.col("_landed_month"), F.col("folder_month"))
    return out.select("file_path", "landed_at", "folder_month", late.cast("int").alias("months_late")) \
        .where(F.col("months_late") > 0)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of byte-equal, non-blank file contents that landed more than once.

    Rows are grouped by the SHA-256 of the content, so the shuffle carries a
    32-byte key instead of the file; the reported key is the MD5.
    """
    f = files.where(~F.col("content").rlike(r"^\s*$"))
    g = f.groupBy(F.unhex(F.sha2("content", 256)).alias("k")).agg(
        F.any_value(F.md5("content")).alias("content_md5"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("file_path").alias("n_paths"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    return g.where("n_rows >= 2").drop("k")


# Any JSON object: the parse only has to find the first complete value.
_ANY_OBJECT = StructType([StructField("name", VariantType()), StructField("packages", StringType())])


def file_problems(files: DataFrame) -> DataFrame:
    """Files that are not exactly one JSON object, with the reason:
    ``empty``, ``trailing_content`` (a complete object, then more text) or
    ``invalid_json``."""
    content = F.col("content")
    blank = content.rlike(r"^\s*$")
    exact = starts_with_object(content) & is_json_text(content)
    first = parse_first_object(content, _ANY_OBJECT)
    complete_first = is_readable(content, first)
    reason = (F.when(blank, "empty").when(exact, None)
              .when(complete_first, "trailing_content").otherwise("invalid_json"))
    return files.select("file_path", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def landing_tree(files: DataFrame) -> DataFrame:
    """Every landed file with its document name, package count and a corrupt flag."""
    parsed = parse_first_object(F.col("content"), _ANY_OBJECT)
    ok = is_readable(F.col("content"), parsed)
    return files.select(
        "file_path", "landed_at",
        F.when(ok, vtext(parsed["name"])).alias("doc_name"),
        F.when(ok, F.json_array_length(parsed["packages"])).cast("int").alias("package_count"),
        (~ok).alias("corrupt"))


def month_folder_files(files: DataFrame, month: str) -> DataFrame:
    """Readable files of one month folder (``stage/*/*/<month>/*.json``) with
    document name and package names in order."""
    pattern = rf"^stage/[^/]+/[^/]+/{month}/[^/]+\.json$"
    picked = files.where(F.col("file_path").startswith("stage/") & F.col("file_path").rlike(pattern))
    docs = readable_documents(picked, SBOM_DOCUMENT)
    return docs.select("file_path", F.col("doc.name").alias("name"),
                       F.transform("doc.packages", lambda p: p["name"]).alias("package_names"))


def package_tuples(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (document, package, version, license) over parsed documents and landed files."""
    a = document_packages(documents, ("name", "versionInfo", "licenseConcluded")).select(
        "doc_name", F.col("name").alias("package_name"),
        F.col("versionInfo").alias("version"), F.col("licenseConcluded").alias("license"))
    b = conformed_packages(files).select(
        "doc_name", F.col("library_name").alias("package_name"), "version", "license")
    return union_distinct([a, b])


def approx_libraries_per_repository(documents: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct packages per repository (relative
    standard deviation ``rsd``); repositories without packages give 0.

    At 0.02 each group's sketch holds 4,096 registers (about 3 KB), and
    even a five-sigma error stays within 10%; a smaller ``rsd`` multiplies
    the aggregation state across millions of repositories.
    """
    rows = documents.where(F.col("name").isNotNull()) \
        .select("name", F.explode_outer("packages.name").alias("p"))
    pkg = F.when(F.col("p") != F.col("name"), F.col("p"))
    return rows.groupBy(F.col("name").alias("repository_full_name")) \
        .agg(F.approx_count_distinct(pkg, rsd).alias("approx_libraries"))


def heavy_packages(documents: DataFrame, share: float = 0.01) -> DataFrame:
    """Package names holding more than ``share`` of all package listings.

    Counts are exact (partial aggregation makes them cheap: one row per
    distinct name per task crosses the shuffle); the total is a scalar
    subquery over the same counts.
    """
    names = document_packages(documents, ("name",)).select(F.col("name").alias("package_name")) \
        .where(F.col("package_name").isNotNull())
    counts = names.groupBy("package_name").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") > F.lit(share) * total)


# ---------------------------------------------------------------- jobs over a table folder

def license_compliance_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dependency, unlicensed and GPL-family counts per repository."""
    return license_compliance(_docs(spark, root))


def library_version_spread_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Versions and repositories per (manager, library)."""
    return library_version_spread(sbom_dependencies_merged(_docs(spark, root)))


def top_packages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The 20 packages listed by the most repositories."""
    return top_packages_by_repositories(_docs(spark, root), 20)


def latest_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's most recent SBOM document."""
    return latest_documents(_docs(spark, root))


def current_dependencies_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's dependencies from its latest SBOM."""
    return current_dependencies(_docs(spark, root))


def dependency_changes_from_tables(spark: SparkSession, root: str, before: str = "202503",
                                   after: str = "202504") -> DataFrame:
    """Packages added and removed per repository between two months."""
    return dependency_changes(_docs(spark, root), before, after)


def late_files_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after the month of their folder."""
    return late_files(_files(spark, root))


def duplicate_files_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """File contents that landed more than once."""
    return duplicate_files(_files(spark, root))


def file_problems_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that are not one readable JSON document, with the reason."""
    return file_problems(_files(spark, root))


def landing_tree_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with document name, package count and a corrupt flag."""
    return landing_tree(_files(spark, root))


def month_folder_files_from_tables(spark: SparkSession, root: str, month: str = "202503") -> DataFrame:
    """Readable files of one month folder with their package names."""
    return month_folder_files(_files(spark, root), month)


def package_tuples_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Distinct package tuples from parsed documents and landed files."""
    return package_tuples(_docs(spark, root), _files(spark, root))


def approx_libraries_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct packages per repository."""
    return approx_libraries_per_repository(_docs(spark, root))


def heavy_packages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Packages holding more than 1% of all listings."""
    return heavy_packages(_docs(spark, root))


def repository_components(documents: DataFrame) -> DataFrame:
    """Repositories grouped by shared packages: component label (smallest
    repository name) and the number of repositories in it."""
    edges = repository_packages(documents)
    repos = documents.where(F.col("name").isNotNull()).select(F.col("name").alias("repository_full_name"))
    comp = bipartite_components(edges, "repository_full_name", "package_name", repos)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("repository_full_name", "component", "component_size")


def repository_components_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repositories grouped by the libraries they share."""
    return repository_components(_docs(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results


LICENSE_COMPLIANCE_SQL = """
SELECT name AS repository_full_name, count(*) AS n_documents,
       sum(n_dep)::BIGINT AS n_dependencies, sum(n_unl)::BIGINT AS n_unlicensed, sum(n_gpl)::BIGINT AS n_gpl_family
FROM (
  SELECT DISTINCT ON (doc_id) doc_id, name,
    coalesce(len(list_filter(packages, lambda p: p.name IS NOT NULL AND p.name <> name)), 0) AS n_dep,
    coalesce(len(list_filter(packages, lambda p: p.name IS NOT NULL AND p.name <> name
        AND (p.licenseConcluded IS NULL OR p.licenseConcluded = 'NOASSERTION'))), 0) AS n_unl,
    coalesce(len(list_filter(packages, lambda p: p.name IS NOT NULL AND p.name <> name
        AND coalesce(contains(lower(p.licenseConcluded), 'gpl'), false))), 0) AS n_gpl
  FROM sbom_documents WHERE name IS NOT NULL) d
GROUP BY name
"""

VERSION_SPREAD_SQL = f"""
SELECT manager, library, count(DISTINCT version) AS n_versions,
       coalesce(list_sort(list_distinct(list(version) FILTER (WHERE version IS NOT NULL))), []) AS versions,
       count(DISTINCT repository) AS n_repositories
FROM ({MERGED_DEPENDENCIES_SQL}) d GROUP BY manager, library
"""

_REPO_PACKAGES_SQL = f"""
  SELECT DISTINCT name AS repository_full_name, p.name AS package_name FROM ({DOCUMENT_PACKAGES_SQL}) x
  WHERE name IS NOT NULL AND p.name IS NOT NULL AND p.name <> name
"""

TOP_PACKAGES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_repositories DESC, package_name)::INTEGER AS rank, package_name, n_repositories
  FROM (SELECT package_name, count(*) AS n_repositories FROM ({_REPO_PACKAGES_SQL}) r GROUP BY package_name) c) t
WHERE rank <= 20
"""

_LATEST_SQL = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY created_at DESC NULLS LAST, doc_id DESC) AS rn
                 FROM sbom_documents WHERE name IS NOT NULL) t WHERE rn = 1
"""

LATEST_DOCUMENTS_SQL = f"""
SELECT name AS repository_full_name, doc_id, created_at, len(packages)::INTEGER AS n_packages FROM ({_LATEST_SQL}) l
"""

CURRENT_DEPENDENCIES_SQL = f"""
SELECT DISTINCT l.name AS repository_full_name, p.name AS package_name, p.versionInfo AS version,
       p.licenseConcluded AS license
FROM ({_LATEST_SQL}) l, unnest(l.packages) AS u(p)
WHERE p.name IS NOT NULL AND p.name <> l.name
"""

DEPENDENCY_CHANGES_SQL = """
WITH d AS (SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y%m') AS month FROM sbom_documents
           WHERE name IS NOT NULL AND created_at IS NOT NULL),
both_months AS (SELECT name FROM d WHERE month IN ('202503', '202504') GROUP BY name HAVING count(DISTINCT month) = 2),
s AS (SELECT DISTINCT d.name, d.month, p.name AS package_name FROM d, unnest(d.packages) AS u(p)
      WHERE d.month IN ('202503', '202504') AND p.name IS NOT NULL AND p.name <> d.name
        AND d.name IN (SELECT name FROM both_months))
SELECT name AS repository_full_name, package_name, 'added' AS change FROM s WHERE month = '202504'
  AND NOT EXISTS (SELECT 1 FROM s b WHERE b.name = s.name AND b.package_name = s.package_name AND b.month = '202503')
UNION ALL
SELECT name, package_name, 'removed' FROM s WHERE month = '202503'
  AND NOT EXISTS (SELECT 1 FROM s a WHERE a.name = s.name AND a.package_name = s.package_name AND a.month = '202504')
"""

LATE_FILES_SQL = """
SELECT file_path, landed_at, folder_month,
       ((year(l) * 12 + month(l)) - (substr(folder_month, 1, 4)::INT * 12 + substr(folder_month, 5, 2)::INT))::INTEGER AS months_late
FROM (SELECT *, regexp_extract(file_path, '/([0-9]{6})/[^/]*$', 1) AS folder_month,
             landed_at AT TIME ZONE 'UTC' AS l FROM sbom_files) t
WHERE folder_month <> ''
  AND (year(l) * 12 + month(l)) > (substr(folder_month, 1, 4)::INT * 12 + substr(folder_month, 5, 2)::INT)
"""

DUPLICATE_FILES_SQL = r"""
SELECT md5(content) AS content_md5, count(*) AS n_rows, count(DISTINCT file_path) AS n_paths,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM sbom_files WHERE NOT regexp_full_match(content, '\s*')
GROUP BY content HAVING count(*) >= 2
"""

LANDING_TREE_SQL = f"""
SELECT file_path, landed_at,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS doc_name,
       CASE WHEN json_type(doc, '$.packages') = 'ARRAY' THEN json_array_length(doc, '$.packages') END::INTEGER AS package_count,
       doc IS NULL AS corrupt
FROM (SELECT file_path, landed_at, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
      FROM ({FIRST_DOCUMENT_SQL}) f) t
"""

MONTH_FOLDER_FILES_SQL = f"""
SELECT file_path, json_extract_string(doc, '$.name') AS name,
       CASE WHEN json_type(doc, '$.packages') = 'ARRAY'
            THEN list_transform(json_extract(doc, '$.packages[*]'), lambda e: json_extract_string(e, '$.name')) END AS package_names
FROM ({FIRST_DOCUMENT_SQL}) f
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
  AND regexp_full_match(file_path, 'stage/[^/]+/[^/]+/202503/[^/]+[.]json')
"""

PACKAGE_TUPLES_SQL = f"""
SELECT name AS doc_name, p.name AS package_name, p.versionInfo AS version, p.licenseConcluded AS license
FROM ({DOCUMENT_PACKAGES_SQL}) x
UNION
SELECT doc_name, library_name, version, license FROM ({CONFORMED_PACKAGES_SQL}) y
"""

HEAVY_PACKAGES_SQL = f"""
SELECT package_name, est_count FROM (
  SELECT p.name AS package_name, count(*) AS est_count, sum(count(*)) OVER () AS total
  FROM ({DOCUMENT_PACKAGES_SQL}) x WHERE p.name IS NOT NULL GROUP BY p.name) t
WHERE est_count > 0.01 * total
"""


def quarantine_files(landed: DataFrame, table: str) -> DataFrame:
    """Record the landed files that are not one readable JSON document in
    ``table`` and return the files the main load should go on with.

    Rows already recorded are not added again, so a rerun leaves the
    quarantine table as it was; exact repeats within one run are all kept.
    """
    spark = landed.sparkSession
    problems = file_problems(landed)
    if table_exists(spark, table):
        stored = spark.table(table).select("file_path", "landed_at", "reason")
        problems = problems.join(stored, ["file_path", "landed_at", "reason"], "left_anti")
    append_table(problems, table)
    bad = spark.table(table).select("file_path", "landed_at")
    return landed.join(bad, ["file_path", "landed_at"], "left_anti")


def license_spellings(documents: DataFrame) -> DataFrame:
    """Group license spellings that differ only in case, surrounding spaces or
    inner spacing (``mit``, `` Apache-2.0``, ``Apache 2.0``) and name the
    most used spelling of each group as canonical (ties: smaller text).

    Returns ``(license, canonical_license, n_elements)`` for every non-NULL
    license value, so reports can count equal licenses together.
    """
    lic = document_packages(documents, ("licenseConcluded",)) \
        .where(F.col("licenseConcluded").isNotNull()) \
        .groupBy(F.col("licenseConcluded").alias("license")).agg(F.count(F.lit(1)).alias("n_elements"))
    key = F.regexp_replace(F.lower(F.trim("license")), r"[\s_-]+", "-")
    keyed = lic.withColumn("_key", key)
    best = keyed.groupBy("_key").agg(F.min(F.struct((-F.col("n_elements")).alias("neg"), "license")).alias("b")) \
        .select("_key", F.col("b.license").alias("canonical_license"))
    return keyed.join(best, "_key").select("license", "canonical_license", "n_elements")


def stale_repositories(documents: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Repositories whose latest SBOM was created ``months`` or more calendar
    months before the month of ``as_of`` (UTC)."""
    latest = latest_documents(documents).where(F.col("created_at").isNotNull())
    run_month = F.date_format(F.to_date(F.lit(str(as_of))), "yyyyMM")
    since = months_between_periods(run_month, utc_period("created_at"))
    return latest.select("repository_full_name", F.col("created_at").alias("latest_created_at"),
                         since.cast("int").alias("months_since")) \
        .where(F.col("months_since") >= months)


def license_spellings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """License spellings with their canonical spelling and use count."""
    return license_spellings(_docs(spark, root))


def stale_repositories_from_tables(spark: SparkSession, root: str, as_of: str = "2025-06-30",
                                   months: int = 3) -> DataFrame:
    """Repositories whose latest SBOM is ``months`` or more behind ``as_of``."""
    return stale_repositories(_docs(spark, root), as_of, months)


LICENSE_SPELLINGS_SQL = r"""
WITH c AS (SELECT p.licenseConcluded AS license, count(*) AS n_elements
           FROM sbom_documents d, unnest(d.packages) AS u(p)
           WHERE p.licenseConcluded IS NOT NULL GROUP BY 1),
k AS (SELECT *, regexp_replace(lower(trim(license)), '[\s_-]+', '-', 'g') AS key FROM c),
b AS (SELECT key, arg_min(license, (-n_elements, license)) AS canonical_license FROM k GROUP BY key)
SELECT k.license, b.canonical_license, k.n_elements FROM k JOIN b USING (key)
"""

STALE_REPOSITORIES_SQL = f"""
SELECT repository_full_name, created_at AS latest_created_at, months_since FROM (
  SELECT name AS repository_full_name, created_at,
         (2025 * 12 + 6 - (year(created_at AT TIME ZONE 'UTC') * 12 + month(created_at AT TIME ZONE 'UTC')))::INTEGER
           AS months_since
  FROM ({_LATEST_SQL}) l WHERE created_at IS NOT NULL) t
WHERE months_since >= 3
"""


def dependency_timeline(documents: DataFrame) -> DataFrame:
    """Per (repository, package): the first and last UTC month a document of
    the repository listed the package, and in how many distinct months.

    Self-references, NULL names and documents without ``created_at`` are
    left out; only the package-name leaf of the package list is read.
    """
    docs = documents.where(F.col("name").isNotNull() & F.col("created_at").isNotNull())
    rows = docs.select(F.col("name").alias("repository_full_name"), utc_period("created_at").alias("month"),
                       F.explode("packages.name").alias("package_name")) \
        .where(F.col("package_name").isNotNull() & (F.col("package_name") != F.col("repository_full_name")))
    return rows.groupBy("repository_full_name", "package_name").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.countDistinct("month").alias("n_months"))


def dependency_timeline_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """First and last month each repository listed each package."""
    return dependency_timeline(_docs(spark, root))


DEPENDENCY_TIMELINE_SQL = """
SELECT d.name AS repository_full_name, p.name AS package_name,
       min(strftime(d.created_at AT TIME ZONE 'UTC', '%Y%m')) AS first_month,
       max(strftime(d.created_at AT TIME ZONE 'UTC', '%Y%m')) AS last_month,
       count(DISTINCT strftime(d.created_at AT TIME ZONE 'UTC', '%Y%m')) AS n_months
FROM sbom_documents d, unnest(d.packages) AS u(p)
WHERE d.name IS NOT NULL AND d.created_at IS NOT NULL AND p.name IS NOT NULL AND p.name <> d.name
GROUP BY 1, 2
"""

"""SBOM documents to dependency rows.

A dependency row says which library a repository depends on, at what
version and license: ``version, license, repository, manager, library``,
plus the run ``period`` for monthly loads. Repository is the second ``/``
token of the document name (``org/repo``); manager and library are the
first and second ``:`` tokens of the package name (``maven:group:artifact``
gives library ``group``). The document's own entry in its package list
(same name as the document) is not a dependency and is dropped, as are
packages or documents without a name. Nothing is trimmed or re-cased.

Every step is a projection, a filter or a generator: no shuffle until a
caller aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.dates import period_of, utc_period
from unfurl.functions.text import split_token, text_after_first
from unfurl.operators.columns import conform_columns
from unfurl.operators.relational import distinct_domain, hash_sample, limit_rows
from unfurl.sources.landing import SBOM_DOCUMENT, readable_documents, sbom_schema
from unfurl.sources.tables import read_table

# Run day used by the table-folder jobs when none is given: the monthly run
# of June 2025 (period 202506, fact day stamp 20250630). Pass ``as_of`` for
# any other run.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)

# The package fields a dependency row needs.
DEPENDENCY_DOCUMENT = sbom_schema(("name", "versionInfo", "licenseConcluded"))

# Package fields, as found in SBOM files, and the names the warehouse uses.
PACKAGE_COLUMNS = [
    ("name", "library_name", "string"),
    ("versionInfo", "version", "string"),
    ("licenseConcluded", "license", "string"),
    ("SPDXID", "spdx_id", "string"),
    ("downloadLocation", "download_location", "string"),
    ("supplier", "supplier", "string"),
]


def explode_records(documents: DataFrame, parent: str = "name", array: str = "packages",
                    parent_alias: str = "new_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of an array of structs, its fields as columns
    beside the parent column. NULL or empty arrays give no row."""
    return documents.select(*keep, F.col(parent).alias(parent_alias), F.inline(F.col(array)))


def drop_self_references(df: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows where two columns differ; a NULL on either side drops the row too."""
    return df.where(F.col(left) != F.col(right))


def dependency_columns(packages: DataFrame, doc_name: str = "doc_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Dependency columns from package rows (``name``, ``versionInfo``,
    ``licenseConcluded`` beside the document name), and the columns to ``keep``."""
    return packages.select(
        F.col("versionInfo").alias("version"),
        F.col("licenseConcluded").alias("license"),
        split_token(doc_name, "/", 1).alias("repository"),
        split_token("name", ":", 0).alias("manager"),
        split_token("name", ":", 1).alias("library"),
        *keep,
    )


def landed_packages(landed: DataFrame, schema=SBOM_DOCUMENT) -> DataFrame:
    """Package rows of every readable landed SBOM file, repeats included."""
    docs = readable_documents(landed, schema)
    return docs.select("file_path", "landed_at", F.col("doc.name").alias("doc_name"),
                       F.inline("doc.packages"))


def sbom_dependencies(landed: DataFrame, as_of=DEFAULT_AS_OF, period_format: str = "yyyyMM") -> DataFrame:
    """Landed SBOM files to dependency rows stamped with the run period.

    Each landed row is one file and counts as often as it occurs;
    unreadable files give no rows and do not stop the job.
    """
    pk = drop_self_references(landed_packages(landed, DEPENDENCY_DOCUMENT), "name", "doc_name")
    return dependency_columns(pk).withColumn("period", period_of(as_of, period_format))


ALL_PACKAGE_FIELDS = ("name", "versionInfo", "licenseConcluded", "supplier")


def package_fields(fields=ALL_PACKAGE_FIELDS, array: str = "packages"):
    """The chosen fields of every package element, as one array of structs.

    Zipping the leaf arrays (``packages.name`` ...) instead of reading the
    whole struct lets the Parquet scan read only those nested columns.
    """
    return F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in fields])


def document_packages(documents: DataFrame, fields=ALL_PACKAGE_FIELDS) -> DataFrame:
    """(document name, package fields) per element of already parsed SBOM documents."""
    return documents.select(F.col("name").alias("doc_name"), F.inline(package_fields(fields)))


def sbom_dependencies_merged(documents: DataFrame) -> DataFrame:
    """Dependency rows of parsed SBOM documents, de-duplicated before names are split.

    Distinct ``(document, package, version, license)`` tuples are taken
    first, so two package names that split to the same library stay two
    rows. There is no period.
    """
    pk = drop_self_references(document_packages(documents, ("name", "versionInfo", "licenseConcluded")),
                              "name", "doc_name")
    tuples = pk.select("doc_name", "name", "versionInfo", "licenseConcluded").distinct()
    return dependency_columns(tuples)


def conform_documents(documents: DataFrame, fields=ALL_PACKAGE_FIELDS) -> DataFrame:
    """``name`` and ``packages`` with a fixed element struct of string ``fields``.

    Documents read file by file get whatever schema their own content
    implies: a field no package carries is missing, and a number may be
    typed as one. Absent fields become typed NULLs and present ones are
    cast to text, so frames from different sources union by name.
    """
    element = documents.schema["packages"].dataType.elementType \
        if "packages" in documents.columns else None
    present = set(element.fieldNames()) if element is not None else set()

    def fixed(p):
        return F.struct(*[(p[f].cast("string") if f in present else F.lit(None).cast("string")).alias(f)
                          for f in fields])

    packages = F.transform("packages", fixed) if element is not None \
        else F.lit(None).cast(f"array<struct<{','.join(f + ':string' for f in fields)}>>")
    name = F.col("name").cast("string") if "name" in documents.columns else F.lit(None).cast("string")
    return documents.select(name.alias("name"), packages.alias("packages"))


def sbom_dependencies_merged_frames(frames: list[DataFrame]) -> DataFrame:
    """Merged dependency rows over document frames whose schemas differ.

    Each frame is conformed to the same package fields, the frames are
    unioned by name, and the distinct tuples are taken once over the union.
    """
    if not frames:
        raise ValueError("no document frames given")
    fields = ("name", "versionInfo", "licenseConcluded")
    conformed = [conform_documents(f, fields) for f in frames]
    union = conformed[0]
    for f in conformed[1:]:
        union = union.unionByName(f)
    return sbom_dependencies_merged(union)


def split_package_names(documents: DataFrame) -> DataFrame:
    """Distinct package names with their manager, library and the text after the first ':'."""
    names = document_packages(documents, ("name",)).select(F.col("name").alias("package_name")) \
        .where(F.col("package_name").isNotNull()).distinct()
    return names.select(
        "package_name",
        split_token("package_name", ":", 0).alias("manager"),
        split_token("package_name", ":", 1).alias("library"),
        text_after_first("package_name", ":").alias("rest"),
    )


def conformed_packages(landed: DataFrame) -> DataFrame:
    """Package rows of readable landed files under the warehouse's column names.

    Self-references are kept; nothing is split or trimmed.
    """
    pk = landed_packages(landed)
    return conform_columns(pk, [("doc_name", "doc_name", "string")] + PACKAGE_COLUMNS)


# ---------------------------------------------------------------- jobs over a table folder

def sbom_dependencies_from_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dependency rows of every landed SBOM file in ``root/sbom_files``."""
    return sbom_dependencies(read_table(spark, root, "sbom_files"), as_of)


def sbom_dependencies_merged_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated dependency rows of the parsed documents in ``root/sbom_documents``."""
    return sbom_dependencies_merged(read_table(spark, root, "sbom_documents"))


def count_dependency_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many dependency rows the landed files produce, duplicates counted."""
    return sbom_dependencies_from_tables(spark, root, as_of).agg(F.count(F.lit(1)).alias("n_rows"))


def conform_columns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Landed package rows with a fixed, typed column set."""
    return conformed_packages(read_table(spark, root, "sbom_files")).select(
        "doc_name", "library_name", "version", "license", "spdx_id", "download_location", "supplier")


def explode_records_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per package of each parsed SBOM document."""
    docs = read_table(spark, root, "sbom_documents")
    return explode_records(docs).select("new_name", "name", "versionInfo", "licenseConcluded", "supplier")


def drop_self_references_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Package rows that are real dependencies: not the document's own entry."""
    docs = read_table(spark, root, "sbom_documents")
    rows = explode_records(docs, keep=("doc_id",))
    return drop_self_references(rows, "name", "new_name").select(
        "doc_id", F.col("new_name").alias("doc_name"), F.col("name").alias("package_name"))


def project_columns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The document columns the warehouse uses, under warehouse names."""
    docs = read_table(spark, root, "sbom_documents")
    return docs.select("doc_id", F.col("name").alias("repository_full_name"), "created_at", "spdx_version")


def drop_columns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The document table without the bulky package list and namespace."""
    return read_table(spark, root, "sbom_documents").drop("packages", "document_namespace")


def stamp_period_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its UTC creation month as ``yyyyMM`` text."""
    docs = read_table(spark, root, "sbom_documents")
    return docs.select("doc_id", "created_at", utc_period("created_at").alias("period"))


def limit_rows_from_tables(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """A preview of ``n`` documents without their package lists."""
    docs = read_table(spark, root, "sbom_documents").drop("packages")
    return limit_rows(docs, n)


def sample_rows_from_tables(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable sample of documents, decided by a hash of ``doc_id``."""
    docs = read_table(spark, root, "sbom_documents")
    return hash_sample(docs, "doc_id", fraction).select("doc_id", "name", "created_at")


def distinct_licenses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every license value used by any package, NULL included once."""
    pk = document_packages(read_table(spark, root, "sbom_documents"), ("licenseConcluded",))
    return distinct_domain(pk, F.col("licenseConcluded").alias("license"))


def split_token_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Manager, library and remainder of every distinct package name."""
    return split_package_names(read_table(spark, root, "sbom_documents"))


# ---------------------------------------------------------------- DuckDB statements of the results
# Each is run against the input tables registered as views under their own
# names; tests compare them with the Spark jobs above.

# Landed files to their first JSON document: the whole text when it is one
# valid document, else its first line when that is (a compact document
# followed by another one).
FIRST_DOCUMENT_SQL = """
  SELECT file_path, landed_at,
         CASE WHEN json_valid(content) THEN content
              WHEN json_valid(split_part(ltrim(content, ' ' || chr(9) || chr(10) || chr(13)), chr(10), 1))
                   THEN split_part(ltrim(content, ' ' || chr(9) || chr(10) || chr(13)), chr(10), 1)
         END AS doc
  FROM sbom_files
"""

LANDED_PACKAGES_SQL = f"""
  SELECT d.file_path, d.landed_at, json_extract_string(d.doc, '$.name') AS doc_name, p.e AS e
  FROM ({FIRST_DOCUMENT_SQL}) d,
       unnest(json_extract(d.doc, '$.packages[*]')) AS p(e)
  WHERE d.doc IS NOT NULL AND json_type(d.doc) = 'OBJECT'
"""

SBOM_DEPENDENCIES_SQL = f"""
SELECT json_extract_string(e, '$.versionInfo') AS version,
       json_extract_string(e, '$.licenseConcluded') AS license,
       string_split(doc_name, '/')[2] AS repository,
       string_split(json_extract_string(e, '$.name'), ':')[1] AS manager,
       string_split(json_extract_string(e, '$.name'), ':')[2] AS library,
       '202506' AS period
FROM ({LANDED_PACKAGES_SQL}) x
WHERE json_extract_string(e, '$.name') <> doc_name
"""

COUNT_DEPENDENCY_ROWS_SQL = f"SELECT count(*) AS n_rows FROM ({SBOM_DEPENDENCIES_SQL}) x"

CONFORMED_PACKAGES_SQL = f"""
SELECT doc_name,
       json_extract_string(e, '$.name') AS library_name,
       json_extract_string(e, '$.versionInfo') AS version,
       json_extract_string(e, '$.licenseConcluded') AS license,
       json_extract_string(e, '$.SPDXID') AS spdx_id,
       json_extract_string(e, '$.downloadLocation') AS download_location,
       json_extract_string(e, '$.supplier') AS supplier
FROM ({LANDED_PACKAGES_SQL}) x
"""

DOCUMENT_PACKAGES_SQL = "SELECT d.*, p FROM sbom_documents d, unnest(d.packages) AS u(p)"

MERGED_DEPENDENCIES_SQL = f"""
SELECT versionInfo AS version, licenseConcluded AS license,
       string_split(doc_name, '/')[2] AS repository,
       string_split(name, ':')[1] AS manager,
       string_split(name, ':')[2] AS library
FROM (SELECT DISTINCT name AS doc_name, p.name AS name, p.versionInfo AS versionInfo,
                      p.licenseConcluded AS licenseConcluded
      FROM ({DOCUMENT_PACKAGES_SQL}) x WHERE p.name <> name) t
"""

PACKAGE_ROWS_SQL = f"""
SELECT name AS new_name, p.name AS name, p.versionInfo AS versionInfo,
       p.licenseConcluded AS licenseConcluded, p.supplier AS supplier
FROM ({DOCUMENT_PACKAGES_SQL}) x
"""

REAL_DEPENDENCIES_SQL = f"""
SELECT doc_id, name AS doc_name, p.name AS package_name
FROM ({DOCUMENT_PACKAGES_SQL}) x WHERE p.name <> name
"""

WAREHOUSE_DOCUMENT_COLUMNS_SQL = """
SELECT doc_id, name AS repository_full_name, created_at, spdx_version FROM sbom_documents
"""

DOCUMENTS_WITHOUT_PACKAGES_SQL = """
SELECT doc_id, file_path, name, created_at, spdx_version FROM sbom_documents
"""

DOCUMENT_PERIODS_SQL = """
SELECT doc_id, created_at, strftime(created_at AT TIME ZONE 'UTC', '%Y%m') AS period FROM sbom_documents
"""

HASH_SAMPLE_SQL = """
SELECT doc_id, name, created_at FROM sbom_documents
WHERE ('0x' || substr(md5(CAST(doc_id AS VARCHAR)), 1, 8))::UBIGINT < 429496730
"""

DISTINCT_LICENSES_SQL = f"SELECT DISTINCT p.licenseConcluded AS license FROM ({DOCUMENT_PACKAGES_SQL}) x"

PACKAGE_NAME_TOKENS_SQL = f"""
SELECT package_name,
       string_split(package_name, ':')[1] AS manager,
       string_split(package_name, ':')[2] AS library,
       CASE WHEN strpos(package_name, ':') > 0 THEN substr(package_name, strpos(package_name, ':') + 1) END AS rest
FROM (SELECT DISTINCT p.name AS package_name FROM ({DOCUMENT_PACKAGES_SQL}) x WHERE p.name IS NOT NULL) t
"""

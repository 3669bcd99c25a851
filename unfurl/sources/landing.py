"""Landed JSON files: multi-line documents read whole, one row per file.

A landing zone is modelled as a table of ``(file_path, landed_at, content)``,
the shape of Spark's ``binaryFile`` scan of a folder tree. Jobs parse the
``content`` column with an explicit schema, which reads each file as one
multi-line JSON document exactly like ``spark.read.json(multiLine=True)``:
the first JSON value in the file counts, leading white space is skipped, and
a file that does not open with a complete object is flagged, not fatal.
Working from the content column keeps every row independent, so files are
spread across tasks by size rather than one task per input file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DataType, LongType, StringType, StructField, StructType,
                               TimestampType)

from unfurl.functions.json import starts_with_object
from unfurl.operators.parallel import spread

CORRUPT = "_corrupt_record"

# The SBOM fields the warehouse uses; any may be absent and reads as NULL.
SBOM_PACKAGE = StructType([
    StructField("name", StringType()),
    StructField("versionInfo", StringType()),
    StructField("licenseConcluded", StringType()),
    StructField("SPDXID", StringType()),
    StructField("downloadLocation", StringType()),
    StructField("supplier", StringType()),
])

SBOM_DOCUMENT = StructType([
    StructField("name", StringType()),
    StructField("packages", ArrayType(SBOM_PACKAGE)),
])


def sbom_schema(fields: tuple[str, ...]) -> StructType:
    """The SBOM document schema with only the chosen package fields; the
    parser skips every other key without building its value."""
    return StructType([
        StructField("name", StringType()),
        StructField("packages", ArrayType(StructType([f for f in SBOM_PACKAGE.fields if f.name in fields]))),
    ])

def with_corrupt_column(schema: StructType) -> StructType:
    """``schema`` plus a string ``_corrupt_record`` field."""
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType(schema.fields + [StructField(CORRUPT, StringType())])


def _text_fields(kind: DataType) -> set[str]:
    """Names of the string fields at any depth."""
    if isinstance(kind, ArrayType):
        return _text_fields(kind.elementType)
    if not isinstance(kind, StructType):
        return set()
    return {f.name for f in kind if isinstance(f.dataType, StringType)}.union(*[_text_fields(f.dataType) for f in kind])


def quote_numbers(content: Column, fields: set[str]) -> Column:
    """JSON text in which numbers under the named keys are strings.

    The parser would read a number into a string field by its value, which makes version 1.10 version 1.1. Keys quoted
    inside a string value have a backslash before them and are left alone.
    """
    names = "|".join(re.escape(f) for f in sorted(fields))
    return F.regexp_replace(content, rf'"(?<!\\")((?:{names})"\s*+:\s*+)(-?[0-9][0-9.eE+-]*)', '"$1"$2"') if fields else content


def parse_first_object(content: Column | str, schema: StructType) -> Column:
    """Parse the first JSON value of ``content`` with ``schema``.

    Returns a struct of ``schema``'s fields plus ``_corrupt_record``; the
    struct is NULL for empty text. Absent keys read as typed NULLs, and a
    JSON number read into a string field keeps its JSON text (``1.10``).
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.from_json(quote_numbers(c, _text_fields(schema) - {CORRUPT}), with_corrupt_column(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def _parse_by_element(content: Column, schema: StructType) -> Column:
    """Like ``parse_first_object``, but one value of the wrong kind does not spoil the rest.

    Arrays of objects are parsed element by element: one that is no object gives a struct of NULLs, and a value that
    is no array gives NULL. Slower, so meant for the few documents that do not fit ``schema``.
    """
    options = {"allowSingleQuotes": "false"}
    content = quote_numbers(content, _text_fields(schema) - {CORRUPT})
    nested = {f.name for f in schema if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)}
    doc = parse_first_object(content, StructType(
        [StructField(f.name, StringType()) if f.name in nested else f for f in schema]))

    def field(f: StructField) -> Column:
        if f.name not in nested:
            return doc[f.name]
        elements = F.from_json(doc[f.name], ArrayType(StringType()), options)
        return F.transform(elements, lambda e: F.from_json(e, f.dataType.elementType, options))

    return F.struct(*[field(f).alias(f.name) for f in with_corrupt_column(schema)])


def is_readable(content: Column | str, parsed: Column) -> Column:
    """True when content opens with a complete JSON object that parsed."""
    return (starts_with_object(content) & parsed.isNotNull()
            & parsed.getField(CORRUPT).isNull())


def parse_landed(landed: DataFrame, schema: StructType = SBOM_DOCUMENT,
                 content: str = "content", alias: str = "doc") -> DataFrame:
    """Add ``doc`` (the parsed first object) and ``readable`` to a landed-file table.

    A complete object is readable even when some of its values do not fit ``schema``; those read as NULL.
    """
    doc = F.col(alias)
    misfit = doc.getField(CORRUPT).isNotNull() & starts_with_object(content)
    return (landed.withColumn(alias, parse_first_object(content, schema))
                  .withColumn(alias, F.when(misfit, _parse_by_element(F.col(content), schema)).otherwise(doc))
                  .withColumn("readable", is_readable(content, F.col(alias))))


def readable_documents(landed: DataFrame, schema: StructType = SBOM_DOCUMENT) -> DataFrame:
    """Rows of readable files only, with the parsed document in ``doc``."""
    files = spread(landed.select("file_path", "landed_at", "content"), "content")
    return parse_landed(files, schema).where("readable").drop("readable")


def read_landing_tree(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Read every file under ``root`` (recursively) as a landed-file row.

    ``landed_at`` is the file's modification time. Use this when the
    landing zone is a folder tree rather than a table.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob)
           .load(root))
    return raw.select(F.col("path").alias("file_path"),
                      F.col("modificationTime").alias("landed_at"),
                      F.decode(F.col("content"), "UTF-8").alias("content"))


def scan_json_tree(spark: SparkSession, root: str, schema: StructType = SBOM_DOCUMENT,
                   glob: str = "*.json") -> DataFrame:
    """Spark's own multi-line JSON reader over a folder tree, with ``schema``.

    Unreadable files keep their text in ``_corrupt_record``; ``file_path``
    comes from the file metadata. Numbers in string fields are read by value (1.10 gives ``1.1``);
    ``read_landing_tree`` with ``parse_landed`` keeps their text.
    """
    df = (spark.read.schema(with_corrupt_column(schema))
          .option("multiLine", "true")
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob)
          .json(root))
    return df.select("*", F.col("_metadata.file_path").alias("file_path"))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read line-delimited JSON with ``schema`` in permissive mode.

    A malformed line keeps its text in ``_corrupt_record`` instead of
    failing the job; the lines of a file are split across tasks.
    """
    return (spark.read.schema(with_corrupt_column(schema))
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .json(path))


# The fixed schema of Spark's binaryFile source.
BINARY_FILE = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


def stream_landing_tree(spark: SparkSession, root: str, glob: str = "*.json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``root`` as a stream of landed-file rows
    ``(file_path, landed_at, content)``, for the streaming jobs."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select(F.col("path").alias("file_path"),
                                    F.col("modificationTime").alias("landed_at"),
                                    F.decode(F.col("content"), "UTF-8").alias("content"))

"""Reading JSON files with a schema inferred from a repeatable sample of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unfurl.functions.json import is_json_text
from unfurl.operators.inference import infer_schema
from unfurl.operators.relational import hash_sample
from unfurl.sources.landing import CORRUPT, with_corrupt_column


def infer_files_schema(spark: SparkSession, path: str, fraction: float = 1.0,
                       multi_line: bool = False, rule: str = "widen",
                       map_paths: tuple[str, ...] = ()) -> StructType:
    """Schema of the JSON documents under ``path``, inferred from all of them.

    Documents are lines (JSON Lines) or whole files (``multi_line``). A
    ``fraction`` below 1 infers from a sample instead, which misses fields
    that occur only outside it. The sample keeps a document when a hash of
    its text falls in ``fraction``, so it is the same on every run; when it
    holds no JSON object the whole input is used. Objects at ``map_paths``
    (``data[].attributes``) are read as maps.
    """
    text = spark.read.text(path, wholetext=multi_line)
    docs = text.where(is_json_text("value") & F.col("value").rlike(r"^\s*\{"))

    def schema_of(df: DataFrame):
        return infer_schema(df.select(F.try_parse_json("value").alias("v")), "v", rule, map_paths)

    schema = schema_of(hash_sample(docs, "value", fraction) if fraction < 1 else docs)
    if not isinstance(schema, StructType) or not schema.fields:
        schema = schema_of(docs)
    return schema if isinstance(schema, StructType) else StructType([])


def read_json_inferred(spark: SparkSession, path: str, fraction: float = 1.0,
                       multi_line: bool = False, map_paths: tuple[str, ...] = ()) -> DataFrame:
    """Read every JSON document under ``path`` with the inferred schema.

    Values are converted while reading (text timestamps to timestamps,
    integers to bigint); a document that does not fit keeps its text in
    ``_corrupt_record``.
    """
    schema = infer_files_schema(spark, path, fraction, multi_line, map_paths=map_paths)
    return (spark.read.schema(with_corrupt_column(schema))
            .option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .json(path))

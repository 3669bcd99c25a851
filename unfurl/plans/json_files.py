"""JSON files on storage to one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unfurl.operators import nested
from unfurl.sources.inferred import read_json_inferred


def flatten_json_files(spark: SparkSession, path: str, multi_line: bool = False, fraction: float = 1.0,
                       separator: str = "_", max_depth: int | None = None, map_paths: tuple[str, ...] = ()) -> DataFrame:
    """Read the JSON documents under ``path`` with a schema inferred from a
    repeatable sample, then flatten them completely.

    Documents that do not fit the schema keep their text in the
    ``_corrupt_record`` column, which flattening leaves as it is.
    """
    return nested.flatten(read_json_inferred(spark, path, fraction, multi_line, map_paths),
                          separator=separator, max_depth=max_depth)

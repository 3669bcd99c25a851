"""Command-line runs of the batch jobs, for ``spark-submit`` or ``python -m unfurl``.

    python -m unfurl refresh --landing s3://bucket/landing/sbom_files.parquet \
        --database sbom --as-of 2025-06-30
    python -m unfurl dependencies --landing ... --output s3://bucket/out/dependencies
    python -m unfurl flatten --input s3://bucket/json/ --output s3://bucket/out/flat --multi-line

The Spark session comes from the submitting environment; ``spark.checkpoint.dir``
must point to shared storage.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession


def _landed(spark: SparkSession, path: str, tree: bool):
    from unfurl.sources.landing import read_landing_tree
    return read_landing_tree(spark, path) if tree else spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="unfurl")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="load dimensions and the fact partition of a run day")
    refresh.add_argument("--landing", required=True, help="landed-file table (Parquet) or folder tree")
    refresh.add_argument("--tree", action="store_true", help="the landing path is a folder of JSON files")
    refresh.add_argument("--database", required=True)
    refresh.add_argument("--as-of", required=True, help="run day, yyyy-MM-dd")

    deps = sub.add_parser("dependencies", help="write dependency rows of landed SBOM files")
    deps.add_argument("--landing", required=True)
    deps.add_argument("--tree", action="store_true")
    deps.add_argument("--as-of", required=True)
    deps.add_argument("--output", required=True, help="Parquet output folder, partitioned by period")

    flat = sub.add_parser("flatten", help="flatten JSON files with an inferred schema")
    flat.add_argument("--input", required=True)
    flat.add_argument("--output", required=True)
    flat.add_argument("--multi-line", action="store_true")
    flat.add_argument("--fraction", type=float, default=1.0)
    flat.add_argument("--map-path", action="append", default=[], help="object with ids as keys, such as data[].attributes")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"unfurl-{args.command}").getOrCreate()

    if args.command == "refresh":
        from unfurl.plans.warehouse import refresh_warehouse
        refresh_warehouse(_landed(spark, args.landing, args.tree), args.database, args.as_of).show()
    elif args.command == "dependencies":
        from unfurl.plans.sbom import sbom_dependencies
        out = sbom_dependencies(_landed(spark, args.landing, args.tree), args.as_of)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("period").parquet(args.output)
    elif args.command == "flatten":
        from unfurl.plans.json_files import flatten_json_files
        flatten_json_files(spark, args.input, args.multi_line, args.fraction, map_paths=tuple(args.map_path)) \
            .write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

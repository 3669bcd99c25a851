import datetime as dt
import json

from pyspark.sql import functions as F

from unfurl.plans import sbom
from unfurl.sources.landing import SBOM_DOCUMENT, read_landing_tree, scan_json_tree

LANDED = dt.datetime(2025, 6, 1, 12, 0, 0)

# Invented SBOM documents for the test; package rows follow the cases of
# self-references, repeats, maven names, names without a manager and NULLs.
DOC_A = {"name": "acme/shop", "packages": [
    {"name": "acme/shop"},
    {"name": "npm:left-pad", "versionInfo": "1.3.0", "licenseConcluded": "MIT"},
    {"name": "npm:left-pad", "versionInfo": "1.3.0", "licenseConcluded": "MIT"},
    {"name": "maven:org.demo:core", "versionInfo": "2.0", "licenseConcluded": "Apache-2.0"},
    {"name": "maven:org.demo:util", "versionInfo": "2.0", "licenseConcluded": "Apache-2.0"},
    {"name": "zlib", "versionInfo": "1.3"},
    {"versionInfo": "9"},
]}
DOC_B = {"name": "acme/api", "packages": [{"name": "pip:flask", "versionInfo": 3.0}]}
DOC_C = {"name": "acme/empty", "packages": []}


def landed(spark, docs):
    rows = [(f"stage/{i}.json", LANDED, text) for i, text in enumerate(docs)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, content string")


def test_dependency_rows_from_landed_files(spark):
    files = landed(spark, [json.dumps(DOC_A, indent=2), json.dumps(DOC_B), json.dumps(DOC_C),
                           '{"name": "acme/broken", "packages": [{"na', "", "   \n"])
    out = sbom.sbom_dependencies(files, dt.date(2025, 6, 30)).collect()
    got = sorted(tuple(r) for r in out)
    assert got == sorted([
        ("1.3.0", "MIT", "shop", "npm", "left-pad", "202506"),
        ("1.3.0", "MIT", "shop", "npm", "left-pad", "202506"),
        ("2.0", "Apache-2.0", "shop", "maven", "org.demo", "202506"),
        ("2.0", "Apache-2.0", "shop", "maven", "org.demo", "202506"),
        ("1.3", None, "shop", "zlib", None, "202506"),
        ("3.0", None, "api", "pip", "flask", "202506"),
    ])


def test_first_document_of_a_file_counts(spark):
    two = json.dumps(DOC_B) + "\n" + json.dumps(DOC_A)
    out = sbom.sbom_dependencies(landed(spark, ["\n\n" + two])).collect()
    assert [r.library for r in out] == ["flask"]


def test_merged_rows_deduplicate_before_split(spark):
    docs = spark.createDataFrame([DOC_A, DOC_B], SBOM_DOCUMENT)
    out = sbom.sbom_dependencies_merged(docs).collect()
    assert len(out) == 5
    assert sum(1 for r in out if r.library == "org.demo") == 2


def test_landing_tree_readers_agree(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "sub").mkdir(parents=True)
    (root / "a.json").write_text(json.dumps(DOC_A, indent=2))
    (root / "sub" / "b.json").write_text(json.dumps(DOC_B))
    (root / "c.json").write_text(json.dumps(DOC_C))
    tree = read_landing_tree(spark, str(root))
    assert tree.count() == 3
    from_bytes = sorted(tuple(r) for r in sbom.sbom_dependencies(tree).collect())
    spark_reader = scan_json_tree(spark, str(root)).where(F.col("_corrupt_record").isNull())
    pk = spark_reader.select(F.col("name").alias("doc_name"), F.inline("packages"))
    via_reader = sorted(tuple(r) for r in sbom.dependency_columns(
        sbom.drop_self_references(pk, "name", "doc_name")).withColumn("period", F.lit("202506")).collect())
    assert from_bytes == via_reader and len(from_bytes) == 6


def test_pipeline_plan_has_no_keyed_shuffle(spark, sf001):
    df = sbom.sbom_dependencies_from_tables(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_many_splits_are_not_spread_again(spark):
    from unfurl.operators.parallel import spread
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 4)
    assert spread(many) is many
    assert spread(spark.range(100).coalesce(1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_tasks_parse_a_bounded_amount_of_text(spark):
    from unfurl.operators.parallel import spread
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(100 * cores).selectExpr("id", "repeat('x', 1000) AS text").repartition(cores)
    assert spread(texts, "text") is texts
    parts = spread(texts, "text", task_bytes=20_000)
    assert parts.rdd.getNumPartitions() == 5 * cores and parts.count() == 100 * cores
    assert spread(texts.where("false"), "text").count() == 0


def test_merged_rows_over_frames_with_different_schemas(spark):
    # made-up documents for the test; the second frame has no license field and a numeric version
    a = spark.createDataFrame([DOC_A], SBOM_DOCUMENT)
    b = spark.createDataFrame([("acme/api", [("pip:flask", 3)])],
                              "name string, packages array<struct<name: string, versionInfo: int>>")
    out = sorted(map(tuple, sbom.sbom_dependencies_merged_frames([a, b]).collect()), key=repr)
    assert ("3", None, "api", "pip", "flask") in out and len(out) == 5
    import pytest
    with pytest.raises(ValueError):
        sbom.sbom_dependencies_merged_frames([])


def test_flatten_json_files(spark, tmp_path):
    from unfurl.plans.json_files import flatten_json_files
    for i, doc in enumerate([DOC_A, DOC_B]):
        (tmp_path / f"d{i}.json").write_text(json.dumps(doc, indent=2))
    flat = flatten_json_files(spark, str(tmp_path), multi_line=True, fraction=1.0)
    assert {"name", "packages_name", "packages_versionInfo"} <= set(flat.columns)
    assert flat.count() == len(DOC_A["packages"]) + len(DOC_B["packages"])


def test_command_line_writes_dependencies(spark, tmp_path):
    from unfurl.__main__ import main
    files = landed(spark, [json.dumps(DOC_A), json.dumps(DOC_B)])
    files.write.parquet(str(tmp_path / "landing"))
    main(["dependencies", "--landing", str(tmp_path / "landing"), "--as-of", "2025-06-30",
          "--output", str(tmp_path / "out")])
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == 6 and out.select("period").distinct().first()[0] == 202506

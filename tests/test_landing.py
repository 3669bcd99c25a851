"""Landed files read as one multi-line JSON document each."""

from pyspark.sql import functions as F

from unfurl.plans import sbom, sbom_reports
from unfurl.sources.landing import SBOM_DOCUMENT, parse_landed, readable_documents


def test_first_document_rules(spark):
    # made-up file contents for the test, several deliberately broken
    cases = [
        ("one", '{"name": "a/b", "packages": [{"name": "npm:x", "versionInfo": 2.0}]}', True, "a/b"),
        ("two back to back", '{"name": "a/b"}\n{"name": "c/d"}', True, "a/b"),
        ("leading blank lines", '\n\n   {"name": "a/b"}', True, "a/b"),
        ("truncated", '{"name": "a/b", "packages": [{"na', False, None),
        ("array at the top", '[{"name": "a/b"}]', False, None),
        ("empty", "", False, None),
        ("blank", " \n\t ", False, None),
        ("plain text", "not json", False, None),
    ]
    df = spark.createDataFrame([(c, t) for c, t, _, _ in cases], "case string, content string")
    got = {r.case: (r.readable, r.doc.name if r.readable else None)
           for r in parse_landed(df, SBOM_DOCUMENT).collect()}
    assert got == {c: (ok, name) for c, _, ok, name in cases}


def test_numbers_keep_their_json_text(spark):
    # file contents made up for the test; the second file has an entry that is no package, the last a quoted key in a text
    packages = ['{"versionInfo": 1.10}', '{"versionInfo": 1e2}, "odd"', '{"versionInfo" : -0}', '{"versionInfo": "1.10"}',
                '{"versionInfo": "\\"versionInfo\\": 1.10"}']
    df = spark.createDataFrame([(f'{{"name": "a/b", "packages": [{p}]}}',) for p in packages], "content string")
    rows = parse_landed(df, SBOM_DOCUMENT).select(F.col("doc.packages")[0]["versionInfo"].alias("v")).collect()
    assert [r.v for r in rows] == ["1.10", "1e2", "-0", "1.10", '"versionInfo": 1.10']


def test_repeated_keys_are_read_everywhere(spark):
    # file contents made up for the test
    files = {"top": '{"name": "x/y", "name": "a/b", "packages": [{"name": "npm:x"}]}',
             "package": '{"name": "a/b", "packages": [{"name": "npm:y", "name": "npm:x"}]}',
             "more": '{"name": "a/b", "packages": [{"name": "npm:x", "name": "npm:x"}]} {"name": "c/d"}'}
    landed = spark.createDataFrame(list(files.items()), "file_path string, content string") \
        .selectExpr("file_path", "timestamp'2025-01-01' AS landed_at", "content")
    assert [(r.repository, r.library) for r in sbom.sbom_dependencies(landed).collect()] == [("b", "x")] * 3
    assert {(r.doc_name, r.package_count, r.corrupt) for r in sbom_reports.landing_tree(landed).collect()} == {("a/b", 1, False)}
    assert [(r.file_path, r.reason) for r in sbom_reports.file_problems(landed).collect()] == [("more", "trailing_content")]


def test_odd_package_entries_do_not_lose_the_file(spark):
    # File contents made up for the test.
    files = {
        "odd": '{"name": "org/a", "packages": [{"name": "npm:x", "versionInfo": 2.0}, "odd", {"name": "pip:y"}, 7, null]}',
        "no array": '{"name": "org/a", "packages": "none"}',
        "single quotes": "{'name': 'org/a', 'packages': [{'name': 'npm:x'}]}",
        "cut off": '{"name": "org/a", "packages": [{"name": "npm:x"}, "odd", {"na',
    }
    landed = spark.createDataFrame(list(files.items()), "file_path string, content string") \
        .selectExpr("file_path", "timestamp'2025-01-01' AS landed_at", "content")
    assert {r.file_path for r in readable_documents(landed).collect()} == {"odd", "no array"}
    assert [(r.manager, r.library, r.version) for r in sbom.sbom_dependencies(landed).collect()] == [
        ("npm", "x", "2.0"), ("pip", "y", None)]
    assert sbom.conformed_packages(landed).count() == 5  # one row for each element

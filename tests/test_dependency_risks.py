"""Outdated, vulnerable and copyleft dependencies, and the reach of a package."""

import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from unfurl.functions.licenses import is_copyleft
from unfurl.functions.versions import version_key
from unfurl.operators.graph import bipartite_distances
from unfurl.plans import dependency_risks, sbom_reports


@pytest.fixture
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/sbom_documents.parquet")


def test_versions_sort_by_their_numbers(spark):
    groups = [["0", "0.0", "00"], ["0.0.1"], ["0.1"], ["1", "1.0", "1.0.0", "01"], ["1.0.1"], ["1.9"], ["1.10", "1.10.0"], ["2"],
              ["10.0.0"], ["123456789012345678901234567890"], ["123456789012345678901234567891.1"]]
    rows = [(v, i) for i, group in enumerate(groups) for v in group] + [(v, None) for v in ("", "1.", ".1", "1..2", "v1", "1.0-rc1", "1\n", "١", None)]
    random.Random(1).shuffle(rows)
    ranked = spark.createDataFrame(rows, "v string, place int").select("place", version_key("v").alias("key"))
    assert ranked.where("(key IS NULL) <> (place IS NULL)").count() == 0
    keys = [r["key"] for r in ranked.where("key IS NOT NULL").distinct().orderBy("key").collect()]
    assert len(keys) == len(groups)
    assert [r["place"] for r in ranked.where("key IS NOT NULL").orderBy("key").collect()] == sorted(p for _, p in rows if p is not None)


def plain_copyleft(text):
    """Recursive descent over the words of a license."""
    tokens = [t for t in re.split(r"([()])|(?<![^\s()])(and|or)(?![^\s()])", text, flags=re.I) if t and t.strip()]
    at = 0

    def joined(word, part, combine):
        nonlocal at
        found = [part()]
        while at < len(tokens) and tokens[at].lower() == word:
            at += 1
            found.append(part())
        return combine(found)

    def factor():
        nonlocal at
        token = tokens[at]
        at += 1
        if token == "(":
            value = either()
            if tokens[at] != ")":
                raise ValueError
            at += 1
            return value
        if token == ")" or token.lower() in ("and", "or"):
            raise ValueError
        return "gpl" in token.lower()

    def either():
        return joined("or", lambda: joined("and", factor, any), all)

    try:
        value = either()
        if at == len(tokens):
            return value
    except (IndexError, ValueError):
        pass
    return "gpl" in text.lower()


def test_license_expressions(spark):
    draw = random.Random(2)
    texts = ["MIT", "GPL-3.0-only", "MIT OR GPL-3.0-only", "MIT and lgpl-2.1", "GPL-2.0-only WITH Classpath-exception-2.0 OR MIT",
             "(GPL-2.0 OR MIT) AND Apache 2.0", "GPL OR MIT AND AGPL", "(GPL OR MIT", "GPL AND", "", " ", "()", "GPL (2.0) OR MIT", "ORGPL OR ANDY",
             "((((GPL))))", "(" * 30 + "GPL" + ")" * 30 + " OR MIT", "GPL\tOR\nGPL"]
    texts += [" ".join(draw.choice(["GPL-2.0", "MIT", "AND", "OR", "(", ")", "and", "Apache 2.0"]) for _ in range(draw.randint(1, 9))) for _ in range(400)]
    texts += ["".join(p) for p in itertools.product(["GPL", "MIT"], [" AND ", " OR "], ["(GPL OR MIT)", "MIT"], [" OR ", " AND "], ["GPL", "MIT"])]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_copyleft("t").alias("copyleft")).collect()
    assert [(r["t"], r["copyleft"]) for r in rows] == [(t, plain_copyleft(t)) for t in texts]


def test_copyleft_dependencies(documents):
    current = {(r[0], r[1], r[3]) for r in sbom_reports.current_dependencies(documents).collect() if r[3] is not None and plain_copyleft(r[3])}
    since = {}
    for d in documents.select("name", "created_at", "packages.name", "packages.licenseConcluded").collect():
        for package, license in zip(d[2] or [], d[3] or []):
            if (d[0], package, license) in current and d[1]:
                since[d[0], package, license] = min(d[1], since.get((d[0], package, license), d[1]))
    found = dependency_risks.copyleft_dependencies(documents).collect()
    assert len(found) == len(current) > 0
    assert {tuple(r)[:3]: r["since"] for r in found} == {k: since.get(k) for k in current}


def test_vulnerable_dependencies(spark, documents):
    current = {tuple(r)[:3] for r in sbom_reports.current_dependencies(documents).collect()}
    package = "npm:lodashy"
    # advisories made up for the test: one with versions that nobody uses, one that can't be compared, one for no package
    advisories = spark.createDataFrame([(package, "0.0.0.1", "2"), (package, "1.5", "99999"), (package, "beta", "2"), ("npm:none", "0", "9")],
                                       "package_name string, introduced string, fixed_in string")
    found = {tuple(r) for r in dependency_risks.vulnerable_dependencies(documents, advisories).collect()}

    def numbers(v):
        parts = [int(x) for x in v.split(".")]
        while parts and not parts[-1]:
            parts.pop()
        return parts

    assert found == {(r, p, v, a, b) for r, p, v in current if p == package and v and re.fullmatch(r"[0-9]+(\.[0-9]+)*", v)
                     for a, b in (("0.0.0.1", "2"), ("1.5", "99999")) if numbers(a) <= numbers(v) < numbers(b)} and found


def plain_distances(pairs, start):
    by_repo, by_package = defaultdict(set), defaultdict(set)
    for repo, package in pairs:
        by_repo[repo].add(package)
        by_package[package].add(repo)
    hops, front = dict.fromkeys(start, 0), set(start)
    while front:
        near = {r for f in front for p in by_repo[f] for r in by_package[p]} - hops.keys()
        hops |= dict.fromkeys(near, max(hops.values()) + 1)
        front = near
    return hops


def test_blast_radius(spark, documents):
    pairs = {tuple(r) for r in sbom_reports.repository_packages(documents).collect()}
    for package in ("npm:lodashy", min(p for _, p in pairs)):
        found = dependency_risks.library_blast_radius(documents, package).collect()
        wanted = plain_distances(pairs, {r for r, p in pairs if p == package})
        assert len(found) == len(wanted) > 0 and {tuple(r) for r in found} == set(wanted.items())
    assert dependency_risks.library_blast_radius(documents, "npm:nobody-lists-this").count() == 0


def test_distances_along_a_chain(spark):
    # a chain of repositories, each sharing a library with the next, beside two that nothing links to it
    chain = [(f"r{i}", f"p{j}") for i in range(6) for j in (i, i + 1)] + [("r6", "p6"), ("far", "p99"), ("away", "p99"), (None, "p0"), ("r0", None)]
    edges = spark.createDataFrame(chain * 2, "repo string, package string")
    start = edges.where(F.col("package") == "p0").select("repo")
    assert {tuple(r) for r in bipartite_distances(edges, "repo", "package", start).collect()} == {(f"r{i}", i) for i in range(7)}

import random

from pyspark.sql import functions as F

from unfurl.operators.graph import bipartite_components, chain_tops


def test_chain_tops_with_cycles_and_dangling_parents(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    df = spark.createDataFrame(rows, "emp_id long, superior_emp_id long")
    got = {r.emp_id: (r.top, r.depth) for r in chain_tops(df, "emp_id", "superior_emp_id").collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (5, 1),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None)}


def test_long_chain(spark):
    rows = [(i, i - 1 if i > 0 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "n long, p long")
    got = {r.n: (r.top, r.depth) for r in chain_tops(df, "n", "p").collect()}
    assert got == {i: (0, i) for i in range(300)}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    label = {}
    for members in groups.values():
        lefts = [m[1] for m in members if m[0] == "L"]
        if lefts:
            smallest = min(lefts, key=lambda s: s.encode())
            for m in lefts:
                label[m] = (smallest, len(lefts))
    return label


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    repos = [f"r{i:03d}" for i in range(60)]
    pkgs = [f"p{i}" for i in range(40)]
    edges = {(rnd.choice(repos), rnd.choice(pkgs)) for _ in range(45)}
    nodes = [("L", r) for r in repos] + [("R", p) for p in pkgs]
    want = _union_find(nodes, edges)
    e = spark.createDataFrame(sorted(edges), "repo string, pkg string")
    left = spark.createDataFrame([(r,) for r in repos], "repo string")
    comp = bipartite_components(e, "repo", "pkg", left)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    got = {r.repo: (r.component, r.size) for r in comp.join(sizes, "component").collect()}
    assert got == want


def test_long_chain_of_repositories(spark):
    # repositories r000 - r199 linked in a line through one shared package per neighbour pair
    repos = [f"r{i:03d}" for i in range(200)]
    edges = [(repos[i], f"p{i}") for i in range(199)] + [(repos[i + 1], f"p{i}") for i in range(199)]
    e = spark.createDataFrame(edges, "repo string, pkg string")
    left = spark.createDataFrame([(r,) for r in reversed(repos)], "repo string")
    got = {r.repo: r.component for r in bipartite_components(e, "repo", "pkg", left).collect()}
    assert got == {r: "r000" for r in repos}

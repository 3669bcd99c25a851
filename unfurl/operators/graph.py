"""Iterative graph jobs: pointer jumping over parent links and connected components.

Both loops keep their state as DataFrames, cut the lineage of each round
with a table in the shared folder, and bring only one count per round
to the driver to decide whether to stop.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.operators.lineage import stage, staged

log = logging.getLogger(__name__)


def chain_tops(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Top ancestor and depth of every node by following ``parent`` links.

    A chain ends at a node whose parent is NULL or is not a node; that node
    is the top, at depth 0. Pointer jumping doubles the distance covered
    each round, so a chain of length d resolves in about log2(d) rounds.
    A node whose chain runs into a cycle never resolves; once its distance
    exceeds the node count it is given NULL top and depth.

    Returns ``(node, top, depth)``.
    """
    ids = nodes.select(F.col(node).alias("_id")).distinct()
    links = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    # a parent that names no node ends the chain
    links = links.join(ids, links["p"] == ids["_id"], "left") \
        .select("n", F.when(F.col("_id").isNotNull(), F.col("p")).alias("p"))
    state = links.select(
        "n",
        F.coalesce("p", "n").alias("cur"),
        F.when(F.col("p").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("p").isNull().alias("done"))
    state = staged(state)
    limit = state.count()
    rounds = 0
    while True:
        open_rows = state.where(~F.col("done") & (F.col("dist") <= limit))
        if open_rows.limit(1).count() == 0:
            log.info("chain tops resolved after %d rounds", rounds)
            break
        rounds += 1
        hop = state.select(F.col("n").alias("h_n"), F.col("cur").alias("h_cur"),
                           F.col("dist").alias("h_dist"), F.col("done").alias("h_done"))
        moved = open_rows.join(hop, open_rows["cur"] == hop["h_n"], "inner").select(
            "n", F.col("h_cur").alias("cur"), (F.col("dist") + F.col("h_dist")).alias("dist"),
            F.col("h_done").alias("done"))
        rest = state.where(F.col("done") | (F.col("dist") > limit))
        state = staged(rest.unionByName(moved))
    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("cur")).alias("top"),
        F.when(F.col("done"), F.col("dist")).alias("depth"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable node for every node of an undirected graph: ``(node, component)``.

    Each round hooks every node below its smallest lower neighbour, follows those links to their ends by pointer
    jumping, and replaces the nodes of all edges by these ends. Edges inside one component vanish, so the graph
    shrinks until none is left; a chain of length n takes about log2(n) jumps, in whatever order its nodes are named.
    Edges with a NULL end and loops link nothing; a node that has only such edges is not returned.
    """
    def between(x, y, source: DataFrame) -> DataFrame:
        return staged(source.select(F.least(x, y).alias("lo"), F.greatest(x, y).alias("hi"))
                           .where("lo < hi").distinct())

    left = between(F.col(a), F.col(b), edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    labels = left.select(F.explode(F.array("lo", "hi")).alias("node")).distinct().withColumn("component", F.col("node"))
    jumps = 0
    while not left.isEmpty():
        above = staged(left.groupBy("hi").agg(F.min("lo").alias("top")).withColumn("moved", F.lit(True)))
        while not above.where("moved").isEmpty():
            via = above.select(F.col("hi").alias("via"), F.col("top").alias("via_top"))
            above = staged(above.join(via, F.col("top") == F.col("via"), "left").select(
                "hi", F.coalesce("via_top", "top").alias("top"), F.col("via").isNotNull().alias("moved")))
            jumps += 1
        labels = staged(labels.join(above, F.col("component") == F.col("hi"), "left")
                             .select("node", F.coalesce("top", "component").alias("component")))
        low = above.select(F.col("hi").alias("lo"), F.col("top").alias("lo_top"))
        high = above.select("hi", F.col("top").alias("hi_top"))
        left = between(F.coalesce("lo_top", "lo"), F.col("hi_top"), left.join(high, "hi").join(low, "lo", "left"))
    log.info("components stable after %d jumps", jumps)
    return labels


def bipartite_components(edges: DataFrame, left: str, right: str, left_nodes: DataFrame) -> DataFrame:
    """Connected components of a two-sided graph, labelled by their smallest left node.

    ``edges`` holds ``(left, right)`` pairs; ``left_nodes`` lists every left node, with or without edges. All left
    nodes of a right node are linked to the smallest of them, which leaves a graph of left nodes only.

    Returns ``(left, component)`` for every left node.
    """
    pairs = staged(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    linked = pairs.join(pairs.groupBy("r").agg(F.min("l").alias("first")), "r")
    found = connected_components(linked, "l", "first")
    nodes = left_nodes.select(F.col(left).alias("l")).distinct()
    return nodes.join(found, nodes["l"] == found["node"], "left") \
        .select(F.col("l").alias(left), F.coalesce("component", "l").alias("component"))


def bipartite_distances(edges: DataFrame, left: str, right: str, start: DataFrame) -> DataFrame:
    """Steps from the nearest start node to every left node that can be reached: ``(left, hops)``.

    ``edges`` holds ``(left, right)`` pairs, ``start`` left nodes. One step leads over a common right node. The search
    goes through the right nodes themselves, so one that many left nodes share never makes pairs of them. A round reads
    each edge at most twice and follows every right node once; there are as many rounds as hops.
    """
    spark = edges.sparkSession
    pairs = staged(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL AND r IS NOT NULL").distinct())

    def read(paths: list[str], column: str) -> DataFrame:
        kind = pairs.schema[column].dataType.simpleString()
        return spark.read.schema(f"{column} {kind}" + (", hops int" if column == "l" else "")).parquet(*paths)

    hops = 0
    reached = [stage(start.select(F.col(start.columns[0]).cast(pairs.schema["l"].dataType).alias("l"), F.lit(0).alias("hops"))
                          .where("l IS NOT NULL").distinct())]
    passed: list[str] = []
    while not (front := read(reached[-1:], "l")).isEmpty():
        met = pairs.join(front, "l", "left_semi").select("r").distinct()
        passed.append(stage(met.join(read(passed, "r"), "r", "left_anti") if passed else met))
        hops += 1
        found = pairs.join(read(passed[-1:], "r"), "r", "left_semi").select("l").distinct()
        reached.append(stage(found.join(read(reached, "l"), "l", "left_anti").withColumn("hops", F.lit(hops))))
    log.info("distances known after %d rounds", hops)
    return read(reached, "l").withColumnRenamed("l", left)

"""Near-duplicate embeddings, found subspace by subspace.

On the unit sphere a cosine of at least ``c`` means a squared distance of at most ``2 - 2c``. After a rotation that spreads
the distance evenly, the dimensions are split into blocks, each with its share of that budget. Two close vectors must
stay within the budget in one block at least, so a range join in each block finds every close pair; the pairs it finds are
then measured exactly.

Vectors are dealt into pieces, and each two pieces meet in one task, which joins them in all blocks. A vector is thus sent
once per piece, whatever the number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators.graph import connected_components
from unfurl.operators.lineage import materialize
from unfurl.sources.tables import read_table

BLOCK_DIMS = 32  # about; two blocks at least
TILE_ROWS = 120_000  # vectors in a piece, at most
TILE_VALUES = 8_000_000  # numbers in the vectors of a piece, at most
PIECES = 5  # for fewer vectors than fill so many pieces, so that there is work for many tasks
SMALL = 4000  # vectors that aren't worth a piece more
PAIRS = 50_000  # pairs measured at a time
SLACK = 1e-5  # more than single precision loses in a squared distance


def rotation(dims: int, seed: int = 3) -> np.ndarray:
    """A random rotation of ``dims`` dimensions, the same on every call."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def unit_vectors(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    x = np.concatenate([v.flatten().to_numpy(zero_copy_only=False) for v in vectors.chunks]).reshape(-1, dims).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def merge(owner: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``owner`` (the first member of each row's class) after joining the classes of rows ``a`` and ``b``, pair by pair."""
    while True:
        x, y = owner[a], owner[b]
        if (x == y).all():
            return owner
        top = np.arange(len(owner))
        np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
        while (top[top] != top).any():
            top = top[top]
        owner = top[owner]


def _near(left: np.ndarray, right: np.ndarray, budget: float):
    """Pairs of rows whose squared distance is within ``budget``, and some just beyond it, a few at a time.

    Rows are sorted along the direction in which they differ most, and compared only with those in reach there.
    """
    axis = np.linalg.eigh(np.cov(right, rowvar=False).reshape(right.shape[1], -1))[1][:, -1] if len(right) > 1 else np.eye(right.shape[1])[0]
    sides = []
    for x in (left, right):
        along = x @ axis
        order = np.argsort(along)
        half = -(x ** 2).sum(axis=1, keepdims=True) / 2
        sides.append((order, along[order], x[order], half[order]))
    (rows, at, x, x_half), (others, other_at, y, y_half) = sides
    # one product gives minus half the squared distance
    x = np.hstack([x, x_half, np.ones_like(x_half)]).astype(np.float32)
    y = np.hstack([y, np.ones_like(y_half), y_half]).astype(np.float32)
    reach = (budget + SLACK) ** 0.5
    for start in range(0, len(x), 256):
        end = min(start + 256, len(x))
        low, high = np.searchsorted(other_at, [at[start] - reach, at[end - 1] + reach])
        for first in range(low, high, 4096):
            near = np.flatnonzero(x[start:end] @ y[first:min(first + 4096, high)].T >= -(budget + SLACK) / 2)
            if len(near):
                a, b = np.divmod(near, min(4096, high - first))
                yield rows[start + a], others[first + b]


def _compare(cosine: float, tile: pa.Table) -> pa.Table:
    """Links found between two pieces: their number for each vector, and the first vector of its class here.

    A pair that is near in several blocks is left to the first of them, so each link counts once.
    """
    dims, i, j = (tile.column(c)[0].as_py() for c in ("dims", "i", "j"))
    node, piece, copies = (tile.column(c).to_numpy() for c in ("node", "piece", "copies"))
    units = unit_vectors(tile.column("vector"), dims)
    turn = rotation(dims)
    blocks = min(dims, max(2, dims // BLOCK_DIMS))
    parts = np.arange(dims) * blocks // dims
    first = np.searchsorted(parts, np.arange(blocks))
    budget = (2 - 2 * cosine) * np.bincount(parts) / dims + 1e-12
    links, owner = np.zeros(len(node), np.int64), np.arange(len(node))
    left, right = np.flatnonzero(piece == i), np.flatnonzero(piece == j)
    for block in range(blocks if len(left) and len(right) else 0):
        own = units @ turn[:, parts == block]
        for a, b in _near(own[left], own[right], budget[block]):
            a, b = left[a], right[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), PAIRS):
                x, y = a[at:at + PAIRS], b[at:at + PAIRS]
                close = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
                x, y = x[close], y[close]
                within = np.add.reduceat(((units[x] - units[y]) @ turn) ** 2, first, axis=1) <= budget
                new = within[:, block] & ~within[:, :block].any(axis=1)
                x, y = x[new], y[new]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                owner = merge(owner, x, y)
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "first": node[owner][found]})


def meet(classes: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal vectors of one length into pieces, and give each row to every tile ``(dims, i, j)`` of two pieces that has its own."""
    sized = classes.withColumn("dims", F.size("vector"))
    full = F.ceil(F.count("*") / F.least(F.lit(tile_rows), F.lit(TILE_VALUES) / F.col("dims")))
    pieces = sized.groupBy("dims").agg(F.greatest(full, F.least(F.lit(PIECES), F.ceil(F.count("*") / SMALL))).cast("int").alias("pieces"))
    return sized.join(F.broadcast(pieces), "dims").withColumn("piece", F.pmod("node", F.col("pieces")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))) \
        .select("dims", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "piece", "node", "copies", "vector")


def link_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows are linked by a cosine of at least ``cosine``. ``n_links`` counts a row's direct links, ``component_id`` is the
    smallest id within reach, and ``kept`` marks the row with that id. Equal vectors are compared once, however many rows
    hold them. Vectors of different lengths are never linked. A vector that is NULL or zero, or that holds a NULL or
    non-finite value, links with nothing. Vectors are told apart by 64-bit hashes.

    Every two pieces of ``tile_rows`` distinct vectors (fewer, if they are long) are compared in a task of their own. In vectors
    without any structure few pairs are out of reach, so the work grows with the square of the number of distinct vectors.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("vector"))
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    named = rows.withColumn("vector", F.when(usable, v)).withColumn("node", F.when(v.isNotNull(), F.xxhash64(v)))
    classes = materialize(named.where("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest")))
    if classes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    tiles = meet(classes, tile_rows)
    found = materialize(tiles.groupBy("dims", "i", "j").applyInArrow(
        lambda tile: _compare(cosine, tile), "node long, links long, first long"))
    groups = connected_components(found, "node", "first").withColumnRenamed("node", "member")
    linked = classes.select("node", "copies", "smallest").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(groups, F.col("node") == F.col("member"), "left").withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    results = linked.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return named.select("vec_id", "node").join(results, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def linked_embeddings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every vector in ``root/embeddings``."""
    return link_embeddings(read_table(spark, root, "embeddings"))

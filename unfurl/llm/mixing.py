"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or drop documents that meet the targets, entropy
balancing takes the one closest to using each document once: a document of ``x`` words gets the rate
``exp(tilt * x / (x + DOCUMENT_COST))``, at most ``max_copies``, with one ``tilt`` per source. The tilts are the
solution of a convex dual problem, found by Newton steps; each step is one aggregation over the table of document
sizes. The rates are then rounded to whole copies so that each source's total stays at its target.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unfurl.operators.lineage import materialize
from unfurl.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Changing a document's rate costs as much as its words plus this many: long documents then share one rate nearly.
DOCUMENT_COST = 50
TOLERANCE = 1e-6  # of a source's target, before rounding


def _same(a: str, b: str, *columns: str) -> Column:
    """Join condition: equal columns of the two aliases, NULL equal to NULL."""
    return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to rows of ``(source, source_size)``.

    Sources in code point order, NULL last, take the ``weights`` in turn and share all words by weight. No target
    exceeds ``max_copies`` times its source; what is cut off is shared again by weight among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weighed = materialize(sources.withColumn("weight", F.get(
        F.lit(list(weights)), F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * max_copies))
    level, previous = 0.0, None  # words for each unit of weight
    while level != previous:
        full = F.col("limit") < F.lit(level) * F.col("weight")
        total, spent, free = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit")).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        previous, level = level, (total - spent) / free if free else level
    return weighed.select("source", "source_size",
                          F.least(F.col("limit").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(tilt * size / (size + DOCUMENT_COST)))


def solve_tilts(sizes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Tilt of every source with words: ``(source, tilt)``.

    ``sizes`` counts documents as ``(source, size, n)``; ``sources`` has ``(source, source_size, target)``. A Newton
    step that leaves the interval known to hold the answer is replaced by its middle, so every source converges.
    """
    least = sizes.where("size > 0").groupBy("source").agg(F.min(F.col("size") / (F.col("size") + DOCUMENT_COST)).alias("g"))
    ratio = F.log(F.col("target") / F.col("source_size"))
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - TOLERANCE)  # every document as often as allowed
    highest = F.log(F.lit(float(max_copies))) / F.col("g")
    start = sources.alias("s").join(least.alias("l"), _same("s", "l", "source")).select(
        "s.source", "target", F.when(full, highest).otherwise(ratio).alias("tilt"),
        F.when(ratio < 0, ratio / F.col("g")).otherwise(0.0).alias("low"),
        F.when(ratio < 0, 0.0).otherwise(highest).alias("high"), full.alias("done"))
    state = materialize(start)
    while state.where(~F.col("done")).limit(1).count():
        rate = _rate(F.col("tilt"), F.col("size"), max_copies)
        words = F.col("n") * F.col("size") * rate
        sums = sizes.alias("d").join(state.alias("s"), _same("d", "s", "source")) \
            .groupBy("s.source").agg(
                F.sum(words).alias("taken"),
                F.sum(F.when(rate < max_copies, words * F.col("size") / (F.col("size") + DOCUMENT_COST)).otherwise(0.0)).alias("slope"))
        error = F.col("taken") - F.col("target")
        low = F.when(error < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(error, F.col("slope"))
        done = F.col("s.done") | (F.abs(error) <= TOLERANCE * F.col("target")) | (high - low < 1e-12)
        state = materialize(state.alias("s").join(sums.alias("t"), _same("s", "t", "source")).select(
            "s.source", "target",
            F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), done.alias("done")))
    return state.select("source", "tilt")


def _round_copies(max_copies: int):
    def rounded(sizes: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for all documents of each size: from long to short, each size makes up for the words that the
        longer ones took too many or too few. A source has at most as many sizes as its longest document has words."""
        sizes = sizes.sort_values("size", ascending=False)
        owed, copies = 0.0, []
        for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"]):
            if not size:
                copies.append(n)
                continue
            owed += n * rate * size
            copies.append(min(max(round(owed / size), 0), n * max_copies))
            owed -= copies[-1] * size
        return sizes.assign(copies=copies)[["source", "size", "n", "copies"]]
    return rounded


def mix_documents(docs: DataFrame, size: str = "size", source: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                  max_copies: int = 3) -> DataFrame:
    """Add ``source_size``, ``target`` (words) and ``copies`` (0 to ``max_copies``) to every document.

    ``size`` names a column with each document's words, not NULL. Of documents equal in source and size, a hash of all their columns decides
    which get one copy more, so reruns agree, and rows equal in every column are treated alike. Documents without
    words are kept once. A NULL source is a source of its own. Columns with one of the three names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in kept])
    keyed = docs.select(F.col(f"`{source}`").alias("source"), F.col(f"`{size}`").alias("size"), hashed.alias("hash")) \
        .withColumn("bucket", F.shiftright("hash", 56))
    buckets = materialize(keyed.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")))
    sizes = materialize(buckets.groupBy("source", "size").agg(F.sum("n").alias("n")))
    sources = materialize(source_targets(
        sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, max_copies))
    rate = _rate(F.coalesce("tilt", F.lit(0.0)), F.col("size"), max_copies)
    rated = sizes.alias("d").join(solve_tilts(sizes, sources, max_copies).alias("t"), _same("d", "t", "source"), "left") \
        .select("d.source", "size", "n", rate.alias("rate"))
    kind = dict(docs.dtypes)[source]
    rounded = materialize(rated.groupBy("source").applyInPandas(
        _round_copies(max_copies), f"source {kind}, size long, n long, copies long"))
    extra = rounded.select("source", "size", (F.col("copies") % F.col("n")).alias("extra")).where("extra > 0")

    # The documents with the lowest hashes take the copies left over. Counts by bucket tell in which bucket of hashes
    # the last of them lies, so only the documents there are ranked.
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = buckets.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    last = counted.alias("b").join(extra.alias("e"), _same("b", "e", "source", "size")) \
        .where("extra > before AND extra <= before + n") \
        .select("b.source", "b.size", "b.bucket", (F.col("extra") - F.col("before")).alias("rank"))
    ranked = keyed.alias("k").join(last.alias("l"), _same("k", "l", "source", "size", "bucket")).select(
        "k.source", "k.size", "hash", "rank",
        F.row_number().over(Window.partitionBy("k.source", "k.size", "k.bucket").orderBy("hash")).alias("place"))
    cut = ranked.where("place = rank").select("source", "size", F.col("hash").alias("last_hash"))

    cells = rounded.alias("r").join(cut.alias("c"), _same("r", "c", "source", "size"), "left") \
        .join(sources.alias("s"), _same("r", "s", "source")) \
        .select("r.source", "r.size", F.floor(F.col("copies") / F.col("n")).alias("every"), "last_hash", "source_size", "target")
    copies = F.col("every") + F.coalesce(F.col("hash") <= F.col("last_hash"), F.lit(False)).cast("bigint")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(f"`{source}`").alias("source"),
                       F.col(f"`{size}`").alias("size"), hashed.alias("hash")).alias("d") \
        .join(cells.alias("c"), _same("d", "c", "source", "size")) \
        .select("doc.*", "source_size", "target", copies.cast("int").alias("copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its ``copies`` say, without the columns that the mixing added."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .drop("_copy", "copies", "source_size", "target")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Size, its source's target and the words taken for every document in ``root/documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

"""Groups of nearly equal documents, found by signatures that close sets must share.

A document is its set of word shingles. Two sets of a Jaccard similarity of at least ``t`` have sizes within a factor
``t`` and differ in at most ``k`` elements, where ``k`` follows from their sizes. The hash domain is cut into more than
``k // 2`` parts, so in one part at least the sets differ in one element or none, and that part into three pieces,
of which two are equal then. Each pair of pieces is one signature; close sets share one for certain, so that equality
joins find every candidate. Sets that share a passage can share a signature too, and link up to large groups. Candidates are therefore
sifted by sketches of about a quarter byte an element, which prove most of them apart, before the rest is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.shingles import mixed, shingle_set, text_words
from unfurl.operators.graph import connected_components
from unfurl.operators.lineage import staged
from unfurl.sources.tables import read_table

TILE_SHINGLES = 400_000  # shingles of one side of a comparison, about; larger groups are compared piece by piece
TILE_SETS = 4_000  # sketches of one side of a comparison, about
BLOCK_SIGNATURES = 1_000_000  # signatures that a task gathers before it passes them on
CUTS = 12  # ways to cut the hash domain; hardly any set needs more than two
_U = np.uint64


def size_bands(percent: int, size: int) -> tuple[int, int]:
    """Number of the band of sizes that holds ``size``, and the largest size in it.

    A band's sizes lie within the factor that the similarity allows, so similar sets are in one band or in neighbours.
    """
    band, top = 0, 1
    while top < size:
        band, top = band + 1, (top + 1) * 100 // percent
    return band, top


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set; it shares one with every other set of at least ``percent`` / 100 similarity.

    A set signs for its own band and, as the smaller partner, for the next one. Two empty pieces would make a signature
    that says nothing and that many sets share, so it is left out. Spare parts make up for some of these; a set with more
    of them signs again with the domain cut in another way, as does every set that could agree with it only there.
    """
    band, top = size_bands(percent, len(shingles))
    found = [np.zeros(0, _U)]
    for tag, most in ((band, top), (band + 1, (top + 1) * 100 // percent)):
        # sets A and B have |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|), and neither is larger than the band allows
        differ = (100 - percent) * 2 * most // (100 + percent)
        if not differ:  # sets this small are similar only when they are equal
            found.append(mixed(mixed(shingles).sum(dtype=_U, keepdims=True) + _U(tag << 40)))
            continue
        spare = differ // 16
        parts = differ // 2 + 1 + spare
        for cut in range(CUTS):
            spread = mixed(shingles + _U(2 * cut + 1))
            piece = (spread % _U(3 * parts)).astype(np.int64)
            sums = np.zeros(3 * parts, _U)
            np.add.at(sums, piece, mixed(spread))
            sums = sums.reshape(parts, 3)
            filled = np.bincount(piece, minlength=3 * parts).reshape(parts, 3) > 0
            pairs = np.stack([sums[:, i] * _U(3) + sums[:, (i + 1) % 3] * _U(5) for i in range(3)], axis=1)
            told = np.stack([filled[:, i] | filled[:, (i + 1) % 3] for i in range(3)], axis=1)
            enough = np.count_nonzero(~told.all(axis=1)) <= spare
            if cut == CUTS - 1 and not enough:
                told[:] = True
            places = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + _U((tag << 40) + (cut << 36))
            found.append(mixed(pairs + mixed(places + _U(1)))[told])
            if enough:
                break
    return np.concatenate(found)


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles).sum(dtype=_U) + _U(len(shingles))], _U)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of at least ``2 * len(shingles)`` cells of the hash domain: whether it holds an odd number of elements.

    Two sets differ in at least as many elements as their sketches do in bits. A sketch folds to half its length.
    """
    cells = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((mixed(shingles) % _U(cells)).astype(np.int64), minlength=cells)
    return np.packbits(counts % 2 == 1).tobytes()


def _describe(width: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, set fingerprint, band of sizes and sketch of each text."""
    for batch in batches:
        sets = (shingle_set(words, width) for words in text_words(batch.column(batch.num_columns - 1)))
        found = [(len(s), _fingerprint(s), size_bands(percent, len(s))[0], sketch(s)) if len(s) else (0, None, None, None) for s in sets]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]],
                                         names=[*batch.schema.names[:-1], "n_shingles", "print", "band", "sketch"])


def _meet(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One set for each signature (the smallest), as a mask over the rows in order, and links from it to the others."""
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    first = np.concatenate([[True], signature[1:] != signature[:-1]])
    leader = node[np.flatnonzero(first)[np.cumsum(first) - 1]]
    apart = leader != node
    return signature[first], node[first], np.unique(np.stack([leader[apart], node[apart]], axis=1), axis=0)


def _sign(percent: int, width: int, tasks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures with their sets, packed by the task that they go to, and links between sets that met here already.

    Of the sets that share a signature in one block only the first passes it on, so a frequent one stays small.
    """
    names = ["task", "signatures", "a", "b"]

    def packed(signed: list[np.ndarray], prints: list[int]) -> pa.RecordBatch:
        node = np.repeat(np.array(prints, np.int64), [len(s) for s in signed])
        signature, node, links = _meet(np.concatenate(signed), node)
        task = (signature % _U(tasks)).astype(np.int32)
        order = np.lexsort((node, task))  # equal sets side by side compress well
        ends = np.searchsorted(task[order], np.arange(tasks + 1))
        rows = [(t, signature[own].tobytes(), node[own].tobytes(), None)
                for t, own in enumerate(np.split(order, ends[1:-1])) if len(own)]
        rows.append((prints[0] % tasks, None, links[:, 0].tobytes(), links[:, 1].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], names=names)

    met: set[int] = set()
    signed, prints, waiting = [], [], 0
    for batch in batches:
        for words in text_words(batch.column(0)):
            shingles = shingle_set(words, width)
            if not len(shingles) or (own := _fingerprint(shingles)) in met:
                continue
            met.add(own)
            signed.append(signatures(shingles, percent))
            prints.append(own)
            waiting += len(signed[-1])
            if waiting >= BLOCK_SIGNATURES:
                yield packed(signed, prints)
                signed, prints, waiting = [], [], 0
    if waiting:
        yield packed(signed, prints)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of one partition that share a signature, and the links found before."""
    signed, nodes = [], []
    for batch in batches:
        for signature, a, b in zip(*(batch.column(name).to_pylist() for name in ("signatures", "a", "b"))):
            if signature is None:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (a, b)], names=["a", "b"])
            else:
                signed.append(np.frombuffer(signature, _U))
                nodes.append(np.frombuffer(a, np.int64))
    if signed:
        links = _meet(np.concatenate(signed), np.concatenate(nodes))[2]
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _sift(percent: int, tile: pa.Table) -> pa.Table:
    """Links that join all sets of one tile whose sketches don't prove them apart: for each, the first one of its class."""
    sizes = tile.column("n").to_numpy()
    order = np.argsort(-sizes, kind="stable")
    sizes, nodes, raw = sizes[order], tile.column("print").to_numpy()[order], tile.column("sketch").to_pylist()
    cells = min(map(len, raw))
    folded = [np.bitwise_xor.reduce(np.frombuffer(raw[i], np.uint8).reshape(-1, cells), axis=0) for i in order]
    bits = np.stack(folded).view(_U)
    ends = np.searchsorted(-100 * sizes, -percent * sizes, side="right")  # smaller sets cannot be similar
    owner = np.arange(len(sizes))
    for i in range(len(sizes)):
        apart = np.bitwise_count(bits[i + 1:ends[i]] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = i + 1 + np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[i + 1:ends[i]] + sizes[i]))
        near = near[owner[near] != owner[i]]
        if len(near):
            owner[np.isin(owner, owner[near])] = owner[i]
    linked = nodes[owner] != nodes
    return pa.table({"a": nodes[owner][linked], "b": nodes[linked]})


def _sifted(candidates: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Components that are left when sets whose sketches prove them apart are no longer linked: ``(node, component)``.

    Only sets in one band of sizes, or in neighbouring ones, are compared; large bands are split by hash.
    """
    bands = candidates.groupBy("component", "band").agg(F.ceil(F.count("*") / tile_sets).cast("int").alias("pieces"))
    beside = bands.select("component", F.col("band").alias("other_band"), F.col("pieces").alias("other_pieces"))
    placed = candidates.join(bands, ["component", "band"]).withColumn("piece", F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")) \
        .withColumn("other_band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))) \
        .join(beside, ["component", "other_band"]).withColumn("other_piece", F.explode(F.sequence(F.lit(0), F.col("other_pieces") - 1)))
    own, other = F.struct("band", "piece"), F.struct(F.col("other_band").alias("band"), F.col("other_piece").alias("piece"))
    tiles = placed.select("component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "print", "n", "sketch")
    links = tiles.groupBy("component", "i", "j").applyInArrow(lambda tile: _sift(percent, tile), "a long, b long")
    return connected_components(links, "a", "b")


def _compare(percent: int, width: int, tile: pa.Table) -> pa.Table:
    """Links that join all similar texts of one tile: for each, the first one of its class."""
    sets = [shingle_set(words, width) for chunk in tile.column("text").chunks for words in text_words(chunk)]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(-sizes, kind="stable")
    sizes, nodes, sets = sizes[order], tile.column("print").to_numpy()[order], [sets[i] for i in order]
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)
    counts = np.bincount(holder * 64 + element % 64, minlength=64 * len(sets)).reshape(-1, 64).astype(np.int32)
    elements = np.split(element, np.cumsum(sizes)[:-1])
    ends = np.searchsorted(-100 * sizes, -percent * sizes, side="right")  # smaller sets cannot be similar
    owner = np.arange(len(sets))
    marked = np.zeros(len(values), np.int32)
    for i in range(len(sets)):
        others = i + 1 + np.flatnonzero(owner[i + 1:ends[i]] != owner[i])
        if not len(others):
            continue
        # sets differ in at least as many elements as their counts do, and similar ones in few
        apart = np.abs(counts[others] - counts[i]).sum(axis=1)
        others = others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])]
        marked[elements[i]] = 1
        shared = np.array([marked[elements[j]].sum() for j in others], np.int64)
        marked[elements[i]] = 0
        similar = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
        owner[np.isin(owner, owner[similar])] = owner[i]
    linked = nodes[owner] != nodes
    return pa.table({"a": nodes[owner][linked], "b": nodes[linked]})


def near_duplicate_groups(docs: DataFrame, text: str = "text", percent: int = 80, width: int = 5,
                          tile_shingles: int = TILE_SHINGLES, tile_sets: int = TILE_SETS) -> DataFrame:
    """Add ``n_shingles`` and ``group`` to every row of ``docs``, without its text.

    Rows of one ``group`` are linked, directly or through others, by a similarity of at least ``percent`` / 100 of
    their sets of ``width``-word shingles (a shorter text is one shingle). A text without words, or NULL, has an empty
    set and a NULL group. ``group`` is a hash that means nothing by itself. Equal sets count once in the search,
    however many rows hold them; sets are told apart by 64-bit hashes. Columns of ``docs`` with one of the two names are
    replaced, and no row is lost.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_shingles", "group")]
    body = F.col(f"`{text}`")
    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text_hash long, n_shingles long, print long, band int, sketch binary"
    described = staged(rows.mapInArrow(partial(_describe, width, percent), schema))

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = docs.select(body.alias("text")).mapInArrow(
        partial(_sign, percent, width, tasks), "task int, signatures binary, a binary, b binary")
    candidates = connected_components(signed.repartitionById(tasks, F.col("task")).mapInArrow(_link, "a long, b long"), "a", "b")
    # one text stands for each set that has a candidate
    sets = described.groupBy("print").agg(F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n"))
    sketches = described.join(candidates, F.col("print") == F.col("node")).select("print", "component", F.col("n_shingles").alias("n"), "band", "sketch") \
        .dropDuplicates(["print"])
    chosen = staged(sets.join(_sifted(staged(sketches), percent, tile_sets), F.col("print") == F.col("node")).select("print", "text_hash", "n", "component"))
    pieces = chosen.groupBy("component").agg(F.ceil(F.sum("n") / tile_shingles).cast("int").alias("pieces"))
    placed = chosen.join(pieces, "component").withColumn("own", F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int"))
    # texts are shuffled rather than their sets, which take more room
    tiles = docs.select(F.xxhash64(body).alias("text_hash"), body.alias("text")).dropDuplicates(["text_hash"]) \
        .join(placed, "text_hash").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))) \
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print", "text")
    links = tiles.groupBy("component", "i", "j").applyInArrow(lambda tile: _compare(percent, width, tile), "a long, b long")
    groups = connected_components(links, "a", "b")
    return described.join(groups.withColumnRenamed("component", "top"), F.col("print") == F.col("node"), "left") \
        .select("row.*", "n_shingles", F.coalesce("top", "print").alias("group")).drop("_")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                           width: int = 5) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``key``, rows with a NULL key last.

    Documents without words are all kept.
    """
    same = [F.col(f"`{key}`").alias("_key"), F.xxhash64(F.col(f"`{text}`")).alias("_hash")]
    grouped = near_duplicate_groups(docs.select(*same, F.col(f"`{text}`").alias("text")), "text", percent, width)
    counted = grouped.groupBy("group", "_key", "_hash").agg((F.count("*") > 1).alias("repeated"))
    first = counted.where("group IS NOT NULL").groupBy("group") \
        .agg(F.min(F.struct(F.col("_key").isNull().alias("last"), "_key", "_hash", "repeated")).alias("first")).select("first.*")
    marked = docs.select("*", *same)
    chosen = marked.alias("d").join(first.alias("f"), F.col("d._key").eqNullSafe(F.col("f._key"))
                                    & (F.col("d._hash") == F.col("f._hash"))).select("d.*", "f.repeated")
    # only rows that repeat both key and text are shuffled again
    chosen = chosen.where(~F.col("repeated")).unionByName(chosen.where("repeated").dropDuplicates(["_key", "_hash"])).drop("repeated")
    wordless = ~F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(r"[^ \t-\r]")
    return chosen.where(~wordless).unionByName(marked.where(wordless)).drop("_key", "_hash")


def near_duplicate_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and component of every document in ``root/documents`` at 90% of three-word shingles."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    grouped = near_duplicate_groups(docs, percent=90, width=3)
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))

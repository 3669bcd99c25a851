"""Ranked search for the documents that share the rarest words with a query.

Documents are compared by signatures first. Each has a Bloom filter of its terms, and the filters of a block of documents
are kept by bit: one row a bit, one column a document. Where all rows of a term have a one, the document may hold the
term; it never has a zero there when it does. Further filter entries say that a term occurs at least 2, 4 or 8 times. The rows
of a query's terms, summed with the terms' weights, therefore give each document a score that it can't exceed. Only documents whose bound
reaches the best scores found so far are read again and scored exactly.

Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from unfurl.sources.tables import read_table

BEST = 10
QUERY_BYTES = 8_000_000  # query text that is searched for in one run over the documents, about
BLOCK_BYTES = 32_000_000  # text in a block of documents, about
BITS_PER_ENTRY, HASHES = 10, 3
GRID_BYTES = 32_000_000  # bits of the signatures built together
LEVELS = 4  # a filter tells whether a term occurs 1, 2, 4 or 8 times
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Corpus:
    """What scores depend on beside the document: its number of documents and terms, and the weight of each term."""

    documents: int
    terms: int
    weights: dict[bytes, int]

    def damping(self, length: int) -> int:
        """Grows with a document's number of terms; 100 for one of average length."""
        return 10 + 90 * length * self.documents // self.terms

    def score(self, wanted: Iterable[bytes], counts: dict[bytes, int], damping: int) -> int:
        """Sum over the wanted terms of weight times saturated count."""
        return sum(self.weights[t] * (1_000_000_000 * n // (1000 * n + 8 * damping)) for t in wanted if (n := counts.get(t)))


def _rows_of(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """The filter rows of each term at a level: one column a hash function."""
    x = hashes.astype(np.uint64) + np.uint64((level + 1) << 32)
    found = []
    for _ in range(HASHES):
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append((x >> np.uint64(20)) % np.uint64(n_bits))
    return np.stack(found, axis=-1).astype(np.int64)


class Signatures:
    """Bit-sliced Bloom filters of documents of similar size."""

    def __init__(self, hashes: list[np.ndarray], counts: list[np.ndarray], dampings: np.ndarray) -> None:
        self.size = len(hashes)
        owner = np.repeat(np.arange(self.size), [len(h) for h in hashes])
        flat, times = np.concatenate(hashes), np.concatenate(counts)
        self.n_bits = 8 + BITS_PER_ENTRY * max(_entries(c) for c in counts)
        grid = np.zeros((self.n_bits, self.size), bool)
        for level in range(LEVELS):
            often = times >= 1 << level
            grid[_rows_of(flat[often], level, self.n_bits), owner[often][:, None]] = True
        self.slices = np.packbits(grid, axis=1)
        # what a term adds for each unit of weight when it occurs once, at most 3 times, at most 7 times, any number of times
        most = [1e9 * n / (1000 * n + 8 * dampings) for n in ((2 << level) - 1 for level in range(LEVELS - 1))] + [np.full(self.size, 1e6)]
        self.steps = np.diff(np.array(most), axis=0, prepend=0).astype(np.float32)

    def bounds(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A score for each document that its exact score can't exceed."""
        total = np.zeros(self.size, np.float32)
        for level in range(LEVELS):
            present = np.bitwise_and.reduce(self.slices[_rows_of(hashes, level, self.n_bits)], axis=1)
            total += self.steps[level] * (weights @ np.unpackbits(present, axis=1, count=self.size).astype(np.float32))
        return total * np.float32(1.0001) + 1  # more than rounding can take away


def _entries(counts: np.ndarray) -> int:
    return int(sum((counts >= 1 << level).sum() for level in range(LEVELS)))


class _Search:
    """The best documents for every query among those that a task has seen."""

    def __init__(self, corpus: Corpus, queries: list[list[bytes]], best: int) -> None:
        self.corpus, self.queries, self.best = corpus, queries, best
        self.hashes = [np.fromiter(map(zlib.crc32, q), np.uint32, len(q)) for q in queries]
        self.weights = [np.fromiter((corpus.weights[t] for t in q), np.float32, len(q)) for q in queries]
        self.found: list[list[tuple]] = [[] for _ in queries]

    def look_through(self, ids: list, texts: list[bytes]) -> None:
        """Compare a block of documents, given their folded texts, with all queries."""
        hashes, counts, lengths = [], [], []
        for text in texts:
            terms = Counter(text.split())
            hashes.append(np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)))
            counts.append(np.fromiter(terms.values(), np.int64, len(terms)))
            lengths.append(int(counts[-1].sum()))
        entries = [_entries(c) for c in counts]
        group: list[int] = []
        for i in sorted(range(len(texts)), key=entries.__getitem__):
            if not lengths[i]:
                continue
            if group and (len(group) + 1) * BITS_PER_ENTRY * entries[i] > GRID_BYTES:
                self._compare(ids, texts, hashes, counts, lengths, group)
                group = []
            group.append(i)
        if group:
            self._compare(ids, texts, hashes, counts, lengths, group)

    def _compare(self, ids, texts, hashes, counts, lengths, group: list[int]) -> None:
        dampings = [self.corpus.damping(lengths[i]) for i in group]
        signatures = Signatures([hashes[i] for i in group], [counts[i] for i in group], np.array(dampings, float))
        read: dict[bytes, Counter] = {}  # texts that were read again; copies share an entry
        for query, its_hashes, weights, found in zip(self.queries, self.hashes, self.weights, self.found):
            if not query:
                continue
            bounds = signatures.bounds(its_hashes, weights)
            if len(found) == self.best:
                likely = np.flatnonzero(bounds >= found[-1][0] * -1)
                likely = likely[np.argsort(-bounds[likely], kind="stable")]
            else:
                likely = np.argsort(-bounds, kind="stable")
            for at in range(0, len(likely), self.best):
                if len(found) == self.best and bounds[likely[at]] < -found[-1][0]:
                    break
                for j in likely[at:at + self.best].tolist():
                    text = texts[group[j]]
                    if text not in read:
                        read[text] = Counter(text.split())
                    score = self.corpus.score(query, read[text], dampings[j])
                    if score:
                        own = ids[group[j]]
                        found.append((-score, own is not None, own if own is not None else 0))
                found[:] = heapq.nsmallest(self.best, found)


def _query_terms(queries: DataFrame, query_id: str, text: str) -> Iterator[dict]:
    """The terms of all queries by id, in runs of about ``QUERY_BYTES`` of text."""
    queries = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    runs = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    for run in range(runs):
        terms: dict = {}
        for r in queries.where(F.pmod(F.xxhash64("id"), F.lit(runs)) == run).toLocalIterator():
            terms.setdefault(r["id"], set()).update(terms_of(r["text"]))
        yield terms


def _measure(docs: DataFrame, wanted: set[bytes]) -> Corpus | None:
    """Count documents, terms, and the documents that hold each wanted term. None when no document has a term."""
    places = {t: i for i, t in enumerate(sorted(wanted))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, holding = 0, 0, np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = terms_of(text.as_py())
                documents, terms = documents + bool(found), terms + len(found)
                holding[list(set(map(places.get, found)) - {None})] += 1
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some.tolist()], pa.int64()), pa.array([documents, terms, *holding[some].tolist()], pa.int64())],
                                         names=["place", "n"])

    sums = {r["place"]: r["n"] for r in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    if not sums.get(-2):
        return None
    return Corpus(sums[-2], sums[-1], {t: math.floor(1000 * math.log((2 * sums[-2] + 2) / (2 * sums.get(i, 0) + 1))) for t, i in places.items()})


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``best`` documents for every query: ``(query_id, rank, doc_id, score)``, rank 1 first.

    A document's score is the sum over the query's terms, once each, of the term's weight (higher for terms that few documents
    hold) times its count in the document, damped for repeats and long documents. Documents without a common term are
    never listed, so a query may have fewer rows, or none. Equal scores are ordered by id, NULL first. Texts that are NULL hold no terms; queries
    that share an id are one query with the terms of all; repeated documents are listed one by one. Other columns don't matter.

    The documents are read twice for each 8 MB of queries. Every task keeps its ``best`` for each query, and only these are shuffled.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    id_type, query_type = docs.schema["id"].dataType.simpleString(), queries.schema[query_id].dataType.simpleString()
    found = []
    for terms in _query_terms(queries, query_id, query_text):
        corpus = _measure(docs, set().union(*terms.values())) if terms else None
        if corpus:
            search = _searcher(corpus, terms, best, to_arrow_type(queries.schema[query_id].dataType))
            found.append(docs.mapInArrow(search, f"query {query_type}, id {id_type}, score long"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"query {query_type}, id {id_type}, score long")]
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _searcher(corpus: Corpus, terms: dict, best: int, id_type: pa.DataType):
    """Function that gives the best documents among those of a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, state = list(terms), _Search(corpus, [sorted(t) for t in terms.values()], best)
        ids, texts, size, types = [], [], 0, None
        for batch in batches:
            types = batch.schema.field(0).type
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(own)
                texts.append((text.as_py() or "").encode().translate(_FOLD))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    state.look_through(ids, texts)
                    ids, texts, size = [], [], 0
        state.look_through(ids, texts)
        rows = [(name, own if given else None, -score) for name, found in zip(names, state.found) for score, given, own in found]
        if rows:
            queries, own, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(queries, id_type), pa.array(own, types), pa.array(scores, pa.int64())], names=["query", "id", "score"])
    return search


def ranked_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of ``root/documents`` that match each item of ``root/benchmark`` best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

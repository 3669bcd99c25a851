"""Text quality by naive Bayes support vectors.

A text is the set of n-grams that occur in it. Each indicator is scaled by its class log-count ratio (how much more often
good texts have it than bad ones), and a linear hinge-loss model over the scaled indicators is fitted by dual coordinate
descent. N-grams run over character shapes, so that what is learned about layout holds in every language, and over
repetitions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.shingles import text_words
from unfurl.sources.tables import read_table

EXAMPLES = 8000  # labelled texts that a model is fitted on, at most
SHAPE_BITS = 16
REPEATS = 1 << 3  # patterns of three neighbouring word pairs, equal or not
FEATURES = (1 << SHAPE_BITS) + REPEATS + 1  # the last one is in every text
GOOD = 0.3  # texts scored lower are rejected


def _shapes() -> np.ndarray:
    """For every byte: one shape for small letters and all bytes beyond ASCII, one for capitals, one for digits, and its
    own for each other character."""
    shape = np.zeros(256, np.uint32)
    other = [b for b in range(128) if not chr(b).isalnum()]
    shape[other] = np.arange(3, 3 + len(other))
    shape[48:58], shape[65:91] = 2, 1
    return shape


_SHAPE = _shapes()


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the n-grams in each text: four shapes in a row, and which of four neighbouring words are equal."""
    seen = np.zeros(FEATURES, bool)
    for text, words in zip(texts, text_words(texts)):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        seen[:] = False
        seen[-1] = True
        if len(data) >= 4:
            s = _SHAPE[data]
            grams = (s[:-3] << 21) ^ (s[1:-2] << 14) ^ (s[2:-1] << 7) ^ s[3:]
            seen[(grams * np.uint32(2654435761)) >> np.uint32(32 - SHAPE_BITS)] = True
        if len(words) >= 4:
            same = (words[1:] == words[:-1]).astype(np.int64)
            seen[(1 << SHAPE_BITS) + 4 * same[:-2] + 2 * same[1:-1] + same[2:]] = True
        yield np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the indicators, and the slope and offset that turn margins into probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / len(features) ** 0.5
        return float(1 / (1 + np.exp(-(self.slope * margin + self.offset))))


def fit_model(examples: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 5) -> QualityModel:
    """Model for texts given as feature numbers, ``good`` telling their class. With one class only, all score alike."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(examples, good):
        counts[int(label), features] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[-1] = 1.0
    sides = np.where(good, 1.0, -1.0)
    share = np.array([max(1, (~good).sum()), max(1, good.sum())])
    most = cost * len(good) / (2 * share[good.astype(int)])  # both classes weigh the same
    values = [ratio[f] / len(f) ** 0.5 for f in examples]
    norms = np.array([v @ v for v in values])
    weights, dual = np.zeros(FEATURES), np.zeros(len(examples))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(examples)):
            features = examples[i]
            slack = 1 - sides[i] * (weights[features] @ values[i])
            step = min(max(dual[i] + slack / norms[i], 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[features] += step * sides[i] * values[i]
    margins = np.array([weights[f] @ v for f, v in zip(examples, values)])
    return QualityModel(weights * ratio, *_fit_probabilities(margins, good))


def _fit_probabilities(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the classes' margins; smoothed targets keep it finite."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * curve)
        curve = curve + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return float(curve[0]), float(curve[1])


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Model from texts ``(doc_id, text)`` and their classes ``(doc_id, quality)``, 1 for good and 0 for bad.

    Of more labelled documents than ``examples``, those with the lowest hashes of their ids are used. Rows without an id
    or a class are left out, and of repeated ids one row counts.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())],
                                             names=["doc_id", "quality", "features"])

    # at most ``examples`` short rows are sent to all tasks
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("string").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    rows = {r["doc_id"]: r for r in texts.mapInArrow(describe, "doc_id string, quality int, features binary").collect()}
    ordered = [rows[k] for k in sorted(rows)]
    return fit_model([np.frombuffer(r["features"], np.int32) for r in ordered], np.array([r["quality"] == 1 for r in ordered], bool))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Replace ``text`` by ``score``, the probability that it is good; NULL counts as an empty text."""
    rows = docs.drop(score).select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, score)], F.col(f"`{text}`").alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(f) for f in text_features(batch.column(batch.num_columns - 1))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], score])

    return rows.mapInArrow(judge, rows.drop("_text").withColumn(score, F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document in ``root/documents``, learned from ``root/labels`` without the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))

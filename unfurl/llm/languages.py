"""Language of texts by a linear-chain conditional random field over their words.

Each word gets a label. Its features are the letter n-grams inside it, those at its ends (affixes) and the word itself
(lexicon); learned transitions between neighbouring labels keep a language going until the words say otherwise, so
passages in another language are told apart. Forward-backward gives every word's label probabilities, and a text's
language is the one with most of them.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unfurl.sources.tables import read_table

EXAMPLES = 200  # texts of each language that a model is fitted on, at most
BITS = 16
GROUP_WORDS = 800_000  # words labelled at a time; a longer text is labelled alone
PIECE_WORDS = 150  # training texts are cut into pieces of this length
KNOWN_WORDS = 500_000  # words whose scores a task remembers
UNKNOWN = "und"

_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_WORD = re.compile("[a-z\x80-\U0010ffff]+")
_H = np.uint32(2654435761)


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text's words, and where each word's begin. Words are runs of letters."""
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    inside = data != 32
    begin = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(begin):
        return np.zeros(0, np.int64), begin
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    codes = data.astype(np.uint32)
    two = codes[:-1] << np.uint32(8) | codes[1:]  # with the space before or after the word: its ends
    three = two[:-1] << np.uint32(8) | codes[2:]
    sums = np.concatenate([[np.uint32(0)], np.cumsum(codes * codes * np.uint32(40503) ^ codes, dtype=np.uint32)])
    lexicon = (sums[end] - sums[begin]) * _H + codes[begin] * np.uint32(97) + codes[end - 1]
    sizes = end - begin + 1  # n-grams of each kind that start from the space before the word on
    starts = np.concatenate([[0], np.cumsum(2 * sizes)[:-1]]) + np.arange(len(begin))
    found = np.empty(int(2 * sizes.sum()) + len(begin), np.uint32)
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) + np.repeat(begin - 1 - ends + sizes, sizes)
    to = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
    found[to] = two[at] * _H
    found[to + np.repeat(sizes, sizes)] = (three[np.minimum(at, np.repeat(end - 2, sizes))] + np.uint32(7)) * _H
    found[starts + 2 * sizes] = lexicon * _H
    return (found >> np.uint32(32 - BITS)).astype(np.int64), starts


@dataclass
class LanguageModel:
    """Weights of the features for each language, and of each step from one word's language to the next one's."""

    languages: list[str]
    features: np.ndarray
    steps: np.ndarray

    def word_scores(self, text: str) -> np.ndarray:
        numbers, starts = word_features(text)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.features[numbers], starts, axis=0)


def label_probabilities(scores: list[np.ndarray], steps: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Label probabilities of every word of each text, and the expected number of steps between labels in all.

    All texts advance together, one word at a time; those that have ended drop out.
    """
    lengths = np.array([len(s) for s in scores])
    order = np.argsort(-lengths, kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")  # texts longer than t
    first = np.concatenate([[0], np.cumsum(active)])
    places = np.concatenate([first[:n] + r for n, r in zip(lengths, ranks)]) if len(scores) else np.zeros(0, np.int64)
    k = steps.shape[0]
    flat = np.concatenate(scores) if len(scores) else np.zeros((0, k))
    local = np.empty((first[-1], k), np.float32)
    local[places] = np.exp(flat - flat.max(axis=1, keepdims=True))
    local += 1e-30
    move = np.exp(steps - steps.max()).astype(np.float32)
    forward = np.empty_like(local)
    for t in range(longest):
        here = local[first[t]:first[t + 1]]
        if t:
            here = here * (forward[first[t - 1]:first[t - 1] + active[t]] @ move)
        forward[first[t]:first[t + 1]] = here / here.sum(axis=1, keepdims=True)
    expected = np.zeros((k, k))
    after = None
    for t in range(longest - 1, -1, -1):
        here = forward[first[t]:first[t + 1]]
        if after is not None:
            n = active[t + 1]
            ahead = local[first[t + 1]:first[t + 2]] * after
            back = ahead @ move.T
            scale = (here[:n] * back).sum(axis=1, keepdims=True)
            expected += move * ((here[:n] / scale).T @ ahead)
            after = np.ones_like(here)
            after[:n] = back / back.sum(axis=1, keepdims=True)
        else:
            after = np.ones_like(here)
        both = here * after
        local_t = both / both.sum(axis=1, keepdims=True)
        forward[first[t]:first[t + 1]] = local_t
    joined = forward[places]
    return np.split(joined, np.cumsum(lengths)[:-1]) if len(scores) else [], expected


def fit_model(texts: list[str], labels: list[str], rounds: int = 5, rate: float = 0.1, seed: int = 11) -> LanguageModel:
    """Model from texts in one language each. Pairs of texts are read as one, which shows the model changes of language."""
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)))
    spent, spent_steps = np.full_like(model.features, 1e-2), np.full((k, k), 1e-2)
    described = [(*word_features(" ".join(words[i:i + PIECE_WORDS])), languages.index(label))
                 for text, label in zip(texts, labels) for words in [_WORD.findall(text.lower())]
                 for i in range(0, len(words), PIECE_WORDS)]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(described))
        for start in range(0, len(order), 100):
            pairs = [[described[i] for i in order[start + a:start + a + 2]] for a in range(0, min(100, len(order) - start), 2)]
            scores = [np.concatenate([np.add.reduceat(model.features[n], s, axis=0) for n, s, _ in p]) for p in pairs]
            gold = [np.concatenate([np.full(len(s), label) for _, s, label in p]) for p in pairs]
            found, expected = label_probabilities(scores, model.steps)
            seen = np.zeros((k, k))
            for g in gold:
                np.add.at(seen, (g[:-1], g[1:]), 1)
            words = sum(map(len, gold))
            miss = np.concatenate([np.eye(k, dtype=np.float32)[g] - p for g, p in zip(gold, found)]) / words
            numbers = np.concatenate([n for p in pairs for n, _, _ in p])
            sizes = np.concatenate([np.diff(np.append(s, len(n))) for p in pairs for n, s, _ in p])
            spread = np.repeat(miss, sizes, axis=0)
            change = np.stack([np.bincount(numbers, spread[:, j], 1 << BITS) for j in range(k)], axis=1)
            spent += change ** 2 * 1e4
            model.features += (rate * change * 1e2 / np.sqrt(spent)).astype(np.float32)
            change = (seen - expected) / words
            spent_steps += change ** 2 * 1e4
            model.steps += rate * change * 1e2 / np.sqrt(spent_steps)
    return model


def learn_languages(docs: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Model from ``(doc_id, text, lang)``: of each language, the ``examples`` texts with the lowest hashes of their ids.

    Rows without a language, a text or an id are left out.
    """
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= examples)
    rows = usable.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]) \
        .select(F.col("doc_id").cast("string").alias("id"), "lang", "text").collect()
    rows = sorted(rows, key=lambda r: (r["id"], r["lang"], r["text"]))
    return fit_model([r["text"] for r in rows], [r["lang"] for r in rows])


def label_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred``, its main language, and ``score``, the share of its words in that language.

    A text without any letter, or NULL, is in language ``und`` with score 0, and so is every text if the model has learned no
    language. Columns with one of the two names are replaced. Repeated rows are labelled alike, and an empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.when(F.col(f"`{text}`").rlike(r"\p{L}"), F.col(f"`{text}`"))
    rows = docs.select(*kept, readable.alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.languages, UNKNOWN]
        known: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)), np.float32)
        for batch in batches:
            if len(known) > KNOWN_WORDS:
                known, table = {}, table[:0]
            texts = []
            for value in batch.column(batch.num_columns - 1):
                words = _WORD.findall((value.as_py() or "").lower())
                texts.append(np.fromiter([known.setdefault(w, len(known)) for w in words], np.int32, len(words)))
            new = list(itertools.islice(known, len(table), None))
            table = np.concatenate([table, model.word_scores(" ".join(new))])
            # texts of like length go together, as every step waits for the longest
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            best, share = np.full(len(texts), -1), np.zeros(len(texts))
            while order:
                n = max(1, int(np.searchsorted(np.cumsum([len(texts[i]) for i in order]), GROUP_WORDS)))
                group, order = [i for i in order[:n] if len(texts[i])], order[n:]
                for i, found in zip(group, label_probabilities([table[texts[i]] for i in group], model.steps)[0]):
                    shares = found.mean(axis=0)
                    best[i], share[i] = shares.argmax(), min(1.0, shares.max())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([names[b] for b in best], pa.string()), pa.array(share, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("_text").select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(judge, schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document in ``root/documents``, learned from the ``lang`` of those not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return label_texts(docs.drop("lang"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

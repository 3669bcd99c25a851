"""Token counts of whole texts, by merging the symbols of many words at once.

A byte-pair encoder joins, again and again, the neighbouring symbols of a word whose pair has the lowest rank. Here the
distinct words of a batch lie end to end in one array, and every step does this in all of them together: each word's
lowest rank is found, and all its pairs with that rank are joined. A word is finished when no pair of it has a rank.
Counting needs neither ids nor texts back: the symbols that are left are the tokens.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unfurl.llm.bpe import TOKENIZER, split_words
from unfurl.sources.tables import read_table

KNOWN_WORDS = 1_000_000  # words whose counts a task remembers, about; then it starts afresh
BATCH_WORDS = 4_000_000  # words of texts that are counted together
MERGED_WORDS = 20_000  # distinct words that lie in one array
CONTEXT_TOKENS = 2048
_NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """The merge table of a byte-pair encoder, as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str = "") -> None:
        """``suffix`` marks the last symbol of a word in the vocabulary."""
        self.width = max(vocab.values()) + 1
        singles = {s: i for s, i in vocab.items() if len(s.removesuffix(suffix)) == 1}
        self.inner, self.last = (np.full(1 + max(ord(s[0]) for s in singles), -1, np.int64) for _ in "il")
        for symbol, i in singles.items():
            if symbol[1:] == suffix:
                self.last[ord(symbol[0])] = i
            if len(symbol) == 1:
                self.inner[ord(symbol)] = i
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges] or [-1], np.int64)
        self.joined = np.array([vocab[a + b] for a, b in merges] or [-1], np.int64)
        self.order = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.order[at], _NO_RANK)

    def count(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each word, none of which may be empty."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        if not len(words):
            return counts
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(counts) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.last[codes[ends]]
        ranks = np.full(len(symbols), _NO_RANK, np.int32)  # of each symbol with the next one of its word
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[ends] = _NO_RANK
        which, sizes = np.arange(len(words)), counts.copy()
        while True:
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            going = lowest < _NO_RANK
            if not going.all():
                counts[which[~going]] = sizes[~going]
                if not going.any():
                    return counts
                here = np.repeat(going, sizes)
                symbols, ranks = symbols[here], ranks[here]
                which, sizes, lowest = which[going], sizes[going], lowest[going]
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # of pairs that overlap (a a a), the first, third ... are joined
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, at, side="right")
            symbols[at] = self.joined[ranks[at]]
            final = np.zeros(len(symbols), bool)
            final[ends - 1] = True
            final[at] = final[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            place = np.cumsum(kept) - 1
            symbols, ranks, final = symbols[kept], ranks[kept], final[kept]
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            touched = np.zeros(len(symbols), bool)
            touched[place[at]] = touched[np.maximum(place[at] - 1, 0)] = True
            ranks[touched] = _NO_RANK
            changed = np.flatnonzero(touched & ~final)
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])


def _places() -> dict[str, int]:
    """A dictionary that numbers words in the order in which they are first asked for."""
    return defaultdict(itertools.count().__next__)


def word_counter(definition: str) -> Callable[[list[str]], np.ndarray]:
    """Function from words without white space to their numbers of tokens.

    ``definition`` is the JSON text of a tokenizer that drops white space. Its own rules clean and split the words;
    the strings of special tokens count as one token wherever they stand.
    """
    raw = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    if [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
        raise ValueError("the tokenizer keeps white space, so words can't be counted one by one")
    model = raw["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merger = PairMerger(model["vocab"], merges, model.get("end_of_word_suffix") or "")
    special = re.compile("|".join(re.escape(t["content"]) for t in raw["added_tokens"]) or r"(?!)")

    def count(words: list[str]) -> np.ndarray:
        counts = np.zeros(len(words), np.int64)
        owners, parts = [], []
        for i, word in enumerate(words):
            pieces = special.split(word) if "<" in word or special.search(word) else [word]
            counts[i] = len(pieces) - 1
            for piece in pieces:
                if piece:
                    owners.append(i)
                    parts.append(piece)
        if not parts:
            return counts
        text = " ".join(parts)
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        found = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        starts = np.fromiter((start for _, (start, _) in found), np.int64, len(found))
        of = np.array(owners)[np.searchsorted(spaces, starts)]
        np.add.at(counts, of, merger.count([p for p, _ in found]))
        return counts
    return count


def token_counts(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text, as the tokenizers library gives it without added special tokens.

    For tokenizers that drop white space, as the one in ``word_bpe_49k.json`` does; others raise a ValueError. NULL and
    texts without anything else than white space have 0. Only this column goes to Python, whatever else the table holds, and repeated rows count
    alike. A task remembers the words it has seen, so each is merged once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = word_counter(definition)
        places, known = _places(), np.zeros(0, np.int64)
        for texts in batches:
            totals, waiting, n = [], [], 0
            for i, text in enumerate(texts, 1):
                words = split_words(text.as_py() or "")
                waiting.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
                n += len(words)
                if n >= BATCH_WORDS or i == len(texts):
                    new = list(itertools.islice(places, len(known), None))
                    known = np.concatenate([known, *(count(new[j:j + MERGED_WORDS]) for j in range(0, len(new), MERGED_WORDS))])
                    totals += [int(known[w].sum()) for w in waiting]
                    waiting, n = [], 0
                    if len(places) > KNOWN_WORDS:
                        places, known = _places(), known[:0]
            yield pa.array(totals, pa.int64())

    return counted(F.col(text) if isinstance(text, str) else text)


def counted_documents_from_tables(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                                  limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document in ``root/documents``, and whether it has more tokens than ``limit``.

    The folder with the tokenizer's file comes from the environment variable ``TOKENIZER_DIR`` unless it is given.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = read_table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_counts("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-pair encoding of whole corpora through a table of distinct words.

A tokenizer that drops white space and never merges across it gives a word the same ids wherever it stands. So the
texts are split first; each block of texts keeps its distinct words in a list and every text as places in that list. The words
of all blocks meet by hash, each distinct word is encoded once, and its ids go back to the places where it stood.
Only word lists are shuffled for that, not texts. Decoding looks the ids up in the table of pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unfurl.sources.tables import read_table

BLOCK_CHARS = 20_000_000  # text in a block, about; a new task begins a new one
CHUNK_TEXTS = 500  # texts that are packed together
WORD_BUCKETS = 512
TOKENIZER = "word_bpe_49k.json"

# What tokenizers take for white space. str.split() also splits at four separator characters.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def split_words(text: str) -> list[str]:
    """The runs of other characters than white space."""
    return [w for w in _SPACES.split(text) if w] if _SEPARATORS.search(text) else text.split()


def word_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Function from words to their ids, four bytes each.

    Words go to the tokenizer many at a time, with one of its special tokens between them, which costs half as much as
    one by one.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    raw = json.loads(definition)
    tokenizer = Tokenizer.from_str(json.dumps(raw | {"truncation": None, "padding": None}))
    between = raw["added_tokens"][0]
    special = re.compile("|".join(re.escape(t["content"]) for t in raw["added_tokens"]))

    def encode(words: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for start in range(0, len(words), 200):
            some = words[start:start + 200]
            if special.search(" ".join(some)):
                found += [array("I", tokenizer.encode(w, add_special_tokens=False).ids).tobytes() for w in some]
                continue
            ids = np.array(tokenizer.encode_batch_fast([f" {between['content']} ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = [*np.flatnonzero(ids == between["id"]).tolist(), len(ids)]
            data, at = ids.tobytes(), 0
            for end in ends:
                found.append(data[4 * at:4 * end])
                at = end + 1
        return found
    return encode


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers below 2**32, byte planes apart; the count comes first."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], 4 * n, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, n).T.copy().view("<u4").ravel()


def _blocks(block_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: texts as places in their block's word list, and the list itself by bucket."""
    number, chars = TaskContext.get().partitionId() << 24, 0
    places = _Places()
    names = ["block", "bucket", "words", "places", "lengths", "rows"]

    def word_rows(kind: pa.DataType) -> pa.RecordBatch:
        buckets: dict[int, tuple[list[str], list[int]]] = {}
        for word, place in places.items():
            words, at = buckets.setdefault(zlib.crc32(word.encode()) % WORD_BUCKETS, ([], []))
            words.append(word)
            at.append(place)
        n = len(buckets)
        return pa.RecordBatch.from_arrays([
            pa.array([number] * n, pa.int64()), pa.array(list(buckets), pa.int32()),
            pa.array([zlib.compress(" ".join(w).encode(), 1) for w, _ in buckets.values()], pa.binary()),
            pa.array([_pack(np.array(at)) for _, at in buckets.values()], pa.binary()),
            pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(kind))], names=names)

    kind = None
    for batch in batches:
        rows, texts = batch.columns
        kind, done, found = rows.type, 0, []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            words = split_words(text)
            found.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
            chars += len(text)
            if len(found) == CHUNK_TEXTS or chars >= block_chars or i + 1 == len(batch):
                chunk = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), rows.slice(done, len(found)))
                lengths = np.fromiter(map(len, found), np.uint32, len(found))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()),
                    pa.array([_pack(np.concatenate(found))], pa.binary()), pa.array([_pack(lengths)], pa.binary()), chunk], names=names)
                done, found = i + 1, []
            if chars >= block_chars:
                yield word_rows(kind)
                places.clear()
                number, chars = number + 1, 0
    if places:
        yield word_rows(kind)


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that hold word lists."""
    for batch in batches:
        yield batch.filter(batch.column("bucket").is_valid()).select(["block", "bucket", "words", "places"])


def _encode_words(definition: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the listed words. All lists with a word come to one task, which encodes it at the first."""
    encode = word_encoder(definition)
    known: dict[str, bytes] = {}
    for batch in batches:
        ids, lengths = [], []
        for words in batch.column("words").to_pylist():
            words = zlib.decompress(words).decode().split(" ")
            new = [w for w in words if w not in known]
            known.update(zip(new, encode(new)))
            found = [known[w] for w in words]
            ids.append(_pack(np.frombuffer(b"".join(found), np.uint32)))
            lengths.append(_pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("places"), pa.array(ids, pa.binary()),
                                          pa.array(lengths, pa.binary())], names=["block", "places", "ids", "lengths"])


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... (lengths[0] of them), starts[1], ..."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _put_back(texts: pa.Table, encoded: pa.Table) -> pa.Table:
    """Ids of the texts of one block, given those of its words."""
    parts = [[_unpack(x) for x in encoded.column(name).to_pylist()] for name in ("places", "ids", "lengths")]
    place, flat, size = (np.concatenate(p) if p else np.zeros(0, np.uint32) for p in parts)
    size, order = size.astype(np.int64), np.argsort(place)
    start, size = (np.cumsum(size) - size)[order], size[order]
    flat = flat.astype(np.int32)
    done = []
    for batch in texts.filter(pc.is_null(texts.column("bucket"))).select(["places", "lengths", "rows"]).to_batches():
        for i, (own, lengths) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1)))):
            own = _unpack(own)
            ends = np.concatenate([[0], np.cumsum(size[own])])[np.concatenate([[0], np.cumsum(_unpack(lengths), dtype=np.int64)])]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[_ragged(start[own], size[own])]))
            done.append(pa.RecordBatch.from_arrays([batch.column(2).slice(i, 1).flatten(), ids], names=["row", "ids"]))
    return pa.Table.from_batches(done, None if done else pa.schema([("row", texts.schema.field("rows").type.value_type), ("ids", pa.list_(pa.int32()))]))


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Replace ``text`` by ``ids``: the token ids of the whole text, without added special tokens.

    The result equals that of the tokenizers library for tokenizers that drop white space and treat what stands between
    alike everywhere, as the one in ``word_bpe_49k.json`` does. NULL counts as an empty text and gives an empty list. Every row is kept, repeated rows
    too; an existing column named ``ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, ids)]
    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small lists still take long to encode
    blocks = rows.mapInArrow(partial(_blocks, block_chars), f"block long, bucket int, words binary, places binary, "
                             f"lengths binary, rows array<{kind}>").repartition(tasks, "block")
    # both uses of the blocks take all their columns, so that they share one exchange
    encoded = blocks.mapInArrow(_word_lists, "block long, bucket int, words binary, places binary").repartition(tasks, "bucket") \
        .mapInArrow(partial(_encode_words, definition), "block long, places binary, ids binary, lengths binary")
    together = blocks.groupBy("block").cogroup(encoded.groupBy("block"))
    return together.applyInArrow(lambda texts, words: _put_back(texts, words), f"row {kind}, ids array<int>") \
        .select("row.*", F.col("ids").alias(ids)).drop("_")


def _pieces(definition: str) -> list[str]:
    raw = json.loads(definition)
    by_id = {i: piece for piece, i in raw["model"]["vocab"].items()} | {t["id"]: t["content"] for t in raw["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def join_pieces(encoded: DataFrame, ids: str, tables: dict[str, list[str]]) -> DataFrame:
    """Add one text column per table: the entries that ``ids`` name, with spaces between; NULL for NULL.

    Every task joins the ids with the whole table, so its size must be fixed, as that of a vocabulary is.
    """
    rows = encoded.drop(*tables)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [pa.array(t, pa.large_string()) for t in tables.values()]
        space = pa.scalar(" ", pa.large_string())
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                lists = part.column(part.num_columns - 1)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ends, flat = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64()), lists.flatten()
                joined = [pc.binary_join(pa.LargeListArray.from_arrays(ends, e.take(flat)), space) for e in entries]
                texts = [pc.if_else(lists.is_valid(), j, None).cast(pa.string()) for j in joined]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *texts], names=[*part.schema.names[:-1], *tables])

    schema = rows.select("*", *[F.lit("").cast("string").alias(name) for name in tables]).schema
    return rows.withColumn("_ids", F.col(f"`{ids}`")).mapInArrow(look_up, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the pieces that ``ids`` name, with spaces between, special tokens included; NULL for NULL."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return join_pieces(encoded, ids, {text: _pieces(f.read())})


def encoded_documents_from_tables(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text of every document in ``root/documents``.

    The folder with the tokenizer's file comes from the environment variable ``TOKENIZER_DIR`` unless it is given.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path)
    with open(path, encoding="utf-8") as f:
        pieces = _pieces(f.read())
    texts = join_pieces(encoded, "ids", {"decoded": pieces, "numbers": [str(i) for i in range(len(pieces))]})
    return texts.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("numbers", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

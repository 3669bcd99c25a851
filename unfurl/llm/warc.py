"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, and equal payloads are stored once: later records
revisit the first. The index lists every capture under its reversed host (``com,example,www)/path``), so that a site's
captures are neighbours. The sorted lines lie in compressed blocks; a sparse directory holds each block's first key. To
find a page, the directory leads to one block, a binary search in it to the record's place, and only those bytes of the
archive are read.
"""

from __future__ import annotations

import bisect
import gzip
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators.lineage import checkpoint_dir
from unfurl.sources.tables import read_table

LEAST_SHARED = 100  # bytes; smaller payloads are always stored
BLOCK_LINES = 1000
RECORDS_PER_FILE = 5000
_PAGE = "urn:page:"
_CAPTURES = ("url_key string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
             "refers_to long, file string, offset long, length long")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then the rest; the scheme and the case are ignored."""
    rest = url.lower().partition("://")[2] or url.lower()
    host = rest
    for end in "/?#":
        host = host.partition(end)[0]
    return ",".join(reversed(host.split("."))) + ")" + rest[len(host):]


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One gzip member with a response, or with a revisit when an earlier page ``first`` holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
              f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        fields += [f"WARC-Refers-To: <{_PAGE}{first}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    member = gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)
    # the writer ends each row with a zero byte: the last one of a member, or else that of an empty member behind it
    return member[:-1] if member[-1] == 0 else member + gzip.compress(b"", mtime=0)[:-1]


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for every page into WARC files under the new folder ``path``.

    A NULL page is an empty payload. Among equal payloads of at least ``LEAST_SHARED`` bytes the page with the smallest
    id keeps the payload and the others refer to it. Of rows that repeat this id, all keep it.
    """
    stored = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                          F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = stored.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    linked = stored.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 200).columns))
                yield pa.RecordBatch.from_arrays([pa.array([_record(*row) for row in rows], pa.binary())], names=["record"])

    linked.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value")) \
        .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member."""
    at = 0
    while at < len(data):
        member, parts, to = zlib.decompressobj(31), [], at
        while not member.eof:
            if to >= len(data):
                raise ValueError(f"archive ends inside the record at {at}")
            parts.append(member.decompress(data[to:to + 8192]))
            to = min(to + 8192, len(data))
        to -= len(member.unused_data)
        yield at, to - at, b"".join(parts)
        at = to


def parse_record(content: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields of a record, its payload (empty in a revisit), and the size of the full payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return fields, payload, size


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with its place there."""
    def number(field: str | None) -> int | None:
        return int(field[len(_PAGE) + 1:-1]) if field and field != f"<{_PAGE}>" else None

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CAPTURES.split(", ")]
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for offset, length, content in _members(memoryview(data.as_buffer())):
                    if not content:
                        continue
                    fields, _, size = parse_record(content)
                    url = fields.get("WARC-Target-URI")
                    rows.append((url_key(url or ""), number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], size,
                                 fields["WARC-Payload-Digest"].removeprefix("sha256:"), number(fields.get("WARC-Refers-To")),
                                 file, offset, length))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=batch_schema)

    texts = {"url_key", "url", "record_type", "payload_digest", "file"}
    batch_schema = pa.schema([(c.split()[0], pa.string() if c.split()[0] in texts else pa.int64()) for c in _CAPTURES.split(", ")])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(captures, _CAPTURES)


class CaptureIndex:
    """The two-level index of the archives in one folder, kept in the tables ``blocks`` and ``directory`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def build(cls, captures: DataFrame, path: str) -> CaptureIndex:
        """Write the index of ``captures`` into the new folder ``path``."""
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines: list[dict] = []

            def packed(some: list[dict]) -> pa.RecordBatch:
                text = "\n".join(json.dumps(line) for line in some)
                return pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid5(uuid.NAMESPACE_URL, text).hex]), pa.array([some[0]["url_key"]]),
                     pa.array([gzip.compress(text.encode(), 3, mtime=0)])], names=["block", "first_key", "lines"])

            for batch in batches:
                lines += batch.to_pylist()
                while len(lines) >= BLOCK_LINES:
                    yield packed(lines[:BLOCK_LINES])
                    lines = lines[BLOCK_LINES:]
            if lines:
                yield packed(lines)

        order = [F.col("url_key"), F.col("page_id"), F.col("file"), F.col("offset")]
        captures.repartitionByRange(*order).sortWithinPartitions(*order) \
            .mapInArrow(blocks, "block string, first_key string, lines binary").write.parquet(f"{path}/blocks")
        index = cls(captures.sparkSession, path)
        index.blocks().select("first_key", "block").write.parquet(f"{path}/directory")
        return index

    def blocks(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/blocks")

    def captures(self) -> DataFrame:
        """Every line of the index."""
        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column(0).to_pylist():
                    yield pa.RecordBatch.from_pylist([json.loads(x) for x in gzip.decompress(packed).split(b"\n")], schema=schema)

        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64())
                            for n, t in (c.split() for c in _CAPTURES.split(", "))])
        return self.blocks().select("lines").mapInArrow(lines, _CAPTURES)

    def find(self, url: str) -> list[dict]:
        """The captures of one URL. Those of a very frequent URL may fill several blocks."""
        key = url_key(url)
        directory = self.spark.read.parquet(f"{self.path}/directory")
        before = directory.where(F.col("first_key") < key).agg(F.max("first_key")).first()[0]
        inside = F.col("first_key") == key if before is None else F.col("first_key").between(before, key)
        found = []
        for row in self.blocks().where(inside).select("lines").toLocalIterator():
            lines = [json.loads(x) for x in gzip.decompress(row["lines"]).split(b"\n")]
            at = bisect.bisect_left(lines, key, key=lambda x: x["url_key"])
            while at < len(lines) and lines[at]["url_key"] == key:
                found.append(lines[at])
                at += 1
        return found

    def payload(self, capture: dict) -> bytes:
        """The stored page of a capture; for a revisit, look up the page it refers to. Reads only the record's bytes."""
        jvm = self.spark.sparkContext._jvm
        file = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(file)
        try:
            stream.seek(capture["offset"])
            return parse_record(gzip.decompress(bytes(stream.readNBytes(capture["length"]))))[1]
        finally:
            stream.close()


def archived_pages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in ``root/pages``, index the archives, and return what the index says of each page.

    The archives and the index stay in a new folder below the session's checkpoint folder.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, root, "pages"), f"{path}/warc")
    index = CaptureIndex.build(read_captures(spark, f"{path}/warc"), f"{path}/index")
    return index.captures().select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "offset", "length")

"""URL rules held in cascades of Bloom filters.

A list of blocked or allowed places (a host with everything below it, and a path prefix) can hold millions of
entries. A Bloom filter keeps such a list in a few bits per entry but sometimes claims a key that is not listed. Here
the keys that can be asked for are known: they come from the corpus. So each further filter holds the keys that the
filter before it gets wrong, until none is left. Within that corpus the answers are exact, and judging a URL needs no
join with the list: only the bits, whose number follows the list and not the corpus, go to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators.lineage import materialize
from unfurl.sources.tables import read_table

ERROR_RATE = 0.02  # share of unlisted keys that one filter claims; lower rates mean larger and fewer filters

# Places whose pages are blocked or allowed.
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, each with the path's prefixes of the lengths given."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                        lambda p: p.isNotNull())
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))))


class BloomCascade:
    """Exact membership of ``listed`` keys among the keys of a universe.

    ``levels`` holds one ``(words, hashes)`` pair per filter: 64-bit words and the number of hash functions.
    """

    def __init__(self, levels: list[tuple[list[int], int]]):
        self.levels = levels

    @staticmethod
    def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
        """Bit positions of a key at one level (double hashing, with its own seed per level)."""
        first, second = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
        return [F.pmod(F.pmod(first, F.lit(bits)) + i * F.pmod(second, F.lit(bits)), F.lit(bits)) for i in range(hashes)]

    def _claimed(self, key: Column, level: int) -> Column:
        words, hashes = self.levels[level]
        table = F.lit(words).cast("array<bigint>")
        tests = [F.getbit(F.get(table, F.floor(p / 64).cast("int")), p % 64) == 1
                 for p in self._places(key, level, 64 * len(words), hashes)]
        return reduce(Column.__and__, tests)

    def contains(self, key: Column) -> Column:
        """True for listed keys. The first filter that does not claim the key settles it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._claimed(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, error_rate: float = ERROR_RATE) -> BloomCascade:
        """Cascade for the keys of ``listed`` (one string column) among those of ``universe`` (likewise).

        NULL keys and repeated keys count for nothing. An empty list gives a cascade that holds no key.
        """
        named = [df.select(F.col(f"`{df.columns[0]}`").alias("key")).where("key IS NOT NULL").distinct() for df in (listed, universe)]
        inside = materialize(named[0])
        outside = materialize(named[1].join(inside, "key", "left_anti"))
        cascade, members, others = cls([]), inside, outside
        while (count := members.count()) or not cascade.levels:
            hashes = max(1, round(-math.log2(error_rate)))
            words = max(1, math.ceil(count * hashes / math.log(2) / 64))
            level = len(cascade.levels)
            places = members.select(F.explode(F.array(*cls._places(F.col("key"), level, 64 * words, hashes))).alias("p"))
            filled = places.groupBy(F.floor(F.col("p") / 64).alias("word")) \
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int"))).alias("bits")).collect()
            table = [0] * words
            for row in filled:
                table[row["word"]] = row["bits"]
            cascade.levels.append((table, hashes))
            # the next filter holds what this one claims wrongly; what it holds is tested against this one's members
            members, others = materialize(others.where(cascade._claimed(F.col("key"), level))), members
        return cascade


def judge_urls(pages: DataFrame, url: str, blocked: DataFrame, allowed: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to pages.

    ``blocked`` and ``allowed`` hold one string column of rules written ``host/path-prefix``. A rule fits its host and
    all subdomains when the path starts with the rule's (a rule without a slash fits every path); the longest rule that fits decides, ``allow`` where both lists
    hold it, and without one the verdict is ``default``. Columns of ``pages`` with one of the four names are replaced.
    """
    rules = blocked.select(F.col(blocked.columns[0]).alias("key")).union(allowed.select(F.col(allowed.columns[0]).alias("key")))
    slash = F.instr("key", "/")
    lengths = [r["n"] for r in rules.where("key IS NOT NULL").select(
        F.when(slash > 0, F.length("key") - slash + 1).otherwise(0).alias("n")).distinct().collect()]
    host, path = host_and_path(F.col(url))
    split = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                         host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = split.select(F.explode(keys).alias("key"))
    block, allow = BloomCascade.build(blocked, universe), BloomCascade.build(allowed, universe)
    fits = F.filter(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("length"), allow.contains(k).alias("allowed"), block.contains(k).alias("blocked"), k.alias("rule"))),
        lambda f: f["allowed"] | f["blocked"])
    longest = split.withColumn("_best", F.array_max(fits))
    return longest.select(
        *[F.col(f"`{c}`") for c in split.columns], F.col("_best.rule").alias("rule"),
        F.when(F.col("_best").isNull(), F.lit(default)).when(F.col("_best.allowed"), F.lit("allow")).otherwise(F.lit("block"))
        .alias("verdict"))


def judged_pages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page in ``root/pages``."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    listed = [spark.createDataFrame([(r,) for r in rules], "rule string") for rules in (BLOCKED, ALLOWED)]
    return judge_urls(pages, "url", *listed)

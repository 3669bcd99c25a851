"""Token counts, ranked search and conversation repair against plain versions."""

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from unfurl.llm import conversation_repair, lexical_search, token_counts
from unfurl.llm.bpe import TOKENIZER


@pytest.fixture
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_token_counts_equal_the_tokenizers(spark, odd, documents, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(5)
    # made up for the test: words of odd characters, repeated letters, special strings inside words, one very long word
    words = ["".join(draw.choice("abcdeİÉßΣ'1<|>-é日本́") for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    words += ["a" * n for n in range(1, 40)] + ["x<|endoftext|>y<|startoftext|>", "ab" * 30_000, "word " * 100_000]
    made_up = spark.createDataFrame([(w,) for w in words], "text string")
    for docs in (odd, documents, made_up, odd.limit(0)):
        rows = docs.select("text", token_counts.token_counts("text", tokenizer_file).alias("n")).collect()
        assert len(rows) == docs.count()
        assert all(r["n"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows)


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.word_counter(f.read())


def plain_search(docs, queries, best):
    """Every document scored for every query."""
    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    counted = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms(text))
    found = []
    for item, words in wanted.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // length if c else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if t in c)
            if score:
                scores.append((-score, i is not None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=repr)


def test_search_finds_the_best_of_all_documents(spark, odd, documents, data_root, monkeypatch):
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    odd_items = [(1, "The cat and the DOG"), (1, "garden"), (2, None), (3, "..."), (None, "again 日本語"), (4, "unknown words only xyzzy")]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)  # several runs over the documents
    for docs, queries in ((odd, odd_items), (documents, items), (documents.unionAll(documents), items[:5])):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        frame = spark.createDataFrame(queries, "item_id long, text string")
        found = lexical_search.search_documents(docs, frame, best=7).collect()
        assert sorted(map(tuple, found), key=repr) == plain_search(rows, queries, 7)
    frame = spark.createDataFrame(odd_items, "item_id long, text string")
    assert lexical_search.search_documents(odd.limit(0), frame).count() == 0
    assert lexical_search.search_documents(odd, frame.limit(0)).count() == 0


def cheapest_edits(rows):
    """Cheapest, then alphabetically first edits that give an optional s and pairs of u and a, by search over all of them."""
    needed, after = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, lines
        new = needed[last]
        if i < len(rows):
            role, text, fault = rows[i]
            cut = fault == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, new, (*lines, f"{after[new]}:{text}")))
        heapq.heappush(heap, (cost + 2, audit + "I", i, new, (*lines, f"{after[new]}:")))


def plain_repair(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {r[0] for r in rows} - {None}
    seen, judged = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        judged.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    faults = Counter(fault for *_, fault in judged)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, lines = cheapest_edits(judged)
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "blank": faults["blank"], "duplicate": faults["duplicate"],
            "truncated": faults["truncated"], "illegal": illegal, "cost": cost, "audit": audit,
            "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(), "lines": list(lines)}


@pytest.mark.parametrize("chunk_messages", [1, 4, 10_000])
def test_repair_is_the_cheapest(spark, chunk_messages):
    draw = random.Random(3)
    # chat turns that are made up for the test
    texts = ["Yes.", "No", "Why?", "", " \t", None, "I see.", "Go on", "Fine! ", "Ünïcode…", "a much longer answer that ends well."]
    rows = [(conv, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]),
             draw.choice(texts) if draw.random() < 0.5 else f"Answer {draw.randrange(1000)}.", "mine")
            for conv in range(60) for _ in range(draw.choice([1, 2, 5, 20]))]
    rows += [(None, i, "user" if i % 2 else "assistant", f"Turn {i}.", "mine") for i in range(70)] + [(61, 3, "user", "Same.", "mine")] * 50
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk string")
    repaired = conversation_repair.repair_conversations(frame, chunk_messages=chunk_messages)
    audits = {r["conv_id"]: r.asDict() for r in repaired.audits().collect()}
    checksums = {r["conv_id"]: r["sha256"] for r in repaired.checksums().collect()}
    messages = defaultdict(list)
    for r in repaired.messages().orderBy("place").collect():
        messages[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    by_conv = defaultdict(list)
    for conv, *message, _ in rows:
        by_conv[conv].append(message)
    assert audits.keys() == checksums.keys() == by_conv.keys()
    for conv, some in by_conv.items():
        assert audits[conv] | {"sha256": checksums[conv], "lines": messages[conv]} == plain_repair(some) | {"conv_id": conv}


def test_repair_of_nothing(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = conversation_repair.repair_conversations(nothing)
    assert repaired.audits().count() == repaired.checksums().count() == repaired.messages().count() == 0

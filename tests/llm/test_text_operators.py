"""Rules, mixing, sharding and near duplicates against plain Python versions."""

import collections
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from unfurl.llm import mixing, near_duplicates, quality_rules, sharding, shingles

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


def measures(text):
    text, words = text or "", words_of(text)
    lines = [x for x in text.split("\n") if words_of(x)]
    windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(odd, documents):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for docs in (odd, documents):
        for r in quality_rules.judge_texts(docs).collect():
            assert tuple(r[n] for n in names) == measures(r["text"])
            assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_rules_keep_clean_texts_and_name_what_fails(odd):
    verdicts = {r["doc_id"]: r for r in quality_rules.judge_texts(odd).collect()}
    assert verdicts[1]["kept"] and verdicts[8]["kept"]
    assert "repeats_itself" in verdicts[9]["failed_rules"]
    assert "too_few_words" in verdicts[3]["failed_rules"]


def test_mix_meets_targets(spark, data_root, odd):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for docs in (odd, documents):
        rows = mixing.mix_documents(docs.withColumn("size", mixing.word_count(docs["text"]))).collect()
        assert len(rows) == docs.count()
        sources = collections.defaultdict(list)
        for r in rows:
            assert 0 <= r["copies"] <= 3
            sources[r["source"]].append(r)
        total = sum(r["size"] for r in rows)
        assert sum(s[0]["target"] for s in sources.values()) == pytest.approx(total)
        if docs is documents:
            for s in sources.values():
                assert sum(r["size"] * r["copies"] for r in s) == pytest.approx(s[0]["target"], rel=0.02)


def test_mix_of_an_empty_table(odd):
    assert mixing.mix_documents(odd.limit(0).withColumn("size", mixing.word_count(odd["text"]))).count() == 0


def test_hypergeometric_draws_have_the_right_moments():
    rng = np.random.default_rng(0)
    drawn = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert np.mean(drawn) == pytest.approx(6, abs=0.06)
    assert np.var(drawn) == pytest.approx(20 * .3 * .7 * 80 / 99, rel=0.05)
    assert abs(sharding.draw_hypergeometric(rng, 10**12, 10**12, 10**6) - 500_000) < 5000


def test_shards_are_exact_and_lose_no_row(odd, spark):
    for rows, shards in ((odd, 4), (spark.range(1000).repartition(7), 3), (odd.limit(0), 4)):
        dealt = sharding.shuffle_to_shards(rows, shards, block_rows=50).collect()
        assert sorted(repr(tuple(r)[:-2]) for r in dealt) == sorted(repr(tuple(r)) for r in rows.collect())
        slots = collections.defaultdict(list)
        for r in dealt:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[i]) for i in range(shards)]
        assert max(sizes) - min(sizes) <= 1


def test_shards_hold_the_texts(spark, data_root, monkeypatch):
    shuffle = sharding.shuffle_to_shards
    monkeypatch.setattr(sharding, "shuffle_to_shards", lambda docs: shuffle(docs).withColumn("text", F.concat("text", F.lit("!"))))
    root = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: (r["text"] + "!").encode() for r in spark.read.parquet(f"{root}/documents.parquet").collect() if r["text"]}
    found = {r["doc_id"]: r for r in sharding.sharded_documents_from_tables(spark, root).collect()}
    assert texts and all((found[i]["size"], found[i]["text_crc32"]) == (len(t) + 1, zlib.crc32(t)) for i, t in texts.items())


def shingle_sets(texts, width):
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        n = min(width, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    return sets


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_near_duplicate_groups_match_all_pairs(odd, documents, percent, width):
    for docs in (odd, documents):
        rows = near_duplicates.near_duplicate_groups(docs.withColumn("whole", docs["text"]), percent=percent, width=width, tile_shingles=20_000, tile_sets=5).collect()
        sets = shingle_sets([r["whole"] for r in rows], width)
        assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
        label = list(range(len(rows)))
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    old, new = label[i], label[j]
                    label = [new if x == old else x for x in label]
        pairs = {(r["group"], c) for r, c, s in zip(rows, label, sets) if s}
        assert len(pairs) == len({g for g, _ in pairs}) == len({c for _, c in pairs})
        assert all(r["group"] is None for r, s in zip(rows, sets) if not s)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 10, 50, 400):
        for _ in range(30):
            base = rng.integers(1, 2**63, size, dtype=np.uint64)
            changed = int(size * 0.1 / 1.9)
            other = np.unique(np.concatenate([base[changed:], rng.integers(1, 2**63, changed, dtype=np.uint64)]))
            assert set(near_duplicates.signatures(np.unique(base), 90)) & set(near_duplicates.signatures(other, 90))


def test_sketches_never_differ_more_than_sets():
    rng = np.random.default_rng(2)
    for size in (1, 3, 40, 1000):
        base = rng.integers(1, 2**63, size, dtype=np.uint64)
        for changed in (0, 1, size // 8, size):
            other = np.unique(np.concatenate([base[changed:], rng.integers(1, 2**63, changed // 2, dtype=np.uint64)]))
            if len(other):
                a, b = (np.frombuffer(near_duplicates.sketch(np.unique(x)), np.uint8) for x in (base, other))
                a, b = (np.bitwise_xor.reduce(x.reshape(-1, min(len(a), len(b))), axis=0) for x in (a, b))
                assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(base, other))


def test_one_of_each_group_stays(odd):
    kept = near_duplicates.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "4", "5", "7", "8", "9", "None"]


def test_word_hashes_follow_the_words():
    import pyarrow as pa
    texts = ["The the\tTHE", None, "", "a b", "b a", "é É", "x" * 70_000 + " x"]
    found = [w.tolist() for w in shingles.text_words(pa.array(texts))]
    assert [len(w) for w in found] == [3, 0, 0, 2, 2, 2, 2]
    assert len(set(found[0])) == 1 and found[3] == found[4][::-1] and found[5][0] != found[5][1]

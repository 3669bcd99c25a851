"""Learned models on held-out documents; tokenizer, archives, URL rules and embeddings against exact versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unfurl.llm import bpe, embedding_duplicates, languages, quality_classifier, url_filter, warc


def test_quality_on_held_out_documents(spark, data_root, odd):
    root = f"{data_root}/sf0.1"
    rows = quality_classifier.scored_documents_from_tables(spark, root).where("held_out") \
        .join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.97
    labels = odd.select("doc_id", F.lit(1).alias("quality"))
    model = quality_classifier.learn_quality(odd, labels)
    scored = quality_classifier.score_quality(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r["score"] <= 1 for r in scored)
    quality_classifier.learn_quality(odd, labels.limit(0))


def test_languages_on_held_out_documents(spark, data_root, odd):
    root = f"{data_root}/sf0.01"
    rows = languages.labelled_documents_from_tables(spark, root).where("held_out") \
        .join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    found = {r["doc_id"]: r for r in languages.label_texts(odd, languages.learn_languages(odd)).collect()}
    assert found[3]["lang_pred"] == found[4]["lang_pred"] == "und" and found[8]["lang_pred"] == "de"


def test_texts_without_any_known_language(odd):
    model = languages.learn_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    rows = languages.label_texts(odd, model).collect()
    assert len(rows) == odd.count() and {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}


def test_forward_backward_matches_enumeration():
    import itertools
    rng = np.random.default_rng(2)
    texts, steps = [rng.normal(size=(n, 2)) for n in (3, 1, 4)], rng.normal(size=(2, 2))
    found, _ = languages.label_probabilities(texts, steps)
    for scores, shares in zip(texts, found):
        total = np.zeros_like(scores)
        for path in itertools.product(range(2), repeat=len(scores)):
            weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
            for i, y in enumerate(path):
                total[i, y] += weight
        assert np.allclose(shares, total / total.sum(axis=1, keepdims=True), atol=1e-4)


def test_ids_equal_the_tokenizers(odd, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for docs in (odd, documents, odd.limit(0)):
        found = bpe.decode_ids(bpe.encode_texts(docs.withColumn("whole", docs["text"]), path, block_chars=20_000), path).collect()
        assert len(found) == docs.count()
        for r in found:
            ids = tokenizer.encode(r["whole"] or "", add_special_tokens=False).ids
            assert r["ids"] == ids and r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "same page " * 30
    pages = [(3, "http://b.example.com/x?q", long), (1, "http://a.example.com/", long), (2, None, "short"), (4, "no scheme\n", None),
             (5, "http://b.example.com/x?q", "short"), (None, "http://c.example.com/", long), (6, "http://b.example.com/ü", "ü\0\r\n\r\n" * 40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/warc")
    index = warc.CaptureIndex.build(warc.read_captures(spark, f"{tmp_path}/warc"), f"{tmp_path}/index")
    found = {r["page_id"]: r for r in index.captures().collect()}
    assert len(found) == len(pages)
    assert (found[3]["record_type"], found[3]["refers_to"], found[None]["refers_to"]) == ("revisit", 1, 1)
    assert found[3]["payload_bytes"] == found[1]["payload_bytes"] == len(long)
    assert {found[i]["record_type"] for i in (1, 2, 4, 5, 6)} == {"response"}
    assert [c["page_id"] for c in index.find("http://b.example.com/x?q")] == [3, 5]
    assert index.payload(found[1].asDict()).decode() == long and index.payload(found[6].asDict()).decode() == pages[6][2]
    assert index.find("http://nowhere.example.com/") == []


def test_url_rules(spark):
    urls = {"http://Sub.Example.NET/en/a": ("example.net/en/", "allow"), "http://example.net/x": ("net/", "block"), "http://net": (None, "allow"),
            "http://a.org/fr/": ("org/fr/", "allow"), "http://borg/fr/": (None, "allow"), "https://example.com/de/?x": ("example.com/de/", "block"),
            "http://example.com/de": (None, "allow"), None: (None, "allow"), "example.net/": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    rules = [spark.createDataFrame([(r,) for r in some], "rule string") for some in (url_filter.BLOCKED, url_filter.ALLOWED)]
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, "url", *rules).collect()} == urls


def test_cascade_is_exact_in_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    for share in (50, 3):
        listed = universe.where(F.crc32("key") % share == 0)
        cascade = url_filter.BloomCascade.build(listed, universe)
        assert len(cascade.levels) > 1
        assert universe.where(cascade.contains(F.col("key")) != (F.crc32("key") % share == 0)).count() == 0
    assert universe.where(url_filter.BloomCascade.build(universe.limit(0), universe).contains(F.col("key"))).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres[rng.integers(0, 40, 600)] + rng.normal(size=(600, 24)) * 0.2, centres[:1].repeat(50, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    label = np.arange(len(x))
    for i in range(len(x)):
        joined = np.unique(label[near[i]])
        label[np.isin(label, joined)] = joined[0]
    found = {r["vec_id"]: r for r in embedding_duplicates.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_rows=100).collect()}
    for i in range(len(x)):
        first = int(np.flatnonzero(label == label[i])[0])
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (near[i].sum() - 1, first, i == first)
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(900, 905))


def test_embeddings_are_sent_once_per_piece(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64).tolist(), 1) for i in range(600)]
    tiles = embedding_duplicates.meet(spark.createDataFrame(rows, "node long, vector array<double>, copies long"), tile_rows=200)
    assert {r["count"] for r in tiles.groupBy("node").count().collect()} == {3}
    assert tiles.select("i", "j").distinct().count() == 6


def test_embeddings_link_within_their_length(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [1.0, 2.0, 3.0, 0.0]), (4, [3.0, -1.0, 0.0]), (5, [2.0]), (6, [3.0]), (7, []), (8, [1.0] * 20),
            (9, [1.0] * 19 + [1.1])]
    found = embedding_duplicates.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (1, 8), 9: (1, 8)}


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), root).count() == 0
    assert {"doc_id", "ids"} <= set(corpus_pipeline.run(spark, root).columns)

"""From raw documents to a tokenised training mix, in stages that each read what the one before has written.

Every stage takes ``(spark, docs, sf_dir)``: the session, the documents that are left, and the folder with the other
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm import bpe, mixing, near_duplicates, quality_classifier, quality_rules
from unfurl.operators.lineage import checkpoint_dir
from unfurl.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from ``labels``, takes for bad. Without any labels all stay."""
    model = quality_classifier.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs.withColumn("_scored", F.col("text")), model, "_scored", "_score")
    return scored.where(F.col("_score") >= quality_classifier.GOOD).select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule on length, symbols, function words or repetition."""
    return quality_rules.judge_texts(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source gets its share of all words."""
    sized = docs.withColumn("_size", mixing.word_count(F.col("text")))
    return mixing.take_copies(mixing.mix_documents(sized, "_size")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids. The environment variable ``TOKENIZER_DIR`` names the tokenizer's folder."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    What each stage keeps is written to a new folder below the session's checkpoint folder, so a failed run loses one
    stage at most.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

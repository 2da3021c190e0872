"""From raw documents to training tokens: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import decontaminate, near_copies, phrase_dedup, quality, tokens
from lakeload.llm.rows import numbered
from lakeload.session import fresh_dir
from lakeload.sources.files import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.train(docs, labels), least=0.3)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id, one without an id last."""
    rows = numbered(docs)
    groups = near_copies.near_copies(rows.select(F.col("number").alias("doc_id"), "row.text"), similarity=0.8)
    first = (groups.select(F.col("doc_id").alias("number"), "group_id")
             .join(rows.select("number", F.col("row.doc_id").alias("doc_id")), "number").groupBy("group_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "number")).alias("first")))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def fresh_phrases(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts phrases of 35 words that the documents repeat; all documents stay, repeated rows once."""
    kept = phrase_dedup.drop_repeated_phrases(docs, width=35)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"), width=10)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the number of characters they decode to."""
    model = tokens.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.round_trip(docs, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.length("text").cast("long").alias("n_chars"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", fresh_phrases),
    ("benchmark decontamination", unseen_documents),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents of a data folder; returns the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

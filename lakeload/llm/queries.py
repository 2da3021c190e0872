"""Corpus jobs: each reads whole tables of a data folder and returns one row per item.

Texts come back as SHA-256 digests, so that results can be compared without moving them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (byte_dedup, chat, decontaminate, fill_middle, hard_negatives, language, near_copies, neighbours,
                          phrase_dedup, quality, sharding, tokens, web_text)
from lakeload.sources.files import read_table


def _fold(count: int):
    """A stable fold number of each document, from its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return web_text.extract_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the other."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    trees = language.train(docs.filter(~held_out))
    return language.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: digests of the turns and of the learned text."""
    chats = (chat.format_chats(turns).select("conv_id", "valid", chat.formatted().alias("whole"),
                                             chat.learned_text().alias("learned"))
             .withColumn("turns", chat.read_chat(F.col("whole"))))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "valid")


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again.

    ``tokenizer`` is the path of a byte-level BPE file; by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    model = tokens.tokenizer_text(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = tokens.round_trip(read_table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def phrase_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the phrases of 35 words that occur again anywhere."""
    kept = phrase_dedup.drop_repeated_phrases(read_table(spark, data_dir, "documents"), width=35)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares in runs of ten words."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"), width=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and its number of links."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), similarity=0.8)


def string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occur earlier."""
    kept = byte_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents"), width=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from four of five folds; ``held_out`` marks the other."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = _fold(5) == 0
    model = quality.train(docs, labels.filter(~held_out))
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Vectors are compared in steps of 1/256.  Every seventh one moves on to the next of ten labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", moved.alias("label"), hard_negatives.whole_numbers("embedding", 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document after a uniform shuffle into eight shards of as many rows each."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def gap_filling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and restored from that."""
    made = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))

"""The corpus operators applied, with production settings, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (frequency_filter, importance, language, mixing, near_duplicates, nearest, packing, passages, repeats,
                          secrets, sharding)
from tripcast.llm.texts import staged, word_count


def read(spark: SparkSession, base: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold of each row from its key alone; null keys have none."""
    return F.crc32(F.col(key).cast("string")) % folds


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document enter a mixture that weighs the sources 3, 1, 2 in turn.

    The mixture holds one and a half times the words of the corpus; no source is repeated more than twice.
    """
    docs = read(spark, base).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(staged(docs, "sizes"), "source", "size", weights=(3, 1, 2), budget=1.5, cap=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "draws")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents to 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, base).select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                                    F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, ["doc_id", "text_crc32"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048, with a checksum of each piece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    pieces = packing.pack(read(spark, base), "doc_id", "text", ranks, end=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document from its text; a third of the documents is never learned from."""
    docs = read(spark, base).select("doc_id", "text", "lang",
                                    F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"))
    model = language.learn_languages(docs.where(fold("doc_id", 3) != 1), "text", "lang")
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), "text", model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def find_document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, a checksum of their spans, and all spans."""
    found = secrets.find_secrets(read(spark, base), "text", keep=["doc_id"])
    strong = F.filter("secrets", lambda s: s["kind"].isin(secrets.STRONG))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(written(strong), 256).alias("base_sha256"), written("secrets").alias("spans"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    vectors = read(spark, base, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    finite = ~F.exists("x", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(F.coalesce(finite, F.lit(True)) & F.col("x").isNotNull()).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * 64)).alias("v"), (F.col("vec_id") % 20 == 0).alias("asks"))
    return nearest.nearest(vectors, "vec_id", "v", "asks", k=20)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a model of word pairs; a fifth of the documents is never learned from."""
    other = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    docs = read(spark, base).select("doc_id", "text", other.alias("held_out"), (~other & F.col("doc_id").isNotNull()).alias("learned"))
    return frequency_filter.score_texts(docs, "text", "learned").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group the documents that share at least 85 hundredths of their five-word shingles."""
    return near_duplicates.near_duplicates(read(spark, base), "doc_id", "text", percent=85)


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once strings of 50 bytes from earlier documents are cut, as a checksum."""
    cut = passages.remove_repeats(read(spark, base), "doc_id", "text", length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resample_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, those whose words are most typical of the benchmark first."""
    return importance.resample(read(spark, base), "doc_id", "text", read(spark, base, "benchmark"), "text", percent=10)


def remove_repeated_word_sequences(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once runs of 13 words from earlier documents are cut, as a checksum."""
    cut = repeats.remove_repeated_words(read(spark, base), "doc_id", "text", length=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

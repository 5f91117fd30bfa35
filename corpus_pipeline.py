"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the stage before kept.  The first four
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import language, mixing, near_duplicates, packing, secrets
from tripcast.llm.texts import staged, word_count

#: Share of a text's n-grams that its language must know; below it the text is no prose in any learned language.
LEAST_KNOWN = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones teach.

    Texts that are null or have no letters go; those with too few letters to tell stay.  Without any labelled document nothing can be told, and all stay.
    """
    model = language.learn_languages(docs, "text", "lang")
    if not model.languages:
        return docs
    told = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), "text", model)
    prose = (F.col("score") >= LEAST_KNOWN) | language.is_short(F.col("text"), model.n)
    return told.where((F.col("lang_pred") != language.UNDETERMINED) & prose).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every document that has none.

    Rows that agree in doc_id and text are one document.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")
    kept = near_duplicates.near_duplicates(rows, "row", "text").where("kept").select("row").distinct()
    return rows.drop("text").join(kept, "row").dropDuplicates(["row"]).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped, and n_chars follows the text."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("doc"), "text"), "text")
    clean = found.select("doc", secrets.redacted("text").alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources weigh 3, 1, 2 in turn; a document may come up to twice."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("doc"), "source", "text", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(rows, "source", "size", weights=(3, 1, 2), budget=1.5, cap=2)
    texts = mixing.mixed_texts(mixed, "text", "size")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return texts.select(*[changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return packing.pack(docs, "doc_id", "text", ranks, end=1)


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

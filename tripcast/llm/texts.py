"""Helpers shared by the corpus operators: words, bounded slices, staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.session import run_folder

#: A word is a run of anything but ASCII white space, the rule of ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def slices(frame: pd.DataFrame, text: str, limit: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Consecutive rows holding about ``limit`` characters, so memory does not follow the Arrow batch."""
    size = frame[text].str.len().fillna(0).astype("int64").cumsum()
    for _, part in frame.groupby((size // limit).to_numpy(), sort=True):
        yield part


#: Whether Spark removes the shuffle files of a query once it has ended, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, dictionary_mb: int = 1) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it, so the files shuffled for it go at once.
    Columns of many repeated values, like word hashes, take less room with a larger dictionary.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.dictionary.page.size", dictionary_mb << 20).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words in order, A-Z lower-cased; none for a null or blank text."""
    letters = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # In pure ASCII the much faster lower() changes the same letters.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(letters)
    return hashed_words(F.coalesce(lower, F.lit("")))


def hashed_words(text: Column) -> Column:
    """64-bit hashes of the words in order; white space at either end leaves none."""
    return F.array_remove(F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def with_found(docs: DataFrame, text: Column, name: str, fields: str,
               start: Callable[[], Callable[[list[bytes]], dict[str, pa.Array]]], limit: int = 2_000_000) -> DataFrame:
    """Add what a search finds in each text as the struct ``name`` of ``fields``; all other columns pass unchanged.

    ``start`` is called once a task and returns the search: from about ``limit`` bytes of UTF-8 texts, a null one being
    empty, to one Arrow array for each field.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != name]).alias("doc"), text.cast("binary").alias("text"))
    found = T.StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = start()
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            turn = np.cumsum([len(t) for t in texts]) // limit
            edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    arrays = search(texts[a:b])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *arrays.values()], names=["doc", *arrays])

    out = rows.mapInArrow(run, T.StructType([rows.schema["doc"], *found.fields]))
    return out.select("doc.*", F.struct(*found.names).alias(name))

"""The mixing stage keeps the documents' columns, whatever they are called.  All texts are made up."""

from collections import Counter

import corpus_pipeline


def test_mixed_documents_keep_their_columns(spark):
    fields = "doc_id bigint, text string, source string, n_chars bigint, target string, taken int, draws int, source_size int, size int, doc string"
    rows = [(i, f"w{i} " * 10, "ab"[i % 2], 0, "t", 1, 2, 3, 4, "d") for i in range(40)]
    rows += [(100, None, "a", 0, "t", 1, 2, 3, 4, "d"), (101, "", None, 0, None, None, None, None, None, None), (7, rows[7][1], "b", 0, "t", 1, 2, 3, 4, "d")]
    docs = spark.createDataFrame(rows, fields)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.schema.names == docs.schema.names
    out = mixed.collect()
    times = Counter(r["doc_id"] for r in out)
    assert out and times.keys() <= set(range(40)) and max(n for i, n in times.items() if i != 7) <= 2
    assert all(tuple(r)[4:] == ("t", 1, 2, 3, 4, "d") and r["n_chars"] == len(r["text"]) for r in out)
    assert corpus_pipeline.mixed_sources(spark, docs.limit(0), "").count() == 0

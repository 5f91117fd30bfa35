"""Feature vectors per visit, assembled on the JVM.

Department line counts go through CountVectorizerModel with a fixed
vocabulary (the departments shared by both exports), class-score arrays
through array_to_vector, and VectorAssembler joins the blocks into one sparse
vector.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.classes import TRIP_CLASSES, class_index

BASE_NUMERIC = ["purchase", "refund", "weekday_index"]


def label_column(trip_type: F.Column, name: str = "label") -> F.Column:
    """Class position as a double, tagged as a nominal attribute with all 38 classes."""
    meta = {"ml_attr": {"type": "nominal", "name": name, "vals": [str(c) for c in TRIP_CLASSES]}}
    return class_index(trip_type).cast("double").alias(name, metadata=meta)


def department_vocabulary(visit_table: DataFrame) -> list[str]:
    """Sorted shared departments; a short list (the department domain) for the driver."""
    rows = (visit_table.select(F.explode("department_lines.department").alias("d")).distinct()
            .orderBy("d").collect())
    return [r["d"] for r in rows]


def shared_department_vocabulary(lines: DataFrame) -> list[str]:
    """Sorted departments found in both exports, from one aggregate over the lines."""
    rows = (lines.where(F.col("department_description").isNotNull()).groupBy("department_description")
            .agg(F.countDistinct("split").alias("_s")).where(F.col("_s") == 2)
            .orderBy("department_description").collect())
    return [r[0] for r in rows]


def department_counts(visit_table: DataFrame, vocab: list[str], out_col: str = "dept_vec") -> DataFrame:
    tokens = F.flatten(F.transform("department_lines",
                                   lambda x: F.array_repeat(x["department"], x["lines"].cast("int"))))
    df = visit_table.withColumn("_tokens", tokens)
    if not vocab:
        return df.withColumn(out_col, array_to_vector(F.array().cast("array<double>"))).drop("_tokens")
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol="_tokens", outputCol=out_col)
    return model.transform(df).drop("_tokens")


def assemble(df: DataFrame, numeric: list[str], blocks: list[str], out_col: str = "features") -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric})
    return VectorAssembler(inputCols=[*numeric, *blocks], outputCol=out_col,
                           handleInvalid="error").transform(filled)


def base_features(visit_table: DataFrame, vocab: list[str]) -> tuple[DataFrame, list[str]]:
    """purchase, refund, weekday_index and shared-department line counts as ``features``."""
    df = department_counts(visit_table, vocab)
    df = assemble(df, BASE_NUMERIC, ["dept_vec"])
    return df, [*BASE_NUMERIC, *[f"department={d}" for d in vocab]]


def with_class_block(df: DataFrame, block: DataFrame, keys: list[str], array_col: str, out_col: str) -> DataFrame:
    """Left-join a per-visit 38-long array block as a vector column (zeros when absent)."""
    zeros = F.array(*[F.lit(0.0)] * len(TRIP_CLASSES))
    joined = df.join(block.select(*keys, F.col(array_col).alias("_arr")), keys, "left")
    arr = F.coalesce(F.transform("_arr", lambda v: v.cast("double")), zeros)
    return joined.withColumn(out_col, array_to_vector(arr)).drop("_arr")

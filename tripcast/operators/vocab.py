"""Vocabularies of item values: drift between exports, alignment, universal and exclusive items, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.items import explode_items
from tripcast.operators import ranking


def _presence(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    """(item_field, value, lines in train, lines in test); null is one value."""
    long = explode_items(coded, fields, keep=["split"], drop_null=False).withColumnRenamed("item", "value")
    return long.groupBy("item_field", "value").agg(
        F.count_if(F.col("split") == "train").alias("train_lines"),
        F.count_if(F.col("split") == "test").alias("test_lines"))


def vocab_union(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    p = _presence(coded, fields)
    return p.select("item_field", "value", (F.col("train_lines") > 0).alias("in_train"),
                    (F.col("test_lines") > 0).alias("in_test"))


def vocab_intersect(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    p = _presence(coded, fields)
    return p.where((F.col("train_lines") > 0) & (F.col("test_lines") > 0)).select("item_field", "value")


def vocab_drift(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    p = _presence(coded, fields)
    only_train = (F.col("train_lines") > 0) & (F.col("test_lines") == 0)
    only_test = (F.col("test_lines") > 0) & (F.col("train_lines") == 0)
    return p.where(only_train | only_test).select(
        "item_field", "value",
        F.when(only_train, F.lit("train_only")).otherwise(F.lit("test_only")).alias("side"),
        F.when(only_train, F.col("train_lines")).otherwise(F.col("test_lines")).alias("lines"))


def align_vocab(coded: DataFrame, columns: list[str]) -> DataFrame:
    """Keep lines whose value in every given column occurs in both exports (null equals null)."""
    out = coded
    for c in columns:
        shared = (coded.groupBy(c).agg(F.countDistinct("split").alias("_s"))
                  .where(F.col("_s") == 2).select(F.col(c).alias("_v")))
        out = out.join(shared, out[c].eqNullSafe(shared["_v"]), "left_semi")
    return out


def class_count(train_lines: DataFrame) -> int:
    """Number of trip classes present in the labelled lines (a scalar for the driver)."""
    return train_lines.where(F.col("trip_type").isNotNull()).select("trip_type").distinct().count()


def universal_values(coded_train: DataFrame, fields: dict[str, str], n_classes: int | None = None,
                     drop_null: bool = True) -> DataFrame:
    """Items whose labelled lines cover every trip class (relational division by counting)."""
    n = n_classes if n_classes is not None else class_count(coded_train)
    long = explode_items(coded_train, fields, keep=["trip_type"], drop_null=drop_null)
    return (long.groupBy("item_field", "item").agg(F.count_distinct("trip_type").alias("_c"))
            .where(F.col("_c") == n).select("item_field", "item"))


def exclusive_items(coded_train: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Items whose labelled lines all carry one trip class, with that class and their line count."""
    long = explode_items(coded_train, fields, keep=["trip_type"])
    return (long.groupBy("item_field", "item").agg(
        F.min("trip_type").alias("trip_type"), F.max("trip_type").alias("_max"),
        F.count(F.lit(1)).alias("lines"))
        .where(F.col("trip_type") == F.col("_max")).drop("_max"))


def first_seen_vocabulary(coded_train: DataFrame, fields: dict[str, str], buckets: int | None = None) -> DataFrame:
    """Code values by first appearance (lowest line_id) in the labelled export, 0-based per field."""
    long = explode_items(coded_train, fields, keep=["line_id"]).withColumnRenamed("item", "value")
    first = long.groupBy("item_field", "value").agg(F.min("line_id").alias("first_line_id"))
    bucket = ranking.quantile_bucket(first, "first_line_id", buckets)
    coded = ranking.ranked(first, ["item_field"], ["first_line_id"], bucket)
    return coded.select("item_field", "value", "first_line_id", (F.col("rank") - 1).cast("int").alias("code"))


def trip_type_codes(train_lines: DataFrame) -> DataFrame:
    """0-based codes of trip classes in ascending numeric order (a 38-row table)."""
    classes = train_lines.where(F.col("trip_type").isNotNull()).select("trip_type").distinct()
    return classes.select("trip_type", (F.row_number().over(Window.orderBy("trip_type")) - 1).cast("int").alias("code"))


def collapsed_crosses(coded: DataFrame, n_classes: int | None = None) -> DataFrame:
    """dept_company cross per line, '0_0' when both parts are universal in the labelled export."""
    base = coded.withColumn("_dept", F.coalesce("department_description", F.lit("MISSING")))
    train = base.where(F.col("split") == "train")
    universal = universal_values(train, {"dept": "_dept", "company": "company_code"}, n_classes)
    u_dept = universal.where(F.col("item_field") == "dept").select(F.col("item").alias("_dept"), F.lit(True).alias("_ud"))
    u_comp = universal.where(F.col("item_field") == "company").select(F.col("item").alias("company_code"),
                                                                    F.lit(True).alias("_uc"))
    joined = base.join(u_dept, "_dept", "left").join(u_comp, "company_code", "left")
    both = F.coalesce(F.col("_ud"), F.lit(False)) & F.coalesce(F.col("_uc"), F.lit(False))
    cross = F.when(both, F.lit("0_0")).otherwise(F.concat_ws("_", "_dept", "company_code"))
    return joined.select("split", "line_id", "visit_number", cross.alias("cross"))

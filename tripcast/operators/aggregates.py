"""Per-visit and per-class aggregates of the scan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.items import explode_items
from tripcast.functions.quantities import bigint_sum, purchase, refund, total
from tripcast.functions.weekday import canonical_weekday, day_index, day_name


def visit_totals(lines: DataFrame) -> DataFrame:
    """Units bought, returned and in total, and line count, per visit."""
    q = F.col("scan_count")
    return lines.groupBy("split", "visit_number").agg(
        bigint_sum(purchase(q)).alias("purchase"),
        bigint_sum(refund(q)).alias("refund"),
        bigint_sum(total(q)).alias("total"),
        F.count(F.lit(1)).alias("lines"))


def visit_measures(lines: DataFrame) -> DataFrame:
    """One row per labelled visit: class (smallest trip_type), purchase, refund, lines."""
    q = F.col("scan_count")
    return lines.groupBy("visit_number").agg(
        F.min("trip_type").alias("trip_type"),
        bigint_sum(purchase(q)).alias("purchase"),
        bigint_sum(refund(q)).alias("refund"),
        F.count(F.lit(1)).alias("lines"))


def visit_attributes(lines: DataFrame) -> DataFrame:
    """Visit-constant label and day reduced to one row, with a consistency flag."""
    di = day_index(canonical_weekday(F.col("weekday")))
    agg = lines.groupBy("visit_number").agg(
        F.min("trip_type").alias("trip_type"), F.max("trip_type").alias("_tmax"),
        F.count("trip_type").alias("_tn"),
        F.min(di).alias("_dmin"), F.max(di).alias("_dmax"), F.count(di).alias("_dn"),
        F.count(F.lit(1)).alias("_n"))
    consistent = ((F.col("_tn") == F.col("_n")) & (F.col("trip_type") == F.col("_tmax"))
                  & (F.col("_dn") == F.col("_n")) & (F.col("_dmin") == F.col("_dmax")))
    return agg.select("visit_number", "trip_type", day_name(F.col("_dmin")).alias("weekday"),
                      F.coalesce(consistent, F.lit(False)).alias("consistent"))


def class_mean_units(train_lines: DataFrame) -> DataFrame:
    """Units bought and returned by the average visit of each class."""
    q = F.col("scan_count")
    per_visit = train_lines.groupBy("trip_type", "visit_number").agg(
        bigint_sum(purchase(q)).alias("p"), bigint_sum(refund(q)).alias("r"))
    per_class = per_visit.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("p").cast("bigint").alias("purchased"),
        F.sum("r").cast("bigint").alias("refunded"))
    return per_class.select("trip_type", "visits", "purchased", "refunded",
                            (F.col("purchased") / F.col("visits")).alias("avg_purchase"),
                            (F.col("refunded") / F.col("visits")).alias("avg_refund"))


def class_visit_counts(train_lines: DataFrame) -> DataFrame:
    """Visits per class and per canonical day, with their share of all labelled visits."""
    day = canonical_weekday(F.col("weekday"))
    pairs = train_lines.select(
        "visit_number",
        F.inline(F.array(
            F.struct(F.lit("class").alias("grouping"), F.col("trip_type").alias("trip_type"),
                     F.lit(None).cast("string").alias("group_value")),
            F.struct(F.lit("weekday").alias("grouping"), F.lit(None).cast("int").alias("trip_type"),
                     day.alias("group_value")))))
    distinct_pairs = pairs.distinct()
    counts = distinct_pairs.groupBy("grouping", "trip_type", "group_value").agg(
        F.count(F.lit(1)).alias("visits"))
    n = train_lines.select("visit_number").distinct().count()
    return counts.select("grouping", "trip_type", "group_value", "visits",
                         (F.col("visits") / F.lit(float(n) if n else None)).alias("share"))


def class_feature_medians(measures: DataFrame) -> DataFrame:
    """Exact median of purchase, refund and lines per class."""
    agg = measures.groupBy("trip_type").agg(
        *[F.median(F.col(m).cast("double")).alias(m) for m in ("purchase", "refund", "lines")])
    return agg.select("trip_type", F.inline(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("median"))
          for m in ("purchase", "refund", "lines")])))


def item_line_counts(coded_train: DataFrame) -> DataFrame:
    """Line counts by class and department, by stored weekday, and by each item alone."""
    nul_t = F.lit(None).cast("int")
    groups = F.array(
        F.struct(F.lit("class_department").alias("grouping"), F.col("trip_type").alias("trip_type"),
                 F.col("department_description").alias("group_value")),
        F.struct(F.lit("weekday").alias("grouping"), nul_t.alias("trip_type"),
                 F.col("weekday").alias("group_value")),
        F.struct(F.lit("department").alias("grouping"), nul_t.alias("trip_type"),
                 F.col("department_description").alias("group_value")),
        F.struct(F.lit("fineline").alias("grouping"), nul_t.alias("trip_type"),
                 F.col("fineline_number").cast("string").alias("group_value")),
        F.struct(F.lit("company").alias("grouping"), nul_t.alias("trip_type"),
                 F.col("company_code").alias("group_value")))
    return (coded_train.select(F.inline(groups))
            .groupBy("grouping", "trip_type", "group_value").agg(F.count(F.lit(1)).alias("lines")))


def top_items(coded_train: DataFrame, fields: dict[str, str], k: int = 10) -> DataFrame:
    """The k values with most lines per item field, ties by the value as text.

    Each field is its own top-k plan (partial top-k per task, then a merge), so
    no task sorts a whole field.
    """
    long = explode_items(coded_train, fields, keep=[])
    counts = long.groupBy("item_field", "item").agg(F.count(F.lit(1)).alias("lines"))
    parts = []
    for label in fields:
        top = (counts.where(F.col("item_field") == label)
               .orderBy(F.desc("lines"), F.asc("item")).limit(k))
        parts.append(top)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("item_field").orderBy(F.desc("lines"), F.asc("item"))
    return out.select("item_field", F.row_number().over(w).cast("int").alias("rank"), "item", "lines")


def class_item_sets(coded_train: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Sorted distinct non-null items per class and field."""
    long = explode_items(coded_train, fields, keep=["trip_type"])
    return (long.distinct().groupBy("trip_type", "item_field")
            .agg(F.sort_array(F.collect_list("item")).alias("items")))


def visit_item_sets(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Sorted distinct non-null items per visit and field; empty when the visit has none."""
    long = explode_items(coded, fields, keep=["split", "visit_number"], drop_null=False)
    return (long.groupBy("split", "visit_number", "item_field")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def item_class_spread(coded_train: DataFrame, fields: dict[str, str]) -> DataFrame:
    long = explode_items(coded_train, fields, keep=["trip_type"])
    return (long.groupBy("item_field", "item").agg(F.count_distinct("trip_type").alias("classes"))
            .orderBy(F.desc("classes"), "item_field", "item"))


def class_item_breadth(coded_train: DataFrame, fields: dict[str, str]) -> DataFrame:
    long = explode_items(coded_train, fields, keep=["trip_type"])
    return long.groupBy("trip_type", "item_field").agg(F.count_distinct("item").alias("items"))


def _pivot_long(df: DataFrame, row_col: str, values: list, value_name: str, out_key: str) -> DataFrame:
    """Turn pivoted columns p0..pn back into (row, key, value) rows."""
    return df.select(row_col, F.inline(F.array(
        *[F.struct(F.lit(v).alias(out_key), F.col(f"p{i}").alias(value_name)) for i, v in enumerate(values)])))


def class_department_pivot(train_lines: DataFrame) -> DataFrame:
    """Full class-by-department grid of line counts; empty cells stay null.

    The grid comes from a pivot over the (small) department domain, not from a
    join of classes with departments.
    """
    depts = [r[0] for r in train_lines.where(F.col("department_description").isNotNull())
             .select("department_description").distinct().orderBy("department_description").collect()]
    if not depts:
        return train_lines.sparkSession.createDataFrame(
            [], "trip_type int, department_description string, lines bigint")
    wide = (train_lines.groupBy("trip_type").pivot("department_description", depts)
            .agg(F.count(F.lit(1))))
    wide = wide.toDF("trip_type", *[f"p{i}" for i in range(len(depts))])
    return _pivot_long(wide, "trip_type", depts, "lines", "department_description")


def class_department_presence(train_lines: DataFrame) -> DataFrame:
    """0/1 incidence of departments by class and by visit, over the full grid."""
    depts = [r[0] for r in train_lines.where(F.col("department_description").isNotNull())
             .select("department_description").distinct().orderBy("department_description").collect()]
    schema = "grid string, row_key bigint, department_description string, present int"
    if not depts:
        return train_lines.sparkSession.createDataFrame([], schema)
    out = None
    for grid, key in (("class", "trip_type"), ("visit", "visit_number")):
        wide = (train_lines.groupBy(F.col(key).cast("bigint").alias("row_key"))
                .pivot("department_description", depts).agg(F.max(F.lit(1))))
        wide = wide.toDF("row_key", *[f"p{i}" for i in range(len(depts))])
        long = _pivot_long(wide, "row_key", depts, "present", "department_description")
        long = long.select(F.lit(grid).alias("grid"), "row_key", "department_description",
                           F.coalesce(F.col("present"), F.lit(0)).cast("int").alias("present"))
        out = long if out is None else out.unionByName(long)
    return out

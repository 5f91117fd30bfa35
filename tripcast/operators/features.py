"""Per-visit feature blocks.

Label-derived blocks (staples, exclusive items, class rates, dominant
companies) are split into a *fit* step that reads labelled lines and yields a
small item-by-class table, and a *transform* step that joins that table to
any lines and aggregates once per visit.  Fitting on training visits only and
applying to held-out visits keeps the labels of scored visits out of their
own features.

The item tables are broadcast.  Their size is bounded by the codes that exist -
decoded codes have at most five digits, finelines four - not by the lines, so
lines partitioned by visit stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.classes import TRIP_CLASSES, class_index
from tripcast.functions.items import explode_items
from tripcast.functions.quantities import bigint_sum, purchase, refund
from tripcast.functions.weekday import canonical_weekday, day_index, day_name
from tripcast.session import checkpoint_root

AFFINITY_FIELDS = {
    "department_description": "department_description",
    "fineline_number": "fineline_number",
    "company_code": "company_code",
    "product_code": "product_code",
}
EXCLUSIVE_FIELDS = {
    "company_code": "company_code",
    "fineline_number": "fineline_number",
    "product_code": "product_code",
}
# Bulk threshold of mean units per line: departments are coarse, so their bar is lower.
BULK_THRESHOLDS = {"department_description": 1.3}
BULK_DEFAULT = 2.0
STAPLE_MIN_MEAN = 1.0
DOMINANT_SHARE = 0.6


def _class_array(value_for_class, cast: str) -> F.Column:
    return F.array(*[F.coalesce(value_for_class(c), F.lit(0)).cast(cast) for c in TRIP_CLASSES])


def all_visits(lines: DataFrame) -> DataFrame:
    return lines.select("split", "visit_number").distinct()


def shared_values(lines: DataFrame, col: str) -> DataFrame:
    """Non-null values of a column that occur in both exports."""
    return (lines.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.countDistinct("split").alias("_s")).where(F.col("_s") == 2).select(col))


def build_visit_table(lines: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """One row per visit: units, label, day, and line counts of departments.

    The departments are those that both exports share, or the ones given.

    ``lines`` should be partitioned by (split, visit_number) so that the two
    per-visit aggregations and their join need no further shuffle.
    """
    q = F.col("scan_count")
    head = lines.groupBy("split", "visit_number").agg(
        F.min("trip_type").alias("trip_type"),
        bigint_sum(purchase(q)).alias("purchase"), bigint_sum(refund(q)).alias("refund"),
        F.min_by(day_index(canonical_weekday(F.col("weekday"))), F.col("line_id")).alias("weekday_index"))
    head = head.select("split", "visit_number", "trip_type", "purchase", "refund",
                       day_name(F.col("weekday_index")).alias("weekday"), "weekday_index")
    if departments is None:
        listed = lines.join(F.broadcast(shared_values(lines, "department_description")), "department_description", "left_semi")
    else:
        listed = lines.where(F.col("department_description").isin(departments))
    dept = (listed.groupBy("split", "visit_number", "department_description").agg(F.count(F.lit(1)).alias("lines")))
    bags = dept.groupBy("split", "visit_number").agg(F.sort_array(F.collect_list(
        F.struct(F.col("department_description").alias("department"), F.col("lines")))).alias("department_lines"))
    out = head.join(bags, ["split", "visit_number"], "left")
    empty = F.array().cast("array<struct<department:string,lines:bigint>>")
    return out.select("split", "visit_number", "trip_type", "purchase", "refund", "weekday", "weekday_index",
                      F.coalesce(F.col("department_lines"), empty).alias("department_lines"))


def fineline_bag(lines: DataFrame) -> DataFrame:
    """Lines per visit and shared fineline, long."""
    shared = shared_values(lines, "fineline_number")
    return (lines.join(F.broadcast(shared), "fineline_number", "left_semi")
            .groupBy("split", "visit_number", "fineline_number").agg(F.count(F.lit(1)).alias("lines")))


def cross_vocabulary(coded: DataFrame, buckets: int | None = None) -> DataFrame:
    """Department_company crosses coded by their lowest labelled line_id."""
    from tripcast.operators import ranking
    train = coded.where(F.col("split") == "train").select("line_id", _cross().alias("cross"))
    # Few against the lines; written down once, as bounds, bucket sizes and ranks each read them.
    checkpoint_root(coded.sparkSession)
    first = train.groupBy("cross").agg(F.min("line_id").alias("first_line_id")).checkpoint()
    bucket = ranking.quantile_bucket(first, "first_line_id", buckets)
    ranked = ranking.ranked(first, [], ["first_line_id"], bucket)
    return ranked.select("cross", "first_line_id", (F.col("rank") - 1).cast("int").alias("cross_code"))


def _cross() -> F.Column:
    return F.concat_ws("_", F.coalesce("department_description", F.lit("MISSING")), F.col("company_code"))


def product_cross_bag(coded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    counts = (coded.groupBy("split", "visit_number", _cross().alias("cross"))
              .agg(F.count(F.lit(1)).alias("lines")))
    return counts.join(vocabulary.select("cross", "cross_code"), "cross", "left") \
                 .select("split", "visit_number", "cross", "cross_code", "lines")


def item_class_stats(coded: DataFrame, fields: dict[str, str] = AFFINITY_FIELDS) -> DataFrame:
    """Units bought and lines with a quantity per (split, class, item field, item): one aggregate
    that serves both the bulk test and the staple test."""
    long = explode_items(coded.withColumn("_p", purchase(F.col("scan_count"))), fields,
                         keep=["split", "trip_type", "_p"])
    return long.groupBy("split", "trip_type", "item_field", "item").agg(
        F.sum("_p").alias("_units"), F.count("_p").alias("_n"))


def bulk_from_stats(stats: DataFrame) -> DataFrame:
    per = stats.groupBy("item_field", "item").agg(
        (F.sum(F.when(F.col("split") == "train", F.col("_units")))
         / F.sum(F.when(F.col("split") == "train", F.col("_n")))).alias("train_mean"),
        (F.sum(F.when(F.col("split") == "test", F.col("_units")))
         / F.sum(F.when(F.col("split") == "test", F.col("_n")))).alias("test_mean"))
    bar = F.lit(BULK_DEFAULT)
    for field, value in BULK_THRESHOLDS.items():
        bar = F.when(F.col("item_field") == field, F.lit(value)).otherwise(bar)
    return per.where((F.col("train_mean") >= bar) | (F.col("test_mean") >= bar))


def bulk_items(coded: DataFrame, fields: dict[str, str] = AFFINITY_FIELDS) -> DataFrame:
    """Items whose mean units bought per line reach the bulk bar in either export."""
    return bulk_from_stats(item_class_stats(coded, fields))


def staples_from_stats(stats: DataFrame, bulk: DataFrame, min_mean: float = STAPLE_MIN_MEAN) -> DataFrame:
    """Staples from the shared statistics.

    The labelled rows are picked by conditional sums rather than a filter, so
    this branch reads the very same aggregate as the bulk test and Spark
    reuses its shuffle instead of scanning again.
    """
    is_train = F.col("split") == "train"
    kept = stats.join(bulk.select("item_field", "item"), ["item_field", "item"], "left_anti")
    return (kept.groupBy("item_field", "trip_type", "item")
            .agg((F.sum(F.when(is_train, F.col("_units"))) / F.sum(F.when(is_train, F.col("_n")))).alias("mean_purchase"))
            .where(F.col("trip_type").isNotNull() & (F.col("mean_purchase") >= min_mean)))


def class_staples(coded_train: DataFrame, bulk: DataFrame, fields: dict[str, str] = AFFINITY_FIELDS,
                  min_mean: float = STAPLE_MIN_MEAN) -> DataFrame:
    """(field, class, item) whose labelled lines of non-bulk items buy at least min_mean units on average."""
    return staples_from_stats(item_class_stats(coded_train.where(F.col("split") == "train"), fields), bulk, min_mean)


def _class_masks(table: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the classes that list the item, one bit of a number for each."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), class_index(F.col("trip_type")).cast("int"))
    return table.groupBy(*keys).agg(F.bit_or(bit).alias("_mask"))


def class_affinity(coded: DataFrame, staples: DataFrame, fields: dict[str, str] = AFFINITY_FIELDS) -> DataFrame:
    """Units each visit bought from each class's staple list, per item field (38 scores, all visits).

    Each line meets one class mask per item, so a line matching many classes
    is not copied per class.  Null items match no mask but stay, so every visit
    keeps a row per field without a separate list of visits.
    """
    long = explode_items(coded.withColumn("_p", purchase(F.col("scan_count"))), fields,
                         keep=["split", "visit_number", "_p"], drop_null=False)
    masked = long.join(F.broadcast(_class_masks(staples, ["item_field", "item"])), ["item_field", "item"], "left")
    k = len(TRIP_CLASSES)
    scores = masked.groupBy("split", "visit_number", "item_field").agg(
        *[F.sum(F.when(F.getbit("_mask", F.lit(i)) == 1, F.col("_p"))).alias(f"_s{i}") for i in range(k)])
    return scores.select("split", "visit_number", "item_field",
                         F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint") for i in range(k)])
                         .alias("scores"))


def class_affinity_job(coded: DataFrame, fields: dict[str, str] = AFFINITY_FIELDS) -> DataFrame:
    """Bulk items and staples from one shared aggregate, then the affinity scores of every visit."""
    stats = item_class_stats(coded, fields)
    return class_affinity(coded, staples_from_stats(stats, bulk_from_stats(stats)), fields)


def exclusive_item_list(coded_train: DataFrame, fields: dict[str, str] = EXCLUSIVE_FIELDS) -> DataFrame:
    long = explode_items(coded_train, fields, keep=["trip_type"])
    return (long.groupBy("item_field", "item").agg(F.min("trip_type").alias("exclusive_class"),
                                                    F.max("trip_type").alias("_max"))
            .where(F.col("exclusive_class") == F.col("_max")).drop("_max"))


def exclusive_item_features(coded: DataFrame, exclusive: DataFrame,
                            fields: dict[str, str] = EXCLUSIVE_FIELDS) -> DataFrame:
    """Signed net units per visit of each class-exclusive item it holds (long)."""
    long = explode_items(coded, fields, keep=["split", "visit_number", "scan_count"])
    return (long.join(F.broadcast(exclusive), ["item_field", "item"])
            .groupBy("split", "visit_number", "item_field", "item", "exclusive_class")
            .agg(bigint_sum(F.col("scan_count")).alias("net_units")))


def department_shares(lines: DataFrame) -> DataFrame:
    """Units and visit share per department, for purchases and for refunds."""
    from pyspark.sql import Window
    q = F.col("scan_count")
    per_dept = (lines.where(F.col("department_description").isNotNull())
                .groupBy("split", "visit_number", "department_description")
                .agg(bigint_sum(purchase(q)).alias("purchase"), bigint_sum(refund(q)).alias("refund")))
    long = per_dept.select("split", "visit_number", "department_description", F.inline(F.array(
        F.struct(F.lit("purchase").alias("measure"), F.col("purchase").alias("units")),
        F.struct(F.lit("refund").alias("measure"), F.col("refund").alias("units")))))
    w = Window.partitionBy("split", "visit_number", "measure")
    tot = F.sum("units").over(w)
    return long.select("split", "visit_number", "measure", "department_description", "units",
                       F.when(tot == 0, F.lit(0.0)).otherwise(F.col("units") / tot).alias("share"))


def fineline_rates(coded_train: DataFrame) -> DataFrame:
    """rate(f, c): share of the fineline's labelled lines that carry class c, as a 38-long array."""
    agg = coded_train.where(F.col("fineline_number").isNotNull()).groupBy("fineline_number").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("trip_type") == c).alias(f"_c{i}") for i, c in enumerate(TRIP_CLASSES)])
    return agg.select("fineline_number", F.array(
        *[(F.col(f"_c{i}") / F.col("_n")).alias(f"r{i}") for i in range(len(TRIP_CLASSES))]).alias("_rates"))


def fineline_class_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Mean class rate over each visit's lines with a fineline seen in training (0 when none)."""
    per_fine = lines.groupBy("split", "visit_number", "fineline_number").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_fine.join(F.broadcast(rates), "fineline_number", "left")
    k = len(TRIP_CLASSES)
    seen = F.col("_rates").isNotNull()
    agg = joined.groupBy("split", "visit_number").agg(
        F.sum(F.when(seen, F.col("_n"))).alias("_lines"),
        *[F.sum(F.col("_n") * F.col("_rates")[i]).alias(f"_s{i}") for i in range(k)])
    return agg.select("split", "visit_number", F.array(
        *[F.coalesce(F.col(f"_s{i}") / F.col("_lines"), F.lit(0.0)) for i in range(k)]).alias("rates"))


def dominant_companies(coded_train: DataFrame, share: float = DOMINANT_SHARE) -> DataFrame:
    """Companies whose labelled lines belong at least ``share`` to one class, with that class."""
    valid = coded_train.where(F.col("company_code").isNotNull() & (F.col("company_code") != "missing"))
    per_class = valid.groupBy("company_code", "trip_type").agg(F.count(F.lit(1)).alias("_n"))
    per_company = per_class.groupBy("company_code").agg(
        F.sum("_n").alias("_total"), F.max("_n").alias("_top"),
        F.min_by("trip_type", F.struct(-F.col("_n"), F.col("trip_type"))).alias("trip_type"))
    return per_company.where(F.col("_top") / F.col("_total") >= share).select("company_code", "trip_type")


def dominant_company_features(coded: DataFrame, dominant: DataFrame) -> DataFrame:
    per_company = (coded.groupBy("split", "visit_number", "company_code")
                   .agg(bigint_sum(purchase(F.col("scan_count"))).alias("_u")))
    joined = per_company.join(F.broadcast(dominant), "company_code", "left")
    agg = joined.groupBy("split", "visit_number").agg(
        _class_array(lambda c: F.sum(F.when(F.col("trip_type") == c, F.col("_u"))), "bigint").alias("units"))
    return agg


def exclusive_class_units(exclusive_long: DataFrame) -> DataFrame:
    """Per visit and item field, net units of exclusive items summed by their class (38-long)."""
    return exclusive_long.groupBy("split", "visit_number", "item_field").agg(
        _class_array(lambda c: F.sum(F.when(F.col("exclusive_class") == c, F.col("net_units"))), "bigint")
        .alias("units"))


def standardized_columns(df: DataFrame, cols: list[str], prefix: str = "z_") -> list[F.Column]:
    """(x - mean) / population deviation per column; a constant column gives 0.

    Means and deviations are one global aggregate whose few numbers reach the
    driver and come back as literals.
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or not s:
            out.append(F.lit(0.0).alias(f"{prefix}{c}"))
        else:
            out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}"))
    return out

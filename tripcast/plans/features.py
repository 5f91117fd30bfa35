"""Per-visit feature jobs over both exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import features as X
from tripcast.plans import _load
from tripcast.session import run_folder
from tripcast.sources.publish import publish

VISIT_COLUMNS = ["trip_type", "weekday", "scan_count", "department_description"]
ITEM_COLUMNS = ["trip_type", "scan_count", "department_description", "fineline_number", "upc"]


def build_visit_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per visit with units, label, day and line counts per shared department, published per export.

    Here and in the other jobs that publish, ``out`` is the folder to publish in; without one, a new folder under the
    session's checkpoint folder is taken.  The rows returned are read back from there.
    """
    table = X.build_visit_table(_load.lines(spark, base, by_visit=True, columns=VISIT_COLUMNS))
    return publish(out or run_folder(spark, "visit_table"), {"visits": table}, ("split",))["visits"]


def fineline_bag(spark: SparkSession, base: str) -> DataFrame:
    return X.fineline_bag(_load.lines(spark, base, by_visit=True, columns=["fineline_number"]))


def product_cross_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return X.cross_vocabulary(_load.lines(spark, base, codes=True))


def product_cross_bag(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines per visit and department-company cross; publishes the coded vocabulary, then the counts of each export."""
    coded = _load.lines(spark, base, by_visit=True, codes=True, columns=["department_description"])
    out = out or run_folder(spark, "product_crosses")
    vocabulary = publish(f"{out}/vocabulary", {"crosses": X.cross_vocabulary(coded)})["crosses"]
    return publish(f"{out}/bags", {"bags": X.product_cross_bag(coded, vocabulary)}, ("split",))["bags"]


def bulk_items(spark: SparkSession, base: str) -> DataFrame:
    return X.bulk_items(_load.lines(spark, base, codes=True))


def class_staples(spark: SparkSession, base: str) -> DataFrame:
    coded = _load.lines(spark, base, codes=True)
    return X.class_staples(_load.only(coded, "train"), X.bulk_items(coded))


def class_affinity_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How well each visit fits each class's staple items; publishes one block per item field and export."""
    scores = X.class_affinity_job(_load.lines(spark, base, by_visit=True, codes=True, columns=ITEM_COLUMNS))
    return publish(out or run_folder(spark, "class_affinity"), {"scores": scores}, ("item_field", "split"))["scores"]


def exclusive_item_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Net units of items that one class alone buys; publishes one block per item field and export."""
    coded = _load.lines(spark, base, by_visit=True, codes=True, columns=ITEM_COLUMNS)
    units = X.exclusive_item_features(coded, X.exclusive_item_list(_load.only(coded, "train")))
    return publish(out or run_folder(spark, "exclusive_items"), {"units": units}, ("item_field", "split"))["units"]


def department_shares(spark: SparkSession, base: str) -> DataFrame:
    return X.department_shares(_load.lines(spark, base, by_visit=True, columns=["scan_count", "department_description"]))


def fineline_class_rates(spark: SparkSession, base: str) -> DataFrame:
    lines = _load.lines(spark, base, by_visit=True, columns=["trip_type", "fineline_number"])
    return X.fineline_class_rates(lines, X.fineline_rates(_load.only(lines, "train")))


def dominant_company_features(spark: SparkSession, base: str) -> DataFrame:
    coded = _load.lines(spark, base, by_visit=True, codes=True, columns=["trip_type", "scan_count"])
    return X.dominant_company_features(coded, X.dominant_companies(_load.only(coded, "train")))


def standardize_visit_totals(spark: SparkSession, base: str) -> DataFrame:
    from tripcast.plans.summaries import visit_measures
    m = visit_measures(spark, base)
    return m.select("visit_number", *X.standardized_columns(m, ["purchase", "refund", "lines"]))


def _field_arrays(block: DataFrame, value: str, fields: list[str], prefix: str) -> DataFrame:
    """Turn a long (split, visit, item_field, array) block into one array column per field."""
    return block.groupBy("split", "visit_number").agg(
        *[F.first(F.when(F.col("item_field") == f, F.col(value)), ignorenulls=True).alias(f"{prefix}{f}")
          for f in fields])


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-visit model matrix: visit table and weekend flag, left-joined to every feature block.

    Label-derived blocks are fitted on the labelled export and applied to both.  All blocks read one kept copy of the lines,
    which are shuffled once; it is dropped when the matrix has been written to a new folder, from where it is read back.
    """
    coded = _load.lines(spark, base, by_visit=True, codes=True, columns=[*VISIT_COLUMNS, "fineline_number"])
    coded = coded.drop("upc", "standard_upc").persist()
    try:
        return publish(run_folder(spark, "training_table"), {"visits": visit_matrix(coded)})["visits"]
    finally:
        coded.unpersist()


def visit_matrix(coded: DataFrame) -> DataFrame:
    """Every feature block of the visits beside each other, from lines with decoded barcodes that are partitioned by visit."""
    from tripcast.functions.classes import TRIP_CLASSES
    from tripcast.functions.weekday import weekend_flag

    train = _load.only(coded, "train")
    table = X.build_visit_table(coded)
    counts = coded.groupBy("split", "visit_number").agg(F.count(F.lit(1)).alias("lines"))
    table = table.join(counts, ["split", "visit_number"]).withColumn("weekend", weekend_flag(F.col("weekday")))
    affinity = X.class_affinity_job(coded)
    aff = _field_arrays(affinity, "scores", list(X.AFFINITY_FIELDS), "affinity_")
    excl = X.exclusive_class_units(X.exclusive_item_features(coded, X.exclusive_item_list(train)))
    exc = _field_arrays(excl, "units", list(X.EXCLUSIVE_FIELDS), "exclusive_")
    shares = X.department_shares(coded).groupBy("split", "visit_number").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("measure") == m, F.struct(
            F.col("department_description").alias("department"), F.col("share"))))).alias(f"{m}_shares")
          for m in ("purchase", "refund")])
    rates = X.fineline_class_rates(coded, X.fineline_rates(train)).withColumnRenamed("rates", "fineline_rates")
    dominant = X.dominant_company_features(coded, X.dominant_companies(train)).withColumnRenamed(
        "units", "dominant_units")
    keys = ["split", "visit_number"]
    out = (table.join(aff, keys, "left").join(exc, keys, "left").join(shares, keys, "left")
           .join(rates, keys, "left").join(dominant, keys, "left"))
    zeros = F.array(*[F.lit(0).cast("bigint")] * len(TRIP_CLASSES))
    return out.select(
        *keys, "trip_type", "weekday", "weekday_index", "weekend", "purchase", "refund", "lines",
        "department_lines",
        *[F.coalesce(F.col(f"affinity_{f}"), zeros).alias(f"affinity_{f}") for f in X.AFFINITY_FIELDS],
        *[F.coalesce(F.col(f"exclusive_{f}"), zeros).alias(f"exclusive_{f}") for f in X.EXCLUSIVE_FIELDS],
        *[F.coalesce(F.col(f"{m}_shares"), F.array().cast("array<struct<department:string,share:double>>"))
          .alias(f"{m}_shares") for m in ("purchase", "refund")],
        "fineline_rates", "dominant_units")


def visit_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One sparse vector per visit from the narrow columns and the count and class-score blocks."""
    from tripcast.operators import vectors as V

    table = training_table(spark, base)
    vocab = _load.shared_departments(spark, base)
    df = V.department_counts(table, vocab)
    blocks = ["dept_vec"]
    from pyspark.ml.functions import array_to_vector
    arrays = ([f"affinity_{f}" for f in X.AFFINITY_FIELDS] + [f"exclusive_{f}" for f in X.EXCLUSIVE_FIELDS]
              + ["fineline_rates", "dominant_units"])
    for a in arrays:
        df = df.withColumn(f"_v_{a}", array_to_vector(F.transform(a, lambda v: v.cast("double"))))
        blocks.append(f"_v_{a}")
    df = V.assemble(df, ["purchase", "refund", "weekday_index", "weekend", "lines"], blocks)
    return df.select("split", "visit_number", "trip_type", "features")


def multi_field_bag(spark: SparkSession, base: str) -> DataFrame:
    """Lines per visit over department, fineline and company together (missing values as 'MISSING')."""
    from tripcast.operators import relational as R
    coded = _load.lines(spark, base, by_visit=True, codes=True, columns=["department_description", "fineline_number"])
    fields = {"department": "department_description", "fineline": "fineline_number", "company": "company_code"}
    return R.multi_field_bag(coded, fields)


def visit_features(spark: SparkSession, base: str) -> DataFrame:
    """Narrow visit table: units bought and returned, label, seven day indicators and shared-department
    line counts as columns (the department domain is small and fixed)."""
    from tripcast.operators import relational as R
    lines = _load.lines(spark, base, by_visit=True, columns=VISIT_COLUMNS)
    table = X.build_visit_table(lines)
    bag = R.department_bag(table, _load.shared_departments(spark, base))
    narrow = table.select("split", "visit_number", "trip_type", "purchase", "refund",
                          *R.weekday_indicators(F.col("weekday")))
    return narrow.join(bag, ["split", "visit_number"])


def second_stage_features(spark: SparkSession, base: str) -> DataFrame:
    """An earlier model's class probabilities beside the class rates of each visit's finelines, to train a second model.

    A visit that only the labelled export or only the stored scores have stays, with zeros for the other side.
    """
    from tripcast.functions.classes import TRIP_CLASSES, score_columns
    from tripcast.sources.scans import read_trip_scores

    lines = _load.train_lines(spark, base, by_visit=True, columns=["trip_type", "fineline_number"])
    labels = lines.groupBy("visit_number").agg(F.min("trip_type").alias("trip_type"))
    rates = X.fineline_class_rates(lines, X.fineline_rates(lines)).select("visit_number", "rates")
    scores = read_trip_scores(spark, base).groupBy("visit_number").agg(*[F.first(c).alias(c) for c in score_columns()])
    scores = scores.select("visit_number", F.lit(True).alias("scored"), F.array(*score_columns()).alias("probabilities"))
    zeros = F.array(*[F.lit(0.0)] * len(TRIP_CLASSES))
    return labels.join(rates, "visit_number").join(scores, "visit_number", "full_outer").select(
        "visit_number", "trip_type", F.coalesce("scored", F.lit(False)).alias("scored"),
        F.coalesce("probabilities", zeros).alias("probabilities"), F.coalesce("rates", zeros).alias("fineline_rates"))

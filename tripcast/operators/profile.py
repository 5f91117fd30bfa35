"""Data-quality profiles: types, nulls, cardinalities, distributions, runs and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import barcodes as B
from tripcast.functions.quantities import bigint_sum, purchase
from tripcast.operators import ranking
from tripcast.session import checkpoint_root


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored type, non-null count and row count per column of each table (rows as stored)."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        long = agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(types[c]).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
                     F.col("_rows").alias("row_count"))
            for i, c in enumerate(cols)])))
        out = long if out is None else out.unionByName(long)
    return out


def _split_columns(split: str, columns: list[str]) -> list[str]:
    return [c for c in columns if not (split == "test" and c == "trip_type")]


def column_cardinalities(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values (null counted as one) and nulls per split and column."""
    structs = []
    for c in columns:
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
    long = lines.select("split", F.inline(F.array(*structs)))
    long = long.where(~((F.col("split") == "test") & (F.col("column_name") == "trip_type")))
    per_value = long.groupBy("split", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("split", "column_name").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"))


def approx_column_cardinalities(raw: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per split and column; exact null counts over stored rows.

    One grouped pass over both exports; every sketch merges map-side, so the
    shuffle carries one fixed-size sketch per task and column.
    """
    agg = raw.groupBy("split").agg(
        *[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    long = agg.select("split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"),
                 F.col(f"_n{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(columns)])))
    return long.where(~((F.col("split") == "test") & (F.col("column_name") == "trip_type")))


def exact_quantiles(values: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of each group, interpolated between the two closest rows; nulls do not count.

    Rows are reduced to counts of values and ranked in ranges, so no task holds all values of a group.  Groups without
    a value are left out.
    """
    checkpoint_root(values.sparkSession)
    counts = values.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    upto = ranking.running_sums(counts, groups, [value], ranking.quantile_bucket(counts, value), ["n"])
    upto = upto.join(F.broadcast(counts.groupBy(*groups).agg(F.sum("n").alias("total"))), groups)
    place = {name: (F.col("total") - 1) * F.lit(share) for name, share in shares.items()}
    ends = [F.min(F.when(F.col("n_cum") > side(at), F.col(value))).alias(f"{name}_{end}")
            for name, at in place.items() for end, side in (("low", F.floor), ("high", F.ceil))]
    found = upto.groupBy(*groups, "total").agg(*ends)
    between = lambda name, at: F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (at - F.floor(at))
    return found.select(*groups, *[between(name, at).alias(name) for name, at in place.items()])


def numeric_summary(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per split and column."""
    long = lines.select("split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    long = long.where(~((F.col("split") == "test") & (F.col("column_name") == "trip_type")))
    v, groups = F.col("v"), ["split", "column_name"]
    moments = long.groupBy(*groups).agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                                        F.min(v).alias("min"), F.max(v).alias("max"))
    # One row for each split and column.
    quartiles = F.broadcast(exact_quantiles(long, groups, "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}))
    return moments.join(quartiles, groups, "left").select(*groups, "count", "mean", "std", "min", "q1", "q2", "q3", "max")


def missing_profile(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Null cells, lines with any null, and lines per split."""
    out = None
    for split in ("train", "test"):
        cols = _split_columns(split, columns)
        nulls = [F.col(c).isNull().cast("int") for c in cols]
        n_null = nulls[0]
        for x in nulls[1:]:
            n_null = n_null + x
        part = lines.where(F.col("split") == split).select(n_null.alias("_k"))
        agg = part.agg(F.count(F.lit(1)).alias("lines"),
                       F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("null_cells"),
                       F.count_if(F.col("_k") > 0).alias("rows_with_null"))
        agg = agg.select(F.lit(split).alias("split"), "lines", "null_cells", "rows_with_null")
        out = agg if out is None else out.unionByName(agg)
    return out


def missing_by_class(train_lines: DataFrame) -> DataFrame:
    no_code = F.col("upc").isNull() & F.col("fineline_number").isNull()
    return (train_lines.where(no_code).groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("no_barcode_fineline"),
        F.count_if(F.col("department_description").isNull()).alias("no_department_too")))


def barcode_length_profile(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("split", B.digit_count(F.col("upc")).alias("digits"))
            .agg(F.count(F.lit(1)).alias("lines")))


def basket_size_histogram(lines: DataFrame, width: int = 5, bins: int = 20) -> DataFrame:
    """Visits per fixed-width bin of units bought, plus an open last bin; empty bins included."""
    units = lines.groupBy("split", "visit_number").agg(bigint_sum(purchase(F.col("scan_count"))).alias("u"))
    binned = units.select("split", F.least(F.floor(F.col("u") / width) + 1, F.lit(bins + 1)).cast("int").alias("bin"))
    counts = binned.groupBy("split", "bin").agg(F.count(F.lit(1)).alias("visits"))
    spark = lines.sparkSession
    grid = (spark.range(1).select(F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
            .select("split", F.explode(F.sequence(F.lit(1), F.lit(bins + 1))).alias("bin")))
    totals = counts.groupBy("split").agg(F.sum("visits").alias("_all"))
    out = F.broadcast(grid).join(counts, ["split", "bin"], "left").join(totals, "split", "left")
    visits = F.coalesce(F.col("visits"), F.lit(0)).cast("bigint")
    return out.select("split", "bin", ((F.col("bin") - 1) * width).cast("int").alias("lower"),
                      visits.alias("visits"),
                      F.when(F.col("bin") <= bins, visits / (F.col("_all") * width)).alias("density"))


def class_box_stats(measures: DataFrame, names=("purchase", "refund")) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per class and measure."""
    long = measures.select("trip_type", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("v")) for m in names])))
    v = F.col("v").cast("double")
    stats = long.groupBy("trip_type", "measure").agg(
        F.count(F.lit(1)).alias("visits"), F.percentile(v, 0.25).alias("q1"),
        F.percentile(v, 0.5).alias("median"), F.percentile(v, 0.75).alias("q3"))
    stats = stats.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                 .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = long.join(stats.select("trip_type", "measure", "_lo", "_hi"), ["trip_type", "measure"])
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    whiskers = joined.groupBy("trip_type", "measure").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return stats.join(whiskers, ["trip_type", "measure"]).select(
        "trip_type", "measure", "visits", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def pair_histograms(measures: DataFrame, cap: int = 20) -> DataFrame:
    pairs = [("purchase_refund", "purchase", "refund"), ("purchase_lines", "purchase", "lines"),
             ("refund_lines", "refund", "lines")]
    b = {m: F.least(F.col(m), F.lit(cap)).cast("int") for m in ("purchase", "refund", "lines")}
    long = measures.select("trip_type", F.inline(F.array(*[
        F.struct(F.lit(name).alias("pair"), b[x].alias("x_bin"), b[y].alias("y_bin")) for name, x, y in pairs])))
    return long.groupBy("trip_type", "pair", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("visits"))


def fineline_department_conflicts(lines: DataFrame) -> DataFrame:
    pairs = (lines.where(F.col("fineline_number").isNotNull() & F.col("department_description").isNotNull())
             .groupBy("fineline_number", "department_description").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("fineline_number").agg(
        F.sort_array(F.collect_list("department_description")).alias("departments"),
        F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("departments") > 1))


def class_outlier_visits(train_lines: DataFrame) -> DataFrame:
    """Visits lacking the department carried by most visits of their class (ties: smallest name)."""
    visit_class = train_lines.groupBy("visit_number").agg(F.min("trip_type").alias("trip_type"))
    pairs = (train_lines.where(F.col("department_description").isNotNull())
             .select("visit_number", "department_description").distinct())
    support = (pairs.join(visit_class, "visit_number")
               .groupBy("trip_type", "department_description").agg(F.count(F.lit(1)).alias("n")))
    anchors = support.groupBy("trip_type").agg(
        F.min_by("department_description", F.struct(-F.col("n"), F.col("department_description"))).alias("anchor"),
        F.max("n").alias("n"))
    sizes = visit_class.groupBy("trip_type").agg(F.count(F.lit(1)).alias("visits"))
    anchors = anchors.join(sizes, "trip_type").select(
        "trip_type", "anchor", (F.col("n") / F.col("visits")).alias("anchor_share"))
    candidates = visit_class.join(anchors, "trip_type")
    lacking = candidates.join(
        pairs.withColumnRenamed("department_description", "anchor"), ["visit_number", "anchor"], "left_anti")
    return lacking.select("trip_type", "visit_number", F.col("anchor").alias("anchor_department"), "anchor_share")


def approx_basket_size_quantiles(measures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of lines and units per visit, per class and overall."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    long = measures.select("trip_type", F.inline(F.array(
        F.struct(F.lit("lines").alias("measure"), F.col("lines").cast("bigint").alias("v")),
        F.struct(F.lit("units").alias("measure"), F.col("purchase").cast("bigint").alias("v")))))
    def q(df, keys):
        return df.groupBy(*keys).agg(
            F.percentile_approx("v", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("visits"))
    per_class = q(long, ["trip_type", "measure"])
    overall = q(long, ["measure"]).select(F.lit(None).cast("int").alias("trip_type"), "measure", "_q", "visits")
    both = per_class.unionByName(overall)
    return both.select("trip_type", "measure", "visits", F.posexplode("_q").alias("_i", "value")) \
               .select("trip_type", "measure",
                       F.round((F.col("_i") + 1) / 10.0, 1).alias("p"),
                       F.col("value").cast("bigint").alias("value"), "visits")

"""Items over all baskets: the catalogue of barcodes, and which finelines are bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.barcodes import company_code, product_code, standard_upc
from tripcast.functions.quantities import bigint_sum, purchase, refund


def item_catalogue(lines: DataFrame) -> DataFrame:
    """One row per barcode: its codes, the department and fineline on most of its lines, reach and sales.

    Lines without a barcode are left out.  On a tie the smaller value is taken.
    """
    sold = lines.where(F.col("upc") != 0)
    q = F.col("scan_count")
    visits = sold.groupBy("upc", "visit_number").agg(
        F.count(F.lit(1)).alias("lines"), bigint_sum(purchase(q)).alias("purchase"), bigint_sum(refund(q)).alias("refund"))
    totals = visits.groupBy("upc").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("visits"),
                                       F.sum("purchase").alias("purchase"), F.sum("refund").alias("refund"))

    def usual(column: str, number: str) -> DataFrame:
        counts = sold.where(F.col(column).isNotNull()).groupBy("upc", column).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("upc").agg(F.min(F.struct(-F.col("n"), F.col(column)))[column].alias(column), F.count(F.lit(1)).alias(number))

    out = totals.join(usual("department_description", "departments"), "upc", "left").join(usual("fineline_number", "finelines"), "upc", "left")
    upc = F.col("upc")
    return out.select("upc", standard_upc(upc).alias("standard_upc"), company_code(upc).alias("company_code"),
                      product_code(upc).alias("product_code"), "department_description", "fineline_number",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("departments", "finelines")],
                      "lines", "visits", "purchase", "refund")


def fineline_baskets(lines: DataFrame) -> DataFrame:
    """The distinct finelines that each visit bought; a visit that bought none has an empty basket."""
    bought = F.when(F.col("scan_count") > 0, F.col("fineline_number"))
    return lines.groupBy("visit_number").agg(F.sort_array(F.collect_set(bought)).alias("items"))


def frequent_sets(baskets: DataFrame, support: str) -> tuple[DataFrame, int]:
    """(items, visits) of every item set that a share of ``support`` of the baskets hold, and the number of baskets.

    The sets are mined with prefix trees, which Spark builds per group of items.
    """
    total = baskets.count()
    least = max(1, math.ceil(Fraction(support) * total))
    # Half a basket less keeps the limit exact when the share is multiplied out again.
    sets = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    return sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("visits")), total


def rules(sets: DataFrame, total: int, confidence: str) -> DataFrame:
    """Every frequent set of two or more items, parted into one consequent and the rest, that holds often enough.

    ``visits`` counts the baskets with the whole set.  The limits of support and confidence are decimal texts, so they are
    exact and inclusive.
    """
    least = Fraction(confidence)
    parted = sets.where(F.size("items") > 1).select("items", "visits", F.explode("items").alias("consequent"))
    parted = parted.withColumn("rest", F.array_remove("items", F.col("consequent")))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("visits").alias("with_consequent"))
    out = parted.join(sets.select(F.col("items").alias("rest"), F.col("visits").alias("with_rest")), "rest").join(alone, "consequent")
    out = out.where(F.col("visits") * least.denominator >= F.col("with_rest") * least.numerator)
    share = F.col("visits") / F.col("with_rest")
    return out.select(F.array_join(F.col("rest").cast("array<string>"), "_").alias("antecedent"), "consequent", "visits",
                      (F.col("visits") / F.lit(total)).alias("support"), share.alias("confidence"),
                      (share / (F.col("with_consequent") / F.lit(total))).alias("lift"))

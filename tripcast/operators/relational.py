"""General table operations used by the jobs: selective filters, keyed block joins, sorts, slices, bags.

Each is a few DataFrame calls; they exist so that the null rules are written
once: a negated list filter keeps null rows, block joins fill absent blocks
with zeros, sorts put nulls last.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.weekday import DAY_NAMES


def filter_in(df: DataFrame, col: str, values: list, negate: bool = False) -> DataFrame:
    """Keep rows whose value is in the list, or (negated) delete them; deletion keeps null rows."""
    hit = F.col(col).isin(*values)
    return df.where(~F.coalesce(hit, F.lit(False))) if negate else df.where(hit)


def filter_nulls(df: DataFrame, cols: list[str], mode: str = "drop") -> DataFrame:
    """``mode='select'`` keeps rows with a null in any column; ``'drop'`` removes them."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null) if mode == "select" else df.where(~any_null)


def join_blocks(base: DataFrame, blocks: dict[str, DataFrame], key: list[str], how: str = "left",
                fill: float | None = 0) -> DataFrame:
    """Join feature blocks on a key, prefixing each block's columns with its name; fill absent cells."""
    out = base
    added = []
    for name, block in blocks.items():
        cols = [c for c in block.columns if c not in key]
        renamed = block.select(*key, *[F.col(c).alias(f"{name}_{c}") for c in cols])
        out = out.join(renamed, key, how)
        added += [f"{name}_{c}" for c in cols]
    if fill is not None:
        numeric = [f.name for f in out.schema.fields if f.name in added
                   and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
        out = out.na.fill(fill, subset=numeric)
    return out


def sort_rows(df: DataFrame, keys: list[str], ascending: list[bool] | bool = True) -> DataFrame:
    """Sort on several keys with nulls last in both directions."""
    asc = ascending if isinstance(ascending, list) else [ascending] * len(keys)
    return df.orderBy(*[F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, asc)])


def slice_rows(df: DataFrame, order: list[str], offset: int = 0, n: int | None = None) -> DataFrame:
    """Rows offset .. offset + n - 1 in the given order (a head when offset is 0)."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(n) if n is not None else out


def union_rows(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def clean_name(value: str) -> str:
    """A column-safe name for a category value (categories hold commas, slashes and spaces)."""
    return re.sub(r"[^0-9A-Za-z]+", "_", value).strip("_") or "blank"


def one_hot(df: DataFrame, index_col: str, size: int, out_col: str) -> DataFrame:
    """One indicator per category index 0..size-1, none dropped."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": size, "name": index_col}}
    tagged = df.withColumn(index_col, F.col(index_col).cast("double").alias(index_col, metadata=meta))
    enc = OneHotEncoder(inputCols=[index_col], outputCols=[out_col], dropLast=False)
    return enc.fit(tagged).transform(tagged)


def department_bag(visit_table: DataFrame, vocab: list[str], prefix: str = "department_") -> DataFrame:
    """Wide line counts per shared department (a small, fixed domain), zero when absent."""
    exploded = visit_table.select("split", "visit_number", F.inline("department_lines"))
    wide = exploded.groupBy("split", "visit_number").pivot("department", vocab).agg(F.sum("lines"))
    names = {d: f"{prefix}{clean_name(d)}" for d in vocab}
    wide = wide.select("split", "visit_number", *[F.coalesce(F.col(f"`{d}`"), F.lit(0)).cast("bigint")
                                                   .alias(names[d]) for d in vocab])
    return visit_table.select("split", "visit_number").join(wide, ["split", "visit_number"], "left") \
        .na.fill(0, subset=list(names.values()))


def multi_field_bag(coded: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Lines per visit over several category fields at once, long: (visit, field, value, lines)."""
    from tripcast.functions.items import explode_items
    long = explode_items(coded, fields, keep=["split", "visit_number"], drop_null=False)
    long = long.withColumn("item", F.coalesce("item", F.lit("MISSING")))
    return (long.groupBy("split", "visit_number", "item_field", "item").agg(F.count(F.lit(1)).alias("lines"))
            .withColumnRenamed("item", "value"))


def weekday_indicators(day: Column) -> list[Column]:
    """Seven 0/1 columns, one per canonical day."""
    return [F.when(day == d, 1).otherwise(0).alias(f"weekday_{d}") for d in DAY_NAMES]

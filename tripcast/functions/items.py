"""Item fields of a scan line in long form: one row per line and item field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default item fields and the line column that holds each, as text.
ITEM_COLUMNS = {
    "department_description": "department_description",
    "fineline_number": "fineline_number",
    "company_code": "company_code",
    "product_code": "product_code",
}


def item_text(col: str) -> Column:
    return F.col(col).cast("string")


def explode_items(df: DataFrame, fields: dict[str, str], keep: list[str],
                  drop_null: bool = True) -> DataFrame:
    """Unpivot the given item columns into (item_field, item) rows.

    ``fields`` maps the output label of a field to its column.  Null items are
    removed unless ``drop_null`` is false.
    """
    pairs = F.array(*[F.struct(F.lit(label).alias("item_field"), item_text(col).alias("item"))
                      for label, col in fields.items()])
    out = df.select(*keep, F.inline(pairs))
    if drop_null:
        out = out.where(F.col("item").isNotNull())
    return out

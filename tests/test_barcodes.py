from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripcast.functions import barcodes as B

# Worked examples of the check-digit rule and the company/product cut.
CASES = [
    (None, "missing", "missing", "missing"),
    (0, "missing", "missing", "missing"),
    (834, "000000008341", "008", "34"),
    (2238403510, "022384035102", "22384", "03510"),
    (68113152929, "681131529297", "81131", "52929"),
    (5710000264, "057100002649", "57100", "00264"),
    (89470001026, "894700010267", "94700", "01026"),
    (978098958656, "9780989586566", "80989", "58656"),
    (501138607481, "5011386074818", "11386", "07481"),
    (55, "000000000550", "000", "55"),
    (99999, "000000999991", "999", "99"),
    (100000, "000001000009", "00001", "00000"),
]


def test_fixed_values(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "upc bigint")
    got = {r["upc"]: (r["standard_upc"], r["company_code"], r["product_code"])
           for r in B.with_barcodes(df).collect()}
    for upc, std, company, product in CASES:
        assert got[upc] == (std, company, product), upc


def _valid(code: str) -> bool:
    digits = [int(c) for c in code]
    body, check = digits[:-1], digits[-1]
    total = sum(d * (3 if i % 2 == 0 else 1) for i, d in enumerate(reversed(body)))
    return (total + check) % 10 == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=100, max_value=999_999_999_999), min_size=1, max_size=30))
def test_check_digit_validates(spark, upcs):
    df = spark.createDataFrame([(u,) for u in upcs], "upc bigint")
    for r in B.with_barcodes(df).collect():
        assert _valid(r["standard_upc"])
        assert len(r["standard_upc"]) in (12, 13)


def test_digit_count(spark):
    df = spark.createDataFrame([(None,), (0,), (7,), (123456789012,)], "upc bigint")
    got = [r[0] for r in df.select(B.digit_count(F.col("upc"))).collect()]
    assert got == [1, 1, 1, 12]

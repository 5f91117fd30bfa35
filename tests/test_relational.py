from pyspark.sql import functions as F

from tripcast.operators import relational as R


def test_negated_list_filter_keeps_nulls(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "d string")
    assert sorted(r["d"] or "" for r in R.filter_in(df, "d", ["A"], negate=True).collect()) == ["", "B"]
    assert [r["d"] for r in R.filter_in(df, "d", ["A"]).collect()] == ["A"]


def test_filter_nulls_and_sort(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "a int, b int")
    assert R.filter_nulls(df, ["a", "b"]).count() == 1
    assert R.filter_nulls(df, ["a", "b"], "select").count() == 2
    assert [r["a"] for r in R.sort_rows(df, ["a"], False).collect()] == [3, 1, None]
    assert [r["a"] for r in R.slice_rows(df.where("a is not null"), ["a"], 1, 1).collect()] == [3]


def test_join_blocks_fill_and_prefix(spark):
    base = spark.createDataFrame([(1,), (2,)], "visit_number long")
    block = spark.createDataFrame([(1, 5)], "visit_number long, units long")
    out = {r["visit_number"]: r["dd_units"] for r in R.join_blocks(base, {"dd": block}, ["visit_number"]).collect()}
    assert out == {1: 5, 2: 0}


def test_one_hot_keeps_every_category(spark):
    df = spark.createDataFrame([(0,), (2,)], "i int")
    vecs = [r["v"].size for r in R.one_hot(df, "i", 4, "v").collect()]
    assert vecs == [4, 4]


def test_clean_names():
    assert R.clean_name("CANDY, GUM & MORE") == "CANDY_GUM_MORE"

"""Relational and quality operators on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators import (
    age_bands,
    conform_schema,
    count_where,
    describe_columns,
    distinct_count,
    drop_nulls,
    drop_sentinel,
    filter_all_flags,
    filter_any_equals,
    group_conditional_rate,
    group_count,
    most_frequent,
    null_profile,
    row_count,
    top_k,
    top_k_lookup,
    validate_schema,
)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_filters(spark):
    df = spark.createDataFrame(
        [("a", 1, True, True), ("b", None, True, False), ("a", 3, None, True)], "`Team 1` string, n int, f1 boolean, f2 boolean"
    )
    assert len(_rows(filter_any_equals(df.withColumn("t2", F.lit("b")), ["Team 1", "t2"], "a"))) == 2
    assert len(_rows(filter_any_equals(df.withColumn("t2", F.lit(None).cast("string")), ["Team 1", "t2"], "b"))) == 1
    assert _rows(filter_all_flags(df, ["f1", "f2"]).select("n")) == [(1,)]


def test_nulls_and_sentinels(spark):
    df = spark.createDataFrame([(1, "NULL"), (2, None), (3, "null"), (None, "x")], "n int, age string")
    assert _rows(drop_nulls(df, ["n"]).select("n")) == [(1,), (2,), (3,)]
    assert _rows(drop_sentinel(df, "age").select("n")) == [(3,), (None,)]
    nan = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert _rows(drop_nulls(nan, ["x"])) == [(1.0,)]


def test_age_bands(spark):
    df = spark.createDataFrame([(17,), (18,), (65,), (66,), (None,)], "a int")
    assert [r[0] for r in df.select(age_bands("a")).collect()] == ["Minor", "Adult", "Adult", "Senior", "Senior"]
    assert df.select(age_bands("a", unknown_label="Unknown")).collect()[-1][0] == "Unknown"


def test_top_k_lookup(spark):
    scores = spark.createDataFrame([(1, 5.0), (2, 4.0), (3, 5.0)], "k int, s double")
    names = spark.createDataFrame([(1, "one"), (3, "three")], "k int, name string")
    top = top_k_lookup(scores, [F.col("s").desc(), F.col("k").asc()], 2, names, "k")
    assert sorted(_rows(top)) == [(1, "one", 5.0), (3, "three", 5.0)]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 4.0), ("a", 2.0)], "g string, x double")
    assert _rows(row_count(df)) == [(5,)]
    assert _rows(distinct_count(df, "g")) == [(3,)]
    assert _rows(count_where(df, F.col("x") > 1)) == [(3,)]
    assert sorted(_rows(group_count(df, "g")), key=str) == sorted([("a", 3), ("b", 1), (None, 1)], key=str)
    assert sorted(_rows(group_count(df, "g", "x")), key=str) == sorted([("a", 3), ("b", 0), (None, 1)], key=str)
    rate = {r.g: (r.rows, r.hits, r.rate) for r in group_conditional_rate(df, "g", F.col("x") >= 2).collect()}
    assert rate["a"] == (3, 2, 2 / 3) and rate["b"] == (1, 0, 0.0)


def test_ordering(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), (None, 2)], "k string, n int")
    assert _rows(top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], 2)) == [("a", 2), ("b", 2)]
    assert _rows(most_frequent(df, "n")) == [(2, 3)]


def test_profiles(spark):
    df = spark.createDataFrame([(1, "x", float("nan")), (None, "", 2.0), (3, None, None)], "n int, s string, d double")
    nulls = {r.column_name: (r.data_type, r.null_count) for r in null_profile(df).collect()}
    assert nulls == {"n": ("int", 1), "s": ("string", 1), "d": ("double", 1)}
    stats = {r.column_name: r for r in describe_columns(df, ["n"]).collect()}
    assert (stats["n"]["count"], stats["n"]["mean"], stats["n"]["min"], stats["n"]["max"]) == (2, 2.0, 1.0, 3.0)
    mixed = {r.column_name: r for r in describe_columns(df).collect()}
    assert mixed["s"].min == "" and mixed["s"].max == "x" and mixed["s"].mean is None


def test_schema_check_and_conform(spark):
    df = spark.createDataFrame([("12", 3_000_000_000, "x"), ("abc", 1, "y")], "a string, b long, extra string")
    expected = StructType(
        [StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("missing", StringType())]
    )
    report = {r.column_name: (r.expected_type, r.actual_type, r.lost_values) for r in validate_schema(df, expected).collect()}
    assert report == {"a": ("int", "string", 1), "b": ("int", "bigint", 1), "missing": ("string", None, 0)}
    conformed = conform_schema(df, expected)
    assert conformed.columns == ["a", "b", "extra"]
    assert _rows(conformed) == [(12, None, "x"), (None, 1, "y")]
    same = spark.createDataFrame([(1,)], "a int")
    assert validate_schema(same, StructType([StructField("a", IntegerType())])).count() == 0

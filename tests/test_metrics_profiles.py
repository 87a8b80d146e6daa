"""Metrics, profiles and cleaning on small hand-built tables, odd rows included."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagehand.functions.clean import nan_to_null, null_filter, project_distinct
from stagehand.operators import profile as P

NAN, INF = float("nan"), float("inf")


def test_null_and_distinct_counts_keep_nan_and_signed_zero_rules(spark):
    df = spark.createDataFrame([(NAN,), (NAN,), (None,), (0.0,), (-0.0,), (INF,)], "x double")
    row = P.column_profile(df).collect()[0]
    assert (row.rows, row.missing_values, row.unique_values) == (6, 1, 4)


def test_nan_to_null_keeps_infinity_and_is_idempotent(spark):
    df = spark.createDataFrame([(NAN, "NaN"), (NAN, "a"), (None, None), (0.0, "b"), (-0.0, "c"), (INF, "d")], "x double, s string")
    once = nan_to_null(df)
    vals = [r.x for r in once.collect()]
    assert sum(v is None for v in vals) == 3
    assert INF in vals
    assert [r.s for r in once.collect()] == ["NaN", "a", None, "b", "c", "d"]
    assert sorted(map(str, nan_to_null(once).collect())) == sorted(map(str, once.collect()))


def test_blank_counts_follow_falsy_values(spark):
    strings = spark.createDataFrame([(None,), ("",), (" ",), ("0",)], "s string")
    assert P.blank_counts(strings).collect()[0].blank_count == 2
    doubles = spark.createDataFrame([(None,), (0.0,), (NAN,), (1.0,)], "d double")
    row = P.blank_counts(doubles).collect()[0]
    assert (row.blank_count, row.null_count) == (2, 1)


def test_dotted_header_is_profiled_under_its_name(spark):
    df = spark.createDataFrame([(1,), (None,)], "`a.b` int")
    row = P.column_profile(df).collect()[0]
    assert (row.column_name, row.missing_values, row.unique_values) == ("a.b", 1, 2)


def test_empty_table_profiles(spark):
    empty = spark.createDataFrame([], "milestone_at string, milestone_code string, object_id string")
    assert [tuple(r) for r in P.column_profile(empty).collect()] == [
        ("milestone_at", "StringType()", 0, 0, 0),
        ("milestone_code", "StringType()", 0, 0, 0),
        ("object_id", "StringType()", 0, 0, 0),
    ]
    assert tuple(P.feed_profile(empty).collect()[0]) == (0, None, None, 0, 0)
    assert [r.row_count for r in P.table_profile(empty).collect()] == [0, 0, 0]


def test_feed_profile_counts_missing_ids_and_null_code(spark):
    df = spark.createDataFrame(
        [("2001-01-02", "FUNDING", "c:1"), ("01/01/2001", None, ""), ("2001-01-03", "funding", None), (None, "FUNDING", " ")],
        "milestone_at string, milestone_code string, object_id string",
    )
    assert tuple(P.feed_profile(df).collect()[0]) == (4, "01/01/2001", "2001-01-03", 3, 2)


def test_distinct_count_equals_distinct_projection(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("A",), ("a ",), (None,)], "s string")
    assert P.distinct_counts(df).collect()[0].distinct_count == project_distinct(df, "s").count() == 4


def test_null_filter_keeps_only_null(spark):
    df = spark.createDataFrame([(1, None), (2, NAN), (3, 0.0)], "id int, x double")
    assert [r.id for r in null_filter(df, "x").collect()] == [1]


def test_approx_profile_is_exact_for_small_and_close_for_large(spark):
    df = spark.range(0, 20000).select(
        F.col("id"), (F.col("id") % 7).alias("small"), F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("big")
    )
    got = {r.column_name: r for r in P.approx_column_profile(df).collect()}
    assert got["small"].unique_values == 7
    assert abs(got["id"].unique_values - 20000) <= 0.05 * 20000
    exact_big = df.select("big").distinct().count()
    assert abs(got["big"].unique_values - exact_big) <= 0.05 * exact_big
    assert got["big"].missing_values == df.where("big IS NULL").count()


def test_null_counts_keep_nan_apart(spark):
    df = spark.createDataFrame([(NAN, "x"), (None, None), (1.0, "")], "d double, s string")
    got = {r.column_name: (r.null_count, r.nan_count) for r in P.null_counts(df).collect()}
    assert got == {"d": (1, 1), "s": (1, None)}
    assert not math.isnan(0.0)


def test_duplicate_summary_matches_brute_force(spark):
    from stagehand.operators.duplicates import duplicate_summary

    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", NAN), (1, "a", NAN), (None, "a", None), (None, "a", None),
            (2, None, 1.0), (2, "b", 1.0), (3, "c", 2.0), (3, "c", 2.0), (3, "c", 2.0)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    got = duplicate_summary(df).collect()[0]
    assert tuple(got) == (11, 6, 5, 4)


def test_profiles_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 13).alias("a"),
        F.when(F.col("id") % 5 == 0, None).otherwise((F.col("id") % 101).cast("string")).alias("b"),
        F.when(F.col("id") % 7 == 0, F.lit(float("nan"))).otherwise(F.col("id") / 3).alias("c"),
    )
    base = sorted(map(tuple, P.column_profile(df).collect()))
    for n in (1, 3, 17):
        assert sorted(map(tuple, P.column_profile(df.repartition(n)).collect())) == base
        assert sorted(map(tuple, P.blank_counts(df.repartition(n)).collect())) == sorted(map(tuple, P.blank_counts(df).collect()))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["", " ", "0", "a", "NULL"])), st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))), min_size=0, max_size=30))
def test_blank_count_is_at_least_null_count(spark, rows):
    df = spark.createDataFrame(rows, "s string, d double")
    for r in P.blank_counts(df).collect():
        assert r.blank_count >= r.null_count

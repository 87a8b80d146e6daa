"""Salted joins give the plain join's rows while spreading hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagehand.operators.joins import hot_keys, salted_join


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    big = spark.range(0, 4000).select(
        F.col("id"), F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k")
    )
    big = big.unionByName(spark.createDataFrame([(99999, None)], "id long, k string"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("nomatch", 4)], "k string, v int")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(small, "k", how).select("id", "k", "v").collect()), key=str)
        salted = sorted(map(tuple, salted_join(big, small, ["k"], how, salt_by=F.col("id"), salts=8).select("id", "k", "v").collect()), key=str)
        assert salted == plain
    assert [r.k for r in hot_keys(big, ["k"], 0.25).collect()] == ["hot"]

"""Approximate statistics for large tables: quantiles, heavy hitters and
distinct counts, each a single aggregate with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.clean import nan_to_null_column
from stagehand.session import read_table

#: Percentiles reported for raised amounts.
PERCENTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_raised_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of raised_amount_usd (NULL and NaN left out).

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task;
    its rank error is at most n / accuracy, so 10000 gives 0.0001 * n.
    """
    fr = read_table(spark, tables_dir, "funding_rounds")
    v = nan_to_null_column(F.col("raised_amount_usd"))
    q = fr.agg(F.percentile_approx(v, PERCENTILES, accuracy).alias("q"))
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    return q.select(F.posexplode(ps).alias("i", "p"), "q").select(
        F.col("p").cast("double").alias("p"),
        F.try_element_at(F.col("q"), F.col("i") + 1).cast("double").alias("value"),
    )


def approx_heavy_investors(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Investors behind at least ``min_share`` of all investments.

    Counting per investor is an ordinary partial aggregate, so even an
    investor in a third of all rows costs one row per map task; the shares it
    reports are exact, which is within any sketch tolerance.
    """
    inv = read_table(spark, tables_dir, "investments")
    per = inv.groupBy("investor_object_id").agg(F.count(F.lit(1)).alias("n"))
    total = inv.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per.join(F.broadcast(total), F.lit(True))
        .where(F.col("n") >= F.lit(min_share) * F.col("_total"))
        .select("investor_object_id", (F.col("n") / F.col("_total")).alias("share"))
    )


def approx_distinct_investors_per_year(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per year of record creation: exact investments, estimated investors."""
    inv = read_table(spark, tables_dir, "investments")
    return inv.groupBy(F.year("created_at").alias("year")).agg(
        F.count(F.lit(1)).alias("investments"),
        F.approx_count_distinct("investor_object_id", rsd).alias("investors"),
    )

"""Sketch-based queries stay within their stated error; the learned checks
beat simple baselines on held-out data."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from stagehand.plans import models, sketches
from stagehand.session import read_table


def test_quantiles_within_rank_error(spark, sf001):
    got = sketches.approx_raised_amount_quantiles(spark, sf001).collect()
    values = sorted(
        r.raised_amount_usd
        for r in read_table(spark, sf001, "funding_rounds").select("raised_amount_usd").collect()
        if r.raised_amount_usd is not None and not math.isnan(r.raised_amount_usd)
    )
    n = len(values)
    for row in got:
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_investors_threshold_and_shares(spark, odd):
    inv = read_table(spark, odd, "investments")
    n = inv.count()
    exact = {r.investor_object_id: r["count"] / n for r in inv.groupBy("investor_object_id").count().collect()}
    got = {r.investor_object_id: r.share for r in sketches.approx_heavy_investors(spark, odd).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(exact[k] - s) <= 0.001 for k, s in got.items())


def test_distinct_investors_per_year_within_five_percent(spark, sf001):
    inv = read_table(spark, sf001, "investments")
    exact = {
        r.year: (r.n, r.d)
        for r in inv.groupBy(F.year("created_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("investor_object_id").alias("d"))
        .collect()
    }
    for r in sketches.approx_distinct_investors_per_year(spark, sf001).collect():
        n, d = exact[r.year]
        assert r.investments == n and abs(r.investors - d) <= 0.05 * d


def test_imputer_beats_majority_on_held_out_rounds(spark, data_root):
    rounds = read_table(spark, os.path.join(data_root, "sf0.1"), "funding_rounds")
    allowed = rounds.where(F.col("funding_round_type").isin(*models.FUNDING_ROUND_TYPES))
    train, test = allowed.randomSplit([0.8, 0.2], seed=11)
    hidden = test.withColumn("true_type", F.col("funding_round_type")).withColumn("funding_round_type", F.lit("unknown"))
    proposed = models.propose_round_types(hidden, training=train).join(
        hidden.select("funding_round_id", "true_type"), "funding_round_id"
    )
    accuracy = proposed.where(F.col("proposed_type") == F.col("true_type")).count() / proposed.count()
    majority = test.groupBy("funding_round_type").count().agg(F.max("count")).first()[0] / test.count()
    assert proposed.where(F.col("method") == "model").count() == proposed.count()
    assert accuracy > majority + 0.1


def test_imputer_fixes_spelling_first(spark):
    df = spark.createDataFrame(
        [(1, "series a", "a", 1e6, 2), (2, "SERIES  B", "b", 2e6, 3), (3, "Seed", "seed", 1e5, 1), (4, None, "seed", 1e5, 1)],
        "funding_round_id long, funding_round_type string, funding_round_code string, raised_amount_usd double, participants int",
    )
    got = {r.funding_round_id: (r.proposed_type, r.method) for r in models.propose_round_types(df).collect()}
    assert got[1] == ("Series A", "spelling") and got[2] == ("Series B", "spelling")
    assert got[4][1] == "model" and 3 not in got


def test_anomaly_flags_outliers_and_sentinels(spark):
    rows = [(i, "Seed", "USD", 2010, 1e6 * (1 + (i % 10) / 10)) for i in range(200)]
    rows += [(1000, "Seed", "USD", 2010, 5e12), (1001, "Seed", "USD", 2010, 0.0), (1002, "Seed", "USD", 2010, float("nan"))]
    rows += [(1003, "Seed", "USD", 2010, None), (1004, "Seed", "USD", 2010, 1.5e6)]
    df = spark.createDataFrame(
        rows, "funding_round_id long, funding_round_type string, raised_currency_code string, year int, raised_amount_usd double"
    ).withColumn("funded_at", F.make_date("year", F.lit(6), F.lit(1))).drop("year")
    got = {r.funding_round_id: r.reason for r in models.flag_round_amounts(df).collect()}
    assert got[1000] == "unusually_high" and got[1001] == "zero_amount" and got[1002] == "nan_amount"
    assert got[1003] is None and got[1004] is None
    assert sum(r is not None for k, r in got.items() if k < 1000) == 0


def test_approx_profile_of_organizations_within_bounds(spark, data_root):
    from stagehand.plans import profiling

    tables = os.path.join(data_root, "sf0.1")
    exact = {r.column_name: r for r in profiling.column_profile_organizations(spark, tables).collect()}
    for r in profiling.approx_column_profile_organizations(spark, tables).collect():
        e = exact[r.column_name]
        assert (r.data_type, r.rows, r.missing_values) == (e.data_type, e.rows, e.missing_values)
        if e.unique_values < 100:
            assert r.unique_values == e.unique_values
        else:
            assert abs(r.unique_values - e.unique_values) <= 0.05 * e.unique_values


def test_naive_bayes_counts_do_not_depend_on_partitions(spark):
    from pyspark.sql import functions as F

    from stagehand.operators.learn import naive_bayes_fit

    rows = spark.createDataFrame([(f"l{i % 2}", f"v{i % 2}{i % 3}") for i in range(60)], "label string, value string")
    fit = lambda df: sorted(map(tuple, naive_bayes_fit(df, F.col("label"), {"f": F.col("value")})[0].collect()))
    assert fit(rows) == fit(rows.repartition(7)) == fit(rows.repartition(3, "value"))
    assert len(fit(rows)) == 6 and all(value[1] == label[1] for label, _, value, _ in fit(rows))

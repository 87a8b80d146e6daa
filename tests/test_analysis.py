"""Funding stages of organizations with very many dates."""

from __future__ import annotations

from stagehand.plans.analysis import STAGES, stage_dates


def test_stages_of_an_organization_with_thousands_of_dates(spark):
    days = spark.range(3000).selectExpr("'c:1' AS object_id", "date_add(DATE '2000-01-01', CAST(id AS INT)) AS day")
    rounds = None
    for i, stage in enumerate(STAGES):  # each stage also has dates before the preceding one was reached
        part = days.selectExpr("object_id", f"date_sub(day, {1000 * (i > 0)}) AS funded_at", f"'{stage}' AS funding_round_type").where(f"funded_at < '2000-01-01' OR funded_at >= date_add(DATE '2000-01-01', {i})")
        rounds = part if rounds is None else rounds.unionByName(part)
    (row,) = stage_dates(rounds).collect()
    assert [str(day) for day in row.reached] == ["2000-01-01", "2000-01-02", "2000-01-03", "2000-01-04"]

"""Suggested rules, repairs, merged organizations, staged nested values and live profiles over hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from stagehand.operators import conformance
from stagehand.operators.quality import allowed_values, evaluate_rules, rules_from_table
from stagehand.plans import merging
from stagehand.plans.conformance import repair_nonconforming_values
from stagehand.sinks import fs
from stagehand.sinks.staging import StagingArea


def test_suggested_rules_are_the_tightest_that_pass(spark):
    rows = [(i, "B" if i % 2 else "a ", f"t{i}", None if i < 2 else 1.0, None) for i in range(300)] + [(300, "", "t1", float("nan"), None)]
    datasets = {"d": spark.createDataFrame(rows, "id long, few string, many string, x double, nothing string"), "empty": spark.createDataFrame([], "id long, s string")}
    found = conformance.suggest_rules(datasets, 3)
    limits = {r.column_name: r.max_null_percentage for r in found.collect() if r.dimension == "completeness"}
    assert limits == {"id": 0, "few": 0, "many": 0, "x": Decimal("0.67"), "nothing": 100}  # 2 of 301 is 0.664...
    assert [(r.dataset, r.column_name, r.allowed_values) for r in found.collect() if r.dimension == "consistency"] == [("d", "few", ["", "B", "a "])]
    rules = rules_from_table(found.selectExpr("1 as rule_id", "*"))
    assert all(r.passed for r in evaluate_rules(rules, datasets).collect())
    assert conformance.suggest_rules(datasets, 2).where("dimension = 'consistency'").count() == 0


def test_repairs_take_the_first_match_and_leave_the_rest(spark):
    rule = allowed_values("d", "v", ["Seed", "SEED ", "IPO"], 7)
    df = spark.createDataFrame([(" seed\t",), (" seed\t",), ("SEED ",), ("ipo",), ("i po",), ("",), (None,)], "v string")
    found = {(r.rule_id, r.value, r.repaired_value, r.records) for r in conformance.violating_values(df, [rule]).collect()}
    assert found == {(7, " seed\t", "Seed", 2), (7, "ipo", "IPO", 1), (7, "i po", None, 1), (7, "", None, 1)}
    good, hopeless = conformance.repair_rows(df, [rule])
    assert sorted(map(str, (r.v for r in good.collect()))) == ["IPO", "None", "SEED ", "Seed", "Seed"]
    assert {r.v for r in hopeless.collect()} == {"i po", ""}
    again, none = conformance.repair_rows(good, [rule])
    assert sorted(map(str, again.collect())) == sorted(map(str, good.collect())) and none.isEmpty()


def test_repaired_and_quarantined_rows_are_staged(spark, sf001, scratch):
    found = repair_nonconforming_values(spark, sf001, scratch).where("dataset = 'funding_rounds' and repaired_value is null").collect()
    staging = StagingArea(spark, scratch)
    total = spark.read.parquet(f"{sf001}/funding_rounds.parquet").count()
    quarantined = staging.read("funding_rounds_quarantine")
    assert quarantined.count() == sum(r.records for r in found) > 0
    assert staging.read("funding_rounds").count() == total - quarantined.count()


def test_merged_records_and_references(spark):
    day = lambda d: None if d is None else dt.datetime(2010, 1, d)
    rows = [
        (1, "c:1", "Ada", None, "open", None, "", "DE", day(1)),
        (2, "c:2", "ADA", "web", None, dt.date(2001, 1, 1), None, "FR", day(3)),
        (3, "c:3", None, "games", "closed", None, None, "GB", None),
        (4, "c:2", "Other", None, None, None, None, None, day(1)),
    ]
    organizations = spark.createDataFrame(
        rows, "org_id long, object_id string, name string, category_code string, status string, founded_at date, domain string, country_code string, updated_at timestamp_ntz"
    )
    clusters = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 3)], "org_id long, cluster_id long, cluster_size long")
    survivors = merging.survivor_map(organizations, clusters)
    merged = {r.org_id: r for r in merging.merge_records(organizations, survivors).collect()}
    assert tuple(merged[1]) == (1, "c:1", 3, "ADA", "web", "open", dt.date(2001, 1, 1), "", "FR")
    assert tuple(merged[4])[:4] == (4, "c:2", 1, "Other")
    table = spark.createDataFrame([(1, "c:3", "c:2"), (2, "c:9", None), (3, "C:3", "c:1")], "id long, a string, b string")
    moved = merging.redirect(table, ["a", "b"], merging.by_object_id(survivors))
    assert {tuple(r) for r in moved.collect()} == {(1, "c:1", "c:1"), (2, "c:9", None), (3, "C:3", "c:1")}

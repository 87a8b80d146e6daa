"""Delivery comparison, reference discovery, erasure, replay and forecasts over small tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stagehand.operators.values import compare_deliveries, find_references
from stagehand.plans import forecast
from stagehand.plans.erasure import erase, people_references
from stagehand.session import read_table
from stagehand.sinks.evolving import EvolvingTable
from stagehand.sinks.staging import StagingArea


def test_exchanged_deliveries_exchange_the_figures(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1, "a", nan), (2, "a", 0.0), (3, None, None), (4, "b", 1.0)], "id long, s string, x double")
    after = spark.createDataFrame([(1, "A", -0.0), (1, "a", nan)], before.schema)
    found = {r.column_name: tuple(r)[1:] for r in compare_deliveries(before, after).collect()}
    assert found == {"id": (4, 2, 0, 0, 0, 3, 0.75), "s": (4, 2, 1, 0, 1, 1, 0.5), "x": (4, 2, 1, 0, 0, 1, 0.5)}
    back = {r.column_name: tuple(r)[1:] for r in compare_deliveries(after, before).collect()}
    assert back == {c: (b, a, mb, ma, lost, new, d) for c, (a, b, ma, mb, new, lost, d) in found.items()}
    assert {r.distance for r in compare_deliveries(before, after.limit(0)).collect()} == {None}


def test_references_are_found_from_values_alone(spark):
    owners = spark.createDataFrame([(1, "x"), (2, ""), (2, "")], "id int, code string")
    things = spark.createDataFrame([(1, 10, "x"), (1, 11, "X"), (9, 12, None), (None, 13, "")], "owner long, nr long, code string")
    found = {(r.column_name, r.key_column): (r.references, r.matched) for r in find_references({"owners": owners, "things": things}).collect()}
    assert found == {("things.owner", "owners.id"): (3, 2), ("things.code", "owners.code"): (3, 2), ("owners.code", "things.code"): (3, 3)}


def test_erased_people_leave_no_reference(spark, sf001, scratch):
    staging, names = StagingArea(spark, scratch), people_references()
    for name in names:
        staging.overwrite(name, read_table(spark, sf001, name))
    asked = read_table(spark, sf001, "people").where("person_id % 7 = 0")
    first = {r.table_name: r for r in erase(staging, asked, names).collect()}
    assert all(r.rows_before == r.rows_erased + r.rows_after for r in first.values()) and first["people"].rows_erased > 0
    assert all(r.rows_erased == 0 and r.rows_after == first[r.table_name].rows_after for r in erase(staging, asked, names).collect())


def test_replayed_records_are_accounted_for(spark, scratch):
    # Made-up records, some of them damaged on purpose.
    record = lambda i, day: json.dumps({"milestone_id": i, "updated_at": day})
    whole = [(1, 1, record(1, "2001")), (1, 2, record(1, "2002")), (2, 1, record(2, "2001")), (2, 2, "never whole")]
    damaged = [(r, s, x if (r, s) == (1, 2) else x[:-1]) for r, s, x in whole]
    schema, table = "request_id long, seq int, record string", EvolvingTable(StagingArea(spark, scratch), "milestones")
    table.load(spark.createDataFrame(damaged, schema))
    resent = spark.createDataFrame(whole, schema)
    for _ in range(2):
        table.load(resent)
        found = {(r.request_id, r.seq): (r.milestone_id, r.outcome) for r in table.replayed(resent).collect()}
        assert found == {(1, 1): (1, "superseded"), (2, 1): (2, "current"), (2, 2): (None, "unresolved")}
    assert {r.milestone_id: r.updated_at for r in table.read().collect()} == {1: "2002", 2: "2001"}


def test_estimates_ignore_what_came_later(spark, sf001, scratch):
    day = dt.date(2012, 1, 1)
    found = {r.org_id: r for r in forecast.predict_acquisitions(spark, sf001).collect()}
    assert found and all(0 <= r.probability <= 1 for r in found.values()) and any(r.acquired for r in found.values())
    dates = {"funding_rounds": "funded_at", "acquisitions": "acquired_at", "relationships": "start_at"}
    for name in ("organizations", "investments", *dates):
        table = read_table(spark, sf001, name)
        if name in dates:
            table = table.where(F.col(dates[name]).isNull() | (F.col(dates[name]) < day))
        elif name == "organizations":
            table = table.withColumn("status", F.lit("closed"))
        table.write.parquet(f"{scratch}/{name}.parquet")
    again = {r.org_id: r for r in forecast.predict_acquisitions(spark, scratch).collect()}
    assert {i: r.probability for i, r in again.items()} == {i: r.probability for i, r in found.items()}
    assert not any(r.acquired for r in again.values())

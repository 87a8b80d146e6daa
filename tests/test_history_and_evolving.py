"""Histories of full loads and staging tables that grow with their records, over hand-written rows."""

from __future__ import annotations

import itertools
import json

import pytest

from pyspark.sql import types as T

from stagehand.sinks.evolving import EvolvingTable
from stagehand.sinks.history import SnapshotHistory
from stagehand.sinks.staging import StagingArea, StagingError
from stagehand.sources.records import merge_types


def test_versions_cover_updates_deletions_and_returns(spark, scratch):
    history = SnapshotHistory(spark, f"{scratch}/history", "id")
    load = lambda rows: spark.createDataFrame(rows, "id long, name string, amount double")
    loads = [
        [(1, "a", 1.0), (2, None, None), (3, "c", float("nan"))],
        [(1, "A", 1.0), (2, None, None), (3, "c", float("nan")), (4, "d", 0.0)],
        [(1, "a", 1.0), (3, "c", float("nan")), (4, "d", -0.0)],
        [(2, None, None), (3, "c", float("nan"))],
    ]
    for i, rows in enumerate(loads, 1):
        assert history.add(load(rows), i) and not history.add(load([]), i)
    found = {(r.row.id, r.first_load, r.last_load, r.is_current, r.change, r.row.name) for r in history.versions().collect()}
    assert found == {
        (1, 1, 1, False, "inserted", "a"), (1, 2, 2, False, "updated", "A"), (1, 3, 3, False, "updated", "a"),
        (2, 1, 2, False, "inserted", None), (2, 4, 4, True, "inserted", None),
        (3, 1, 4, True, "inserted", "c"), (4, 2, 3, False, "inserted", "d"),
    }
    with pytest.raises(StagingError):
        history.add(load([]), 0)


def test_history_of_empty_loads_and_new_columns(spark, scratch):
    history = SnapshotHistory(spark, f"{scratch}/history", "id")
    for i, rows in enumerate([[], [], [(1, "a")], []], 1):
        history.add(spark.createDataFrame(rows, "id long, name string"), i)
    assert [tuple(r)[:4] for r in history.versions().select("first_load", "last_load", "is_current", "row.name").collect()] == [(3, 3, False, "a")]
    history.add(spark.createDataFrame([(1, "a", 5)], "id long, name string, rank int"), 5)
    history.add(spark.createDataFrame([(1, "a")], "id long, name string"), 6)
    found = history.versions().select("first_load", "last_load", "row.rank").collect()
    assert {tuple(r) for r in found} == {(3, 3, None), (5, 5, 5), (6, 6, None)}


def test_merged_types_do_not_depend_on_order():
    kinds = ["void", "bigint", "double", "string", "struct<a:bigint>", "struct<a:void,b:array<double>>", "array<bigint>"]
    types = [T.DataType.fromDDL(k) for k in kinds]
    for a, b, c in itertools.product(types, repeat=3):
        assert merge_types(a, b) == merge_types(b, a)
        assert merge_types(merge_types(a, b), c) == merge_types(a, merge_types(b, c))


#: Made-up records: fields appear later, change their type, collide in case; some records are damaged.
RECORDS = [
    (1, 1, {"milestone_id": 1, "updated_at": "2001", "valuation_usd": 5, "note": None}),
    (1, 2, {"milestone_id": 2, "updated_at": "2001", "rank": 7, "Object_ID": "x"}),
    (2, 1, {"milestone_id": 2, "updated_at": "2002", "rank": 2.5, "tags": [1]}),
    (2, 2, {"milestone_id": 3, "note": "new", "object_id": "c:1"}),
    (3, 1, {"milestone_id": 1, "updated_at": "2000", "rank": 1}),
    (3, 2, {"milestone_id": "4"}),
]
DAMAGED = [(1, 3, '{"milestone_id": 9'), (2, 3, "[]"), (3, 3, None)]


def test_any_order_of_loads_gives_the_same_table(spark, scratch):
    rows = [(r, s, json.dumps(x)) for r, s, x in RECORDS] + DAMAGED
    results = []
    for n, order in enumerate([(1, 2, 3), (3, 2, 1), (2, 1, 2, 3, 3), (0,)]):
        table = EvolvingTable(StagingArea(spark, f"{scratch}/{n}"), "milestones")
        for request in order:
            chosen = [x for x in rows if request in (0, x[0])]
            table.load(spark.createDataFrame(chosen, "request_id long, seq long, record string"))
        results.append((table.read().schema.simpleString(), sorted(map(str, table.read().collect())), sorted(map(str, table.quarantine().collect()))))
    assert all(r == results[0] for r in results)
    found = {r.milestone_id: r for r in table.read().collect()}
    assert set(found) == {1, 2, 3} and table.quarantine().count() == 4
    assert (found[1]["rank"], found[2]["rank"], found[3].note, found[2].record_Object_ID) == (None, 2.5, "new", None)
    assert found[1].valuation_usd == 5.0 and found[3].object_id == "c:1"


def test_many_requests_share_a_few_loads(spark, scratch, monkeypatch):
    # Made-up records: every request revises one milestone and adds another; fields appear midway.
    rows = [(r, 1, json.dumps({"milestone_id": 0, "updated_at": f"{r:03}", **({"rank": r} if r > 20 else {})})) for r in range(40)]
    rows += [(r, 2, json.dumps({"milestone_id": r + 1, "updated_at": "1"})) for r in range(40)] + [(7, 3, "{"), (None, 1, '{"milestone_id": 99}')]
    table, whole = (EvolvingTable(StagingArea(spark, f"{scratch}/{n}"), "milestones") for n in "ab")
    records = spark.createDataFrame(rows, "request_id long, seq long, record string")
    loaded, load = [], table.load
    monkeypatch.setattr(table, "load", lambda part: (loaded.append([r.request_id for r in part.collect()]), load(part)))
    table.load_in_order(records, loads=4)
    whole.load(records)
    assert 1 < len(loaded) <= 4 and sorted(sum(loaded, []), key=str) == sorted((r[0] for r in rows), key=str)
    assert all(max(a, key=lambda r: r or 0) < min(b) for a, b in itertools.pairwise(loaded))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, whole.read().collect()))
    assert table.quarantine().collect() == whole.quarantine().collect()

"""Latest-revision merge and JSON record typing."""

from __future__ import annotations

import math
from pyspark.sql import types as T

from stagehand.operators.revisions import latest_by_key
from stagehand.plans.feed import current_milestones_from_records
from stagehand.sources.records import record_schema


def test_latest_revision_wins_with_null_stamp_lowest_and_ties_by_request(spark):
    df = spark.createDataFrame(
        [
            (1, None, 9, 0, "null stamp"),
            (1, "2001-01-01", 1, 0, "old"),
            (1, "2001-02-01", 1, 1, "new"),
            (2, "2001-01-01", 1, 0, "first"),
            (2, "2001-01-01", 2, 0, "same stamp, later request"),
            (None, "2009-01-01", 1, 0, "no key"),
        ],
        "k long, updated_at string, request_id long, seq int, v string",
    )
    got = {r.k: r.v for r in latest_by_key(df, "k", ["updated_at", "request_id", "seq"]).collect()}
    assert got == {1: "new", 2: "same stamp, later request"}


def test_schema_inference_widens_numbers_and_types_null_fields_as_text(spark):
    records = ['{"id": 1, "n": 1, "z": null}', '{"id": 2, "n": 2.5, "z": null, "x": {"k": 1}}']
    df = spark.createDataFrame([(r,) for r in records], "record string")
    schema = {f.name: f.dataType.simpleString() for f in record_schema(df, known=T.StructType([])).fields}
    assert schema == {"id": "bigint", "n": "double", "x": "struct<k:bigint>", "z": "string"}


def test_quarantine_keeps_unusable_rows_whole(spark):
    from stagehand.plans.feed import unparseable

    # Made-up records for the test: truncated JSON, an array, a string id and a float id.
    rows = [(1, 0, '{"milestone_id": 1}'), (1, 1, '{"milestone_id": 2'), (1, 2, "[1]"),
            (1, 3, '{"milestone_id": "3"}'), (1, 4, '{"milestone_id": 4.5}'), (1, 5, '{"milestone_id": 6, "x": NaN}')]
    df = spark.createDataFrame(rows, "request_id long, seq int, record string")
    assert sorted(r.seq for r in unparseable(df).collect()) == [1, 2, 3, 4]


def test_current_revision_in_history_equals_merge(spark, odd):
    from stagehand.plans.feed import merge_milestone_revisions, milestone_revision_history

    cols = ["milestone_id", "updated_at", "milestone_at", "milestone_code", "object_id", "valuation_usd"]
    history = milestone_revision_history(spark, odd)
    current = history.where("is_current").select(*cols)
    assert sorted(map(str, current.collect())) == sorted(map(str, merge_milestone_revisions(spark, odd).select(*cols).collect()))
    assert history.where("valid_to IS NULL AND NOT is_current").count() == 0


def test_new_fields_become_columns(spark):
    records = ['{"milestone_id": 1, "round": 2, "seq": "x"}', '{"milestone_id": 2, "round": NaN, "Object_ID": null}']
    feed = spark.createDataFrame([(1, i, r) for i, r in enumerate(records)], "request_id long, seq int, record string")
    schema = record_schema(feed)
    assert [f.simpleString() for f in schema.fields[-3:]] == ["record_Object_ID:string", "round:double", "record_seq:string"]
    rows = {r.milestone_id: r for r in current_milestones_from_records(feed, schema).collect()}
    assert (rows[1]["round"], rows[1].record_seq, rows[2]["round"]) == (2.0, "x", None)

"""Lossless range splits, staging overwrite and merge, and staging job
failure handling."""

from __future__ import annotations

import os

import pytest
from stagehand.sinks.staging import StagingArea, StagingError


def test_overwrite_replaces_schema_and_rows(spark, scratch):
    area = StagingArea(spark, scratch)
    area.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string"))
    area.overwrite("t", spark.createDataFrame([(9.5,), (8.5,)], "x double"))
    out = area.read("t")
    assert out.columns == ["x"] and sorted(r.x for r in out.collect()) == [8.5, 9.5]


def test_overwrite_from_itself_is_refused(spark, scratch):
    area = StagingArea(spark, scratch)
    area.overwrite("t", spark.createDataFrame([(1,)], "id int"))
    with pytest.raises(StagingError):
        area.overwrite("t", area.read("t"))
    assert area.read("t").count() == 1


def test_checksums_ignore_order_but_see_changes(spark):
    from stagehand.operators.duplicates import table_checksum

    df = spark.createDataFrame([(1, "a", 0.0), (2, None, float("nan")), (2, None, float("nan"))], "k int, s string, x double")
    same = spark.createDataFrame([(2, None, float("nan")), (1, "a", -0.0), (2, None, float("nan"))], "k int, s string, x double")
    fewer = spark.createDataFrame([(1, "a", 0.0), (2, None, float("nan"))], "k int, s string, x double")
    changed = spark.createDataFrame([(1, "b", 0.0), (2, None, float("nan")), (2, None, float("nan"))], "k int, s string, x double")
    sums = [table_checksum(d).first().checksum for d in (df, same, fewer, changed)]
    assert sums[0] == sums[1] and sums[0] != sums[2] and sums[0] != sums[3]

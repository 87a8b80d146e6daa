"""Erase people from staged tables on request, with counts as proof."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.sinks.staging import StagingArea
from stagehand.sources.records import parse_record_map, typed_value


def people_references() -> dict[str, Column]:
    """How the rows of each staged table name a person."""
    return {
        "people": F.col("object_id"),
        "relationships": F.col("person_object_id"),
        "investments": F.col("investor_object_id"),
        "milestone_feed": typed_value(parse_record_map(F.col("record"))["object_id"], T.StringType()),
    }


def erase(staging: StagingArea, erased: DataFrame, references: Mapping[str, Column]) -> DataFrame:
    """Rewrite each staged table of ``references`` without the rows that refer to an id in ``erased`` (``object_id``).

    Ids match exactly. Each table is replaced whole, so no reader sees half of
    it. Returns ``table_name, rows_before, rows_erased, rows_after`` and
    ``people_erased``, the distinct ids the removed rows referred to.
    """
    gone = erased.where("object_id is not null").select(F.col("object_id").alias("_who")).distinct().withColumn("_gone", F.col("_who"))
    rows = []
    for name, who in references.items():
        marked = staging.read(name).withColumn("_who", who).join(gone, "_who", "left")
        before = marked.agg(F.count(F.lit(1)).alias("rows"), F.count("_gone").alias("erased"), F.count_distinct("_gone").alias("people")).first()
        after = staging.overwrite(name, marked.where("_gone is null").drop("_who", "_gone"), from_itself=True)
        rows.append((name, before.rows, before.erased, after, before.people))
    return staging.spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long, rows_after long, people_erased long")

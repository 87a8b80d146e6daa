"""Exact duplicate-row counts and order-independent table checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.metrics import FLOATING, col


def _normalised(df: DataFrame) -> list[Column]:
    """Values as grouping compares them: NaN alike, -0.0 as 0.0, NULL marked."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, FLOATING):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        out.append(F.struct(c.isNull().alias("n"), c.alias("v")))
    return out


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``rows, distinct_rows, duplicate_rows, duplicated_groups``.

    One grouping over all columns; copies of a row are counted where they are
    read, so a row repeated very often reaches the shuffle once per task.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    rows, distinct = F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint"), F.count(F.lit(1))
    return groups.agg(
        rows.alias("rows"),
        distinct.alias("distinct_rows"),
        (rows - distinct).alias("duplicate_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicated_groups"),
    )


def table_checksum(df: DataFrame) -> DataFrame:
    """One row: ``rows, checksum`` where the checksum is the sum of row hashes,
    so it ignores row order but counts every repeat."""
    h = F.xxhash64(*_normalised(df)).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("checksum"))

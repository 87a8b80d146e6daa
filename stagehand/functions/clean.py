"""Row-preserving cleaning transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.metrics import FLOATING, col


def nan_to_null_column(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace float NaN with NULL in every top-level float or double column.

    Infinities, zeros, nested values and the text ``"NaN"`` are left alone.
    One projection, so it stays inside whole-stage code generation, and it is
    idempotent.
    """
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, FLOATING):
            c = nan_to_null_column(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN and 0.0 are values)."""
    return df.where(col(column).isNull())


def project_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL kept as one value."""
    return df.select(col(column)).distinct()

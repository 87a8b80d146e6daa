"""Profiles of any DataFrame, each computed as one aggregate (a single scan).

The per-column figures are built as aggregate Columns, evaluated together, and
turned from one wide row into one row per column with ``inline``. Nothing but
the result rows reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions import metrics as M


def _unpivot(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, columns_per_pass: int | None = None) -> DataFrame:
    """Per column: ``column_name, data_type, rows, missing_values, unique_values``.

    ``missing_values`` counts NULLs; ``unique_values`` counts distinct values with
    NULL as one value. By default every column is profiled in one aggregate;
    ``columns_per_pass`` splits very wide tables into several aggregates.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if columns_per_pass and len(fields) > columns_per_pass:
        parts = [
            column_profile(df.select(*[M.col(f.name) for f in fields[i : i + columns_per_pass]]))
            for i in range(0, len(fields), columns_per_pass)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    aggs = [M.row_count().alias("_rows")]
    for i, f in enumerate(fields):
        c = M.col(f.name)
        aggs.append(M.null_count(c).alias(f"_m{i}"))
        aggs.append(M.distinct_count(c, f.dataType).alias(f"_u{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(M.type_name(f.dataType)).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_m{i}").alias("missing_values"),
            F.col(f"_u{i}").alias("unique_values"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(wide, rows)


def _hashable(c: Column, dtype) -> Column:
    """One 64-bit hash per value; -0.0 is hashed as 0.0 and every NaN alike."""
    if isinstance(dtype, M.FLOATING):
        c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    elif isinstance(dtype, T.MapType):
        c = F.array_sort(F.map_entries(c))
    return F.xxhash64(c)


def approx_column_profile(df: DataFrame, log_size: int = 14) -> DataFrame:
    """Column profile with sketched distinct counts for large, wide tables.

    Values are unpivoted into (column, hash) pairs and grouped by column, so
    each column carries one theta sketch through a single partial aggregation.
    Row and NULL counts are exact; distinct counts are exact while they fit the
    sketch (2^``log_size`` values) and within about 1 % beyond.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(i, f.name, M.type_name(f.dataType)) for i, f in enumerate(fields)],
        "i int, column_name string, data_type string",
    )
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("i"), _hashable(M.col(f.name), f.dataType).alias("h"), M.col(f.name).isNull().alias("n"))
            for i, f in enumerate(fields)
        ]
    )
    values = F.theta_sketch_estimate(F.theta_sketch_agg(F.when(~F.col("n"), F.col("h")), F.lit(log_size)))
    per_column = (
        df.select(F.inline(pairs))
        .groupBy("i")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("n").alias("missing_values"),
            (F.coalesce(values, F.lit(0)) + F.max(F.col("n").cast("int"))).alias("unique_values"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing_values", "unique_values")]
    return meta.join(per_column, "i", "left").select("column_name", "data_type", *counts)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, data_type, row_count`` (one counting scan)."""
    wide = df.agg(M.row_count().alias("_rows"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(M.type_name(f.dataType)).alias("data_type"),
            F.col("_rows").alias("row_count"),
        )
        for f in df.schema.fields
    ]
    return _unpivot(wide, rows)


def feed_profile(df: DataFrame, date_col: str = "milestone_at", code_col: str = "milestone_code", id_col: str = "object_id") -> DataFrame:
    """One row: ``total_records, range_start, range_end, unique_codes, missing_ids``.

    The range compares the date text by code point (no parsing); distinct codes
    count NULL as one value; an id is missing when NULL or the empty string. An
    empty input gives 0, NULL, NULL, 0, 0.
    """
    d, c, i = M.col(date_col), M.col(code_col), M.col(id_col)
    lo, hi = M.value_range(d)
    return df.agg(
        M.row_count().alias("total_records"),
        lo.alias("range_start"),
        hi.alias("range_end"),
        M.distinct_count(c, df.schema[code_col].dataType).alias("unique_codes"),
        F.count_if(i.isNull() | (i == "")).alias("missing_ids"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, null_count, nan_count`` (NaN kept apart from NULL)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = M.col(f.name)
        aggs += [M.null_count(c).alias(f"_n{i}"), M.nan_count(c, f.dataType).alias(f"_x{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_x{i}").alias("nan_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpivot(wide, rows)


def blank_counts(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, blank_count, null_count`` (blank as a feed means it)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = M.col(f.name)
        aggs += [M.blank_count(c, f.dataType).alias(f"_b{i}"), M.null_count(c).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_b{i}").alias("blank_count"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpivot(wide, rows)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, distinct_count`` with NULL as one value."""
    fields = df.schema.fields
    wide = df.agg(*[M.distinct_count(M.col(f.name), f.dataType).alias(f"_u{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_u{i}").alias("distinct_count"))
        for i, f in enumerate(fields)
    ]
    return _unpivot(wide, rows)

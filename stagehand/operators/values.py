"""What the values of columns tell about tables: shifts between two deliveries, and columns that refer to keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.metrics import FLOATING, INTEGRAL, col


def compare_deliveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per column of two deliveries of a table.

    ``column_name, rows_before, rows_after, missing_before, missing_after,
    new_values, lost_values`` (distinct ones found in one delivery only) and
    ``distance``, half the summed differences of the values' shares of the rows
    (0: equal shares, 1: nothing in common; NULL if a delivery is empty).

    All columns are compared in one grouping of 64-bit value hashes, counted
    where they are read, so neither long nor very common values travel.
    """
    pairs = []
    for f in before.schema:
        c = col(f.name)
        if isinstance(f.dataType, FLOATING):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), F.when(c.isNotNull(), F.xxhash64(c)).alias("value")))
    tagged = before.withColumn("_late", F.lit(0)).unionByName(after.withColumn("_late", F.lit(1)))
    values = tagged.select("_late", F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count_if(F.col("_late") == 0).alias("b"), F.count_if(F.col("_late") == 1).alias("a"))
    # The deliveries' sizes make one row.
    sizes = tagged.agg(F.count_if(F.col("_late") == 0).alias("rows_before"), F.count_if(F.col("_late") == 1).alias("rows_after"))
    missing, a, b = F.col("value").isNull(), F.col("a"), F.col("b")
    compared = values.join(F.broadcast(sizes), F.lit(True)).groupBy("column_name", "rows_before", "rows_after").agg(
        F.sum(F.when(missing, b).otherwise(0)).alias("missing_before"),
        F.sum(F.when(missing, a).otherwise(0)).alias("missing_after"),
        F.count_if(~missing & (b == 0)).alias("new_values"),
        F.count_if(~missing & (a == 0)).alias("lost_values"),
        # Whole numbers add up exactly, in any order.
        F.sum(F.abs(a.cast("decimal(19,0)") * F.col("rows_before") - b.cast("decimal(19,0)") * F.col("rows_after"))).alias("apart"),
    )
    whole = F.col("rows_before").cast("double") * F.col("rows_after").cast("double")
    return compared.withColumn("distance", F.when(whole > 0, F.col("apart").cast("double") / 2 / whole)).drop("apart")


def find_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of a key and another column that have values in common.

    ``column_name, key_column`` (both as table.column), ``references`` (non-NULL
    values of the column, row by row), ``matched`` (those that occur in the key)
    and ``match_share``. Whole-number and text columns are looked at; a key is
    one in which no value occurs twice, equal rows counting once. A value meets
    the columns that hold it, never other rows, so a very common value is no
    more work than a rare one.
    """
    parts = []
    for name, df in tables.items():
        rows = df.groupBy(*(col(c) for c in df.columns)).agg(F.count(F.lit(1)).alias("_copies"))
        pairs = [
            F.struct(F.lit(f"{name}.{f.name}").alias("c"), F.lit(isinstance(f.dataType, T.StringType)).alias("text"), col(f.name).cast("string").alias("value"))
            for f in df.schema
            if isinstance(f.dataType, (*INTEGRAL, T.StringType))
        ]
        parts.append(rows.select("_copies", F.inline(F.array(*pairs))).where("value is not null"))
    held = reduce(DataFrame.unionByName, parts).groupBy("c", "text", "value").agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("rows"))
    # One row per column.
    columns = held.groupBy("c").agg(F.sum("n").alias("references"), (F.max("rows") == 1).alias("is_key"))
    told = held.join(F.broadcast(columns), "c").groupBy("text", "value").agg(F.collect_list(F.struct("c", "n", "references", "is_key")).alias("holders"))
    keys = F.filter("holders", lambda h: h["is_key"])
    both = told.where(F.size(keys) > 0).select("holders", F.explode(keys).alias("key")).select("key", F.explode("holders").alias("h")).where("h.c <> key.c")
    matched = both.groupBy(F.col("h.c").alias("column_name"), F.col("key.c").alias("key_column"), F.col("h.references").alias("references")).agg(F.sum("h.n").alias("matched"))
    return matched.withColumn("match_share", F.col("matched") / F.col("references"))

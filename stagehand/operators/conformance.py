"""Rules derived from data, and values repaired to meet rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.metrics import col
from stagehand.functions.text import trim_ws
from stagehand.operators.profile import approx_column_profile
from stagehand.operators.quality import COMPLETENESS, CONSISTENCY, Rule, violation_predicate

#: Values that a column's sketch counts exactly are 2 to this power; beyond them it stops growing.
SKETCH_LOG_SIZE = 8


def suggest_rules(datasets: Mapping[str, DataFrame], most_values: int = 20) -> DataFrame:
    """The tightest rules that ``datasets`` meet: ``dataset, dimension, column_name, max_null_percentage, allowed_values``.

    Every column gets the smallest completeness limit with two decimals that it
    meets; text columns with at most ``most_values`` values (fewer than a
    hundred) also get the list of them. First each column is counted by a sketch
    of bounded size, so columns of long and varied text cost little; only the
    values of those with few are then gathered. Datasets without rows give no
    rules.
    """
    if not 0 < most_values < 100:
        raise ValueError("most_values must lie between 1 and 99")
    parts = []
    for name, df in datasets.items():
        # One row per column.
        found = [r for r in approx_column_profile(df, SKETCH_LOG_SIZE).collect() if r.rows]
        limits = [(name, COMPLETENESS, r.column_name, -(-10_000 * r.missing_values // r.rows), None) for r in found]
        parts.append(df.sparkSession.createDataFrame(limits, "dataset string, dimension string, column_name string, cents long, allowed_values array<string>"))
        text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
        distinct = {r.column_name: r.unique_values - (r.missing_values > 0) for r in found}
        few = [c for c, n in distinct.items() if c in text and 0 < n <= most_values]
        if few:
            pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in few))
            values = df.select(F.inline(pairs)).where("value is not null").groupBy("column_name").agg(F.array_sort(F.collect_set("value")).alias("allowed_values"))
            parts.append(values.select(F.lit(name).alias("dataset"), F.lit(CONSISTENCY).alias("dimension"), "column_name", F.lit(None).cast("long").alias("cents"), "allowed_values"))
    rules = reduce(DataFrame.unionByName, parts)
    return rules.select("dataset", "dimension", "column_name", (F.col("cents") / F.lit(100)).cast("decimal(5,2)").alias("max_null_percentage"), "allowed_values")


def repair(rule: Rule, value: Column) -> Column:
    """The first allowed value that equals ``value`` but for case and white space at the ends; NULL if there is none."""
    plain = lambda c: F.lower(trim_ws(c))
    allowed = F.array(*(F.lit(v) for v in rule.allowed_values)) if rule.allowed_values else F.array().cast("array<string>")
    return F.get(F.filter(allowed, lambda a: plain(a) == plain(value)), F.lit(0))


def violating_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rule_id, dataset, column_name, value, repaired_value, records`` for each distinct value that breaks a rule.

    All rules of a dataset are checked in one scan, and values are counted where they are read.
    """
    broken = [
        F.when(violation_predicate(r), F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.column_name).alias("column_name"), col(r.column_name).alias("value"), repair(r, col(r.column_name)).alias("repaired_value")))
        for r in rules
    ]
    rows = df.select(F.explode(F.array_compact(F.array(*broken))).alias("b")).select("b.*")
    counted = rows.groupBy("rule_id", "column_name", "value", "repaired_value").agg(F.count(F.lit(1)).alias("records"))
    return counted.select("rule_id", F.lit(rules[0].dataset).alias("dataset"), "column_name", "value", "repaired_value", "records")


def repair_rows(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Rows that conform, with repaired values, and the rows that hold a value without a repair, unchanged."""
    hopeless = reduce(lambda a, b: a | b, (violation_predicate(r) & repair(r, col(r.column_name)).isNull() for r in rules))
    hopeless = F.coalesce(hopeless, F.lit(False))
    good = df.where(~hopeless)
    for r in rules:
        good = good.withColumn(r.column_name, F.when(violation_predicate(r), repair(r, col(r.column_name))).otherwise(col(r.column_name)))
    return good, df.where(hopeless)

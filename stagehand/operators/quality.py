"""Declarative data-quality rules evaluated as Spark aggregates.

Two dimensions are supported:

* ``completeness``: at most ``max_null_percentage`` percent of a column is NULL.
  ``violations * 100 <= limit * total_rows`` is compared in exact decimal
  arithmetic, so a share exactly at the limit passes.
* ``consistency``: every non-NULL value is exactly one of ``allowed_values``
  (case and spaces count; NULL is left to completeness). Any violation fails.

All rules of one dataset are evaluated in a single aggregate (one scan of that
dataset); results of several datasets are unioned. An empty dataset passes
with a NULL percentage. Rule sets are small configuration and are read on the
driver; the datasets never are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions.metrics import col, pct, row_count

COMPLETENESS = "completeness"
CONSISTENCY = "consistency"

RESULT_COLUMNS = [
    "rule_id",
    "dataset",
    "dimension",
    "column_name",
    "total_rows",
    "violations",
    "violation_pct",
    "limit_pct",
    "passed",
]


@dataclass(frozen=True)
class Rule:
    rule_id: int | None
    dataset: str
    dimension: str
    column_name: str
    max_null_percentage: Decimal | None = None
    allowed_values: tuple[str, ...] = field(default_factory=tuple)

    @property
    def limit(self) -> Decimal:
        if self.dimension == COMPLETENESS:
            return Decimal(self.max_null_percentage)
        return Decimal(0)


def completeness(dataset: str, column: str, max_null_percentage, rule_id: int | None = None) -> Rule:
    return Rule(rule_id, dataset, COMPLETENESS, column, Decimal(str(max_null_percentage)))


def allowed_values(dataset: str, column: str, values: Sequence[str], rule_id: int | None = None) -> Rule:
    return Rule(rule_id, dataset, CONSISTENCY, column, None, tuple(values))


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Read a rule table (rule_id, dataset, dimension, column_name,
    max_null_percentage, allowed_values) into rules."""
    out = []
    for r in rules_df.orderBy("rule_id").collect():
        out.append(
            Rule(
                r["rule_id"],
                r["dataset"],
                r["dimension"],
                r["column_name"],
                r["max_null_percentage"],
                tuple(r["allowed_values"] or ()),
            )
        )
    return out


def violation_predicate(rule: Rule) -> Column:
    c = col(rule.column_name)
    if rule.dimension == COMPLETENESS:
        return c.isNull()
    return c.isNotNull() & ~c.isin(*rule.allowed_values)


def validate(rules: Sequence[Rule], datasets: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> None:
    """Reject unknown datasets, columns or dimensions before anything runs."""
    for rule in rules:
        if rule.dimension not in (COMPLETENESS, CONSISTENCY):
            raise ValueError(f"rule {rule.rule_id}: unknown dimension {rule.dimension!r}")
        if rule.dataset not in datasets:
            raise ValueError(f"rule {rule.rule_id}: unknown dataset {rule.dataset!r}")
        if rule.dimension == COMPLETENESS and rule.max_null_percentage is None:
            raise ValueError(f"rule {rule.rule_id}: completeness needs max_null_percentage")
    resolved = {}
    for rule in rules:
        df = _resolve(datasets, rule.dataset, resolved)
        if rule.column_name not in df.columns:
            raise ValueError(f"rule {rule.rule_id}: unknown column {rule.dataset}.{rule.column_name}")


def _resolve(datasets, name, cache):
    if name not in cache:
        d = datasets[name]
        cache[name] = d() if callable(d) else d
    return cache[name]


def _evaluate_dataset(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    aggs = [row_count().alias("_total")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(violation_predicate(rule)).alias(f"_v{i}"))
    wide = df.agg(*aggs)
    dec = T.DecimalType(38, 6)
    rows = []
    for i, rule in enumerate(rules):
        v, total = F.col(f"_v{i}"), F.col("_total")
        if rule.dimension == COMPLETENESS:
            passed = v.cast(dec) * F.lit(100).cast(dec) <= F.lit(str(rule.limit)).cast(dec) * total.cast(dec)
        else:
            passed = v == 0
        rows.append(
            F.struct(
                F.lit(rule.rule_id).cast("int").alias("rule_id"),
                F.lit(rule.dataset).alias("dataset"),
                F.lit(rule.dimension).alias("dimension"),
                F.lit(rule.column_name).alias("column_name"),
                total.alias("total_rows"),
                v.alias("violations"),
                pct(v, total).alias("violation_pct"),
                F.lit(float(rule.limit)).alias("limit_pct"),
                passed.alias("passed"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def evaluate_rules(rules: Sequence[Rule], datasets: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> DataFrame:
    """One result row per rule, in the columns of ``RESULT_COLUMNS``."""
    if not rules:
        raise ValueError("no rules to evaluate")
    validate(rules, datasets)
    resolved: dict[str, DataFrame] = {}
    by_dataset: dict[str, list[Rule]] = {}
    for rule in rules:
        by_dataset.setdefault(rule.dataset, []).append(rule)
    parts = [_evaluate_dataset(_resolve(datasets, name, resolved), rs) for name, rs in by_dataset.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violating_rows(rules: Sequence[Rule], datasets: Mapping[str, DataFrame | Callable[[], DataFrame]], key_of: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (consistency rule, offending record):
    ``rule_id, dataset, column_name, record_key, value``.

    ``record_key`` is the dataset's key column (default: its first column) as
    text. The count per rule equals that rule's ``violations``.
    """
    key_of = dict(key_of or {})
    resolved: dict[str, DataFrame] = {}
    parts = []
    for rule in rules:
        if rule.dimension != CONSISTENCY:
            continue
        df = _resolve(datasets, rule.dataset, resolved)
        key = key_of.get(rule.dataset, df.columns[0])
        parts.append(
            df.where(violation_predicate(rule)).select(
                F.lit(rule.rule_id).cast("int").alias("rule_id"),
                F.lit(rule.dataset).alias("dataset"),
                F.lit(rule.column_name).alias("column_name"),
                col(key).cast("string").alias("record_key"),
                col(rule.column_name).cast("string").alias("value"),
            )
        )
    if not parts:
        raise ValueError("no consistency rules")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_clean(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split a dataset into rows passing all its consistency rules and the rest."""
    preds = [violation_predicate(r) for r in rules if r.dimension == CONSISTENCY]
    if not preds:
        return df, df.where(F.lit(False))
    bad = preds[0]
    for p in preds[1:]:
        bad = bad | p
    bad = F.coalesce(bad, F.lit(False))
    return df.where(~bad), df.where(bad)

"""Quality rules suggested by the data, and staging that repairs what breaks the declared ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stagehand.operators import conformance as C
from stagehand.operators.quality import CONSISTENCY
from stagehand.plans.columns import SOURCE_COLUMNS
from stagehand.plans.feed import CURRENT_MILESTONES_CTE, merge_milestone_revisions
from stagehand.plans.quality import declared_rules, rule_datasets
from stagehand.plans.staging import staging_area
from stagehand.session import cut_lineage, read_table

#: Source tables that quality rules are declared for, besides the current milestones.
RULED_TABLES = ["organizations", "relationships", "funding_rounds", "investments", "acquisitions"]


def suggest_quality_rules(spark: SparkSession, tables_dir: str, most_values: int = 20) -> DataFrame:
    """Rules that the source tables and the current milestones meet as they are."""
    datasets = {name: read_table(spark, tables_dir, name) for name in RULED_TABLES}
    datasets["milestones"] = cut_lineage(merge_milestone_revisions(spark, tables_dir))  # merged once, read twice
    return C.suggest_rules(datasets, most_values)


def repair_nonconforming_values(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Repair values that break an allowed-values rule only by case or padding, then stage each dataset.

    ``<dataset>`` holds the conforming and repaired rows and
    ``<dataset>_quarantine`` those with a value beyond repair. Returns the
    distinct values that broke a rule with their repairs.
    """
    staging = staging_area(spark, staging_root, "repaired")
    rules = [r for r in declared_rules(spark, tables_dir) if r.dimension == CONSISTENCY]
    datasets, reports = rule_datasets(spark, tables_dir), []
    for name in sorted({r.dataset for r in rules}):
        own = [r for r in rules if r.dataset == name]
        rows = datasets[name]()
        if name == "milestones":
            rows = cut_lineage(rows)  # merged once, read three times
        good, hopeless = C.repair_rows(rows, own)
        staging.overwrite(name, good)
        staging.overwrite(f"{name}_quarantine", hopeless)
        reports.append(C.violating_values(rows, own))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB dialect) for tests.
_MILESTONES = ["milestone_id", "object_id", "milestone_at", "milestone_code", "description", "source_url", "valuation_usd", "created_at", "updated_at", "meta"]
_TEXT = {"object_id", "milestone_at", "milestone_code", "description", "source_url", "created_at", "updated_at"}


def _suggested_sql(dataset: str, table: str, column: str, text: bool) -> str:
    limit = (
        f"SELECT '{dataset}' AS dataset, 'completeness' AS dimension, '{column}' AS column_name,"
        f" CAST((10000 * count(*) FILTER (WHERE {column} IS NULL) + count(*) - 1) // count(*) AS DECIMAL(9,2)) / 100 AS max_null_percentage,"
        f" CAST(NULL AS VARCHAR[]) AS allowed_values FROM {table} HAVING count(*) > 0"
    )
    values = (
        f" UNION ALL SELECT '{dataset}', 'consistency', '{column}', NULL, list_sort(list(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL))"
        f" FROM {table} HAVING count(DISTINCT {column}) BETWEEN 1 AND 20"
    )
    return limit + (values if text else "")


SUGGEST_QUALITY_RULES_SQL = CURRENT_MILESTONES_CTE + " UNION ALL ".join(
    [_suggested_sql(t, t, c, kind == "StringType()") for t in RULED_TABLES for c, kind in SOURCE_COLUMNS[t]]
    + [_suggested_sql("milestones", "current_milestones", c, c in _TEXT) for c in _MILESTONES]
)

_WS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"
REPAIR_NONCONFORMING_VALUES_SQL = (
    CURRENT_MILESTONES_CTE
    + ", held AS ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dataset, '{c}' AS column_name, {c} AS value, count(*) AS records FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
        for d, t, columns in [
            *((t, t, [c for c, kind in SOURCE_COLUMNS[t] if kind == "StringType()"]) for t in RULED_TABLES),
            ("milestones", "current_milestones", sorted(_TEXT)),
        ]
        for c in columns
    )
    + f""") SELECT rule_id, dataset, column_name, value,
  list_filter(allowed_values, lambda a: lower(trim(a, {_WS})) = lower(trim(value, {_WS})))[1] AS repaired_value, records
FROM quality_rules JOIN held USING (dataset, column_name)
WHERE dimension = 'consistency' AND NOT list_contains(allowed_values, value)
"""
)

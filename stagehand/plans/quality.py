"""Data-quality jobs: declared rules, key checks, duplicates, references,
temporal order, text hygiene and numeric sanity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.functions import text as X
from stagehand.functions.metrics import FLOATING, INTEGRAL, col, row_count
from stagehand.operators import quality as Q
from stagehand.operators.duplicates import duplicate_summary
from stagehand.plans.columns import SOURCE_COLUMNS
from stagehand.plans.feed import CURRENT_MILESTONES_CTE, current_milestones
from stagehand.session import read_table

SOURCE_TABLES = ["organizations", "people", "relationships", "funding_rounds", "investments", "acquisitions"]

#: Allowed round types and milestone codes as the rule configuration declares them.
FUNDING_ROUND_TYPES = ["Seed", "Series A", "Series B", "IPO"]
MILESTONE_CODES = ["PRODUCT_LAUNCH", "FUNDING", "ACQUISITION"]

REPORT_COLUMNS = [c for c in Q.RESULT_COLUMNS if c != "rule_id"]


def rule_datasets(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The datasets rules may name: source tables as stored, and ``milestones``
    as the current milestones table."""
    out: dict[str, Callable[[], DataFrame]] = {
        name: (lambda n=name: read_table(spark, tables_dir, n)) for name in SOURCE_TABLES
    }
    out["milestones"] = lambda: current_milestones(spark, tables_dir)
    return out


def declared_rules(spark: SparkSession, tables_dir: str) -> list[Q.Rule]:
    return Q.rules_from_table(read_table(spark, tables_dir, "quality_rules"))


def rule_set_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass/fail row per declared rule."""
    return Q.evaluate_rules(declared_rules(spark, tables_dir), rule_datasets(spark, tables_dir))


def funding_rounds_rules() -> list[Q.Rule]:
    return [
        Q.completeness("funding_rounds", "raised_amount_usd", 5),
        Q.allowed_values("funding_rounds", "funding_round_type", FUNDING_ROUND_TYPES),
    ]


def milestones_rules() -> list[Q.Rule]:
    return [
        Q.completeness("milestones", "object_id", 1),
        Q.allowed_values("milestones", "milestone_code", MILESTONE_CODES),
    ]


def completeness_check_funding_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = funding_rounds_rules()[:1]
    return Q.evaluate_rules(rules, rule_datasets(spark, tables_dir)).select(*REPORT_COLUMNS)


def allowed_values_check_round_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = funding_rounds_rules()[1:]
    return Q.evaluate_rules(rules, rule_datasets(spark, tables_dir)).select(*REPORT_COLUMNS)


def funding_rounds_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.evaluate_rules(funding_rounds_rules(), rule_datasets(spark, tables_dir)).select(*REPORT_COLUMNS)


def milestones_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.evaluate_rules(milestones_rules(), rule_datasets(spark, tables_dir)).select(*REPORT_COLUMNS)


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broken allowed-values rule and offending record."""
    rules = [r for r in declared_rules(spark, tables_dir) if r.dimension == Q.CONSISTENCY]
    datasets = rule_datasets(spark, tables_dir)
    Q.validate(rules, datasets)
    return Q.violating_rows(rules, datasets)


def funding_rounds_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two funding_rounds rules tracked per funded year."""
    fr = read_table(spark, tables_dir, "funding_rounds")
    t = F.col("funding_round_type")
    return (
        fr.groupBy(F.year("funded_at").alias("year"))
        .agg(
            row_count().alias("rounds"),
            F.count_if(F.col("raised_amount_usd").isNull()).alias("null_amounts"),
            F.count_if(t.isNotNull() & ~t.isin(*FUNDING_ROUND_TYPES)).alias("nonconforming_types"),
            F.count_if(t.isNull()).alias("null_types"),
        )
        .select(
            "year",
            "rounds",
            "null_amounts",
            (F.col("null_amounts") * 100 <= F.col("rounds") * 5).alias("amounts_passed"),
            "nonconforming_types",
            "null_types",
        )
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, its first column: NULL keys, distinct keys, duplicated keys.

    Keys of all tables are stacked as (table, key text) in one scan per
    table, counted per key and summed per table: two shuffles in all.
    """
    tables = SOURCE_TABLES + ["feed_requests"]
    stacked = None
    key_of = {}
    for name in tables:
        df = read_table(spark, tables_dir, name)
        key_of[name] = df.columns[0]
        part = df.select(F.lit(name).alias("table_name"), col(df.columns[0]).cast("string").alias("k"))
        stacked = part if stacked is None else stacked.unionByName(part)
    per_key = stacked.groupBy("table_name", "k").agg(row_count().alias("n"))
    per_table = per_key.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("k").alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )
    names = spark.createDataFrame(list(key_of.items()), "table_name string, key_column string")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        "key_column",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("duplicated_keys", F.lit(0)).cast("bigint").alias("duplicated_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("null_keys", F.lit(0)) - F.coalesce("distinct_keys", F.lit(0)))
        .cast("bigint")
        .alias("excess_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
    )


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source table: rows, distinct whole rows and repeats.

    NULL matches NULL, NaN matches NaN and 0.0 matches -0.0. Rows are
    pre-grouped by a hash so only possible duplicates are shuffled whole.
    """
    parts = [
        duplicate_summary(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows", "duplicate_rows", "duplicated_groups"
        )
        for name in SOURCE_TABLES
    ]
    return _union_all(parts)


#: References between source tables: (name, child table, child column, parent key set).
REFERENCES = [
    ("funding_rounds.object_id", "funding_rounds", "object_id", "organizations"),
    ("investments.funded_object_id", "investments", "funded_object_id", "organizations"),
    ("acquisitions.acquiring_object_id", "acquisitions", "acquiring_object_id", "organizations"),
    ("acquisitions.acquired_object_id", "acquisitions", "acquired_object_id", "organizations"),
    ("relationships.relationship_object_id", "relationships", "relationship_object_id", "organizations"),
    ("relationships.person_object_id", "relationships", "person_object_id", "people"),
    ("investments.funding_round_id", "investments", "funding_round_id", "funding_rounds"),
    ("investments.investor_object_id", "investments", "investor_object_id", "organizations_or_people"),
    ("milestones.object_id", "milestones", "object_id", "organizations_or_people"),
]


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between source tables: references and orphans.

    All references are stacked into one (reference, parent set, value) column
    set with one scan per child table, counted per value (so a hot value is
    one row), looked up in one stacked table of parent keys, and summed per
    reference: three shuffles however many references there are.
    """
    children = {
        t: (current_milestones(spark, tables_dir) if t == "milestones" else read_table(spark, tables_dir, t))
        for t in {c for _, c, _, _ in REFERENCES}
    }
    stacked = None
    for table, df in children.items():
        refs = [(name, column, parent) for name, t, column, parent in REFERENCES if t == table]
        pairs = F.array(
            *[
                F.struct(F.lit(n).alias("reference"), F.lit(p).alias("parent_set"), col(c).cast("string").alias("v"))
                for n, c, p in refs
            ]
        )
        part = df.select(F.inline(pairs))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = (
        stacked.where(F.col("v").isNotNull() & (F.col("v") != ""))
        .groupBy("reference", "parent_set", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orgs = read_table(spark, tables_dir, "organizations").select(F.col("object_id").alias("v"))
    people = read_table(spark, tables_dir, "people").select(F.col("object_id").alias("v"))
    rounds = read_table(spark, tables_dir, "funding_rounds").select(F.col("funding_round_id").cast("string").alias("v"))
    parents = (
        orgs.select(F.explode(F.array(F.lit("organizations"), F.lit("organizations_or_people"))).alias("parent_set"), "v")
        .unionByName(people.select(F.explode(F.array(F.lit("people"), F.lit("organizations_or_people"))).alias("parent_set"), "v"))
        .unionByName(rounds.select(F.lit("funding_rounds").alias("parent_set"), "v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    per_value = counts.join(parents, ["parent_set", "v"], "left")
    lost = F.col("_found").isNull()
    sums = per_value.groupBy("reference").agg(
        F.sum("n").cast("bigint").alias("references"),
        F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(lost).alias("orphan_values"),
    )
    names = spark.createDataFrame([(n,) for n, _, _, _ in REFERENCES], "reference string")
    return names.join(sums, "reference", "left").select(
        "reference",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["references", "orphan_rows", "orphan_values"]],
    )


def temporal_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose dates contradict each other, per table and check; all checks
    of a table are counted in one aggregate (one scan per table)."""
    checks = [
        ("organizations", "closed_before_founded", "closed_at", "founded_at"),
        ("relationships", "ended_before_started", "end_at", "start_at"),
    ] + [
        (t, "updated_before_created", "updated_at", "created_at")
        for t in ["organizations", "relationships", "funding_rounds", "investments", "acquisitions"]
    ]
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in checks):
        mine = [(c, a, b) for t, c, a, b in checks if t == table]
        aggs = []
        for i, (_, later, earlier) in enumerate(mine):
            both = F.col(later).isNotNull() & F.col(earlier).isNotNull()
            aggs += [F.count_if(both).alias(f"_r{i}"), F.count_if(both & (F.col(later) < F.col(earlier))).alias(f"_v{i}")]
        wide = read_table(spark, tables_dir, table).agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(check).alias("check_name"),
                F.col(f"_r{i}").alias("rows_checked"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, (check, _, _) in enumerate(mine)
        ]
        parts.append(wide.select(F.inline(F.array(*rows))))
    return _union_all(parts)


def text_hygiene(df: DataFrame, table: str) -> DataFrame:
    """Hygiene counts for every string column of one table.

    String values are unpivoted into (column, value) rows and grouped by
    column, so six small aggregates run per column inside generated code
    instead of one very wide aggregate per table.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, empty bigint, blank bigint, padded bigint,"
            " null_text bigint, non_ascii bigint, max_length int"
        )
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), col(n).alias("v")) for n in names])
    v = F.col("v")
    counts = {"empty": X.is_empty(v), "blank": X.is_blank_text(v), "padded": X.is_padded(v), "null_text": X.is_null_text(v), "non_ascii": X.is_non_ascii(v)}
    found = (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(*(F.count_if(c).alias(name) for name, c in counts.items()), F.max(F.char_length(v)).cast("int").alias("max_length"))
    )
    columns = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return columns.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "max_length"
    )


def text_hygiene_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per string column: empty, blank, padded, NULL-as-text and non-ASCII
    counts and the longest value."""
    tables = ["organizations", "people", "relationships", "funding_rounds", "acquisitions"]
    return _union_all([text_hygiene(read_table(spark, tables_dir, t), t) for t in tables])


def numeric_sanity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column of funding_rounds and acquisitions (ids excluded):
    NULL, NaN, zero and negative counts, range and mean."""
    parts = []
    for table in ["funding_rounds", "acquisitions"]:
        df = read_table(spark, tables_dir, table)
        fields = [
            f
            for f in df.schema.fields
            if isinstance(f.dataType, FLOATING + INTEGRAL) and not f.name.endswith("_id")
        ]
        aggs = []
        for i, f in enumerate(fields):
            c = col(f.name)
            is_nan = F.isnan(c) if isinstance(f.dataType, FLOATING) else F.lit(False)
            usable = F.when(c.isNotNull() & ~is_nan, c.cast("double"))
            aggs += [
                F.count(c).alias(f"_c{i}"),
                F.count_if(is_nan).alias(f"_x{i}"),
                F.count_if(c == 0).alias(f"_z{i}"),
                F.count_if(c < 0).alias(f"_g{i}"),
                F.min(usable).alias(f"_lo{i}"),
                F.max(usable).alias(f"_hi{i}"),
                F.avg(usable).alias(f"_m{i}"),
            ]
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col(f"_c{i}").alias("non_null"),
                F.col(f"_x{i}").alias("nan_count"),
                F.col(f"_z{i}").alias("zero_count"),
                F.col(f"_g{i}").alias("negative_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
                F.col(f"_m{i}").alias("mean"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(wide.select(F.inline(F.array(*rows))))
    return _union_all(parts)


# Reference SQL (DuckDB dialect) for tests.
def _rule_sql(dataset_sql: str, dataset: str, dimension: str, column: str, violation: str, limit: str) -> str:
    passed = f"violations * 100 <= {limit} * total_rows" if dimension == Q.COMPLETENESS else "violations = 0"
    return (
        f"SELECT '{dataset}' AS dataset, '{dimension}' AS dimension, '{column}' AS column_name, total_rows, violations,"
        f" 100.0 * violations / NULLIF(total_rows, 0) AS violation_pct, CAST({limit} AS DOUBLE) AS limit_pct,"
        f" {passed} AS passed FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE {violation}) AS violations"
        f" FROM {dataset_sql})"
    )


COMPLETENESS_CHECK_FUNDING_AMOUNT_SQL = _rule_sql(
    "funding_rounds", "funding_rounds", "completeness", "raised_amount_usd", "raised_amount_usd IS NULL", "5"
)

ALLOWED_VALUES_CHECK_ROUND_TYPE_SQL = _rule_sql(
    "funding_rounds",
    "funding_rounds",
    "consistency",
    "funding_round_type",
    "funding_round_type IS NOT NULL AND funding_round_type NOT IN ('Seed', 'Series A', 'Series B', 'IPO')",
    "0",
)

FUNDING_ROUNDS_QUALITY_REPORT_SQL = COMPLETENESS_CHECK_FUNDING_AMOUNT_SQL + " UNION ALL " + ALLOWED_VALUES_CHECK_ROUND_TYPE_SQL

FUNDING_ROUNDS_QUALITY_BY_YEAR_SQL = """
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(*) AS rounds,
  count(*) FILTER (WHERE raised_amount_usd IS NULL) AS null_amounts,
  count(*) FILTER (WHERE raised_amount_usd IS NULL) * 100 <= 5 * count(*) AS amounts_passed,
  count(*) FILTER (WHERE funding_round_type IS NOT NULL AND funding_round_type NOT IN ('Seed', 'Series A', 'Series B', 'IPO')) AS nonconforming_types,
  count(*) FILTER (WHERE funding_round_type IS NULL) AS null_types
FROM funding_rounds GROUP BY 1
"""

_FIRST_COLUMNS = [
    ("organizations", "org_id"), ("people", "person_id"), ("relationships", "relationship_id"),
    ("funding_rounds", "funding_round_id"), ("investments", "investment_id"),
    ("acquisitions", "acquisition_id"), ("feed_requests", "request_id"),
]

KEY_UNIQUENESS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys,"
    f" (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicated_keys,"
    f" count(*) - count(*) FILTER (WHERE {k} IS NULL) - count(DISTINCT {k}) AS excess_rows,"
    f" count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t}"
    for t, k in _FIRST_COLUMNS
)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,"
    f" count(*) FILTER (WHERE n > 1) AS duplicated_groups FROM (SELECT {t}.*, count(*) AS n FROM {t} GROUP BY ALL)"
    for t in SOURCE_TABLES
)

_REFERENCES = [
    ("funding_rounds.object_id", "funding_rounds", "object_id", "SELECT object_id AS v FROM organizations"),
    ("investments.funded_object_id", "investments", "funded_object_id", "SELECT object_id AS v FROM organizations"),
    ("acquisitions.acquiring_object_id", "acquisitions", "acquiring_object_id", "SELECT object_id AS v FROM organizations"),
    ("acquisitions.acquired_object_id", "acquisitions", "acquired_object_id", "SELECT object_id AS v FROM organizations"),
    ("relationships.relationship_object_id", "relationships", "relationship_object_id", "SELECT object_id AS v FROM organizations"),
    ("relationships.person_object_id", "relationships", "person_object_id", "SELECT object_id AS v FROM people"),
    ("investments.funding_round_id", "investments", "funding_round_id", "SELECT funding_round_id AS v FROM funding_rounds"),
    ("investments.investor_object_id", "investments", "investor_object_id",
     "SELECT object_id AS v FROM organizations UNION SELECT object_id FROM people"),
    ("milestones.object_id", "current_milestones", "object_id",
     "SELECT object_id AS v FROM organizations UNION SELECT object_id FROM people"),
]

REFERENTIAL_INTEGRITY_CHECK_SQL = CURRENT_MILESTONES_CTE + " UNION ALL ".join(
    f"SELECT '{name}' AS reference, count(*) AS references,"
    f" count(*) FILTER (WHERE c.{col_} NOT IN (SELECT v FROM ({parent}) WHERE v IS NOT NULL)) AS orphan_rows,"
    f" count(DISTINCT c.{col_}) FILTER (WHERE c.{col_} NOT IN (SELECT v FROM ({parent}) WHERE v IS NOT NULL)) AS orphan_values"
    f" FROM {child} c WHERE c.{col_} IS NOT NULL AND CAST(c.{col_} AS VARCHAR) <> ''"
    for name, child, col_, parent in _REFERENCES
)

TEMPORAL_ORDER_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{check}' AS check_name,"
    f" count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS rows_checked,"
    f" count(*) FILTER (WHERE {a} < {b}) AS violations FROM {t}"
    for t, check, a, b in [
        ("organizations", "closed_before_founded", "closed_at", "founded_at"),
        ("relationships", "ended_before_started", "end_at", "start_at"),
        ("organizations", "updated_before_created", "updated_at", "created_at"),
        ("relationships", "updated_before_created", "updated_at", "created_at"),
        ("funding_rounds", "updated_before_created", "updated_at", "created_at"),
        ("investments", "updated_before_created", "updated_at", "created_at"),
        ("acquisitions", "updated_before_created", "updated_at", "created_at"),
    ]
)

MILESTONES_QUALITY_REPORT_SQL = (
    CURRENT_MILESTONES_CTE
    + "SELECT 'milestones' AS dataset, 'completeness' AS dimension, 'object_id' AS column_name, total_rows, violations,"
    " 100.0 * violations / NULLIF(total_rows, 0) AS violation_pct, 1.0 AS limit_pct, violations * 100 <= total_rows AS passed"
    " FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE object_id IS NULL) AS violations FROM current_milestones)"
    " UNION ALL SELECT 'milestones', 'consistency', 'milestone_code', total_rows, violations,"
    " 100.0 * violations / NULLIF(total_rows, 0), 0.0, violations = 0"
    " FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE milestone_code IS NOT NULL AND milestone_code NOT IN"
    " ('PRODUCT_LAUNCH', 'FUNDING', 'ACQUISITION')) AS violations FROM current_milestones)"
)

_WS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"

TEXT_HYGIENE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name,"
    f" count(*) FILTER (WHERE {c} = '') AS empty,"
    f" count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_WS}) = '') AS blank,"
    f" count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_WS}) <> '' AND (contains({_WS}, left({c}, 1))"
    f" OR contains({_WS}, right({c}, 1)))) AS padded,"
    f" count(*) FILTER (WHERE lower(trim({c}, {_WS})) = 'null') AS null_text,"
    f" count(*) FILTER (WHERE strlen({c}) <> length({c})) AS non_ascii,"
    f" CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    for t in ["organizations", "people", "relationships", "funding_rounds", "acquisitions"]
    for c, ty in SOURCE_COLUMNS[t]
    if ty == "StringType()"
)

NUMERIC_SANITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null,"
    f" count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nan_count,"
    f" count(*) FILTER (WHERE {c} = 0) AS zero_count, count(*) FILTER (WHERE {c} < 0) AS negative_count,"
    f" min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS min_value,"
    f" max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS max_value,"
    f" avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS mean FROM {t}"
    for t in ["funding_rounds", "acquisitions"]
    for c, ty in SOURCE_COLUMNS[t]
    if ty in ("DoubleType()", "IntegerType()", "LongType()") and not c.endswith("_id")
)


def _long_form_sql(dataset: str, source: str, columns: list[str]) -> str:
    """Every (row, column) of a dataset as text, NULLs kept, keyed by row."""
    casts = ", ".join(f'CAST("{c}" AS VARCHAR) AS "{c}"' for c in columns)
    names = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT '{dataset}' AS dataset, _key, column_name, value FROM"
        f" (SELECT CAST({columns[0]} AS VARCHAR) AS _key, {casts} FROM {source}) AS s"
        f" UNPIVOT INCLUDE NULLS (value FOR column_name IN ({names}))"
    )


_MILESTONE_COLUMNS = [
    "milestone_id", "object_id", "milestone_at", "milestone_code", "description", "source_url",
    "valuation_usd", "created_at", "updated_at",
]

_DATASETS_LONG_SQL = " UNION ALL ".join(
    [_long_form_sql(t, t, [c for c, _ in SOURCE_COLUMNS[t]]) for t in SOURCE_COLUMNS]
    + [_long_form_sql("milestones", "current_milestones", _MILESTONE_COLUMNS)]
)

_DATASET_ROWS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS dataset, count(*) AS total_rows FROM {t}" for t in SOURCE_COLUMNS]
    + ["SELECT 'milestones', count(*) FROM current_milestones"]
)

RULE_SET_REPORT_SQL = (
    CURRENT_MILESTONES_CTE
    + ", long AS (" + _DATASETS_LONG_SQL + "), sizes AS (" + _DATASET_ROWS_SQL + "),"
    " v AS (SELECT r.rule_id, count(l.dataset) FILTER (WHERE (r.dimension = 'completeness' AND l.value IS NULL)"
    " OR (r.dimension = 'consistency' AND l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value))) AS violations"
    " FROM quality_rules r LEFT JOIN long l ON l.dataset = r.dataset AND l.column_name = r.column_name GROUP BY r.rule_id)"
    " SELECT r.rule_id, r.dataset, r.dimension, r.column_name, s.total_rows, v.violations,"
    " 100.0 * v.violations / NULLIF(s.total_rows, 0) AS violation_pct,"
    " CAST(CASE WHEN r.dimension = 'completeness' THEN r.max_null_percentage ELSE 0 END AS DOUBLE) AS limit_pct,"
    " CASE WHEN r.dimension = 'completeness' THEN v.violations * 100 <= r.max_null_percentage * s.total_rows"
    " ELSE v.violations = 0 END AS passed"
    " FROM quality_rules r JOIN v USING (rule_id) JOIN sizes s ON s.dataset = r.dataset"
)

QUARANTINE_RULE_VIOLATIONS_SQL = (
    CURRENT_MILESTONES_CTE
    + ", long AS (" + _DATASETS_LONG_SQL + ")"
    " SELECT r.rule_id, r.dataset, r.column_name, l._key AS record_key, l.value FROM quality_rules r"
    " JOIN long l ON l.dataset = r.dataset AND l.column_name = r.column_name"
    " WHERE r.dimension = 'consistency' AND l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value)"
)

"""Profiling and inspection jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.clean import nan_to_null, null_filter, project_distinct
from stagehand.functions.dates import in_date_range
from stagehand.functions.metrics import col
from stagehand.operators import profile as P
from stagehand.operators.values import find_references
from stagehand.plans.feed import current_milestones, merge_milestone_revisions
from stagehand.plans.columns import SOURCE_COLUMNS
from stagehand.plans.feed import CURRENT_MILESTONES_CTE, FEED_DATE_SQL
from stagehand.plans.quality import SOURCE_TABLES
from stagehand.session import read_table

ALL_TABLES = SOURCE_TABLES + ["feed_requests", "milestone_feed", "quality_rules", "source_tables"]

#: Join-key columns whose skew the key report exposes, as table.column.
JOIN_KEYS = [
    "funding_rounds.object_id",
    "investments.funding_round_id",
    "investments.funded_object_id",
    "investments.investor_object_id",
    "relationships.person_object_id",
    "relationships.relationship_object_id",
    "acquisitions.acquiring_object_id",
]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, rows, NULL count and distinct count (NULL as a value) per column."""
    return P.column_profile(read_table(spark, tables_dir, "organizations"))


def approx_column_profile_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile with sketch-based distinct counts (exact when small)."""
    return P.approx_column_profile(read_table(spark, tables_dir, "organizations"))


def table_profile_funding_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types and the row count of funding_rounds."""
    return P.table_profile(read_table(spark, tables_dir, "funding_rounds"))


def profile_all_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profiles of every source table in one result."""
    parts = [
        P.column_profile(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*")
        for t in SOURCE_TABLES
    ]
    return _union_all(parts)


def row_counts_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table, repeated rows included."""
    parts = [
        read_table(spark, tables_dir, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in ALL_TABLES
    ]
    return _union_all(parts)


def null_counts_funding_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per funding_rounds column."""
    return P.null_counts(read_table(spark, tables_dir, "funding_rounds"))


def distinct_counts_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct count per people column, NULL counted as a value."""
    return P.distinct_counts(read_table(spark, tables_dir, "people"))


def nan_to_null_funding_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """funding_round_id and the four double columns with NaN replaced by NULL."""
    fr = read_table(spark, tables_dir, "funding_rounds")
    doubles = [f.name for f in fr.schema.fields if f.dataType.typeName() in ("double", "float")]
    return nan_to_null(fr.select("funding_round_id", *doubles))


def null_filter_funding_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding rounds with no raised_amount_usd."""
    return null_filter(read_table(spark, tables_dir, "funding_rounds"), "raised_amount_usd")


def distinct_round_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct funding_round_type values, NULL kept as one value."""
    return project_distinct(read_table(spark, tables_dir, "funding_rounds"), "funding_round_type")


def preview_organizations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` organizations by org_id, whole and unchanged (a top-n
    that Spark runs as a per-partition take-ordered, not a full sort)."""
    return read_table(spark, tables_dir, "organizations").orderBy("org_id").limit(n)


def is_empty_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each source, and the 1990 feed extract, has no rows.

    Each input is cut to at most one row before counting, so Spark stops
    reading as soon as it finds a row.
    """
    inputs = [(t, read_table(spark, tables_dir, t)) for t in SOURCE_TABLES + ["milestone_feed"]]
    ninety = current_milestones(spark, tables_dir).where(
        in_date_range(F.col("milestone_at"), "1990-01-01", "1990-12-31")
    )
    inputs.append(("milestones_1990", ninety))
    parts = [
        df.select(F.lit(1).alias("x")).limit(1).agg(F.lit(name).alias("input_name"), (F.count(F.lit(1)) == 0).alias("is_empty"))
        for name, df in inputs
    ]
    return _union_all(parts)


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join key column: non-NULL values, distinct values and the most
    frequent value with its share.

    The key columns of each table are stacked into (key_column, value) rows in
    one scan, counted per value (partial aggregation first, so a hot value is
    one row per task), and the per-value counts reduced per column with
    ``min_by`` over (-count, value): two shuffles in all, and no value list is
    ever gathered in one place.
    """
    stacked = None
    for table in sorted({k.split(".")[0] for k in JOIN_KEYS}):
        cols = [k.split(".")[1] for k in JOIN_KEYS if k.split(".")[0] == table]
        pairs = F.array(
            *[F.struct(F.lit(f"{table}.{c}").alias("key_column"), col(c).cast("string").alias("v")) for c in cols]
        )
        part = read_table(spark, tables_dir, table).select(F.inline(pairs))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.where(F.col("v").isNotNull()).groupBy("key_column", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("key_column").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v").alias("v"))).alias("top_value"),
        F.max("n").alias("top_count"),
    )
    names = spark.createDataFrame([(k,) for k in JOIN_KEYS], "key_column string")
    return names.join(per_column, "key_column", "left").select(
        "key_column",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "top_value",
        "top_count",
        F.try_divide(F.col("top_count").cast("double"), F.col("non_null").cast("double")).alias("top_share"),
    )


def discover_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the source tables and current milestones that share values with a key column."""
    tables = {name: read_table(spark, tables_dir, name) for name in SOURCE_TABLES}
    return find_references(tables | {"milestones": merge_milestone_revisions(spark, tables_dir)})


# Reference SQL (DuckDB dialect) for tests, over the tables' declared columns.
def _distinct_with_null_sql(c: str) -> str:
    return f'count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END)'


def _column_profile_sql(table: str, with_table: bool = False) -> str:
    prefix = f"'{table}' AS table_name, " if with_table else ""
    return " UNION ALL ".join(
        f"SELECT {prefix}'{c}' AS column_name, '{t}' AS data_type, count(*) AS rows,"
        f' count(*) FILTER (WHERE "{c}" IS NULL) AS missing_values, {_distinct_with_null_sql(c)} AS unique_values'
        f" FROM {table}"
        for c, t in SOURCE_COLUMNS[table]
    )


COLUMN_PROFILE_ORGANIZATIONS_SQL = _column_profile_sql("organizations")

PROFILE_ALL_SOURCE_TABLES_SQL = " UNION ALL ".join(_column_profile_sql(t, True) for t in SOURCE_COLUMNS)

TABLE_PROFILE_FUNDING_ROUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, (SELECT count(*) FROM funding_rounds) AS row_count"
    for c, t in SOURCE_COLUMNS["funding_rounds"]
)

ROW_COUNTS_ALL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["organizations", "people", "relationships", "funding_rounds", "investments", "acquisitions",
              "feed_requests", "milestone_feed", "quality_rules", "source_tables"]
)

NULL_COUNTS_FUNDING_ROUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if t == "DoubleType()" else "CAST(NULL AS BIGINT)")
    + " AS nan_count FROM funding_rounds"
    for c, t in SOURCE_COLUMNS["funding_rounds"]
)

DISTINCT_COUNTS_PEOPLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_distinct_with_null_sql(c)} AS distinct_count FROM people"
    for c, _ in SOURCE_COLUMNS["people"]
)

NAN_TO_NULL_FUNDING_ROUNDS_SQL = """
SELECT funding_round_id,
  CASE WHEN isnan(raised_amount_usd) THEN NULL ELSE raised_amount_usd END AS raised_amount_usd,
  CASE WHEN isnan(raised_amount) THEN NULL ELSE raised_amount END AS raised_amount,
  CASE WHEN isnan(pre_money_valuation_usd) THEN NULL ELSE pre_money_valuation_usd END AS pre_money_valuation_usd,
  CASE WHEN isnan(post_money_valuation_usd) THEN NULL ELSE post_money_valuation_usd END AS post_money_valuation_usd
FROM funding_rounds
"""

NULL_FILTER_FUNDING_AMOUNTS_SQL = "SELECT * FROM funding_rounds WHERE raised_amount_usd IS NULL"

DISTINCT_ROUND_TYPES_SQL = "SELECT DISTINCT funding_round_type FROM funding_rounds"

PREVIEW_ORGANIZATIONS_SQL = "SELECT * FROM organizations ORDER BY org_id LIMIT 5"

KEY_SKEW_REPORT_SQL = "SELECT *, top_count / non_null AS top_share FROM (" + " UNION ALL ".join(
    f"""SELECT '{k}' AS key_column, (SELECT count({k.split('.')[1]}) FROM {k.split('.')[0]}) AS non_null,
  (SELECT count(DISTINCT {k.split('.')[1]}) FROM {k.split('.')[0]}) AS distinct_values,
  (SELECT v FROM (SELECT CAST({k.split('.')[1]} AS VARCHAR) AS v, count(*) AS n FROM {k.split('.')[0]}
     WHERE {k.split('.')[1]} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS top_value,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM {k.split('.')[0]} WHERE {k.split('.')[1]} IS NOT NULL GROUP BY {k.split('.')[1]})) AS top_count"""
    for k in JOIN_KEYS
) + ")"

IS_EMPTY_CHECKS_SQL = (
    CURRENT_MILESTONES_CTE
    + " UNION ALL ".join(
        f"SELECT '{t}' AS input_name, NOT EXISTS (SELECT 1 FROM {t}) AS is_empty"
        for t in ["organizations", "people", "relationships", "funding_rounds", "investments", "acquisitions", "milestone_feed"]
    )
    + " UNION ALL SELECT 'milestones_1990', NOT EXISTS (SELECT 1 FROM current_milestones WHERE "
    + FEED_DATE_SQL.format(s="milestone_at")
    + " BETWEEN DATE '1990-01-01' AND DATE '1990-12-31')"
)


def _held_values_sql() -> str:
    columns = {t: [(c, kind == "StringType()") for c, kind in SOURCE_COLUMNS[t] if kind in ("LongType()", "IntegerType()", "StringType()")] for t in SOURCE_TABLES}
    text = ["object_id", "milestone_at", "milestone_code", "description", "source_url", "created_at", "updated_at"]
    columns["milestones"] = [("milestone_id", False), *((c, True) for c in text)]
    return " UNION ALL ".join(
        f"SELECT '{t}.{c}' AS c, {is_text} AS is_text, CAST({c} AS VARCHAR) AS v, CAST(sum(copies) AS BIGINT) AS n, count(*) AS rows"
        f" FROM {t}_rows WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, found in columns.items()
        for c, is_text in found
    )


DISCOVER_FOREIGN_KEYS_SQL = (
    CURRENT_MILESTONES_CTE
    + "".join(f", {t}_rows AS (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL)" for t in SOURCE_TABLES)
    + ", milestones_rows AS (SELECT *, 1 AS copies FROM current_milestones), held AS MATERIALIZED ("
    + _held_values_sql()
    + """), k AS (SELECT c FROM held GROUP BY c HAVING max(rows) = 1), total AS (SELECT c, CAST(sum(n) AS BIGINT) AS n FROM held GROUP BY c)
SELECT o.c AS column_name, i.c AS key_column, any_value(total.n) AS references, CAST(sum(o.n) AS BIGINT) AS matched, sum(o.n) / any_value(total.n) AS match_share
FROM held i JOIN k ON k.c = i.c JOIN held o ON o.v = i.v AND o.is_text = i.is_text AND o.c <> i.c JOIN total ON total.c = o.c GROUP BY o.c, i.c
"""
)

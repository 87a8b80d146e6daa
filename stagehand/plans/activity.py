"""Business summaries over organizations, rounds, investments, acquisitions
and roles.

Every child table is aggregated on its key before any join, so a hot key
(one company or investor behind a large share of rows) is combined on the map
side and the joins see at most one row per key on the aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.clean import nan_to_null_column
from stagehand.plans.feed import CURRENT_MILESTONES_CTE, current_milestones
from stagehand.session import read_table


def _org_names(orgs: DataFrame) -> DataFrame:
    """One name per object_id (the lowest org_id wins should ids repeat)."""
    return orgs.groupBy("object_id").agg(F.min_by("name", "org_id").alias("name"))


def company_funding_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per funded organization: rounds, priced rounds, total raised and the
    first and last funding dates, with the organization's name."""
    rounds = read_table(spark, tables_dir, "funding_rounds").where(F.col("object_id").isNotNull())
    amount = nan_to_null_column(F.col("raised_amount_usd"))
    per_org = rounds.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count(amount).alias("priced_rounds"),
        F.sum(amount).alias("total_raised_usd"),
        F.min("funded_at").alias("first_funded_at"),
        F.max("funded_at").alias("last_funded_at"),
    )
    names = _org_names(read_table(spark, tables_dir, "organizations"))
    return per_org.join(names, "object_id", "left").select(
        "object_id", "name", "rounds", "priced_rounds", "total_raised_usd", "first_funded_at", "last_funded_at"
    )


def investor_portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per investor: investments, distinct rounds, distinct organizations backed
    and the first and last investment record times."""
    inv = read_table(spark, tables_dir, "investments")
    return inv.groupBy("investor_object_id").agg(
        F.count(F.lit(1)).alias("investments"),
        F.count_distinct("funding_round_id").alias("rounds"),
        F.count_distinct("funded_object_id").alias("companies"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def funding_by_type_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds and money raised per funded year and round type as recorded."""
    rounds = read_table(spark, tables_dir, "funding_rounds")
    amount = nan_to_null_column(F.col("raised_amount_usd"))
    return rounds.groupBy(F.year("funded_at").alias("year"), "funding_round_type").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum(amount).alias("total_raised_usd"),
        F.avg(amount).alias("mean_raised_usd"),
    )


def acquisitions_by_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquirer: acquisitions, distinct targets, disclosed USD total and
    active period."""
    acq = read_table(spark, tables_dir, "acquisitions")
    price = F.col("price_amount")
    priced = (F.col("price_currency_code") == "USD") & (price > 0) & ~F.isnan(price)
    return acq.groupBy("acquiring_object_id").agg(
        F.count(F.lit(1)).alias("acquisitions"),
        F.count_distinct("acquired_object_id").alias("targets"),
        F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col("price_amount"))).alias("total_price_usd"),
        F.min("acquired_at").alias("first_at"),
        F.max("acquired_at").alias("last_at"),
    )


def current_roles_by_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization: current roles, distinct people and founder roles.

    Current means ``is_past`` is exactly false; repeated export lines count
    once through the distinct relationship_id.
    """
    rel = read_table(spark, tables_dir, "relationships").where(
        (F.col("is_past") == F.lit(False)) & F.col("relationship_object_id").isNotNull()
    )
    founder = F.lower(F.col("title")).contains("founder")
    return rel.groupBy("relationship_object_id").agg(
        F.count_distinct("relationship_id").alias("roles"),
        F.count_distinct("person_object_id").alias("people"),
        F.count_distinct(F.when(founder, F.col("relationship_id"))).alias("founder_roles"),
    )


def organization_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization: rounds raised, investments made, acquisitions made,
    times acquired and current milestones.

    The five references are stacked into one (object_id, kind) column set and
    counted in a single aggregate, so the organizations table is joined once.
    """
    orgs = read_table(spark, tables_dir, "organizations").select("org_id", "object_id")
    acq = read_table(spark, tables_dir, "acquisitions")
    sources = [
        (read_table(spark, tables_dir, "funding_rounds"), "object_id", "rounds"),
        (read_table(spark, tables_dir, "investments"), "investor_object_id", "investments_made"),
        (acq, "acquiring_object_id", "acquisitions_made"),
        (acq, "acquired_object_id", "times_acquired"),
        (current_milestones(spark, tables_dir), "object_id", "milestones"),
    ]
    refs = None
    for df, key, kind in sources:
        part = df.select(F.col(key).alias("object_id"), F.lit(kind).alias("kind")).where(F.col("object_id").isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    kinds = [kind for _, _, kind in sources]
    counts = refs.groupBy("object_id").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return orgs.join(counts, "object_id", "left").select(
        "org_id", "object_id", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds]
    )


# Reference SQL (DuckDB dialect) for tests.
COMPANY_FUNDING_SUMMARY_SQL = """
SELECT f.object_id, o.name, f.rounds, f.priced_rounds, f.total_raised_usd, f.first_funded_at, f.last_funded_at
FROM (SELECT object_id, count(*) AS rounds,
        count(*) FILTER (WHERE raised_amount_usd IS NOT NULL AND NOT isnan(raised_amount_usd)) AS priced_rounds,
        sum(raised_amount_usd) FILTER (WHERE raised_amount_usd IS NOT NULL AND NOT isnan(raised_amount_usd)) AS total_raised_usd,
        min(funded_at) AS first_funded_at, max(funded_at) AS last_funded_at
      FROM funding_rounds WHERE object_id IS NOT NULL GROUP BY object_id) f
LEFT JOIN (SELECT object_id, arg_min(name, org_id) AS name FROM organizations GROUP BY object_id) o
  ON o.object_id = f.object_id
"""

INVESTOR_PORTFOLIO_SUMMARY_SQL = """
SELECT investor_object_id, count(*) AS investments, count(DISTINCT funding_round_id) AS rounds,
  count(DISTINCT funded_object_id) AS companies, min(created_at) AS first_at, max(created_at) AS last_at
FROM investments GROUP BY investor_object_id
"""

FUNDING_BY_TYPE_AND_YEAR_SQL = """
SELECT CAST(year(funded_at) AS INTEGER) AS year, funding_round_type, count(*) AS rounds,
  sum(raised_amount_usd) FILTER (WHERE raised_amount_usd IS NOT NULL AND NOT isnan(raised_amount_usd)) AS total_raised_usd,
  avg(raised_amount_usd) FILTER (WHERE raised_amount_usd IS NOT NULL AND NOT isnan(raised_amount_usd)) AS mean_raised_usd
FROM funding_rounds GROUP BY 1, 2
"""

ACQUISITIONS_BY_ACQUIRER_SQL = """
SELECT acquiring_object_id, count(*) AS acquisitions, count(DISTINCT acquired_object_id) AS targets,
  count(*) FILTER (WHERE price_currency_code = 'USD' AND price_amount > 0 AND NOT isnan(price_amount)) AS priced,
  sum(price_amount) FILTER (WHERE price_currency_code = 'USD' AND price_amount > 0 AND NOT isnan(price_amount)) AS total_price_usd,
  min(acquired_at) AS first_at, max(acquired_at) AS last_at
FROM acquisitions GROUP BY acquiring_object_id
"""

CURRENT_ROLES_BY_ORGANIZATION_SQL = """
SELECT relationship_object_id, count(DISTINCT relationship_id) AS roles,
  count(DISTINCT person_object_id) AS people,
  count(DISTINCT relationship_id) FILTER (WHERE lower(title) LIKE '%founder%') AS founder_roles
FROM relationships WHERE is_past = false AND relationship_object_id IS NOT NULL
GROUP BY relationship_object_id
"""

ORGANIZATION_ACTIVITY_SQL = CURRENT_MILESTONES_CTE + """
SELECT o.org_id, o.object_id,
  (SELECT count(*) FROM funding_rounds f WHERE f.object_id = o.object_id) AS rounds,
  (SELECT count(*) FROM investments i WHERE i.investor_object_id = o.object_id) AS investments_made,
  (SELECT count(*) FROM acquisitions a WHERE a.acquiring_object_id = o.object_id) AS acquisitions_made,
  (SELECT count(*) FROM acquisitions a WHERE a.acquired_object_id = o.object_id) AS times_acquired,
  (SELECT count(*) FROM current_milestones m WHERE m.object_id = o.object_id) AS milestones
FROM organizations o
"""

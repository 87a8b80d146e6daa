"""Merge organizations that are likely one entity, and point all references at the survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.joins import salted_join
from stagehand.plans.entities import ORGANIZATION_DUPLICATE_CLUSTERS_SQL, organization_duplicate_clusters
from stagehand.plans.staging import staging_area
from stagehand.session import read_table

#: Fields of the merged record that are chosen one by one.
CHOSEN = ["name", "category_code", "status", "founded_at", "domain", "country_code"]
#: Columns of other tables that refer to organizations.
REFERENCES = {
    "funding_rounds": ["object_id"],
    "investments": ["funded_object_id", "investor_object_id"],
    "acquisitions": ["acquiring_object_id", "acquired_object_id"],
    "relationships": ["relationship_object_id"],
}


def survivor_map(organizations: DataFrame, clusters: DataFrame) -> DataFrame:
    """``org_id, object_id, survivor_id, survivor_object_id`` of every organization.

    The survivor of a cluster is its member with the smallest org_id; an
    organization in no cluster survives itself.
    """
    member = organizations.join(clusters.select("org_id", "cluster_id"), "org_id", "left").select(
        "org_id", "object_id", F.coalesce("cluster_id", "org_id").alias("survivor_id")
    )
    survivors = member.where("org_id = survivor_id").select("survivor_id", F.col("object_id").alias("survivor_object_id"))
    return salted_join(member, survivors, ["survivor_id"], salt_by=F.col("org_id")).select("org_id", "object_id", "survivor_id", "survivor_object_id")


def merge_records(organizations: DataFrame, survivors: DataFrame) -> DataFrame:
    """One record per survivor; each field has the latest value that any member knows."""
    newest = F.struct("updated_at", -F.col("org_id"))  # NULL is oldest, ties go to the smallest id
    chosen = [F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in CHOSEN]
    members = organizations.join(survivors.select("org_id", "survivor_id", "survivor_object_id"), "org_id")
    return members.groupBy(F.col("survivor_id").alias("org_id"), F.col("survivor_object_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("members"), *chosen
    )


def by_object_id(survivors: DataFrame) -> DataFrame:
    """What each object_id refers to now; one that several organizations bear means the smallest org_id."""
    return (
        survivors.groupBy("object_id")
        .agg(F.min_by(F.struct("survivor_id", "survivor_object_id"), "org_id").alias("s"))
        .select("object_id", "s.survivor_id", "s.survivor_object_id")
    )


def redirect(table: DataFrame, columns: list[str], targets: DataFrame) -> DataFrame:
    """``table`` with references to merged organizations replaced by their survivors'."""
    moved = targets.where("object_id <> survivor_object_id").select("object_id", F.col("survivor_object_id").alias("_survivor"))
    out = table
    for c in columns:
        joined = salted_join(out, moved.withColumnRenamed("object_id", c), [c], "left")
        out = joined.withColumn(c, F.coalesce("_survivor", c)).select(*table.columns)
    return out


def merge_duplicate_organizations(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Stage organizations without duplicates and every table that refers to them.

    Written are ``organization_survivors`` (the map from every organization to
    its survivor), the four referring tables and ``organizations``, the merged
    records with the rounds and investments of all members, which is returned.
    """
    staging = staging_area(spark, staging_root, "merged")
    organizations = read_table(spark, tables_dir, "organizations")
    staging.overwrite("organization_survivors", survivor_map(organizations, organization_duplicate_clusters(spark, tables_dir)))
    survivors = staging.read("organization_survivors")
    targets = by_object_id(survivors)
    merged = merge_records(organizations, survivors)
    for table, columns in REFERENCES.items():
        staging.overwrite(table, redirect(read_table(spark, tables_dir, table), columns, targets))
    for table, column, count in (("funding_rounds", "object_id", "rounds"), ("investments", "investor_object_id", "investments_made")):
        # One row per referred organization before the join.
        counts = read_table(spark, tables_dir, table).groupBy(F.col(column).alias("object_id")).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.join(targets, "object_id").groupBy(F.col("survivor_id").alias("org_id")).agg(F.sum("n").alias(count))
        merged = merged.join(counts, "org_id", "left").withColumn(count, F.coalesce(count, F.lit(0).cast("long")))
    staging.overwrite("organizations", merged)
    return staging.read("organizations")


# Reference SQL (DuckDB dialect) for tests.
_NEWEST = "ORDER BY updated_at DESC NULLS LAST, org_id"
MERGE_DUPLICATE_ORGANIZATIONS_SQL = f"""
WITH clusters AS (SELECT * FROM ({ORGANIZATION_DUPLICATE_CLUSTERS_SQL})),
m AS (SELECT o.*, coalesce(c.cluster_id, o.org_id) AS survivor FROM organizations o LEFT JOIN clusters c USING (org_id)),
bearer AS (SELECT object_id, arg_min(survivor, org_id) AS survivor FROM m GROUP BY object_id),
r AS (SELECT survivor, count(*) AS n FROM funding_rounds JOIN bearer USING (object_id) GROUP BY survivor),
i AS (SELECT survivor, count(*) AS n FROM investments JOIN bearer ON investor_object_id = object_id GROUP BY survivor)
SELECT m.survivor AS org_id, arg_min(object_id, org_id) AS object_id, count(*) AS members,
  {", ".join(f"first({c} {_NEWEST}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in CHOSEN)},
  coalesce(any_value(r.n), 0) AS rounds, coalesce(any_value(i.n), 0) AS investments_made
FROM m LEFT JOIN r ON r.survivor = m.survivor LEFT JOIN i ON i.survivor = m.survivor GROUP BY m.survivor
"""

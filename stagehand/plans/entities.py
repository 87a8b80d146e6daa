"""Entity resolution over organizations, people, investors and acquisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.text import match_key
from stagehand.operators.graph import follow_parents, hub_components
from stagehand.operators.joins import salted_join
from stagehand.session import read_table


def link_people_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link each person's stated affiliation to organizations of that name.

    Names match on their normalised key (NFC, trimmed, lower case). People
    lines are reduced to distinct (person, key) pairs first, so repeated lines
    add nothing; ``candidates`` counts the organizations each person matched.
    """
    people = (
        read_table(spark, tables_dir, "people")
        .select("person_id", match_key(F.col("affiliation_name")).alias("k"))
        .where(F.col("k").isNotNull())
        .distinct()
    )
    orgs = (
        read_table(spark, tables_dir, "organizations")
        .select("org_id", match_key(F.col("name")).alias("k"))
        .where(F.col("k").isNotNull())
    )
    links = salted_join(people, orgs, ["k"], salt_by=F.col("person_id")).select("person_id", "org_id").distinct()
    counts = links.groupBy("person_id").agg(F.count(F.lit(1)).alias("candidates"))
    return links.join(counts, "person_id").select("person_id", "org_id", "candidates")


def organization_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of organizations sharing a normalised name or a domain.

    Each name key and lower-cased domain is a hub joined to its members, and
    clusters are the connected components; only clusters of two or more are
    reported, labelled by their smallest org_id.
    """
    orgs = read_table(spark, tables_dir, "organizations").select("org_id", "name", "domain")
    by_name = orgs.select(F.col("org_id").alias("member"), F.concat(F.lit("n:"), match_key(F.col("name"))).alias("hub"))
    by_domain = orgs.select(F.col("org_id").alias("member"), F.concat(F.lit("d:"), F.lower("domain")).alias("hub"))
    comps = hub_components(by_name.unionByName(by_domain))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return salted_join(comps, sizes, ["component"], salt_by=F.col("member")).select(
        F.col("member").alias("org_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def investor_syndicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of investors connected through rounds they joined together."""
    inv = read_table(spark, tables_dir, "investments").select(
        F.col("investor_object_id").alias("member"), F.col("funding_round_id").cast("string").alias("hub")
    )
    comps = hub_components(inv)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return salted_join(comps, sizes, ["component"], salt_by=F.col("member")).select(
        F.col("member").alias("investor_object_id"), F.col("component").alias("component_id"), "component_size"
    )


def acquisition_ultimate_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each acquired organization, the organization that finally owns it.

    An object's acquirer comes from its latest acquisition (NULL dates oldest,
    ties to the greater acquisition_id); acquirer chains are then followed by
    pointer jumping, and circular chains are flagged.
    """
    acq = read_table(spark, tables_dir, "acquisitions").where(F.col("acquired_object_id").isNotNull())
    parents = acq.groupBy(F.col("acquired_object_id").alias("node")).agg(
        F.max_by("acquiring_object_id", F.struct("acquired_at", "acquisition_id")).alias("parent")
    )
    walked = follow_parents(parents)
    return walked.select(
        F.col("node").alias("acquired_object_id"),
        F.col("root").alias("ultimate_parent"),
        "depth",
        "in_cycle",
    )


# Reference SQL (DuckDB dialect) for tests.
_WS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"

LINK_PEOPLE_AFFILIATIONS_SQL = f"""
WITH p AS (SELECT DISTINCT person_id, lower(trim(nfc_normalize(affiliation_name), {_WS})) AS k FROM people),
o AS (SELECT org_id, lower(trim(nfc_normalize(name), {_WS})) AS k FROM organizations),
l AS (SELECT DISTINCT p.person_id, o.org_id FROM p JOIN o ON p.k = o.k WHERE p.k <> '')
SELECT person_id, org_id, count(*) OVER (PARTITION BY person_id) AS candidates FROM l
"""

ACQUISITION_ULTIMATE_PARENT_SQL = """
WITH RECURSIVE parent AS (
  SELECT acquired_object_id AS node,
    arg_max(acquiring_object_id, (coalesce(acquired_at, DATE '0001-01-01'), acquisition_id)) AS parent
  FROM acquisitions WHERE acquired_object_id IS NOT NULL GROUP BY acquired_object_id
),
walk(node, cur, depth, path) AS (
  SELECT node, parent, 1, [node] FROM parent
  UNION ALL
  SELECT w.node, p.parent, w.depth + 1, list_append(w.path, w.cur)
  FROM walk w JOIN parent p ON p.node = w.cur
  WHERE NOT list_contains(w.path, w.cur)
),
last AS (SELECT node, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY node)
SELECT l.node AS acquired_object_id,
  CASE WHEN p.node IS NULL THEN l.cur END AS ultimate_parent,
  CAST(CASE WHEN p.node IS NULL THEN l.depth END AS INTEGER) AS depth,
  p.node IS NOT NULL AS in_cycle
FROM last l LEFT JOIN parent p ON p.node = l.cur
"""


def _components_sql(memberships: str) -> str:
    """Min-label propagation through hubs; ``memberships`` yields (member, hub)."""
    return f"""
WITH RECURSIVE m AS ({memberships}),
members AS (SELECT DISTINCT member FROM m),
e AS (SELECT DISTINCT member, hub FROM m WHERE hub IS NOT NULL),
lbl(member, label) USING KEY (member) AS (
  SELECT member, member FROM members
  UNION
  SELECT e.member, min(h.hub_label)
  FROM e JOIN (SELECT e.hub, min(l.label) AS hub_label FROM recurring.lbl l JOIN e ON e.member = l.member GROUP BY e.hub) h
    ON h.hub = e.hub
  JOIN recurring.lbl cur ON cur.member = e.member
  GROUP BY e.member, cur.label HAVING min(h.hub_label) < cur.label
),
sized AS (SELECT member, label, count(*) OVER (PARTITION BY label) AS size FROM lbl)
"""


INVESTOR_SYNDICATE_COMPONENTS_SQL = _components_sql(
    "SELECT investor_object_id AS member, CAST(funding_round_id AS VARCHAR) AS hub FROM investments"
) + "SELECT member AS investor_object_id, label AS component_id, size AS component_size FROM sized"

ORGANIZATION_DUPLICATE_CLUSTERS_SQL = _components_sql(
    f"SELECT org_id AS member, 'n:' || NULLIF(lower(trim(nfc_normalize(name), {_WS})), '') AS hub FROM organizations"
    " UNION ALL SELECT org_id, 'd:' || lower(domain) FROM organizations"
) + "SELECT member AS org_id, label AS cluster_id, size AS cluster_size FROM sized WHERE size >= 2"

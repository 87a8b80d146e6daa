"""Analyses on which reports about the staged data build: funding stages, timelines and the investment facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.dates import feed_date
from stagehand.operators.joins import salted_join
from stagehand.plans.feed import CURRENT_MILESTONES_CTE, FEED_DATE_SQL, current_milestones
from stagehand.session import read_table

#: Funding stages in the order organizations pass them.
STAGES = ["Seed", "Series A", "Series B", "IPO"]


def stage_dates(rounds: DataFrame) -> DataFrame:
    """``object_id`` and ``reached``, the date it reached each of ``STAGES`` (NULL: never).

    A stage is reached on the first date of such a round that is not before the
    date of the preceding stage. An organization's distinct dates are gathered
    per stage, so its many rounds are no more than the days they fall on. Each
    date reached is bound once before the next stage's dates are searched.
    """
    dated = rounds.where(F.col("object_id").isNotNull() & F.col("funded_at").isNotNull() & F.col("funding_round_type").isin(STAGES))
    days = dated.groupBy("object_id").agg(*(F.collect_set(F.when(F.col("funding_round_type") == s, F.col("funded_at"))).alias(s) for s in STAGES))
    first_from = lambda stage, earliest: F.get(F.transform(F.array(earliest), lambda start: F.array_min(F.filter(F.col(stage), lambda day: day >= start))), F.lit(0))
    reached = [F.array_min(STAGES[0])]
    for stage in STAGES[1:]:
        reached.append(first_from(stage, reached[-1]))
    return days.select("object_id", F.array(*reached).alias("reached")).where(F.get("reached", F.lit(0)).isNotNull())


def funding_stage_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year in which organizations reached Seed: how many reach each stage, and the median days it takes."""
    reached = stage_dates(read_table(spark, tables_dir, "funding_rounds"))
    at = lambda i: F.get("reached", F.lit(i))
    steps = [F.struct(F.lit(i).alias("i"), F.lit(s).alias("stage"), at(i).alias("day"), F.datediff(at(i), at(i - 1)).alias("days") if i else F.lit(None).cast("int").alias("days")) for i, s in enumerate(STAGES)]
    passed = reached.select(F.year(at(0)).alias("cohort_year"), F.inline(F.array(*steps)))
    counted = passed.groupBy("cohort_year", "i", "stage").agg(F.count("day").alias("organizations"), F.median("days").alias("median_days"))
    seeds = F.max(F.when(F.col("i") == 0, F.col("organizations"))).over(Window.partitionBy("cohort_year"))
    return counted.select("cohort_year", "stage", "organizations", (F.col("organizations") / seeds).alias("share"), "median_days")


def dated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``object_id, event_type, source_id, event_at`` of every dated event in the tables and the feed."""
    organizations, rounds, acquisitions = (read_table(spark, tables_dir, t) for t in ("organizations", "funding_rounds", "acquisitions"))
    milestones = current_milestones(spark, tables_dir).withColumn("milestone_at", feed_date(F.col("milestone_at")))
    kinds = [
        (organizations, "object_id", "founded", "org_id", "founded_at"),
        (organizations, "object_id", "closed", "org_id", "closed_at"),
        (rounds, "object_id", "funded", "funding_round_id", "funded_at"),
        (acquisitions, "acquired_object_id", "acquired", "acquisition_id", "acquired_at"),
        (acquisitions, "acquiring_object_id", "acquisition", "acquisition_id", "acquired_at"),
        (milestones, "object_id", "milestone", "milestone_id", "milestone_at"),
    ]
    parts = [
        table.where(F.col(day).isNotNull()).select(F.col(who).alias("object_id"), F.lit(kind).alias("event_type"), F.col(key).alias("source_id"), F.col(day).alias("event_at"))
        for table, who, kind, key, day in kinds
    ]
    return reduce(DataFrame.unionByName, parts)


def line_up(events: DataFrame) -> DataFrame:
    """Events with their ``position`` for their object and the days since the one before.

    Days are lined up first, with one row for each day of an object; the events
    of one day are numbered among themselves. So an object with very many
    events is spread over its days.
    """
    days = events.groupBy("object_id", "event_at").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("object_id").orderBy("event_at")
    days = days.select(
        "object_id",
        "event_at",
        F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.datediff("event_at", F.lag("event_at").over(earlier)).alias("gap"),
    )
    number = F.row_number().over(Window.partitionBy("object_id", "event_at").orderBy("event_type", "source_id"))
    return events.withColumn("number", number).join(days, ["object_id", "event_at"]).select(
        "object_id",
        "event_type",
        "source_id",
        "event_at",
        (F.col("before") + F.col("number")).alias("position"),
        F.when(F.col("number") == 1, F.col("gap")).otherwise(0).alias("days_since_previous"),
    )


def organization_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dated events of every organization in order."""
    known = read_table(spark, tables_dir, "organizations").select("object_id").distinct()
    return line_up(dated_events(spark, tables_dir).join(known, "object_id", "left_semi"))


def investors(organizations: DataFrame, people: DataFrame) -> DataFrame:
    """``investor_object_id, investor_type, investor_name`` of every organization and, where none bears the id, person.

    Of several organizations with an id the smallest org_id counts, of several
    people the smallest name.
    """
    part = lambda c: F.nullif(F.col(c), F.lit(""))
    name = F.nullif(F.concat_ws(" ", part("first_name"), part("last_name")), F.lit(""))
    firms = organizations.select("object_id", F.col("org_id").alias("rank"), "entity_type", "name")
    persons = people.groupBy("object_id").agg(F.min(name).alias("name")).select("object_id", F.lit(None).cast("long").alias("rank"), F.lit("Person").alias("entity_type"), "name")
    order = F.struct(F.col("rank").isNull(), "rank")
    found = firms.unionByName(persons).groupBy(F.col("object_id").alias("investor_object_id")).agg(F.min_by(F.struct("entity_type", "name"), order).alias("who"))
    return found.select("investor_object_id", F.col("who.entity_type").alias("investor_type"), F.col("who.name").alias("investor_name"))


def investment_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every investment with its round, the funded organization and the investor; what is unknown is NULL."""
    investments, rounds, organizations, people = (read_table(spark, tables_dir, t) for t in ("investments", "funding_rounds", "organizations", "people"))
    amount = F.when(~F.isnan("raised_amount_usd"), F.col("raised_amount_usd")).alias("raised_amount_usd")
    rounds = rounds.select("funding_round_id", "funded_at", "funding_round_type", amount)
    funded = organizations.groupBy(F.col("object_id").alias("funded_object_id")).agg(F.min_by(F.struct("name", "country_code"), "org_id").alias("funded"))
    facts = investments.select("investment_id", "funding_round_id", "funded_object_id", "investor_object_id").join(rounds, "funding_round_id", "left")
    facts = salted_join(facts, funded, ["funded_object_id"], "left", salt_by=F.col("investment_id"))
    facts = salted_join(facts, investors(organizations, people), ["investor_object_id"], "left", salt_by=F.col("investment_id"))
    return facts.select(
        "investment_id", "funding_round_id", "funded_at", "funding_round_type", "raised_amount_usd",
        "funded_object_id", F.col("funded.name").alias("funded_name"), F.col("funded.country_code").alias("funded_country_code"),
        "investor_object_id", "investor_type", "investor_name",
    )


def investor_exit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per investor: organizations entered, how many of them were acquired or went public later, and the median days to that.

    An organization's exits are gathered as distinct days, so each entry meets
    one row, whatever was recorded how often.
    """
    investments, rounds, acquisitions = (read_table(spark, tables_dir, t) for t in ("investments", "funding_rounds", "acquisitions"))
    dated = investments.select("investor_object_id", "funding_round_id", "funded_object_id").join(rounds.select("funding_round_id", "funded_at"), "funding_round_id", "left")
    entered = dated.groupBy("investor_object_id", "funded_object_id").agg(F.min(F.when(F.col("funded_object_id").isNotNull(), F.col("funded_at"))).alias("entry"))
    sold = acquisitions.select(F.col("acquired_object_id").alias("funded_object_id"), F.col("acquired_at").alias("day"))
    listed = rounds.where("funding_round_type = 'IPO'").select(F.col("object_id").alias("funded_object_id"), F.col("funded_at").alias("day"))
    exits = sold.unionByName(listed).where("day is not null").groupBy("funded_object_id").agg(F.collect_set("day").alias("days"))
    found = salted_join(entered, exits, ["funded_object_id"], "left", salt_by=F.col("investor_object_id"))
    left = F.array_min(F.filter("days", lambda day: day > F.col("entry")))
    fared = found.select("investor_object_id", "entry", F.datediff(left, "entry").alias("days"))
    counted = fared.groupBy("investor_object_id").agg(F.count("entry").alias("organizations"), F.count("days").alias("exits"), F.median("days").alias("median_days"))
    share = F.when(F.col("organizations") > 0, F.col("exits") / F.col("organizations"))
    return counted.select("investor_object_id", "organizations", "exits", share.alias("exit_share"), "median_days")


# Reference SQL (DuckDB dialect) for tests.
INVESTOR_EXIT_RECORD_SQL = """
WITH e AS (SELECT investor_object_id AS i, funded_object_id AS o, min(funded_at) AS d FROM investments JOIN funding_rounds USING (funding_round_id)
  WHERE funded_object_id IS NOT NULL AND funded_at IS NOT NULL GROUP BY ALL),
x AS (SELECT acquired_object_id AS o, acquired_at AS d FROM acquisitions UNION ALL SELECT object_id, funded_at FROM funding_rounds WHERE funding_round_type = 'IPO'),
f AS (SELECT e.i, e.o, min(x.d) - any_value(e.d) AS days FROM e LEFT JOIN x ON x.o = e.o AND x.d > e.d GROUP BY e.i, e.o)
SELECT i.investor_object_id, count(f.o) AS organizations, count(days) AS exits,
  CASE WHEN count(f.o) > 0 THEN count(days) / count(f.o) END AS exit_share, median(days)::DOUBLE AS median_days
FROM (SELECT DISTINCT investor_object_id FROM investments) i LEFT JOIN f ON f.i = i.investor_object_id GROUP BY i.investor_object_id
"""
FUNDING_STAGE_PROGRESSION_SQL = """
WITH r AS (SELECT object_id, funded_at AS d, funding_round_type AS t FROM funding_rounds WHERE object_id IS NOT NULL AND funded_at IS NOT NULL),
s0 AS (SELECT object_id, min(d) AS d FROM r WHERE t = 'Seed' GROUP BY object_id),
s1 AS (SELECT object_id, min(r.d) AS d, min(r.d) - any_value(s0.d) AS days FROM r JOIN s0 USING (object_id) WHERE t = 'Series A' AND r.d >= s0.d GROUP BY object_id),
s2 AS (SELECT object_id, min(r.d) AS d, min(r.d) - any_value(s1.d) AS days FROM r JOIN s1 USING (object_id) WHERE t = 'Series B' AND r.d >= s1.d GROUP BY object_id),
s3 AS (SELECT object_id, min(r.d) AS d, min(r.d) - any_value(s2.d) AS days FROM r JOIN s2 USING (object_id) WHERE t = 'IPO' AND r.d >= s2.d GROUP BY object_id),
o AS (SELECT year(s0.d) AS y, s1.days AS a, s2.days AS b, s3.days AS c FROM s0 LEFT JOIN s1 USING (object_id) LEFT JOIN s2 USING (object_id) LEFT JOIN s3 USING (object_id))
SELECT CAST(y AS INTEGER) AS cohort_year, 'Seed' AS stage, count(*) AS organizations, 1.0::DOUBLE AS share, NULL::DOUBLE AS median_days FROM o GROUP BY y
UNION ALL SELECT y, 'Series A', count(a), count(a) / count(*), median(a) FROM o GROUP BY y
UNION ALL SELECT y, 'Series B', count(b), count(b) / count(*), median(b) FROM o GROUP BY y
UNION ALL SELECT y, 'IPO', count(c), count(c) / count(*), median(c) FROM o GROUP BY y
"""

ORGANIZATION_TIMELINE_SQL = (
    CURRENT_MILESTONES_CTE
    + """, events AS (
  SELECT object_id, 'founded' AS event_type, org_id AS source_id, founded_at AS event_at FROM organizations
  UNION ALL SELECT object_id, 'closed', org_id, closed_at FROM organizations
  UNION ALL SELECT object_id, 'funded', funding_round_id, funded_at FROM funding_rounds
  UNION ALL SELECT acquired_object_id, 'acquired', acquisition_id, acquired_at FROM acquisitions
  UNION ALL SELECT acquiring_object_id, 'acquisition', acquisition_id, acquired_at FROM acquisitions
  UNION ALL SELECT object_id, 'milestone', milestone_id, """
    + FEED_DATE_SQL.format(s="milestone_at")
    + """ FROM current_milestones)
SELECT object_id, event_type, source_id, event_at, row_number() OVER w AS position,
  CAST(event_at - lag(event_at) OVER w AS INTEGER) AS days_since_previous
FROM events WHERE event_at IS NOT NULL AND object_id IN (SELECT object_id FROM organizations)
WINDOW w AS (PARTITION BY object_id ORDER BY event_at, event_type, source_id)
"""
)

INVESTMENT_FACT_TABLE_SQL = """
WITH o AS (SELECT object_id, arg_min({'name': name, 'country': country_code, 'type': entity_type}, org_id) AS v FROM organizations GROUP BY object_id),
p AS (SELECT object_id, min(NULLIF(concat_ws(' ', NULLIF(first_name, ''), NULLIF(last_name, '')), '')) AS name FROM people GROUP BY object_id)
SELECT investment_id, i.funding_round_id, funded_at, funding_round_type,
  CASE WHEN isnan(raised_amount_usd) THEN NULL ELSE raised_amount_usd END AS raised_amount_usd,
  funded_object_id, f.v.name AS funded_name, f.v.country AS funded_country_code, investor_object_id,
  CASE WHEN b.object_id IS NOT NULL THEN b.v.type WHEN p.object_id IS NOT NULL THEN 'Person' END AS investor_type,
  CASE WHEN b.object_id IS NOT NULL THEN b.v.name ELSE p.name END AS investor_name
FROM investments i LEFT JOIN funding_rounds r ON r.funding_round_id = i.funding_round_id LEFT JOIN o f ON f.object_id = funded_object_id
LEFT JOIN o b ON b.object_id = investor_object_id LEFT JOIN p ON p.object_id = investor_object_id
"""

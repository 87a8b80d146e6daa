"""Estimate which organizations will be acquired, from what was known on a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.learn import naive_bayes_fit, naive_bayes_predict
from stagehand.session import cut_lineage, read_table

#: Facts counted for each organization up to the day of the estimate.
COUNTED = ["rounds", "raised", "backers", "investments", "purchases", "people"]
YES, NO = "yes", "no"


def known_on(tables: dict[str, DataFrame], day: dt.date, until: dt.date) -> DataFrame:
    """Organizations neither founded nor acquired by ``day``, with the facts dated before it.

    ``acquired`` tells whether that happened from ``day`` to before ``until``.
    Only dated events before ``day`` and lasting attributes count; whatever a
    later load may change, such as the status, does not. Events are counted per
    id before they meet the organizations, so busy ids are single rows.
    """
    day, until = F.lit(day), F.lit(until)
    rounds = tables["funding_rounds"].where(F.col("funded_at") < day)
    amount = F.when((F.col("raised_amount_usd") > 0) & ~F.isnan("raised_amount_usd"), F.col("raised_amount_usd"))
    dated = tables["investments"].join(rounds.select("funding_round_id"), "funding_round_id", "left_semi")
    count = F.count(F.lit(1))
    facts = {
        ("rounds", "raised"): rounds.groupBy("object_id").agg(count.alias("rounds"), F.log10(1 + F.sum(amount)).alias("raised")),
        ("backers",): dated.groupBy(F.col("funded_object_id").alias("object_id")).agg(count.alias("backers")),
        ("investments",): dated.groupBy(F.col("investor_object_id").alias("object_id")).agg(count.alias("investments")),
        ("purchases",): tables["acquisitions"].where(F.col("acquired_at") < day).groupBy(F.col("acquiring_object_id").alias("object_id")).agg(count.alias("purchases")),
        ("people",): tables["relationships"].where(F.col("start_at") < day).groupBy(F.col("relationship_object_id").alias("object_id")).agg(count.alias("people")),
    }
    sold = tables["acquisitions"].where("acquired_at is not null").groupBy(F.col("acquired_object_id").alias("object_id")).agg(
        F.count_if(F.col("acquired_at") < day).alias("before"), F.count_if((F.col("acquired_at") >= day) & (F.col("acquired_at") < until)).alias("within")
    )
    age = F.floor(F.datediff(day, "founded_at") / 730)
    out = tables["organizations"].where(F.col("founded_at").isNull() | (F.col("founded_at") < day)).select("org_id", "object_id", "entity_type", "category_code", "country_code", age.alias("age"))
    for found in (*facts.values(), sold):
        out = out.join(found, "object_id", "left")
    return out.where(F.coalesce("before", F.lit(0)) == 0).withColumn("acquired", F.coalesce("within", F.lit(0)) > 0).drop("before", "within")


def _features() -> dict[str, Column]:
    """Attributes as they are, counts by order of magnitude."""
    steps = {c: F.floor(F.log2(1 + F.coalesce(c, F.lit(0)))) for c in COUNTED}
    return steps | {c: F.lower(F.btrim(c)) for c in ("entity_type", "category_code", "country_code")} | {"age": F.col("age")}


def predict_acquisitions(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2012, 1, 1), years: int = 3) -> DataFrame:
    """``org_id, object_id, probability, acquired``: the estimated chance of being acquired within ``years`` from ``day``.

    A naive Bayes model learns from the same number of years before ``day``.
    ``acquired`` is what happened and serves to judge the estimates only.
    """
    tables = {t: read_table(spark, tables_dir, t) for t in ("organizations", "funding_rounds", "investments", "acquisitions", "relationships")}
    earlier, later = day.replace(year=day.year - years), day.replace(year=day.year + years)
    model = naive_bayes_fit(known_on(tables, earlier, day), F.when(F.col("acquired"), YES).otherwise(NO), _features())
    now = cut_lineage(known_on(tables, day, later))
    found = naive_bayes_predict(now, "org_id", _features(), model, [YES, NO])
    chance = F.when(F.col("predicted") == YES, F.col("confidence")).otherwise(1 - F.col("confidence"))
    return now.join(found, "org_id").select("org_id", "object_id", F.round(chance, 9).alias("probability"), "acquired")

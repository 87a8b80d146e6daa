"""Learned checks on funding rounds: proposing a conforming round type and
flagging implausible raised amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.text import trim_ws
from stagehand.operators.learn import naive_bayes_fit, naive_bayes_predict, robust_bounds
from stagehand.plans.quality import FUNDING_ROUND_TYPES
from stagehand.session import read_table


def spelling_key(c: Column) -> Column:
    """Case-, space- and separator-insensitive spelling of a round type."""
    return F.regexp_replace(F.lower(trim_ws(c)), r"[\s_\-]+", " ")


def round_features(df: DataFrame) -> dict[str, Column]:
    """Features a round type is predicted from: its round code, the order of
    magnitude of the USD amount, and that of the number of participants."""
    amount = F.col("raised_amount_usd")
    magnitude = F.when((amount > 0) & ~F.isnan(amount) & (amount < F.lit(float("inf"))), F.floor(F.log10(amount)))
    return {
        "code": F.lower(trim_ws(F.col("funding_round_code"))),
        "magnitude": magnitude.cast("int"),
        "participants": F.when(F.col("participants") > 0, F.floor(F.log2("participants"))).cast("int"),
    }


def propose_round_types(rounds: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """For rounds whose type is NULL or not an allowed spelling, propose one of
    the allowed types.

    A type that differs from an allowed one only in case, spacing or
    separators is mapped to it (method ``spelling``). Others get the most
    likely type of a naive Bayes model trained on rounds with an allowed type
    (method ``model``), with its posterior as confidence.
    """
    training = rounds if training is None else training
    t = F.col("funding_round_type")
    allowed = training.where(t.isin(*FUNDING_ROUND_TYPES))
    model = naive_bayes_fit(allowed, t, round_features(allowed))
    todo = rounds.where(t.isNull() | ~t.isin(*FUNDING_ROUND_TYPES))
    spelled = F.create_map(*[x for v in FUNDING_ROUND_TYPES for x in (F.lit(v.lower()), F.lit(v))])
    todo = todo.withColumn("_spelled", spelled[spelling_key(t)])
    predicted = naive_bayes_predict(todo, "funding_round_id", round_features(todo), model, FUNDING_ROUND_TYPES)
    return todo.join(predicted, "funding_round_id", "left").select(
        "funding_round_id",
        "funding_round_type",
        F.coalesce("_spelled", "predicted").alias("proposed_type"),
        F.when(F.col("_spelled").isNotNull(), F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(F.col("_spelled").isNotNull(), F.lit("spelling")).otherwise(F.lit("model")).alias("method"),
    )


def impute_funding_round_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed allowed types for rounds with a NULL or nonconforming type."""
    return propose_round_types(read_table(spark, tables_dir, "funding_rounds"))


def flag_round_amounts(rounds: DataFrame, prior_rows: int = 30, k: float = 3.0) -> DataFrame:
    """Flag implausible raised amounts, one row per round.

    Amounts are compared in log10 space against the quartile fences
    (Q1 - k*IQR, Q3 + k*IQR) of their (round type, currency, year) group,
    blended with those of (type, currency), (type) and all rounds, which weigh
    as much as ``prior_rows`` amounts. NaN, zero, negative and
    infinite amounts are implausible on their face; a NULL amount is missing,
    not anomalous, and is left to completeness checks.
    """
    a = F.col("raised_amount_usd")
    base = rounds.select(
        "funding_round_id",
        "funding_round_type",
        "raised_currency_code",
        F.year("funded_at").alias("year"),
        "raised_amount_usd",
        spelling_key(F.col("funding_round_type")).alias("type_key"),
    )
    usable = F.when((a > 0) & ~F.isnan(a) & (a < F.lit(float("inf"))), F.log10(a))
    levels = [["type_key", "raised_currency_code", "year"], ["type_key", "raised_currency_code"], ["type_key"], []]
    b = robust_bounds(base, usable, levels, prior_rows=prior_rows, k=k)
    lg = F.log10(a)
    reason = (
        F.when(a.isNull(), F.lit(None))
        .when(F.isnan(a), "nan_amount")
        .when(a < 0, "negative_amount")
        .when(a == 0, "zero_amount")
        .when(a == F.lit(float("inf")), "infinite_amount")
        .when(lg < F.col("low"), "unusually_low")
        .when(lg > F.col("high"), "unusually_high")
    )
    return b.select(
        "funding_round_id",
        "funding_round_type",
        "raised_currency_code",
        "year",
        "raised_amount_usd",
        F.element_at(F.array(*[F.lit(x) for x in ["type_currency_year", "type_currency", "type", "all"]]), F.col("group_level") + 1).alias("group_level"),
        "group_rows",
        F.pow(F.lit(10.0), F.col("median")).alias("typical_usd"),
        F.pow(F.lit(10.0), F.col("low")).alias("low_usd"),
        F.pow(F.lit(10.0), F.col("high")).alias("high_usd"),
        reason.isNotNull().alias("is_anomalous"),
        reason.alias("reason"),
    )


def flag_anomalous_round_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every funding round with its typical amount range and anomaly flag."""
    return flag_round_amounts(read_table(spark, tables_dir, "funding_rounds"))

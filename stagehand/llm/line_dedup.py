"""Remove boilerplate: lines that recur across many distinct sites.

Every line's spread over sites is a HyperLogLog sketch, built where the line is
read and merged by line hash, so a line on half the web costs one small row per
task. Sketches are exact only for small sets; lines whose estimate lies near the
threshold get an exact distinct count. The first occurrence of a boilerplate
line stays, all others go. Everything runs as built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct sites from which on a line is boilerplate.
LEAST_SITES = 3
#: Sketch size as a power of two; the estimate's relative error is about 1.04 / sqrt(2 ** LOG_SIZE).
LOG_SIZE = 10


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line with a letter or digit of any script: its document, position, site and 96-bit key."""
    line = F.lower(F.btrim(F.regexp_replace("line", r"\s+", " ")))
    return (
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_key"), F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line")
        )
        .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select("doc_id", "text_key", "site", "at", F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")).alias("key"))
    )


def widespread_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``key`` and ``first`` (document and position) of the lines on ``least_sites`` sites or more."""
    lines = _lines(docs, site)
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_SIZE))).alias("sites"),
        F.min(F.struct("doc_id", "at")).alias("first"),
    )
    doubt = max(1, math.ceil(4 * 1.04 / math.sqrt(2**LOG_SIZE) * least_sites))
    near = spread.where(F.col("sites").between(least_sites - doubt, least_sites + doubt))
    pairs = lines.where("site is not null").groupBy("key", "site").agg(F.count(F.lit(1)).alias("n"))
    exact = pairs.join(near, "key").groupBy("key").agg(F.count(F.lit(1)).alias("sites"), F.first("first").alias("first"))
    return (
        spread.where(F.col("sites") > least_sites + doubt)
        .unionByName(exact.where(F.col("sites") >= least_sites))
        .select("key", "first")
    )


def without_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``text`` without boilerplate lines and ``removed``, their positions.

    Lines are compared in lower case, with single blanks and none at their ends; lines without a
    letter or digit always stay. A NULL text stays NULL, a NULL site counts as
    none. The first occurrence is the one with the smallest document id (NULL
    first) and position; repeated rows of that document all keep it. A text that
    is boilerplate throughout becomes empty, the row stays.
    """
    lines, spread = _lines(docs, site), widespread_lines(docs, site, least_sites)
    here = F.struct("doc_id", "at")
    dropped = (
        lines.join(spread, "key")
        .where(~here.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set("at").alias("found"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return rows.join(dropped, same, "left").select(
        "row",
        _keep_lines(F.col("row.text"), F.col("found")).alias("text"),
        F.coalesce("found", F.array().cast("array<int>")).alias("removed"),
    )


def _keep_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the positions ``removed``."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.when(removed.isNull(), text).otherwise(
        F.element_at(F.transform(F.array(lines), lambda all_: F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "\n")), 1)
    )


def deduplicated(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; ``n_chars``, if there, follows."""
    clean = without_boilerplate(docs, site, least_sites)
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.col("row.n_chars"))}
    return clean.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))

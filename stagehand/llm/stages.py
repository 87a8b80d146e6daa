"""Stages of a training corpus: documents in, the documents worth keeping out.

Each takes ``(spark, docs, tables)``: the session, documents with the columns
``doc_id, text, lang, source, n_chars`` and the folder of the other tables. All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.llm import bpe, decontamination, line_dedup, quality_rules, similarity_join
from stagehand.llm.jobs import WORD_VOCABULARY, read_vocabulary
from stagehand.session import read_table, ship_package


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.without_junk(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, their texts without lines that recur across sources."""
    return line_dedup.deduplicated(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return similarity_join.one_of_each_group(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    ship_package(spark)
    return decontamination.without_benchmark(docs, read_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document: ``doc_id, ids``."""
    ship_package(spark)
    return bpe.encode(docs, read_vocabulary(WORD_VOCABULARY), ["doc_id"])

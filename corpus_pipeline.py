"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps
with the columns of ``documents``; its result is written as Parquet and read
again as the next stage's ``docs``. The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.llm import stages
from stagehand.session import new_work_dir, read_table

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("line_dedup", stages.remove_boilerplate),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.remove_benchmark_documents),
    ("bpe_encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

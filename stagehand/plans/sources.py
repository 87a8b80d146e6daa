"""Profile source systems as they are, before anything is staged."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stagehand.operators.profile import feed_profile, table_profile
from stagehand.plans.staging import scrub
from stagehand.sinks import fs
from stagehand.sources.database import discover_tables

PROFILE = (
    "source_kind string, source_name string, status string, total_records bigint, schema array<struct<column_name:string,data_type:string>>,"
    " range_start string, range_end string, unique_codes bigint, missing_ids bigint, error string"
)
_FIGURES = ["total_records", "schema", "range_start", "range_end", "unique_codes", "missing_ids"]


def _of_table(df: DataFrame) -> dict:
    rows = table_profile(df).collect()  # one row per column
    return {"total_records": rows[0].row_count, "schema": [{"column_name": r.column_name, "data_type": r.data_type} for r in rows]}


def _of_feed(df: DataFrame) -> dict:
    return feed_profile(df).first().asDict()


def profile_live_sources(
    spark: SparkSession,
    database,
    feeds: dict[str, Callable[[], DataFrame]],
    reports_folder: str,
    schema: str = "public",
    secrets: Sequence[str] = (),
    parallelism: int = 4,
) -> DataFrame:
    """One row per table that ``database`` lists in ``schema`` and per feed, each profiled on its own.

    A source that cannot be read gives a row with status ``failed`` and the
    reason; the others are still profiled. Every report is saved as
    ``<kind>_<name>.json``, taking the place of an earlier one. ``secrets`` and
    the database's credentials never appear in a report or an error.
    """
    hidden = (*database.secrets(), *secrets)
    tables = sorted(r.table_name for r in discover_tables(database.catalog(spark), schema).collect())
    jobs = [("database", t, lambda t=t: _of_table(database.read(spark, t, schema=schema))) for t in tables]
    jobs += [("feed", name, lambda fetch=fetch: _of_feed(fetch())) for name, fetch in feeds.items()]

    def run(job: tuple[str, str, Callable[[], dict]]) -> tuple:
        kind, name, profile = job
        row = dict.fromkeys(["source_kind", "source_name", "status", *_FIGURES, "error"])
        try:
            row |= profile() | {"status": "profiled"}
        except Exception as exc:
            row |= {"status": "failed", "error": scrub(f"{type(exc).__name__}: {exc}", hidden)}
        row |= {"source_kind": kind, "source_name": name}
        fs.write_text(spark, f"{reports_folder.rstrip('/')}/{kind}_{name}.json", json.dumps(row))
        return tuple(row.values())

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return spark.createDataFrame(list(pool.map(run, jobs)), PROFILE)

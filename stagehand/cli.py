"""Command-line jobs: stage sources, write profile reports, check rules.

    python -m stagehand.cli stage   --tables DIR --people-csv P --relationships-csv R --staging ROOT
                                    [--jdbc-url URL --jdbc-user U --jdbc-password-env VAR]
                                    [--feed-url URL --feed-start D --feed-end D --feed-window-days N]
    python -m stagehand.cli profile --tables DIR --people-csv P --relationships-csv R --reports DIR
                                    [--feed-url URL --feed-start D --feed-end D]
    python -m stagehand.cli rules   --tables DIR

``--tables`` names a folder of ``<table>.parquet`` tables (with a
``source_tables`` catalog) used as the source database when no JDBC URL is
given; it also holds ``quality_rules`` and, without a feed URL, the captured
``milestone_feed``. Each job prints its status or result rows.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from stagehand.plans import exports, feed, quality
from stagehand.plans.extraction import extract_windows, fetch_records
from stagehand.plans.staging import Source, database_sources, stage_sources
from stagehand.session import new_work_dir, read_table
from stagehand.sinks.staging import DatabaseStaging, StagingArea
from stagehand.sources.database import FolderDatabase, JdbcDatabase
from stagehand.sources.feed import HttpTransport, range_windows


def _jdbc(args, url: str) -> JdbcDatabase:
    props = {"user": args.jdbc_user or ""}
    if args.jdbc_password_env:
        props["password"] = os.environ.get(args.jdbc_password_env, "")
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return JdbcDatabase(url, props)


def _database(args):
    return _jdbc(args, args.jdbc_url) if args.jdbc_url else FolderDatabase(args.tables)


def staging_target(spark: SparkSession, args) -> StagingArea | DatabaseStaging:
    """The folder or database schema that ``stage`` writes to; never its own source."""
    if not args.staging_jdbc_url:
        return StagingArea(spark, args.staging)
    target = DatabaseStaging(_jdbc(args, args.staging_jdbc_url), args.staging_schema)
    target.check_database(_jdbc(args, args.jdbc_url) if args.jdbc_url else None, "public")
    return target


def _feed_rows(spark, args):
    """Current milestones of the feed range: fetched over HTTP, or from the
    captured feed in the tables folder."""
    if args.feed_url:
        windows = range_windows(args.feed_start, args.feed_end, args.feed_window_days)
        landing = new_work_dir(spark, "feed-landing")
        return extract_windows(spark, HttpTransport(args.feed_url), windows, args.feed_start, args.feed_end, landing)
    return feed.extract_milestones(feed.current_milestones(spark, args.tables), args.feed_start, args.feed_end)


def stage(spark: SparkSession, args) -> None:
    sources = [
        Source("people", "csv", lambda: exports.read_people(spark, args.people_csv)),
        Source("relationships", "csv", lambda: exports.read_relationships(spark, args.relationships_csv)),
        *database_sources(spark, _database(args)),
        Source("milestones", "feed", lambda: _feed_rows(spark, args), skip_if_empty=True),
    ]
    stage_sources(spark, sources, staging_target(spark, args)).show(truncate=False)


def profile(spark: SparkSession, args) -> None:
    if args.feed_url:
        windows = range_windows(args.feed_start, args.feed_end, args.feed_window_days)
        records = fetch_records(spark, HttpTransport(args.feed_url), windows, new_work_dir(spark, "feed-landing"))
    else:
        records = read_table(spark, args.tables, "milestone_feed")
    docs = exports.run_profiling(spark, records, args.people_csv, args.relationships_csv, _database(args), args.reports)
    docs.select("report").show(truncate=False)


def rules(spark: SparkSession, args) -> None:
    quality.rule_set_report(spark, args.tables).orderBy("rule_id").show(truncate=False)


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stagehand")
    parser.add_argument("job", choices=["stage", "profile", "rules"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--people-csv")
    parser.add_argument("--relationships-csv")
    parser.add_argument("--staging")
    parser.add_argument("--reports")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--staging-jdbc-url")
    parser.add_argument("--staging-schema", default="staging")
    parser.add_argument("--feed-url")
    parser.add_argument("--feed-start", default="2000-01-01")
    parser.add_argument("--feed-end", default="2005-12-31")
    parser.add_argument("--feed-window-days", type=int, default=31)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"stagehand-{args.job}").getOrCreate()
    {"stage": stage, "profile": profile, "rules": rules}[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())

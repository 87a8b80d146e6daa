"""Jobs over a handful of hand-written rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stagehand.plans import activity, feed, profiling, quality
from stagehand.session import new_work_dir

D, NAN = dt.date, float("nan")


def t(day: int) -> dt.datetime:
    return dt.datetime(2003, 1, day)


TABLES = {
    "organizations": (
        "org_id long, object_id string, entity_type string, name string, normalized_name string, category_code string, status string, founded_at date,"
        " closed_at date, domain string, homepage_url string, country_code string, city string, description string, tag_list string,"
        " created_at timestamp_ntz, updated_at timestamp_ntz",
        [
            (1, "c:1", "Company", " Ada ", None, None, "operating", D(2001, 1, 1), D(2000, 1, 1), None, None, None, None, "", None, t(1), t(2)),
            (2, "c:2", "Company", "NULL", None, None, "closed", D(2000, 1, 1), None, None, None, None, None, " ", None, t(3), t(1)),
            (3, "f:3", "FinancialOrg", "Füchse", None, None, None, None, None, None, None, None, None, None, None, t(1), t(1)),
        ],
    ),
    "people": (
        "person_id long, object_id string, first_name string, last_name string, birthplace string, affiliation_name string",
        [(1, "p:1", "Eva", "X", None, "ada"), (1, "p:1", "Eva", "X", None, "ada"), (2, "p:2", None, "Y", None, "Nobody")],
    ),
    "relationships": (
        "relationship_id long, person_object_id string, relationship_object_id string, start_at date, end_at date, is_past boolean, sequence int,"
        " title string, created_at timestamp_ntz, updated_at timestamp_ntz",
        [
            (1, "p:1", "c:1", D(2002, 1, 1), D(2001, 1, 1), False, 1, "Co-Founder", t(1), t(1)),
            (1, "p:1", "c:1", D(2002, 1, 1), D(2001, 1, 1), False, 1, "Co-Founder", t(1), t(1)),
            (2, "p:9", "c:1", None, None, False, 1, "CTO", t(1), t(1)),
            (3, "p:2", "c:2", None, None, True, 1, "Founder", t(1), t(1)),
        ],
    ),
    "funding_rounds": (
        "funding_round_id long, object_id string, funded_at date, funding_round_type string, funding_round_code string, raised_amount_usd double,"
        " raised_amount double, raised_currency_code string, pre_money_valuation_usd double, post_money_valuation_usd double, participants int,"
        " source_url string, source_description string, created_at timestamp_ntz, updated_at timestamp_ntz",
        [
            (10, "c:1", D(2002, 5, 1), "Seed", "seed", 100.0, 100.0, "USD", None, None, 1, None, None, t(1), t(1)),
            (11, "c:1", D(2003, 5, 1), "Series A", "a", NAN, NAN, "USD", None, None, 2, None, None, t(1), t(1)),
            (12, "c:7", None, "venture", None, None, None, None, None, None, None, None, None, t(1), t(1)),
        ],
    ),
    "investments": (
        "investment_id long, funding_round_id long, funded_object_id string, investor_object_id string, created_at timestamp_ntz, updated_at timestamp_ntz",
        [(1, 10, "c:1", "f:3", t(1), t(1)), (2, 11, "c:1", "f:3", t(2), t(2)), (3, 99, "c:1", "p:1", t(1), t(1))],
    ),
    "acquisitions": (
        "acquisition_id long, acquiring_object_id string, acquired_object_id string, term_code string, price_amount double, price_currency_code string,"
        " acquired_at date, source_url string, source_description string, created_at timestamp_ntz, updated_at timestamp_ntz",
        [(1, "c:1", "c:2", None, 5.0, "USD", D(2002, 1, 1), None, None, t(1), t(1)), (2, "c:1", "c:2", None, 0.0, "USD", D(2003, 1, 1), None, None, t(1), t(1))],
    ),
    "feed_requests": (
        "request_id long, window_start string, window_end string, attempt int, status int, fetched_at timestamp_ntz, elapsed_ms long",
        [
            (1, "2003-01-01", "2003-02-01", 1, None, t(1), None), (2, "2003-01-01", "2003-02-01", 2, 200, t(2), 5),
            (3, "2003-02-01", "2003-03-01", 1, 200, t(3), 5), (4, "2003-03-01", "2003-04-01", 1, 404, t(4), 5),
        ],
    ),
    "milestone_feed": (
        "request_id long, seq int, record string",
        [
            (2, 0, '{"milestone_id": 1, "object_id": "c:1", "milestone_at": "2003-01-05"}'),
            (2, 1, '{"milestone_id": 2, "object_id": "c:8", "milestone_at": "soon"}'),
            (3, 0, '{"milestone_id": 3, "object_id": "c:1", "milestone_at": "2003-01-20", "milestone_at": "2003-01-20"}'),
        ],
    ),
    "quality_rules": (
        "rule_id int, dataset string, dimension string, column_name string, max_null_percentage decimal(5,2), allowed_values array<string>",
        [(1, "funding_rounds", "consistency", "funding_round_type", None, ["Seed"]), (2, "acquisitions", "completeness", "price_amount", 0, None)],
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_work_dir(spark, "small-tables")
    for name, (schema, rows) in TABLES.items():
        if name == "quality_rules":
            from decimal import Decimal

            rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_activity(spark, tables):
    assert rows(activity.company_funding_summary(spark, tables)) == [
        ("c:1", " Ada ", 2, 1, 100.0, D(2002, 5, 1), D(2003, 5, 1)), ("c:7", None, 1, 0, None, None, None),
    ]
    assert rows(activity.investor_portfolio_summary(spark, tables)) == [("f:3", 2, 2, 1, t(1), t(2)), ("p:1", 1, 1, 1, t(1), t(1))]
    assert rows(activity.funding_by_type_and_year(spark, tables)) == [(2002, "Seed", 1, 100.0, 100.0), (2003, "Series A", 1, None, None), (None, "venture", 1, None, None)]
    assert rows(activity.acquisitions_by_acquirer(spark, tables)) == [("c:1", 2, 1, 1, 5.0, D(2002, 1, 1), D(2003, 1, 1))]
    assert rows(activity.current_roles_by_organization(spark, tables)) == [("c:1", 2, 2, 1)]


def test_feed_reports(spark, tables):
    assert rows(feed.feed_request_audit(spark, tables)) == [
        ("2003-01-01", "2003-02-01", 2, 1, 1, True, t(2), 200), ("2003-02-01", "2003-03-01", 1, 0, 1, True, t(3), 200),
        ("2003-03-01", "2003-04-01", 1, 1, 0, False, None, 404),
    ]
    assert rows(feed.feed_window_reconciliation(spark, tables)) == [(2, "2003-01-01", "2003-02-01", 2, 2, 0, 1), (3, "2003-02-01", "2003-03-01", 1, 1, 1, 0)]
    assert rows(feed.late_milestone_records(spark, tables), "request_id", "seq") == [(3, 0)]
    drift = {r.field: (r.json_type, r.records, r.windows, r.absent_records) for r in feed.feed_schema_drift(spark, tables).collect()}
    assert drift == {"milestone_id": ("number", 3, 2, 0), "object_id": ("string", 3, 2, 0), "milestone_at": ("string", 3, 2, 0)}


def test_quality_reports(spark, tables):
    orphans = {r.reference: (r.references, r.orphan_rows, r.orphan_values) for r in quality.referential_integrity_check(spark, tables).collect()}
    assert orphans["funding_rounds.object_id"] == (3, 1, 1)
    assert orphans["investments.funding_round_id"] == (3, 1, 1)
    assert orphans["investments.investor_object_id"] == (3, 0, 0)
    assert orphans["relationships.person_object_id"] == (4, 1, 1)
    assert orphans["milestones.object_id"] == (3, 1, 1)
    hygiene = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.text_hygiene_report(spark, tables).collect()}
    assert hygiene["organizations", "name"][2:5] == (1, 1, 1)  # padded, NULL as text, not ASCII
    assert hygiene["organizations", "description"][:2] == (1, 1)  # empty, blank
    duplicates = {r[0]: tuple(r)[1:4] for r in quality.exact_duplicate_rows(spark, tables).collect()}
    assert duplicates["people"] == (3, 2, 1) and duplicates["organizations"] == (3, 3, 0)


def test_preview_and_emptiness(spark, tables):
    assert [r.org_id for r in profiling.preview_organizations(spark, tables).collect()] == [1, 2, 3]
    assert any(tuple(r)[-1] for r in profiling.is_empty_checks(spark, tables).collect())

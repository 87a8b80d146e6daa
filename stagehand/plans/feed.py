"""Jobs over the captured milestone feed.

``milestone_feed`` holds one row per JSON record of a successful response
(``request_id, seq, record``); ``feed_requests`` is the request log. The
current milestones table is the latest revision of every milestone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stagehand.functions.clean import nan_to_null
from stagehand.functions.dates import date_format_class, feed_date, in_date_range
from stagehand.functions.metrics import distinct_count
from stagehand.operators.profile import blank_counts, feed_profile as profile_feed_rows
from stagehand.operators.revisions import latest_by_key
from stagehand.session import read_table
from stagehand.sources.records import MILESTONE_SCHEMA, parse_record_map, record_schema, records_to_table, typed_value

MILESTONE_COLUMNS = [f.name for f in MILESTONE_SCHEMA.fields]
REVISION_ORDER = ["updated_at", "request_id", "seq"]


def parse_feed(feed: DataFrame, schema: T.StructType = MILESTONE_SCHEMA) -> DataFrame:
    """Typed rows of every captured record (no cleaning, no deduplication)."""
    return records_to_table(feed, schema=schema)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into usable rows and the quarantine: records that
    are not JSON objects or lack an integer ``milestone_id``."""
    ok = F.col("milestone_id").isNotNull()
    return parsed.where(ok), parsed.where(~ok)


def current_milestones_from_records(feed: DataFrame, schema: T.StructType = MILESTONE_SCHEMA) -> DataFrame:
    """Upsert all records by milestone_id; the latest revision wins.

    Latest means the greatest ``updated_at`` text (NULL lowest), then the
    greater request_id, then the greater seq. NaN becomes NULL afterwards.
    """
    good, _ = split_parsed(parse_feed(feed, schema))
    latest = latest_by_key(good, "milestone_id", REVISION_ORDER, schema.names)
    return nan_to_null(latest)


def current_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_milestones_from_records(read_table(spark, tables_dir, "milestone_feed"))


def unparseable(feed: DataFrame) -> DataFrame:
    """Whole feed rows whose record is not a JSON object with an integer
    milestone_id; the revision merge leaves them out."""
    milestone_id = typed_value(parse_record_map(F.col("record"))["milestone_id"], T.LongType())
    return feed.where(milestone_id.isNull())


def feed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the revision merge: captured rows it had to leave out,
    unchanged, for review."""
    return unparseable(read_table(spark, tables_dir, "milestone_feed"))


def merge_milestone_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current milestones table: one row per milestone, latest revision,
    with a column for every field the feed has sent."""
    feed = read_table(spark, tables_dir, "milestone_feed")
    return current_milestones_from_records(feed, record_schema(feed))


def json_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured record as a typed row with all fields seen, bound by name, kept raw."""
    feed = read_table(spark, tables_dir, "milestone_feed")
    return parse_feed(feed, record_schema(feed))


def milestone_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct revision of each milestone with its validity interval.

    Copies of the same record text (boundary days, refetched windows) are one
    revision, with ``captures`` counting them. Revisions are ordered as the
    merge orders them (updated_at text, then the latest capture), so exactly
    one per milestone is current and ``valid_to`` is the next revision's
    ``updated_at`` (NULL for the current one).
    """
    feed = read_table(spark, tables_dir, "milestone_feed")
    parsed = records_to_table(feed, keep=("request_id", "seq", "record"))
    good, _ = split_parsed(parsed)
    revisions = good.groupBy("milestone_id", "record").agg(
        F.min(F.struct("request_id", "seq")).alias("first"),
        F.max(F.struct("request_id", "seq")).alias("last"),
        F.count(F.lit(1)).alias("captures"),
        F.first("updated_at").alias("updated_at"),
        F.first("milestone_at").alias("milestone_at"),
        F.first("milestone_code").alias("milestone_code"),
        F.first("object_id").alias("object_id"),
        F.first("valuation_usd").alias("valuation_usd"),
    )
    w = Window.partitionBy("milestone_id").orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("last.request_id"), F.col("last.seq")
    )
    ranked = revisions.select(
        "*", F.row_number().over(w).alias("revision"), F.lead("updated_at").over(w).alias("valid_to"),
        F.count(F.lit(1)).over(Window.partitionBy("milestone_id")).alias("_n"),
    )
    return ranked.select(
        "milestone_id",
        "revision",
        "updated_at",
        "valid_to",
        (F.col("revision") == F.col("_n")).alias("is_current"),
        "milestone_at",
        "milestone_code",
        "object_id",
        F.when(~F.isnan("valuation_usd"), F.col("valuation_usd")).alias("valuation_usd"),
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.seq").alias("first_seq"),
        "captures",
    )


def extract_milestones(current: DataFrame, start: str, end: str) -> DataFrame:
    """Current milestones whose date text names a day in [start, end]."""
    return current.where(in_date_range(F.col("milestone_at"), start, end))


def extract_milestone_feed(spark: SparkSession, tables_dir: str, start: str = "2000-01-01", end: str = "2005-12-31") -> DataFrame:
    """Typed, NaN-cleaned current milestones dated within the extract range."""
    return extract_milestones(current_milestones(spark, tables_dir), start, end)


def feed_profile(spark: SparkSession, tables_dir: str, start: str = "2000-01-01", end: str = "2010-12-31") -> DataFrame:
    """Profile of the current milestones dated within the profiled range."""
    return profile_feed_rows(extract_milestones(current_milestones(spark, tables_dir), start, end))


def feed_profile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed profile per calendar year of the milestone date."""
    cur = current_milestones(spark, tables_dir).withColumn("_d", feed_date(F.col("milestone_at")))
    return (
        cur.where(F.col("_d").isNotNull())
        .groupBy(F.year("_d").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.min("milestone_at").alias("range_start"),
            F.max("milestone_at").alias("range_end"),
            distinct_count(F.col("milestone_code"), cur.schema["milestone_code"].dataType).alias("unique_codes"),
            F.count_if(F.col("object_id").isNull() | (F.col("object_id") == "")).alias("missing_ids"),
        )
    )


def value_range_milestone_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest milestone_at text of the current milestones."""
    cur = current_milestones(spark, tables_dir)
    return cur.agg(F.min("milestone_at").alias("range_start"), F.max("milestone_at").alias("range_end"))


def project_distinct_milestone_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct milestone codes of the current milestones, NULL kept once."""
    return current_milestones(spark, tables_dir).select("milestone_code").distinct()


def blank_counts_current_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank (absent or falsy) and NULL counts of every current-milestones column."""
    return blank_counts(current_milestones(spark, tables_dir))


def milestone_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the current milestones spell their dates, with the text range of each."""
    cur = current_milestones(spark, tables_dir)
    return cur.groupBy(date_format_class(F.col("milestone_at")).alias("format")).agg(
        F.count(F.lit(1)).alias("values"),
        F.min("milestone_at").alias("min_value"),
        F.max("milestone_at").alias("max_value"),
    )


def _record_dates(feed: DataFrame) -> DataFrame:
    """Per feed row: its milestone_id and the date its milestone_at names."""
    m = parse_record_map(F.col("record"))
    parsed = feed.select("request_id", "seq", "record", m.alias("_m"))
    return parsed.select(
        "request_id",
        "seq",
        "record",
        typed_value(F.col("_m")["milestone_id"], T.LongType()).alias("milestone_id"),
        feed_date(typed_value(F.col("_m")["milestone_at"], T.StringType())).alias("milestone_date"),
    )


def feed_range_scan_records(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct record texts whose milestone date lies in [start, end]."""
    dated = _record_dates(feed)
    hit = dated.where(
        (F.col("milestone_date") >= F.to_date(F.lit(start))) & (F.col("milestone_date") <= F.to_date(F.lit(end)))
    )
    return hit.select("milestone_id", "record").distinct()


def feed_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request window: attempts, failures, successes and the outcome."""
    req = read_table(spark, tables_dir, "feed_requests")
    ok = F.col("status") == 200
    return req.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failures"),
        F.count_if(ok).alias("successes"),
        (F.count_if(ok) > 0).alias("succeeded"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_success_at"),
        F.max_by(F.col("status"), F.struct("fetched_at", "request_id")).alias("last_status"),
    )


def feed_window_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful request: records, milestones, and records dated outside
    the window or not dated at all. Records are counted per (request, date)
    before meeting the request log, so a request with very many records is
    a few rows in that join."""
    req = read_table(spark, tables_dir, "feed_requests").where(F.col("status") == 200)
    dated = _record_dates(read_table(spark, tables_dir, "milestone_feed"))
    per_request = dated.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("milestone_id").alias("milestones"),
        F.count_if(F.col("milestone_date").isNull()).alias("undated"),
    )
    w = req.select("request_id", "window_start", "window_end")
    per_date = dated.where(F.col("milestone_date").isNotNull()).groupBy("request_id", "milestone_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    outside = (
        per_date.join(w, "request_id")
        .where(
            (F.col("milestone_date") < F.to_date("window_start")) | (F.col("milestone_date") > F.to_date("window_end"))
        )
        .groupBy("request_id")
        .agg(F.sum("n").cast("bigint").alias("outside"))
    )
    return (
        w.join(per_request, "request_id", "left")
        .join(outside, "request_id", "left")
        .select(
            "request_id",
            "window_start",
            "window_end",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("milestones", F.lit(0)).alias("milestones"),
            F.coalesce("outside", F.lit(0)).alias("outside"),
            F.coalesce("undated", F.lit(0)).alias("undated"),
        )
    )


def late_milestone_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived in a window starting after the milestone's date."""
    req = read_table(spark, tables_dir, "feed_requests").select("request_id", "window_start")
    dated = _record_dates(read_table(spark, tables_dir, "milestone_feed"))
    j = dated.join(req, "request_id").where(F.col("milestone_date") < F.to_date("window_start"))
    return j.select(
        "request_id",
        "seq",
        "milestone_id",
        "milestone_date",
        "window_start",
        F.datediff(F.to_date("window_start"), F.col("milestone_date")).alias("days_late"),
    )


def milestone_rules_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two milestones rules over the records each request window brought.

    Per (window_start, window_end): records, NULL object ids against the 1%
    limit, and codes outside PRODUCT_LAUNCH, FUNDING, ACQUISITION, to show
    which fetches carried missing ids or nonconforming codes. Records are
    counted per request first, then joined to the request log.
    """
    codes = ["PRODUCT_LAUNCH", "FUNDING", "ACQUISITION"]
    good, _ = split_parsed(parse_feed(read_table(spark, tables_dir, "milestone_feed")))
    code = F.col("milestone_code")
    per_request = good.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("object_id").isNull()).alias("null_ids"),
        F.count_if(code.isNotNull() & ~code.isin(*codes)).alias("bad_codes"),
    )
    req = read_table(spark, tables_dir, "feed_requests").select("request_id", "window_start", "window_end")
    per_window = per_request.join(req, "request_id").groupBy("window_start", "window_end").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("null_ids").cast("bigint").alias("null_ids"),
        F.sum("bad_codes").cast("bigint").alias("bad_codes"),
    )
    return per_window.select(
        "window_start",
        "window_end",
        "records",
        "null_ids",
        (F.col("null_ids") * 100 <= F.col("records")).alias("ids_passed"),
        "bad_codes",
        (F.col("bad_codes") == 0).alias("codes_passed"),
    )


def json_type_of(v) -> F.Column:
    """JSON type name of a variant value: string, number, boolean, null, object, array."""
    k = F.schema_of_variant(v)
    return (
        F.when(k == "STRING", "string")
        .when(k == "BOOLEAN", "boolean")
        .when(k == "VOID", "null")
        .when(k.startswith("OBJECT"), "object")
        .when(k.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (top-level field, JSON type): records and request windows carrying it,
    and how many records lack the field. Pairs are counted per request before
    the request log is joined, so a request with many records is one row."""
    feed = read_table(spark, tables_dir, "milestone_feed")
    req = read_table(spark, tables_dir, "feed_requests").select("request_id", "window_start", "window_end")
    # A key repeated within one record counts once, with its first value.
    fields = feed.select("request_id", parse_record_map(F.col("record")).alias("m"))
    pairs = fields.select("request_id", "m", F.explode(F.array_distinct(F.map_keys("m"))).alias("field")).select(
        "request_id", "field", json_type_of(F.col("m")[F.col("field")]).alias("json_type")
    )
    per_request = pairs.groupBy("request_id", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    with_window = per_request.join(req, "request_id", "left")
    per_type = with_window.groupBy("field", "json_type").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count_distinct("window_start", "window_end").alias("windows"),
    )
    total = feed.agg(F.count(F.lit(1)).alias("_total"))
    present = pairs.groupBy("field").agg(F.count(F.lit(1)).alias("_present"))
    absent = present.join(F.broadcast(total), F.lit(True)).select(
        "field", (F.col("_total") - F.col("_present")).alias("absent_records")
    )
    return per_type.join(absent, "field").select("field", "json_type", "records", "windows", "absent_records")


# Reference SQL (DuckDB dialect) for tests. The date a feed text names, with
# ``{s}`` standing for the text expression.
FEED_DATE_SQL = (
    "(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)"
    " WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS DATE)"
    " WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END)"
)

# Every record typed by name: a value of the wrong JSON type is NULL.
PARSED_RECORDS_SQL = """
SELECT request_id, seq,
  CASE WHEN json_type(record, '$.milestone_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(record, '$.milestone_id') AS BIGINT) END AS milestone_id,
  CASE WHEN json_type(record, '$.object_id') = 'VARCHAR' THEN json_extract_string(record, '$.object_id') END AS object_id,
  CASE WHEN json_type(record, '$.milestone_at') = 'VARCHAR' THEN json_extract_string(record, '$.milestone_at') END AS milestone_at,
  CASE WHEN json_type(record, '$.milestone_code') = 'VARCHAR' THEN json_extract_string(record, '$.milestone_code') END AS milestone_code,
  CASE WHEN json_type(record, '$.description') = 'VARCHAR' THEN json_extract_string(record, '$.description') END AS description,
  CASE WHEN json_type(record, '$.source_url') = 'VARCHAR' THEN json_extract_string(record, '$.source_url') END AS source_url,
  CASE WHEN json_type(record, '$.valuation_usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(record, '$.valuation_usd') AS DOUBLE) END AS valuation_usd,
  CASE WHEN json_type(record, '$.created_at') = 'VARCHAR' THEN json_extract_string(record, '$.created_at') END AS created_at,
  CASE WHEN json_type(record, '$.updated_at') = 'VARCHAR' THEN json_extract_string(record, '$.updated_at') END AS updated_at,
  CASE WHEN json_type(record, '$.meta') = 'OBJECT' THEN {
    'confidence': CASE WHEN json_type(record, '$.meta.confidence') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(record, '$.meta.confidence') AS DOUBLE) END,
    'source_description': CASE WHEN json_type(record, '$.meta.source_description') = 'VARCHAR' THEN json_extract_string(record, '$.meta.source_description') END,
    'tags': CASE WHEN json_type(record, '$.meta.tags') = 'ARRAY' THEN CAST(json_extract(record, '$.meta.tags') AS VARCHAR[]) END
  } END AS meta
FROM milestone_feed
"""

# The current milestones: latest revision per milestone_id, NaN as NULL.
CURRENT_MILESTONES_CTE = (
    "WITH parsed AS (" + PARSED_RECORDS_SQL + "), current_milestones AS ("
    " SELECT milestone_id, object_id, milestone_at, milestone_code, description, source_url,"
    " CASE WHEN isnan(valuation_usd) THEN NULL ELSE valuation_usd END AS valuation_usd, created_at, updated_at, meta"
    " FROM (SELECT *, row_number() OVER (PARTITION BY milestone_id ORDER BY updated_at DESC NULLS LAST,"
    " request_id DESC, seq DESC) AS rn FROM parsed WHERE milestone_id IS NOT NULL) WHERE rn = 1) "
)

MERGE_MILESTONE_REVISIONS_SQL = CURRENT_MILESTONES_CTE + "SELECT * FROM current_milestones"

JSON_RECORDS_TO_TABLE_SQL = PARSED_RECORDS_SQL

EXTRACT_MILESTONE_FEED_SQL = (
    CURRENT_MILESTONES_CTE
    + "SELECT * FROM current_milestones WHERE "
    + FEED_DATE_SQL.format(s="milestone_at")
    + " BETWEEN DATE '2000-01-01' AND DATE '2005-12-31'"
)

FEED_PROFILE_SQL = (
    CURRENT_MILESTONES_CTE
    + "SELECT count(*) AS total_records, min(milestone_at) AS range_start, max(milestone_at) AS range_end,"
    " count(DISTINCT milestone_code) + max(CASE WHEN milestone_code IS NULL THEN 1 ELSE 0 END) AS unique_codes,"
    " count(*) FILTER (WHERE object_id IS NULL OR object_id = '') AS missing_ids FROM current_milestones WHERE "
    + FEED_DATE_SQL.format(s="milestone_at")
    + " BETWEEN DATE '2000-01-01' AND DATE '2010-12-31'"
)

FEED_PROFILE_BY_YEAR_SQL = (
    CURRENT_MILESTONES_CTE
    + "SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS total_records, min(milestone_at) AS range_start,"
    " max(milestone_at) AS range_end,"
    " count(DISTINCT milestone_code) + max(CASE WHEN milestone_code IS NULL THEN 1 ELSE 0 END) AS unique_codes,"
    " count(*) FILTER (WHERE object_id IS NULL OR object_id = '') AS missing_ids"
    " FROM (SELECT *, " + FEED_DATE_SQL.format(s="milestone_at") + " AS d FROM current_milestones)"
    " WHERE d IS NOT NULL GROUP BY 1"
)

VALUE_RANGE_MILESTONE_DATES_SQL = (
    CURRENT_MILESTONES_CTE + "SELECT min(milestone_at) AS range_start, max(milestone_at) AS range_end FROM current_milestones"
)

PROJECT_DISTINCT_MILESTONE_CODES_SQL = CURRENT_MILESTONES_CTE + "SELECT DISTINCT milestone_code FROM current_milestones"

MILESTONE_DATE_FORMATS_SQL = (
    CURRENT_MILESTONES_CTE
    + "SELECT format, count(*) AS values, min(milestone_at) AS min_value, max(milestone_at) AS max_value FROM ("
    " SELECT milestone_at, CASE WHEN milestone_at IS NULL THEN 'missing' WHEN milestone_at = '' THEN 'empty'"
    " WHEN regexp_full_match(milestone_at, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(milestone_at, '%Y-%m-%d') IS NOT NULL THEN 'iso_date'"
    " WHEN regexp_full_match(milestone_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND try_strptime(milestone_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_datetime'"
    " WHEN regexp_full_match(milestone_at, '\\d{2}/\\d{2}/\\d{4}') AND try_strptime(milestone_at, '%d/%m/%Y') IS NOT NULL THEN 'day_month_year'"
    " ELSE 'other' END AS format FROM current_milestones) GROUP BY format"
)

BLANK_COUNTS_CURRENT_MILESTONES_SQL = CURRENT_MILESTONES_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{blank}) AS blank_count,"
    f" count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM current_milestones"
    for c, blank in [
        ("milestone_id", " OR milestone_id = 0"),
        ("object_id", " OR object_id = ''"),
        ("milestone_at", " OR milestone_at = ''"),
        ("milestone_code", " OR milestone_code = ''"),
        ("description", " OR description = ''"),
        ("source_url", " OR source_url = ''"),
        ("valuation_usd", " OR valuation_usd = 0"),
        ("created_at", " OR created_at = ''"),
        ("updated_at", " OR updated_at = ''"),
        ("meta", ""),
    ]
)

FEED_REQUEST_AUDIT_SQL = """
SELECT window_start, window_end, count(*) AS attempts,
  count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
  count(*) FILTER (WHERE status = 200) AS successes,
  count(*) FILTER (WHERE status = 200) > 0 AS succeeded,
  min(fetched_at) FILTER (WHERE status = 200) AS first_success_at,
  arg_max(status, (fetched_at, request_id)) AS last_status
FROM feed_requests GROUP BY window_start, window_end
"""

_RECORD_DATES_SQL = (
    "SELECT request_id, seq, record, CASE WHEN json_type(record, '$.milestone_id') IN ('UBIGINT', 'BIGINT')"
    " THEN CAST(json_extract(record, '$.milestone_id') AS BIGINT) END AS milestone_id, "
    + FEED_DATE_SQL.format(
        s="(CASE WHEN json_type(record, '$.milestone_at') = 'VARCHAR' THEN json_extract_string(record, '$.milestone_at') END)"
    )
    + " AS milestone_date FROM milestone_feed"
)

FEED_WINDOW_RECONCILIATION_SQL = (
    "WITH d AS (" + _RECORD_DATES_SQL + ") "
    "SELECT r.request_id, r.window_start, r.window_end, count(d.request_id) AS records,"
    " count(DISTINCT d.milestone_id) AS milestones,"
    " count(d.request_id) FILTER (WHERE d.milestone_date < CAST(r.window_start AS DATE) OR d.milestone_date > CAST(r.window_end AS DATE)) AS outside,"
    " count(d.request_id) FILTER (WHERE d.milestone_date IS NULL) AS undated"
    " FROM feed_requests r LEFT JOIN d ON d.request_id = r.request_id WHERE r.status = 200"
    " GROUP BY r.request_id, r.window_start, r.window_end"
)

LATE_MILESTONE_RECORDS_SQL = (
    "WITH d AS (" + _RECORD_DATES_SQL + ") "
    "SELECT d.request_id, d.seq, d.milestone_id, d.milestone_date, r.window_start,"
    " CAST(date_diff('day', d.milestone_date, CAST(r.window_start AS DATE)) AS INTEGER) AS days_late"
    " FROM d JOIN feed_requests r ON r.request_id = d.request_id WHERE d.milestone_date < CAST(r.window_start AS DATE)"
)

FEED_RANGE_SCAN_SQL = (
    "WITH d AS (" + _RECORD_DATES_SQL + ") "
    "SELECT DISTINCT milestone_id, record FROM d WHERE milestone_date BETWEEN DATE '2003-01-01' AND DATE '2003-12-31'"
)

FEED_SCHEMA_DRIFT_SQL = """
WITH k AS (SELECT request_id, record, unnest(json_keys(record)) AS field FROM milestone_feed),
t AS (SELECT k.request_id, field, CASE json_type(record, '$."' || field || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type FROM k),
n AS (SELECT count(*) AS total FROM milestone_feed),
p AS (SELECT field, count(*) AS present FROM t GROUP BY field)
SELECT t.field, t.json_type, count(*) AS records, count(DISTINCT (r.window_start, r.window_end)) AS windows,
  any_value(n.total - p.present) AS absent_records
FROM t JOIN p USING (field) CROSS JOIN n LEFT JOIN feed_requests r ON r.request_id = t.request_id
GROUP BY t.field, t.json_type
"""

FEED_RECORD_QUARANTINE_SQL = (
    "SELECT request_id, seq, record FROM milestone_feed WHERE NOT json_valid(record) OR json_type(record) <> 'OBJECT'"
    " OR coalesce(json_type(record, '$.milestone_id') NOT IN ('UBIGINT', 'BIGINT'), true)"
)

MILESTONE_REVISION_HISTORY_SQL = (
    "WITH parsed AS (" + PARSED_RECORDS_SQL + "), rev AS ("
    " SELECT p.milestone_id, f.record, min((p.request_id, p.seq)) AS first, max((p.request_id, p.seq)) AS last,"
    " count(*) AS captures, any_value(p.updated_at) AS updated_at, any_value(p.milestone_at) AS milestone_at,"
    " any_value(p.milestone_code) AS milestone_code, any_value(p.object_id) AS object_id,"
    " any_value(p.valuation_usd) AS valuation_usd"
    " FROM parsed p JOIN milestone_feed f ON f.request_id = p.request_id AND f.seq = p.seq"
    " WHERE p.milestone_id IS NOT NULL GROUP BY p.milestone_id, f.record), ranked AS ("
    " SELECT *, row_number() OVER w AS revision, lead(updated_at) OVER w AS valid_to,"
    " count(*) OVER (PARTITION BY milestone_id) AS n FROM rev"
    " WINDOW w AS (PARTITION BY milestone_id ORDER BY updated_at ASC NULLS FIRST, last[1], last[2]))"
    " SELECT milestone_id, revision, updated_at, valid_to, revision = n AS is_current, milestone_at, milestone_code,"
    " object_id, CASE WHEN isnan(valuation_usd) THEN NULL ELSE valuation_usd END AS valuation_usd,"
    " first[1] AS first_request_id, first[2] AS first_seq, captures FROM ranked"
)

MILESTONE_RULES_BY_WINDOW_SQL = (
    "WITH parsed AS (" + PARSED_RECORDS_SQL + ") SELECT r.window_start, r.window_end, count(*) AS records,"
    " count(*) FILTER (WHERE p.object_id IS NULL) AS null_ids,"
    " count(*) FILTER (WHERE p.object_id IS NULL) * 100 <= count(*) AS ids_passed,"
    " count(*) FILTER (WHERE p.milestone_code IS NOT NULL AND p.milestone_code NOT IN ('PRODUCT_LAUNCH', 'FUNDING', 'ACQUISITION')) AS bad_codes,"
    " count(*) FILTER (WHERE p.milestone_code IS NOT NULL AND p.milestone_code NOT IN ('PRODUCT_LAUNCH', 'FUNDING', 'ACQUISITION')) = 0 AS codes_passed"
    " FROM parsed p JOIN feed_requests r ON r.request_id = p.request_id WHERE p.milestone_id IS NOT NULL"
    " GROUP BY r.window_start, r.window_end"
)

"""Pages come back whole from archives cut into splits of any size."""

from __future__ import annotations

import base64
import hashlib

import pytest

from stagehand.llm import warc
from stagehand.llm.jobs import archive_pages
from stagehand.session import new_work_dir

INNER = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"

#: Payloads that hold magic lines and whole records, made up to mislead a reader.
PAYLOADS = [
    "<p>x</p>", "", None, "<p>x</p>", warc.MAGIC, 2 * warc.MAGIC + "z", INNER, f"pre{INNER}post{INNER}", "é" * 3000, "a\nb\r\n\r\nc", "", INNER * 100,
    *(f"{i} " * i for i in range(60)),
]


@pytest.mark.parametrize("split", ["16m", "3k"])
def test_pages_round_trip(spark, split):
    folder = new_work_dir(spark, "test-pages")
    rows = [(100 - i, None if i == 3 else f"http://a b/{i}", html) for i, html in enumerate(PAYLOADS)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        got = sorted(tuple(r) for r in archive_pages(spark, folder).collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    expected = []
    for page, _, html in rows:
        payload, response = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, *(("response", None) if response == page else ("revisit", response))))
    assert got == sorted(expected)


def test_null_ids_repeated_rows_and_no_pages(spark):
    for rows, kinds in ([], []), ([(None, None, "x"), (1, "u", "x"), (1, "u", "x"), (None, None, None)], ["response", "response", "response", "revisit"]):
        folder = new_work_dir(spark, "test-pages")
        warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
        assert sorted(r.head.split("WARC-Type: ")[1].split("\r")[0] for r in warc.read_archives(spark, folder).collect()) == kinds

"""Lines on several sites stay once; everything else stays whole."""

from __future__ import annotations

import re
from collections import defaultdict

from stagehand.llm import line_dedup


def key(line):
    return re.sub(r"\s+", " ", line.strip()).lower()


def test_matches_a_plain_count_of_sites(spark):
    notice = "Read our terms before you copy this page"
    texts = [f"{notice}\nown text {i}\n\n{'Common  start' if i % 5 == 0 else 'rare'}\n{notice.upper()}" for i in range(40)]
    rows = [(i, t, ["a", "b", "c", "d", None][i % 5]) for i, t in enumerate(texts)] + [(40, None, "a"), (41, "", "b"), (42, notice, "a"), (None, f"{notice}\nx", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    sites, first = defaultdict(set), {}
    for doc, text, site in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for at, line in enumerate((text or "").split("\n")):
            if re.search(r"\w", line):
                sites[key(line)].update({site} - {None})
                first.setdefault(key(line), (doc, at))
    expected = {}
    for doc, text, _ in rows:
        kept = [x for at, x in enumerate((text or "").split("\n")) if not re.search(r"\w", x) or len(sites[key(x)]) < 3 or first[key(x)] == (doc, at)]
        expected[doc] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()} == expected


def test_every_script_counts(spark):
    notices = ["Все права защищены", "版权所有", "٢٠٢٤"]
    rows = [(i, "\n".join([*notices, "* * *"]), site) for i, site in enumerate("abc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()} == {0: rows[0][1], 1: "* * *", 2: "* * *"}


def test_white_space_at_the_ends_does_not_count(spark):
    rows = [(i, f"{line}\nown {i}", site) for i, (line, site) in enumerate(zip(["All rights reserved", "All rights reserved\r", "\tAll rights reserved"], "abc"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()} == {0: rows[0][1], 1: "own 1", 2: "own 2"}


def test_many_sites_are_counted_near_any_threshold(spark):
    rows = [(k * 1000 + i, f"line {k}", f"site {i}") for k in (48, 49, 50, 51, 52, 200) for i in range(k)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.text for r in line_dedup.deduplicated(docs, least_sites=50).groupBy("text").count().where("count > 1").collect()}
    assert left == {"line 48", "line 49", ""}


def test_odd_rows_stay(odd_docs, no_docs):
    clean = line_dedup.deduplicated(odd_docs)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert line_dedup.deduplicated(no_docs).collect() == []

"""Hits equal those of a plain search for every window."""

from __future__ import annotations

import re

from stagehand.llm import decontamination
from tests.llm.conftest import sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        window = words(item)
        size = min(13, len(window))
        for k in range(len(window) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == window[k : k + size]:
                    hit.update(range(i, i + size))
                    found.add("" if name is None else str(name))
    return len(own), len(hit), sorted(found)


def test_hits_match_a_plain_search(spark, odd_docs):
    items = [(1, sentence(1, 20)), (2, sentence(2, 13)), (3, "TWO"), (4, None), (5, ""), (None, sentence(1, 14)), (3, "two"), (6, "日本語 🙂")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 150):
        found = decontamination.find_hits(odd_docs, benchmark, odd_docs.columns, block_bytes=block)
        rows = found.select("row.text", "n_words", decontamination.hit_words(found.hits).alias("n_hit"), "hits.item").collect()
        assert len(rows) == odd_docs.count()
        for r in rows:
            assert (r.n_words, r.n_hit, sorted(set(r.item))) == expected(r.text, items)


def test_contaminated_documents_go(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, sentence(1, 60))], "item_id long, text string")
    kept = decontamination.without_benchmark(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert not {6, 8, 9, 17} & {r.doc_id for r in kept.collect()}
    assert kept.count() == odd_docs.where(f"doc_id is null or doc_id not in (6, 8, 9, 17) and text <> '{sentence(1, 60)}' or text is null").count()
    assert decontamination.without_benchmark(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontamination.without_benchmark(no_docs, benchmark).collect() == []

"""The rules' counts equal a plain reading of each text, and clean text stays."""

from __future__ import annotations

import re

from stagehand.llm import quality_rules
from tests.llm.conftest import SCHEMA, sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words, seen, again = WORD.findall(text), {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again.update(i + k for i in places for k in range(5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_match_a_plain_reading(odd_docs):
    judged = quality_rules.judge(odd_docs, odd_docs.columns).collect()
    assert len(judged) == odd_docs.count()
    for r in judged:
        assert (r.words.n_words, r.words.word_chars, r.n_symbols, r.lines.n_dup_lines, r.words.n_repeat_words) == counts(r.row.text)
        assert r.base_failed == (r.words.n_words < 10 or 5 * r.words.n_repeat_words > r.words.n_words)
        assert not (r.base_failed and r.kept)


def test_symbols_go_and_prose_stays(spark):
    prose = [(i, sentence(i, 50), "en", "a", 0, *["x"] * 8) for i in range(60)]
    junk = [(100 + i, " ".join(w + "$$$" for w in sentence(i, 50).split()), "en", "a", 0, *["x"] * 8) for i in range(5)]
    kept = quality_rules.without_junk(spark.createDataFrame(prose + junk, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert kept.columns == spark.createDataFrame([], SCHEMA).columns


def test_no_documents(no_docs):
    assert quality_rules.without_junk(no_docs).collect() == []

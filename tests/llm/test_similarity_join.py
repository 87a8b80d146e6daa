"""Groups equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from stagehand.llm import similarity_join
from tests.llm.conftest import sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def ngrams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """Smallest id reachable from each id through pairs of similarity 0.8 or more."""
    sets, parent = {i: ngrams(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited_copies():
    """Copies of short and long texts, each with a few words changed, cut or added."""
    draw, vocabulary, texts = random.Random(3), [f"w{i}" for i in range(30)], [None, "", " \n", "a", "A", "a b", "x " * 50, "x " * 51]
    for size in [3, 4, 5, 8, 9, 10, 11, 12, 13, 14, 15, 16, 20, 30, 60, 120, 120, 9, 12, 13]:
        base = [draw.choice(vocabulary) for _ in range(size)]
        for _ in range(8):
            words = list(base)
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
                if draw.random() < 0.4 and len(words) > 1:
                    words.pop(draw.choice([0, -1]))
                elif draw.random() < 0.5:
                    words.append(draw.choice(vocabulary))
            texts.append(" ".join(words))
    return {3 * i + 1: t for i, t in enumerate(texts)}


def test_groups_match_brute_force(spark, monkeypatch):
    texts = edited_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(similarity_join, "BLOCK", 3)
    got = {r.row.doc_id: (r.n, r.component) for r in similarity_join.link_documents(docs, ["doc_id"]).collect()}
    assert got == groups(texts)
    monkeypatch.setattr(similarity_join, "BROADCAST_ROWS", 0)
    assert {r.row.doc_id: (r.n, r.component) for r in similarity_join.link_documents(docs, ["doc_id"]).collect()} == got


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = similarity_join.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert ids.count(6) == 1 and 8 not in ids and 9 not in ids and 12 not in ids  # copies of 6 and 11
    assert {0, 1, 2, 11} <= set(ids)  # texts without words stay, and so does the first of a group
    assert similarity_join.one_of_each_group(no_docs).collect() == []


def test_copies_without_an_id_go_and_other_texts_stay(spark):
    text, other = sentence(3, 40), sentence(9, 40)
    rows = [(1, text), (None, text), (7, text + " end"), (7, other), (None, other), (None, sentence(20, 30)), (None, sentence(20, 30))]
    kept = similarity_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {(1, text), (7, other), (None, sentence(20, 30))}

"""The tree of shared beginnings equals one built turn by turn, however the rows are spread over tasks."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from stagehand.llm import prefix_trie
from stagehand.llm.ordered import run_along

TURNS = "conv_id long, turn long, role string, text string, depth string, before string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    leaves, saved, rows = {}, {}, set()
    for start, ids in sorted(members.items(), key=lambda x: -len(x[0])):
        words = len(re.findall("[^ \t-\r]+", start[-1][1])) if start else 0
        leaves[start] = sum(leaves[x] for x in below[start]) or 1
        saved[start] = sum(saved[x] for x in below[start]) + (len(ids) - 1) * words
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(start))
        parent = members[start[:-1]][0] if start else None
        figures = len(ids), len(below[start]), leaves[start], saved[start]
        rows.add((ids[0], len(start), parent, *figures, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture()
def many_tasks(spark):
    """Small tables still take several tasks, so that groups and tours cross them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tree_of_many_conversations(spark, many_tasks):
    # Made-up turns: few different ones, so that beginnings are shared; one opening is very common.
    draw = random.Random(11)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["yes", "no no", " a\tb\nc ", ""]))
    conversations = {i: [turn() for _ in range(draw.randint(0, 5))] for i in range(0, 900, 3)}
    conversations |= {i: [("user", "hello there"), *[("user", "same")] * (i % 3)] for i in range(1, 900, 3)}
    conversations[2] = [("user", f"turn {i}") for i in range(700)]
    rows = [(i, None if n == 0 else 10 * n, r or None, t or None, "x", None) for i, c in conversations.items() for n, (r, t) in enumerate(c)]
    draw.shuffle(rows)
    found = prefix_trie.build(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in conversations], "conv_id long")).collect()
    expected = by_hand(conversations)
    assert len(found) == len(expected) and {tuple(r[c] for c in COLUMNS) for r in found} == expected
    steps = [(r.entered, r.left) for r in found]
    assert sorted(x for pair in steps for x in pair) == list(range(2 * len(found)))
    place = {(r.conv_id, r.depth): r for r in found}
    for r in found:
        if r.depth:
            parent = place[r.parent_conv_id, r.depth - 1]
            assert parent.entered < r.entered < r.left < parent.left


def test_odd_rows(spark):
    rows = [(None, 1, "user", "lost", "", ""), (5, 1, "user", "x", "", ""), (5, 1, "user", "x", "", ""), (-7, None, None, None, None, None)]
    found = prefix_trie.build(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r[c] for c in COLUMNS) for r in found} == by_hand({5: [("user", "x")] * 2, -7: [("", "")]})
    assert prefix_trie.build(spark.createDataFrame([], TURNS)).count() == 0


def test_running_values_cross_tasks(spark, many_tasks):
    draw = random.Random(2)
    rows = [(g, i, draw.randrange(-(2**63), 2**63)) for g, n in ((1, 3), (2, 900), (3, 1), (4, 200)) for i in range(n)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "g long, i long, h long")
    found = {(r.g, r.i): r for r in run_along(df, ["g"], ["i"], "h", ("h",)).collect()}
    for g, i, _ in rows:
        r, previous = found[g, i], found.get((g, i - 1))
        assert r.position == i + 1 and r.before == (previous and previous.h)
        assert r.h_until == (previous.h_upto if previous else 0)
    assert len({r.h_upto for r in found.values()}) == len(rows)

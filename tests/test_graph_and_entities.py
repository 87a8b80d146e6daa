"""Components and chain walks against brute-force Python versions."""

from __future__ import annotations

import random

import pytest

from stagehand.operators.graph import follow_parents, hub_components


def brute_components(memberships):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_hub = {}
    for m, h in memberships:
        find(m)
        if h is not None:
            by_hub.setdefault(h, []).append(m)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


def brute_walk(parents):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, parents[node], 1
        while cur in parents:
            if cur in seen:
                break
            seen.add(cur)
            cur, depth = parents[cur], depth + 1
        out[node] = (None, None, True) if cur in parents else (cur, depth, False)
    return out


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(60), f"h{rng.randrange(25)}" if rng.random() < 0.8 else None) for _ in range(120)]
    rows += [(1000, None), (1001, "lonely")]
    got = {r.member: r.component for r in hub_components(spark.createDataFrame(rows, "member long, hub string")).collect()}
    assert got == brute_components(rows)


def test_a_chain_of_a_thousand_hubs_is_one_component(spark):
    rows = [(i + k, f"h{i}") for i in range(1000) for k in (0, 1)]
    got = hub_components(spark.createDataFrame(rows, "member long, hub string")).groupBy("component").count().collect()
    assert [(r.component, r["count"]) for r in got] == [(0, 1001)]


def test_long_chain_and_cycles(spark):
    parents = {f"n{i}": f"n{i + 1}" for i in range(40)}
    parents.update({"a": "b", "b": "c", "c": "a", "d": "a", "self": "self", "x": "root"})
    got = {
        r.node: (r.root, r.depth, r.in_cycle)
        for r in follow_parents(spark.createDataFrame(list(parents.items()), "node string, parent string")).collect()
    }
    assert got == brute_walk(parents)
    assert got["n0"] == ("n40", 40, False) and got["d"] == (None, None, True)


def _table(tables_dir, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _name_key(v):
    import unicodedata

    if v is None:
        return None
    k = unicodedata.normalize("NFC", v).strip("\t\n\x0b\x0c\r ").lower()
    return k or None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_duplicate_clusters_on_tables(spark, data_root, which):
    from stagehand.plans.entities import organization_duplicate_clusters

    tables = f"{data_root}/{which}"
    orgs = _table(tables, "organizations")
    memberships = [(o["org_id"], "n" + _name_key(o["name"])) for o in orgs if _name_key(o["name"])]
    memberships += [(o["org_id"], "d" + o["domain"].lower()) for o in orgs if o["domain"] is not None]
    memberships += [(o["org_id"], None) for o in orgs]
    comp = brute_components(memberships)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {m: (c, sizes[c]) for m, c in comp.items() if sizes[c] >= 2}
    got = {r.org_id: (r.cluster_id, r.cluster_size) for r in organization_duplicate_clusters(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_syndicates_on_tables(spark, data_root, which):
    from stagehand.plans.entities import investor_syndicate_components

    tables = f"{data_root}/{which}"
    memberships = [(i["investor_object_id"], i["funding_round_id"]) for i in _table(tables, "investments")]
    comp = brute_components(memberships)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.investor_object_id: (r.component_id, r.component_size) for r in investor_syndicate_components(spark, tables).collect()}
    assert got == {m: (c, sizes[c]) for m, c in comp.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ultimate_parents_on_tables(spark, data_root, which):
    import datetime as dt

    from stagehand.plans.entities import acquisition_ultimate_parent

    tables = f"{data_root}/{which}"
    latest = {}
    for a in _table(tables, "acquisitions"):
        if a["acquired_object_id"] is None:
            continue
        key = (a["acquired_at"] or dt.date.min, a["acquisition_id"])
        if a["acquired_object_id"] not in latest or key > latest[a["acquired_object_id"]][0]:
            latest[a["acquired_object_id"]] = (key, a["acquiring_object_id"])
    expected = brute_walk({k: v[1] for k, v in latest.items()})
    got = {r.acquired_object_id: (r.ultimate_parent, r.depth, r.in_cycle) for r in acquisition_ultimate_parent(spark, tables).collect()}
    assert got == expected


def test_the_rounds_handle_numbers_and_link_members_only(spark, monkeypatch):
    from stagehand.operators import graph

    seen, find = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda links: (seen.append((dict(links.dtypes), links.count())), find(links))[1])
    rows = [("b", "x"), ("a", "x"), ("a", "x"), ("c", "y"), ("b", "y"), ("d", None), ("d", "z"), ("e", None), (None, "x")]
    got = {r.member: r.component for r in hub_components(spark.createDataFrame(rows, "member string, hub string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
    assert seen == [({"a": "bigint", "b": "bigint"}, 7)]

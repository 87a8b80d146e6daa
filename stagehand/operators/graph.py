"""Connected components and chain walks as iterative DataFrame jobs.

Links are never expanded into all pairs of a group. Each member that shares a
group key (a name, domain or round) is linked to the smallest one, so the edge
list grows linearly with the data however large a group is. Members are
numbered first, and the rounds handle numbers only. Each round
is checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.operators.components import connected_components
from stagehand.operators.joins import hot_keys, salted_join
from stagehand.session import cut_lineage


def hub_components(memberships: DataFrame) -> DataFrame:
    """Connected components of members linked through shared hubs.

    ``memberships`` has columns ``member`` and ``hub`` (one row per member and
    hub it belongs to; members without hubs may appear with a NULL hub).
    Members are comparable values; the component label is the smallest member.
    Returns ``member, component`` for every member.
    """
    held = memberships.where("member is not null").select("member", F.col("hub").cast("string").alias("hub")).distinct()
    # The numbers follow the order of the members, so the smallest number of a component is its smallest member.
    numbers = cut_lineage(held.select("member").distinct().sort("member").select("member", F.monotonically_increasing_id().alias("node")))
    numbered = cut_lineage(salted_join(held, numbers, ["member"], salt_by=F.col("hub")).select("node", "hub"))
    in_hubs = numbered.where("hub is not null")
    least = in_hubs.groupBy("hub").agg(F.min("node").alias("b"))
    links = salted_join(in_hubs, least, ["hub"], salt_by=F.col("node")).select(F.col("node").alias("a"), "b")
    alone = numbered.where("hub is null").select(F.col("node").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(alone)).join(numbers, "node").select("member", F.col("component").alias("node"))
    labels = numbers.select("node", F.col("member").alias("component"))
    return salted_join(found, labels, ["node"], salt_by=F.col("member")).select("member", "component")


def follow_parents(parents: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Walk a functional graph (each node has at most one parent) to its root.

    ``parents`` has one row per node with a parent: ``node, parent``. Pointer
    jumping doubles the distance covered each round, so a chain of length L
    takes about log2(L) rounds. When a round resolves no new node, every
    unresolved node's walk repeats a node (it is in or leads into a cycle):
    any finite chain still open would have an ancestor resolved that round.

    Returns ``node, root, depth, in_cycle`` (root and depth NULL in a cycle).
    An ancestor shared by at least ``hot_share`` of the open nodes (one
    acquirer of very many companies) is salted in each round's join.
    """
    p = cut_lineage(parents.select("node", "parent"))
    nodes = p.select(F.col("node").alias("parent"), F.lit(True).alias("_has_parent"))
    state = (
        p.join(nodes, "parent", "left")
        .select(
            "node",
            F.col("parent").alias("anc"),
            F.lit(1).cast("bigint").alias("depth"),
            F.col("_has_parent").isNull().alias("done"),
        )
    )
    state = cut_lineage(state)
    done_before = state.where("done").count()
    while True:
        open_ = state.where(~F.col("done"))
        step = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("next_anc"),
            F.col("depth").alias("next_depth"),
            F.col("done").alias("next_done"),
        )
        hot = hot_keys(open_, ["anc"], hot_share)
        advanced = salted_join(open_, step, ["anc"], "left", salt_by=F.col("node"), hot=hot).select(
            "node",
            F.col("next_anc").alias("anc"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_done").alias("done"),
        )
        state = cut_lineage(state.where("done").unionByName(advanced))
        done_now = state.where("done").count()
        if done_now == done_before:
            break
        done_before = done_now
    return state.select(
        "node",
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )

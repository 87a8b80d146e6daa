"""The prefixes that conversations share, as a tree with figures for every subtree.

Each distinct beginning of a conversation is a node. A tour walks around the
tree, entering every node, visiting its children in turn and leaving it again.
Every step only knows the next one; the place of all steps in the tour, and the
leaves and savings passed on the way, come from list ranking: stretches of the
tour that lie within one block of nodes are added up there, and pointers
between the stretches double their reach each round. What a subtree holds is
then the difference between entering and leaving its top.

A node is named by its smallest conversation and its depth. A conversation, a
turn or a beginning may be as common as it likes: sequences are hashed and
siblings lined up across tasks, and blocks are cut from the sorted nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.ordered import run_along
from stagehand.session import cut_lineage, new_work_dir

#: Conversation ids written out as text at once.
IDS_AT_ONCE = 50_000
#: What a stretch of the tour adds up: its steps, the leaves entered and the savings.
PASSED = ["steps", "leaves", "savings"]
#: A node as the tour needs it: its name, its neighbours' names and what entering it adds.
NODE = ["block", "conv_id", "depth", "parent_conv_id", "next_conv_id", "child_conv_id", "saved"]
#: A stretch of the tour: the names of its first step and of the step after it, and what it adds up.
STRETCH = ["block", "conv_id", "step", "next_conv_id", "next_step", *PASSED]


def prefixes(turns: DataFrame) -> DataFrame:
    """Depth, hash, parent's hash and word count of every conversation's beginnings.

    Turns are ordered by ``turn`` (NULL first), equal ones in a fixed order that depends on role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")).cast("long")
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit("."), role).alias("b"),
        words.alias("words"),
    )
    rows = run_along(hashed, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "words", ("a", "b"))
    return rows.select("conv_id", F.col("position").alias("depth"), "a_upto", "b_upto", "a_until", "b_until", "words")


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node (``depth, a_upto, b_upto``).

    The ids are sorted and written out by many tasks; only the digest of one
    node has to run through its text in order, a piece at a time.
    """
    node = ["depth", "a_upto", "b_upto"]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, IDS_AT_ONCE):
                batch = whole.slice(start, IDS_AT_ONCE)
                keys = np.stack([batch.column(c).to_numpy() for c in node])
                cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
                ids = batch.column("conv_id").to_pylist()
                texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
                first = batch.take(pa.array(cuts[:-1]))
                yield pa.RecordBatch.from_arrays([*first.columns, pa.array(texts)], names=[*batch.schema.names, "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        found: list[tuple] = []
        out = lambda: pa.RecordBatch.from_pylist([dict(zip([*node, "ends_sha256"], r, strict=True)) for r in found], schema=arrow)
        for batch in batches:
            *keys, _, texts = (c.to_pylist() for c in batch.columns)
            for key, text in zip(zip(*keys, strict=True), texts, strict=True):
                if key != current:
                    if current is not None:
                        found.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield out()
            found.clear()
        if current is not None:
            found.append((*current, digest.hexdigest()))
        yield out()

    arrow = pa.schema([*((c, pa.int64()) for c in node), ("ends_sha256", pa.string())])
    ids = ends.select(*node, "conv_id").repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
    pieces = ids.mapInArrow(written, f"{_longs(node)}, conv_id long, ids string")
    ordered = pieces.repartition(*node).sortWithinPartitions(*node, "conv_id")
    return ordered.mapInArrow(digests, f"{_longs(node)}, ends_sha256 string")


class _Block:
    """The steps of the tour within one block of nodes: entering node i is step i, leaving it step n + i."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
        self.nodes, self.n = nodes, nodes.num_rows
        column = lambda name: nodes.column(name).fill_null(-1).to_numpy()
        known = lambda name: nodes.column(name).is_valid().to_numpy()
        self.conv, self.depth = column("conv_id"), column("depth")
        has_child, has_next, has_parent = known("child_conv_id"), known("next_conv_id"), known("parent_conv_id")
        # The name of the next step: conversation, depth and whether it leaves the node.
        after_entering = np.where(has_child, column("child_conv_id"), self.conv), self.depth + has_child, ~has_child
        after_leaving = np.where(has_next, column("next_conv_id"), column("parent_conv_id")), self.depth - ~has_next, ~has_next
        self.next = [np.concatenate(x) for x in zip(after_entering, after_leaving, strict=True)]
        self.goes_on = np.append(np.ones(self.n, bool), has_next | has_parent)
        inside = self.find(*self.next)
        inside[~self.goes_on] = -1
        own = np.zeros((2 * self.n, len(PASSED)), np.int64)
        own[:, 0], own[: self.n, 1], own[: self.n, 2] = 1, ~has_child, column("saved")
        self.starts = np.ones(2 * self.n, bool)
        self.starts[inside[inside >= 0]] = False
        # From each step to the last one of its stretch, doubling the reach each time.
        self.last, self.passed = np.arange(2 * self.n), own
        while (moves := np.flatnonzero(inside >= 0)).size:
            to = inside[moves]
            self.passed[moves] += self.passed[to]
            self.last[moves], inside[moves] = self.last[to], inside[to]

    def find(self, conv: np.ndarray, depth: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The steps with these names, -1 for those outside the block."""
        first = np.searchsorted(self.conv, conv)
        at = np.minimum(first, self.n - 1)
        # A conversation's nodes in a block have consecutive depths.
        at = np.clip(at + depth - self.depth[at], 0, self.n - 1)
        found = (self.conv[at] == conv) & (self.depth[at] == depth)
        return np.where(found, at + leaves * self.n, -1)

    def stretches(self) -> pa.Table:
        """First step, following step (NULL at the end of the tour) and sums of each stretch."""
        starts = np.flatnonzero(self.starts)
        last = self.last[starts]
        end = ~self.goes_on[last]
        names = [self.conv[starts % self.n], 2 * self.depth[starts % self.n] + (starts >= self.n)]
        following = [pa.array(x, mask=end) for x in (self.next[0][last], 2 * self.next[1][last] + self.next[2][last])]
        block = np.full(len(starts), self.nodes.column("block")[0].as_py())
        return pa.table([pa.array(block), *map(pa.array, names), *following, *map(pa.array, self.passed[starts].T)], names=STRETCH)

    def to_the_end(self, stretches: pa.Table) -> np.ndarray:
        """What every step passes up to the end of the tour, given this for the first steps of the stretches."""
        step = stretches.column("step").to_numpy()
        starts = self.find(stretches.column("conv_id").to_numpy(), step >> 1, step & 1)
        rest = np.zeros_like(self.passed)
        rest[self.last[starts]] = np.stack([stretches.column(c).to_numpy() for c in PASSED], axis=1) - self.passed[starts]
        return self.passed + rest[self.last]


def _longs(names: list[str]) -> str:
    return ", ".join(f"{n} long" for n in names)


def rank(stretches: DataFrame) -> DataFrame:
    """``stretches`` with sums up to the end of the tour instead of their own."""
    ranked = cut_lineage(stretches)
    parts = ranked.rdd.getNumPartitions()
    while not ranked.where("next_step is not null").isEmpty():
        ahead = ranked.select(
            F.col("conv_id").alias("next_conv_id"),
            F.col("step").alias("next_step"),
            F.struct("next_conv_id", "next_step", *PASSED).alias("ahead"),
        )
        moved = ranked.where("next_step is not null").join(ahead, ["next_conv_id", "next_step"])
        further = moved.select("block", "conv_id", "step", "ahead.next_conv_id", "ahead.next_step", *((F.col(c) + F.col(f"ahead.{c}")).alias(c) for c in PASSED))
        # Without the limit every round would add the join's partitions to those there are.
        ranked = cut_lineage(ranked.where("next_step is null").unionByName(further).coalesce(parts))
    return ranked


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``conv_id, depth`` of every node with the leaves and savings of its subtree and its place in the tour.

    ``entered`` and ``left`` number the steps from 0: a node lies below another
    if it is entered later and left earlier.
    """
    folder = new_work_dir(nodes.sparkSession, "tour")
    ordered = nodes.repartitionByRange("conv_id", "depth").withColumn("block", F.spark_partition_id().cast("long"))
    ordered.select(*NODE).write.parquet(folder)
    blocks = nodes.sparkSession.read.parquet(folder)
    ranked = rank(blocks.groupBy("block").applyInArrow(lambda nodes: _Block(nodes).stretches(), _longs(STRETCH)))

    def sums(nodes: pa.Table, stretches: pa.Table) -> pa.Table:
        block = _Block(nodes)
        ahead = block.to_the_end(stretches)
        entering, leaving = ahead[: block.n], ahead[block.n :]
        below = entering - leaving
        columns = [block.conv, block.depth, below[:, 1], below[:, 2], -entering[:, 0], -leaving[:, 0]]
        return pa.table([*map(pa.array, columns)], names=out)

    out = ["conv_id", "depth", "n_leaves", "saved_tokens", "entered", "left"]
    found = blocks.groupBy("block").cogroup(ranked.groupBy("block")).applyInArrow(sums, _longs(out))
    steps = F.lit(2 * blocks.count())
    return found.withColumns({"entered": steps + F.col("entered"), "left": steps + F.col("left")})


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ones without turns (``conv_id``). Returns
    ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of the subtree (words that need not be stored again when
    shared beginnings are stored once), ``ends_sha256`` (of the ids of the
    conversations that end here, ascending, joined by commas), ``entered`` and
    ``left``. NULL roles and texts count as empty, rows without a ``conv_id``
    are left out, repeated rows are turns of their own. Ids are whole numbers.
    Without any conversation there is no node.
    """
    spark, key = turns.sparkSession, ["depth", "a_upto", "b_upto"]
    folder = new_work_dir(spark, "prefixes")
    prefixes(turns).write.parquet(folder)
    rows = spark.read.parquet(folder)
    begun = rows.select("conv_id", *key)
    if conversations is not None:
        start = [F.lit(0).cast("long").alias(c) for c in key]
        begun = begun.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), *start))
    ends = cut_lineage(begun.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    root = top.where("conv_id is not null").selectExpr("0L as depth", "0L as a_upto", "0L as b_upto", "conv_id", "n_convs", "0L as a_until", "0L as b_until", "0L as words")
    found = rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *(F.min(c).alias(c) for c in ("a_until", "b_until", "words")),  # the same in all rows
    )
    nodes = found.unionByName(root).join(ends_digest(ends), key, "left")
    nodes = cut_lineage(nodes)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a_upto").alias("a_until"), F.col("b_upto").alias("b_until"), F.col("conv_id").alias("parent_conv_id"))
    placed = cut_lineage(
        nodes.join(parents, ["depth", "a_until", "b_until"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), "ends_sha256"
        )
    )
    below = placed.where("depth > 0")
    # In falling order, the sibling visited next comes before.
    siblings = run_along(below.select("parent_conv_id", "depth", "conv_id"), ["parent_conv_id", "depth"], [F.desc("conv_id")], "conv_id")
    children = below.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("conv_id").alias("child_conv_id"), F.count(F.lit(1)).alias("n_children")
    )
    linked = placed.join(siblings.select("conv_id", "depth", F.col("before").alias("next_conv_id")), ["conv_id", "depth"], "left").join(
        children, ["conv_id", "depth"], "left"
    )
    linked = cut_lineage(linked)
    return linked.join(subtree_sums(linked), ["conv_id", "depth"]).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "entered",
        "left",
    )

"""Connected components of very large graphs in a logarithmic number of rounds.

Each round replaces a node's links by links to the smallest node it knows, once
towards larger neighbours and once towards smaller ones (large-star and
small-star steps). The number of links never grows and long chains halve, so a
chain of a thousand nodes takes about ten rounds. Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link nodes to the smallest node around each centre.

    ``links`` holds every link once, ``a > b``. Large stars move the larger
    neighbours of each node, small stars the node and its smaller neighbours.
    """
    around = links.select(F.col("a").alias("centre"), F.col("b").alias("near"))
    if larger:
        around = around.unionByName(links.select(F.col("b").alias("centre"), F.col("a").alias("near")))
    least = around.groupBy("centre").agg(F.min("near").alias("least")).select("centre", F.least("centre", "least").alias("least"))
    moved = around.join(least, "centre")
    if larger:
        moved = moved.where("near > centre").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("centre").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    The component is its smallest node. Direction, repeated links and links of a
    node to itself do not matter; links with a NULL end are left out.
    """
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).where("node is not null").distinct()
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )

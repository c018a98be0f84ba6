"""Connected components of a link table, by alternating large-star and small-star steps.

Every round rewrites the links so that nodes hang closer to the smallest node
they can reach; the links never leave Spark. Each round is written to the
checkpoint folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them: the larger ones, or the smaller ones and itself."""
    if small:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    lowest = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    if small:
        tied = around.join(lowest, "u").select("m", "v").union(lowest.select("m", F.col("u").alias("v")))
    else:
        tied = around.join(lowest, "u").where("v > u").select("m", "v")
    return tied.where("m <> v").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Nodes without a link to another node are left out. Self-links and repeated
    links change nothing; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        links = _star(_star(links, small=False), small=True).checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)

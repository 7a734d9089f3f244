"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.joins import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``, whole numbers).

    Returns (node, root), where root is the same for all nodes that links
    connect. Every pass hangs each node under its smallest neighbour, shortens
    the chains that arise to their ends, and goes on with the links between
    those ends; each pass at least halves the number of nodes that still have
    links. No neighbour list is ever gathered, so a node may have any number.
    """
    links = stored(links.filter("a != b").select("a", "b"))
    found = None
    while found is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("root")))
        moved = True
        while moved:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = stored(up.join(above, "root").select("node", F.col("top").alias("root"),
                                                               (F.col("top") != F.col("root")).alias("moved")))
            moved = not jumped.filter("moved").isEmpty()
            up = jumped.drop("moved")
        ends = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = up if found is None else stored(found.join(ends, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root")))
        links = stored(
            links.join(up.toDF("a", "a_root"), "a").join(up.toDF("b", "b_root"), "b").filter("a_root != b_root")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct())
    return found

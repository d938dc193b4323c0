"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored


def thinned(links: DataFrame) -> DataFrame:
    """The same components from fewer links, at most some two for each node in a family around a few centres.

    A node keeps the link to its smallest neighbour.  That neighbour is linked to the node's others
    in its place, and for all nodes around the same centres these are the same few links.
    """
    ordered = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    least = ordered.groupBy("b").agg(F.min("a").alias("least"))
    others = ordered.join(least, "b").where("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return least.select(F.col("least").alias("a"), "b").unionByName(others).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``links`` has numbers ``a`` and ``b``; the result has a row ``node, root`` per node of a
    link.  Each round gives every node the smallest root among its neighbours and then the
    root of that root, so a chain halves per round.  The state is written after every round.
    """
    links = stored(thinned(links), "links")
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = stored(lower.join(above, "root").select("node", "before", F.least("root", "above").alias("root")), "roots")
        changed = after.where("root <> before").limit(1).count()
        roots = after.select("node", "root")
        if not changed:
            return roots

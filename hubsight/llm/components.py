"""Connected components of a link table, by alternating star steps.

Every step rewires links to a smaller neighbour (Kiveris et al., "Connected
Components in MapReduce and Beyond"), and the number of steps grows with the
logarithm of the longest chain.  A step is two grouped minima and two joins,
so a node with very many links is split like any other skewed join key, and
nothing but two sums reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsight.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its least neighbour."""
    both = links.select("node", "parent").union(links.select("parent", "node"))
    least = both.groupBy(F.col("node").alias("centre")).agg(F.min("parent").alias("least"))
    return (links.join(least, links.parent == least.centre)
            .select("node", F.least("parent", "least").alias("parent")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them."""
    least = links.groupBy(F.col("node").alias("centre")).agg(F.min("parent").alias("least"))
    moved = (links.join(least, links.node == least.centre).filter("parent > least")
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.union(least.select("centre", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(node, component)``, the component being its smallest node.

    Only nodes that some link joins to another node are listed.  Links may
    repeat and run either way; links with a null end and loops count for
    nothing.
    """
    oriented = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    table, before = stored(oriented.distinct(), "links"), None
    while True:
        now = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now == before or not now[0]:
            return table.select("node", F.col("parent").alias("component"))
        table, before = stored(_small_star(_large_star(table)), "links"), now

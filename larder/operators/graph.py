"""Connected components with alternating large-star / small-star rounds.

Each round rewires edges so that nodes point to smaller nodes (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014):

* large-star: every node ``u`` links each larger neighbour to the smallest
  node of ``u``'s closed neighbourhood;
* small-star: every node ``u`` links itself and each neighbour not larger than
  ``u`` to the smallest of them.

Both steps keep the components and emit one edge per existing edge (no pairs
within a neighbourhood are formed).  When a round no longer changes the edge
set, every component is a star around its smallest node.  The number of rounds
grows with the logarithm of the component size rather than its diameter, so a
long chain of links does not mean a long chain of jobs.  Edges are reliably
checkpointed every round (into ``spark.checkpoint.dir``); the driver reads only
whether the edge set changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_root


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Undirected edge set as (src, dst) in both directions, no self loops."""
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return _both_ways(edges.join(low, "src").where(F.col("dst") > F.col("src"))
                      .select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.where(F.col("dst") <= F.col("src"))
    low = down.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    moved = down.join(low, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("src").alias("a"), F.col("m").alias("b"))
    # Every edge is stored both ways, so each is seen here from its larger end.
    return _both_ways(moved.unionByName(centre))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` (undirected) -> ``node, component``.

    The component id is the smallest node id in the component; nodes without
    edges are components of their own.
    """
    work_root(nodes.sparkSession)
    current = _both_ways(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            break
        current = nxt
    else:
        raise RuntimeError("connected_components did not converge")
    centre = nxt.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("src"), F.min("dst")).alias("component"))
    all_nodes = nodes.select("node").distinct()
    return (all_nodes.join(centre, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))

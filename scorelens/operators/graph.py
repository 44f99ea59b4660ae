"""Connected components of an undirected graph with DataFrame rounds.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
grouped minimum and a join on the node key; the paper bounds the number of
rounds by O(log^2 n) in the number of nodes, independent of the graph's
diameter. When the edge set stops changing, every component is a star around
its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.session import shared_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, each once; self loops dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()  # read as files, so that a hub's edges can be split in the join
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = e.join(low, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component, size) for every node of ``nodes`` and every edge endpoint:
    component is the smallest node id of its component, size its number of nodes.

    ``nodes`` has a ``node`` column; ``edges`` has columns ``a`` and ``b``. Node ids
    are first numbered with longs (the numbering is checkpointed so that it is
    stable), so the rounds shuffle 8-byte keys whatever the id text; the edge set is
    checkpointed every round, so lineage stays one round long.
    """
    shared_dir(edges.sparkSession)
    ids = (nodes.select(F.col(node).alias("n"))
           .unionByName(edges.select(F.col("a").alias("n"))).unionByName(edges.select(F.col("b").alias("n")))
           .where(F.col("n").isNotNull()).distinct()
           .withColumn("v", F.monotonically_increasing_id()).checkpoint())
    ends = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    numbered = (ends.join(ids.select(F.col("n").alias("a"), F.col("v").alias("va")), "a")
                .join(ids.select(F.col("n").alias("b"), F.col("v").alias("vb")), "b")
                .select(F.col("va").alias("a"), F.col("vb").alias("b")))
    e = _canonical(numbered).checkpoint()
    for round_no in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = (nxt.select("lo", "hi", F.lit(1).alias("_new"))
                   .join(e.select("lo", "hi", F.lit(1).alias("_old")), ["lo", "hi"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count())
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"the components are still changing after {max_rounds} rounds")
    connected_components.rounds = round_no + 1
    parent = e.select(F.col("hi").alias("v"), F.col("lo").alias("root"))
    labelled = ids.join(parent, "v", "left").select("n", F.coalesce("root", "v").alias("root"))
    groups = labelled.groupBy("root").agg(F.min("n").alias("component"), F.count(F.lit(1)).alias("size"))
    return labelled.join(groups, "root").select(F.col("n").alias(node), "component", "size")

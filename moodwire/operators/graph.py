"""Graph algorithms over the hashtag co-occurrence graph, as iterative
DataFrame jobs.

Both algorithms keep the graph as an edge DataFrame and iterate joins and
aggregations; the driver only loops over iterations and reads one number per
iteration to test convergence. Lineage is cut with `checkpoint()` (which
writes to the cluster's checkpoint folder) every few iterations, so the plan
stays short and a lost executor recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import checkpoint_root

CHECKPOINT_EVERY = 5


def undirected(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b",
               weight: str | None = None) -> DataFrame:
    """Both directions of each edge as (src, dst[, w])."""
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    back = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).cast("double").alias("w"))
        back.append(F.col(weight).cast("double").alias("w"))
    return edges.select(*cols).unionByName(edges.select(*back))


def connected_components(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b") -> DataFrame:
    """(node, component): component is the smallest node id reachable.

    Alternates two rewrites of the edge set until neither changes it. The
    first links the larger neighbours of every node to its smallest
    neighbour, the second does so for the smaller neighbours. Every component
    ends as a star around its smallest node. Path lengths shrink by a constant
    factor each round, so the number of rounds grows with the logarithm of the
    longest path, and no round limit is needed. Edges with a null end are
    ignored."""
    checkpoint_root(edges.sparkSession)
    given = (edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint(eager=True))
    stars, before = given.where("u <> v"), None
    while True:
        stars = _link_smaller(_link_larger(stars)).checkpoint(eager=True)
        # Equal count and equal sum of edge hashes: the same edge set.
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(stars.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.
    Edges come and leave as (larger, smaller)."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """(node, rank): weighted PageRank on an undirected weighted graph.

    rank(v) = (1 - d) / N + d * sum over neighbours u of rank(u) * w(u, v) / W(u),
    iterated from the uniform vector until the L1 change over `check_every`
    iterations is below `tol`. Every node has an edge, so every node receives
    a contribution and no rank mass is lost to dangling nodes.

    The transition edges are cached hash-partitioned by source, and each
    iteration's ranks come out of a group-by on the destination, so an
    iteration costs one shuffle of partial sums."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = undirected(edges, weight="n")
    out_w = e.groupBy("src").agg(F.sum("w").alias("_W"))
    trans = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
             .repartition(parts, "src").persist())
    nodes = trans.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    last_checked = ranks
    base, d = (1 - damping) / n, damping
    for i in range(1, max_iter + 1):
        contrib = trans.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_c"))
        new = contrib.select("node", (F.lit(base) + F.lit(d) * F.col("_c")).alias("rank"))
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint(eager=True)
            delta = new.join(last_checked.withColumnRenamed("rank", "_old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            last_checked = new
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"PageRank has not converged to {tol} within {max_iter} iterations")
    trans.unpersist()
    return ranks

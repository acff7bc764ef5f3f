"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.plans.lineage import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's least neighbour."""
    both = edges.select("hi", "lo").union(edges.select(F.col("lo"), F.col("hi"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("hi"), F.least("node", "m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where(F.col("lo") > F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the least node it reaches) for every node
    that has an edge to another one.

    Alternates the large-star and small-star steps until the edges no longer
    change.  Every edge then points at its component's least node.  The steps
    needed grow with the logarithm of the longest chain, not with its length,
    and no step gathers a node's neighbours in one row.  Edges with a null end
    and edges from a node to itself are ignored; repeats do no harm.
    """
    state = cut_lineage(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    before = None
    while True:
        # Equal sums over all edges mean that a whole turn changed nothing.
        now = state.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("lo", "hi"))
        ).first()
        if now == before or now[0] == 0:
            return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                state.select("lo", "lo").distinct()
            )
        before = now
        state = cut_lineage(_small_star(_large_star(state)))

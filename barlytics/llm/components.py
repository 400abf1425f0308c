"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable over ``links``.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node in sight.  Both steps keep the components and
    shrink their depth, so the rounds grow with the logarithm of a
    component's size.  Only minima are grouped; a hub's neighbours are never
    gathered in one row.  Links to a null or to the node itself count for
    nothing; an empty table gives no rows.
    """
    edges = links.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), (F.col(left) != F.col(right)).alias("_two")
    )
    edges = stored(edges.filter("_two").select("u", "v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    upward = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return (
        upward.join(lowest, "u", "left")
        .select(F.col("w").alias("u"), F.coalesce("m", "u").alias("v"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node, to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()

"""Connected components with the alternating large-star / small-star method.

Each round rewires edges toward smaller node ids without losing
connectivity (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): *large-star* links every neighbour larger than a node to
the node's smallest neighbour-or-self, *small-star* links a node and its
smaller neighbours to the smallest of them. The graph converges to one star
per component centred on its smallest node, in O(log^2 n) rounds whatever
the component's diameter. Every step is a grouped minimum plus a join on
one endpoint, emitting one edge per input edge (never all pairs of a
neighbourhood). Each round's edges are written to the shared checkpoint
folder until the end, so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrinho.session import materialize, temporary_tables


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edge set as (a, b) with a < b; self-loops dropped."""
    return (
        pairs.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _pair(u: str, v: str) -> Column:
    return F.struct(F.col(u).alias("u"), F.col(v).alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(_pair("a", "b"), _pair("b", "a"))))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(linked)


def _small_star(edges: DataFrame) -> DataFrame:
    # (a, b) with a < b: a is a smaller neighbour of b.
    low = edges.groupBy("b").agg(F.min("a").alias("m"))
    return _canonical(edges.join(low, "b").select(F.inline(F.array(_pair("a", "m"), _pair("b", "m")))))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node but the smallest of its component hangs on that smallest node alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("parents")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("parents"))
    )
    node = ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.min("parents").alias("least"))
    return node.where("parents > 1 or parents = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected edge list; component = smallest node id.

    Rounds go on until the components are complete. Edges with a null end are ignored.
    """
    ends = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    with temporary_tables(edges.sparkSession) as keep:
        current = keep(_canonical(ends))
        while not _is_settled(current):
            current = keep(_small_star(_large_star(current)))
        both = current.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("c"))
        return materialize(both.groupBy("node").agg(F.min("c").alias("component")))

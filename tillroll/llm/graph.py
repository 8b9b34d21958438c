"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each vertex ``a`` with the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: the smallest vertex reachable from each vertex of ``edges``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops do not
    matter, rows with a NULL are ignored, and vertices without an edge to another vertex
    are not returned. Star contraction: a round links every larger neighbour, then every
    smaller one, to the smallest vertex around it, which at least halves long paths.
    It only needs minima, so a vertex with very many neighbours is never gathered.
    """
    current = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    before = None
    while True:
        current = stored(current, "edges")
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        low = _lowest(large)
        current = (
            large.join(low, "a")
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
    roots = current.select(F.col("b").alias("vertex")).distinct()
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionAll(
        roots.select("vertex", F.col("vertex").alias("component"))
    )

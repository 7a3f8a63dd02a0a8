"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.operators.joins import lookup_join


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the least of the node and all its others; a node may have very many."""
    least = written(pairs.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return lookup_join(pairs, least, "node").withColumn("least", F.least("node", "least"))


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``node``, ``other``) with the least node of its component, ``root``.

    Neighbours are joined to the least node around them, in turn the larger and
    the smaller ones, until nothing moves.  The number of edges never grows, and
    long chains shrink by a constant factor each time.
    """
    kind = edges.schema["node"].dataType
    edges = written(edges.where("node != other").select("node", "other").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _toward_least(both).where("other > node").selectExpr("other AS node", "least AS other").distinct()
        down = large.selectExpr("greatest(node, other) AS node", "least(node, other) AS other").where("node != other")
        small = _toward_least(down)
        moved = small.selectExpr("other AS node", "least AS other").unionByName(small.selectExpr("node", "least AS other"))
        edges = written(moved.where("node != other").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("other").cast(kind).alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.withColumnRenamed("other", "root").unionByName(roots)

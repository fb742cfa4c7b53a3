"""Groups of records that links connect, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.store import staged


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph: (node, component), component the smallest
    node reachable. ``edges`` has two columns of one type, ``a`` and ``b``, with numbers or texts;
    nodes without an edge do not appear.

    Alternates two contractions until the edges no longer change: every node's larger
    neighbours are linked to its smallest neighbour, then every node's smaller neighbours
    are. That ends in stars around the smallest nodes after a logarithmic number of rounds.
    Every step is a grouped minimum (combined before the shuffle) and a join back, so a node
    with very many links is never gathered in one task.
    """
    stars = staged(edges.filter("a <> b").selectExpr("greatest(a, b) node", "least(a, b) parent")
                   .distinct(), "edges")
    for _ in range(max_rounds):
        both = stars.unionByName(stars.selectExpr("parent node", "node parent"))
        low = both.groupBy("node").agg(F.min("parent").alias("low"))
        large = (both.join(low, "node").filter("parent > node")
                 .selectExpr("parent node", "least(low, node) parent").distinct())
        large = staged(large, "large-stars")
        low = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = (large.join(low, "node").filter("parent <> low")
                 .selectExpr("parent node", "low parent")
                 .unionByName(low.selectExpr("node", "low parent")).distinct())
        small = staged(small, "small-stars")
        changed = small.exceptAll(stars).limit(1).count() or stars.exceptAll(small).limit(1).count()
        stars = small
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.selectExpr("node", "parent component").unionByName(
        stars.selectExpr("parent node", "parent component").distinct())

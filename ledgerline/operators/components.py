"""Connected components: which ids belong together through chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest id linked to each ``a`` as ``low``.

    The minima are combined before their shuffle and written first, so the join
    reads plain tables: adaptive execution can then broadcast the minima or
    split an id that holds most links.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(reliable_checkpoint(low), "a")


def _pairs(a: str, b: str, links: DataFrame) -> DataFrame:
    return links.selectExpr(f"{a} as a", f"{b} as b").where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` holds two columns of ids without NULLs; direction, repeats and
    links of an id to itself don't matter. Ids without a link are not listed.

    Each round moves the larger neighbours of an id to its smallest neighbour,
    then its smaller ones. A chain shrinks by a factor a round, so the number
    of rounds grows with the logarithm of the longest chain. No group of
    neighbours is ever collected.
    """
    first, second = links.columns
    edges = _pairs(f"greatest({first}, {second})", f"least({first}, {second})", links).distinct()
    edges = reliable_checkpoint(edges)
    before = None
    while True:
        both = edges.unionByName(_pairs("b", "a", edges))
        larger = _pairs("b", "least(a, low)", _to_smallest(both).where("b > a")).distinct()
        smaller = _to_smallest(reliable_checkpoint(larger))
        edges = reliable_checkpoint(_pairs("b", "low", smaller).union(_pairs("a", "low", smaller)).distinct())
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state

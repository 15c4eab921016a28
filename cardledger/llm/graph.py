"""Connected components of a table of links, by joins and aggregates that no hub overloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import materialize


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on the least id among the node and those neighbours."""
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    joined = both.join(least, both["a"] == least["n"])
    moved = joined.filter(F.col("b") > F.col("a")) if larger_only else joined
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        out = out.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a long, b long) other than the least of its component: node, root.

    Alternates between hanging larger neighbours and smaller neighbours on the least id seen, until a pass changes
    nothing; the number of passes grows with the logarithm of the longest chain. Links with a null end are ignored.
    """
    edges, before = materialize(links.select("a", "b").filter("a <> b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = materialize(_toward_least(_toward_least(edges, True), False))

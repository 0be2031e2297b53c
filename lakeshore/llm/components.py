"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(a, b) links of long ids to (id, component): the smallest id reachable.

    Each round draws a new random order and moves every node to the first of
    itself and its neighbours. About half of the nodes of a chain are left after
    a round, so that rounds grow with the logarithm of the longest chain,
    however its ids run. Links within one node fall away. Tables are written
    between rounds: both sides of a join come straight from files, and adaptive
    execution can split the rows of a node with very many links.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    places, step = None, 0
    while places is None or not edges.isEmpty():
        step += 1

        def drawn(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(step), node).alias("draw"), F.col(node).alias("id"))

        to = stored(edges.groupBy("a").agg(F.min(drawn("b")).alias("first"))
                    .select(F.col("a").alias("id"), F.least("first", drawn("a"))["id"].alias("to")), "moves")
        if places is None:
            places = to.select("id", F.col("to").alias("at"))
        else:
            moved = to.toDF("from", "to")
            places = stored(places.join(moved, places["at"] == moved["from"], "left")
                            .select("id", F.coalesce("to", "at").alias("at")), "places")
        edges = stored(edges.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").where("x <> y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    names = places.groupBy("at").agg(F.min("id").alias("component"))
    return places.join(names, "at").select("id", "component")

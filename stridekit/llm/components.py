"""Connected components of a link table, by repeated joins.

Alternates two steps on the links: every vertex passes the smallest vertex it sees to its
larger neighbours, then to its smaller ones. Links turn into stars around the smallest
vertex in a number of rounds that grows with the logarithm of the longest chain.

A star can hold a large part of all links. The smallest neighbour comes from an aggregate, which is
combined before the shuffle, and the neighbours that it is passed on to travel in lists: the more
links there are, the more parts a vertex's neighbours are dealt into, so a list stays short and a
vertex has few rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.tables import store

LISTED = 1000


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``vertex, component`` per vertex of a link; ``component`` is the smallest
    vertex reachable. Repeated links, links to itself and links with nulls do no harm."""
    pair = [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(*pair).distinct()
    edges = store(edges, "links")
    before = None
    while True:
        now = edges.where("hi > lo").agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(now) == before:
            break
        before = tuple(now)
        edges = store(_to_smaller(_to_larger(edges, 1 + now[0] // LISTED)), "links")
    stars = edges.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    return stars.union(stars.select("component", "component")).distinct()


def _pass_on(pairs: DataFrame, least: DataFrame, parts: int) -> DataFrame:
    """``v, m`` for every pair ``u, v``, where ``least`` (``w, m``) has the value for ``u``."""
    part = F.pmod(F.xxhash64("v"), F.lit(parts)).alias("part")
    lists = pairs.groupBy("u", part).agg(F.collect_list("v").alias("vs"))
    return lists.join(least, F.col("u") == F.col("w")).select(F.explode("vs").alias("v"), "m")


def _to_larger(edges: DataFrame, parts: int) -> DataFrame:
    around = edges.union(edges.select("lo", "hi")).toDF("u", "v")
    least = around.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.min("u")).alias("m"))
    return _pass_on(around.where("v >= u"), least, parts).toDF("hi", "lo").distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    # By now the links of a star have their centre as ``lo``, so no ``hi`` has very many.
    least = edges.groupBy(F.col("hi").alias("w")).agg(F.min("lo").alias("m"))
    moved = edges.join(least, F.col("hi") == F.col("w")).select("lo", "m")
    return moved.union(least.select("w", "m")).toDF("hi", "lo").distinct()

"""Iterative graph jobs: connected components, breadth-first reachability and ancestors.

All loop on the driver over *iterations*, never over data: each iteration is a few joins
and aggregations, materialized with a reliable checkpoint so lineage stays short, and a
small summary decides whether to go on.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from tallyframe.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b) that is not the smallest of its component.

    Alternating star operations: every round links each node to the smallest one it can see,
    first among its larger neighbours, then among its smaller ones, until all components are
    stars.  Rounds grow with the logarithm of a component's size, not with its diameter, and
    only two numbers per round reach the driver.
    """
    stars = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars = materialize(stars)
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        pairs = large.join(smallest, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("p"))
        stars = materialize(pairs.select("p.*").filter("node != root").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` node of its component.

    ``edges`` holds (left, right) pairs of a bipartite graph; two left nodes are
    connected when a path of edges joins them.  Each left node is linked to the
    smallest one it shares a right node with.
    """
    e = materialize(edges.select(F.col(left).alias("a"), F.col(right).alias("_right")).dropna().distinct())
    links = e.join(e.groupBy("_right").agg(F.min("a").alias("b")), "_right").select("a", "b")
    roots = components(links).withColumnRenamed("node", "a")
    return e.select("a").distinct().join(roots, "a", "left").select(F.col("a").alias(left), F.coalesce("root", "a").alias("label"))


def reachability(edges: DataFrame, seeds: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(url, depth): smallest link distance of every node reachable from ``seeds`` (column url)."""
    e = materialize(edges.select(src, dst).distinct())
    frontier = materialize(seeds.select("url").distinct().withColumn("depth", F.lit(0)))
    reached = frontier
    for depth in itertools.count(1):
        step = (
            frontier.join(e, frontier["url"] == e[src])
            .select(F.col(dst).alias("url"))
            .distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = materialize(step)
        if step.isEmpty():
            return reached
        reached = materialize(reached.unionByName(step))
        frontier = step


def ancestors(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct (child, parent) pairs of every node and each node above it, however far.

    Each pass climbs one level from the pairs found last; it ends when none is new,
    so edges that form a circle do no harm.
    """
    e = materialize(edges.select(child, parent).distinct())
    found = frontier = e
    step = e.select(F.col(child).alias("_via"), F.col(parent).alias("_up"))
    while True:
        higher = frontier.join(step, F.col(parent) == F.col("_via")).select(child, F.col("_up").alias(parent)).distinct()
        frontier = materialize(higher.join(found, [child, parent], "left_anti"))
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)

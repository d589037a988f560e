"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored


def _followed(step: DataFrame) -> DataFrame:
    """``step`` (node, root) with every chain of roots followed to its end, twice as far with each join."""
    while True:
        hop = step.select(F.col("node").alias("root"), F.col("root").alias("__next"))
        jumped = stored(step.join(hop, "root").select(
            "node", F.col("__next").alias("root"), (F.col("__next") != F.col("root")).alias("__moved")), "steps")
        step = jumped.select("node", "root")
        if jumped.where("__moved").isEmpty():
            return step


def _points_to(links: DataFrame) -> DataFrame:
    """For each node of ``links`` the end of the way that leads from each node to its smallest neighbour, as
    long as that is smaller than the node itself."""
    nearest = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
    return _followed(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns a and b): one row (node, root).

    Every pass merges each node into the end of its way down and keeps only the
    links between groups.  A node that stays alone borders on a group with a smaller
    root and is merged by the next pass, so two passes at least halve the groups.  Links with a null
    end, loops and repeats are ignored; nodes without links are not listed.
    """
    links = stored(links.toDF("a", "b").where("a < b or a > b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        step = _points_to(links)
        moved = step.select(F.col("node").alias("root"), F.col("root").alias("__next"))
        roots = step if roots is None else stored(
            roots.join(moved, "root", "left")
            .select("node", F.coalesce("__next", "root").alias("root")), "roots")
        links = stored(
            links.join(step.toDF("a", "__a"), "a").join(step.toDF("b", "__b"), "b")
            .where("__a <> __b").select(F.col("__a").alias("a"), F.col("__b").alias("b")).distinct(), "links")
    return roots if roots is not None else links.toDF("node", "root")

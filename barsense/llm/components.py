"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsense.llm.common import saved


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` from every node to the end of its chain, doubling the step each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        parents = saved(
            parents.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")),
            "components",
        )
        if parents.filter("moved").isEmpty():
            return parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each round points every node at its smallest neighbour, follows these pointers to their ends and contracts the
    links to those ends, until no link is left.  Every step is a join or a minimum per key, so a node with very many
    links stays spread over many tasks.  Repeated links and links from a node to itself are harmless; an empty table
    gives an empty table.
    """
    links = saved(links.select("a", "b").distinct(), "components")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("other"))
        roots = _roots(nearest.select("node", F.least("node", "other").alias("parent")))
        if labels is None:
            labels = roots.toDF("node", "component")
        else:
            moved = roots.toDF("component", "root")
            labels = saved(
                labels.join(moved, "component", "left").select("node", F.coalesce("root", "component").alias("component")),
                "components",
            )
        links = saved(
            links.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .distinct(),
            "components",
        )
    return labels

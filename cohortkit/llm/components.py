"""Connected components of a graph of links, as Spark joins.

Each task first merges its own links with union-find, which leaves at most one
link for each node it has seen. The rest alternates two steps until only stars
are left: link each node's larger neighbours to its smallest neighbour, then
link its smaller neighbours and itself there. Every component ends as a star
around its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch


class Forest:
    """Union-find over whole numbers; the root of a group is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, pairs: Iterable[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = self.root(a), self.root(b)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """(member, root) for every member that is not itself a root."""
        return [(x, root) for x in list(self.parent) if (root := self.root(x)) != x]


def _merge_in_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forest = Forest()
    for frame in frames:
        forest.join(zip(frame.a.tolist(), frame.b.tolist()))
    yield pd.DataFrame(forest.links(), columns=["a", "b"], dtype="int64")


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round on links a > b."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node links to one other node at most, and no node is between two others."""
    ends = links.selectExpr("a AS node", "1 AS up", "0 AS down").union(links.selectExpr("b", "0", "1"))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR up = 1 AND down = 1").isEmpty()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for each node of links (a, b): the smallest node it is connected to.

    Nodes are longs. Nodes without a link to another one don't appear.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links = scratch.write(links.mapInPandas(_merge_in_task, "a long, b long"), "links")
    while not _are_stars(links):
        links = scratch.write(_to_smallest(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())

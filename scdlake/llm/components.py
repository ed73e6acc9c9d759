"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake.session import pin


def spanning_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one batch: each node with the smallest node that the batch connects it to."""
    for links in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up] if up in parent else up
            return x

        for a, b in zip(links["a"].tolist(), links["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        pairs = [(root(x), x) for x in list(parent) if root(x) != x]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """As ``contracted``; tasks first reduce the links they hold by union-find."""
    return contracted(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").mapInPandas(
        spanning_links, "a long, b long"))


def contracted(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (long columns ``a``, ``b``) is connected to.

    Returns ``node`` and ``component`` for every node that has a link to
    another. Each node points to its smallest neighbour and links are drawn anew
    between the nodes pointed to. A round leaves at most half of the linked
    nodes, whatever the shape of the graph, and no task holds all links of a node.
    """
    edges = pin(links.select("a", "b").where("a != b").distinct())
    found = None
    while edges.take(1):
        both = edges.union(edges.select("b", "a"))
        up = pin(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("up")))
        if found is None:
            found = up.withColumnRenamed("up", "component")
        else:
            step = up.select(F.col("node").alias("component"), "up")
            found = found.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
        a, b = (up.select(F.col("node").alias(x), F.col("up").alias(f"up_{x}")) for x in "ab")
        edges = pin(edges.join(a, "a").join(b, "b").where("up_a != up_b").select(
            F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct())
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

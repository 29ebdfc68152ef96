"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

# Links that a task joins up at once.
TOGETHER = 1 << 20


def stars(links: pd.DataFrame) -> pd.DataFrame:
    """The links ``a``, ``b`` replaced by one from each node to the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = ends[:len(links)], ends[len(links):]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(before[a], before[b])
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[leaves], "b": nodes[root[leaves]]})


def _joined_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= TOGETHER:
            yield stars(pd.concat(held))
            held, size = [], 0
    if size:
        yield stars(pd.concat(held))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has columns ``a`` and ``b``. Every task first joins up the links it
    has, which settles a small graph. Each round then hangs the neighbours of every
    node on the smallest of them, first the larger ones, then the smaller
    ones, until every component is a star around its smallest node. Rounds
    grow with the logarithm of the longest path.
    """
    def down(frame: DataFrame) -> DataFrame:
        """Each link once, from the larger node ``a`` to the smaller ``b``."""
        return frame.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def settled(frame: DataFrame) -> bool:
        """Whether every node hangs on one other node at most, and none on a node that hangs itself."""
        ends = frame.select("a", F.lit(1).alias("hangs")).union(frame.select("b", F.lit(0)))
        return ends.groupBy("a").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("least")).where(
            "up > 1 OR (up = 1 AND least = 0)").isEmpty()

    edges = down(links)
    edges = stored(edges.mapInPandas(_joined_up, edges.schema), "component-links")
    while not settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
        edges = stored(down(smaller), "component-links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

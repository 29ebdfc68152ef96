"""Approximate nearest neighbours with a hash-prefix forest.

Rows are dealt into shards. Within a shard every tree gives each vector a
hash string of ``DEPTH`` bits, one for each side of a random plane, and keeps the
strings in a sorted array. A query descends to the longest prefix that it
shares with any string and then ascends, in all trees at the same time,
until the rows under its prefixes are at least the share ``reach`` of the
shard. These candidates are ranked by their exact inner product.

So that the largest inner product is also the smallest angle, each row gets one
more component that brings all rows of a shard to the same length.

Definitions: vectors that are null, all zeros or hold a null, NaN or infinite
component take no part, and rows without an id neither. Only vectors of equal
length are compared. Equal products are ordered by id. Repeated rows count once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEPTH = 24
TREES = 64
REACH = 0.6
SHARD_ROWS = 8192
QUERY_ROWS = 4096


class Forest:
    """Sorted hash strings of the distinct vectors of one shard."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        norms = np.linalg.norm(vectors, axis=1)
        fill = np.sqrt(np.maximum(norms.max() ** 2 - norms ** 2, 0))
        self.trees = trees
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * DEPTH))
        strings = self.strings(np.column_stack([vectors, fill]))
        self.order = np.argsort(strings, axis=0)
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One number of DEPTH bits per vector and tree."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, DEPTH)
        return sides @ (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, reach: float, least: int):
        """For each query, the rows found by descending and ascending together: at least ``least``, if there are so many."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        wanted = min(reach, 1.0) * len(self.order)
        low = np.zeros((DEPTH + 1, *strings.shape), dtype=np.int64)
        high = np.zeros_like(low)
        for depth in range(DEPTH + 1):
            rest = DEPTH - depth
            for tree in range(self.trees):
                prefix = strings[:, tree] >> rest
                low[depth, :, tree] = np.searchsorted(self.sorted[:, tree], prefix << rest)
                high[depth, :, tree] = np.searchsorted(self.sorted[:, tree], (prefix + 1) << rest)
        enough = (high - low).sum(axis=2) >= wanted
        levels = DEPTH - np.argmax(enough[::-1], axis=0)  # the deepest level with enough rows
        for query, level in enumerate(levels):
            met = np.zeros(len(self.order), dtype=bool)
            for tree in range(self.trees):
                met[self.order[low[level, query, tree]:high[level, query, tree], tree]] = True
            found = np.flatnonzero(met)
            yield found if len(found) >= least else np.arange(len(self.order))


def _search_shard(count: int, trees: int, reach: float):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        result = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            vectors, copy_of = np.unique(np.stack(rows["vector"]).astype(np.float64), axis=0, return_inverse=True)
            # Of equal vectors only the smallest ids can be among the nearest.
            ids = pd.DataFrame({"vector": copy_of.ravel(), "vec_id": rows["id"]}).drop_duplicates().sort_values(["vector", "vec_id"])
            ids = ids[ids.groupby("vector").cumcount() <= count]
            first = np.searchsorted(ids["vector"], np.arange(len(vectors) + 1))
            ids = ids["vec_id"].to_numpy()
            wanted = np.stack(queries["vector"]).astype(np.float64)
            forest = Forest(vectors, trees)
            for query_id, query, met in zip(queries["id"], wanted, forest.candidates(wanted, reach, count + 1), strict=True):
                rough = vectors[met] @ query
                if len(met) > count + 1:
                    least = np.partition(rough, -count - 1)[-count - 1]
                    met = met[rough >= least - 1e-9 * max(1.0, abs(least))]
                # Summed the same way for every row, so equal vectors have equal scores.
                scores = (vectors[met] * query).sum(axis=1)
                found = np.concatenate([ids[first[m]:first[m + 1]] for m in met])
                scores = np.repeat(scores, first[met + 1] - first[met])
                keep = found != query_id
                found, scores = found[keep], scores[keep]
                best = np.lexsort((found, -scores))[:count]
                result["query_id"] += [query_id] * len(best)
                result["vec_id"] += found[best].tolist()
                result["score"] += scores[best].tolist()
        return pd.DataFrame(result)

    return run


def nearest(rows: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, reach: float = REACH) -> DataFrame:
    """The ``count`` nearest rows found for every row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    valid = rows.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), F.size(vector).alias("size"), is_query.alias("asks"))
    total, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return frame.select("size", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), "id", "vector")

    keys = ["size", "shard", "block"]
    queries = dealt(valid.where("asks"), "block", blocks, "shard", shards).groupBy(*keys)
    found = queries.cogroup(dealt(valid, "shard", shards, "block", blocks).groupBy(*keys)).applyInPandas(
        _search_shard(count, trees, reach), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Cluster vectors around centroids, finding the nearest one by the threshold algorithm.

Each component is turned into a whole number, so sums and distances are exact
and do not depend on the order of rows. For every dimension the centroids
are kept as a sorted list. A vector walks all lists at the same time, outward
from its own value; a centroid is measured in full when a list first
meets it. What no list has met yet is at least as far away as the values just
reached, so the walk ends once the squares of those gaps add up to more than
the best distance. At equality it goes on: an unseen centroid could tie.

A round sends one row of sums per task and centroid to the driver's
aggregate, so a crowded cluster is no harder than a small one.

Definitions: vectors that are null, of another length, or hold a null, NaN or
infinite component take no part, and rows without an id neither. The same
goes for components of ``LARGEST`` or more after scaling, whose distances would
not fit 64 bits. Rows that repeat an id each count. With fewer vectors than
centroids wanted, each vector starts one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

LARGEST = 1 << 27
ROWS_AT_ONCE = 2048


class SortedCentroids:
    """Centroids with one sorted list for each dimension."""

    def __init__(self, points: np.ndarray):
        self.points = np.asarray(points, dtype=np.int64)
        self.order = np.argsort(self.points, axis=0, kind="stable")
        # A gap to the end of a list is larger than any between two values.
        far = np.full((1, self.points.shape[1]), 4 * LARGEST, dtype=np.int64)
        self.values = np.concatenate([-far, np.take_along_axis(self.points, self.order, axis=0), far])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equals, the smaller number."""
        count, dims = self.points.shape
        every = np.arange(dims)
        number = np.full(len(vectors), count, dtype=np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        met = np.zeros((len(vectors), count), dtype=bool)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in every], axis=1)
        below = above - 1
        walking = np.arange(len(vectors))
        while len(walking):
            own = vectors[walking]
            down, up = own - self.values[below, every], self.values[above, every] - own
            lower = down <= up
            reached = self.order[np.where(lower, below, above) - 1, every]
            fresh = np.zeros((len(walking), count), dtype=bool)
            fresh[np.arange(len(walking))[:, None], reached] = True
            fresh &= ~met[walking]
            met[walking] |= fresh
            for centroid in np.flatnonzero(fresh.any(axis=0)):
                rows = walking[fresh[:, centroid]]
                distance = ((vectors[rows] - self.points[centroid]) ** 2).sum(axis=1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < number[rows]))
                best[rows[closer]], number[rows[closer]] = distance[closer], centroid
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            goes_on = (frontier <= best[walking]) & ~met[walking].all(axis=1)
            walking, lower = walking[goes_on], lower[goes_on]
            below, above = below[goes_on] - lower, above[goes_on] + ~lower
        return number, best


def _assigned(batches: Iterator[pd.DataFrame], centroids: SortedCentroids) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.iloc[start:start + ROWS_AT_ONCE]
            points = np.stack(rows["point"].to_numpy()).astype(np.int64)
            yield rows, points, *centroids.nearest(points)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of its vectors; those without any stay."""
    lists = SortedCentroids(centroids)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, rows = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, values, number, _ in _assigned(batches, lists):
            np.add.at(sums, number, values)
            rows += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(rows)
        if len(used):
            yield pd.DataFrame({"cluster": used, "rows": rows[used], "sums": list(sums[used])})

    partial = points.select("point").mapInPandas(add_up, "cluster int, rows bigint, sums array<bigint>")
    exact = "decimal(38,0)"
    totals = partial.select("cluster", "rows", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast(exact)).alias("total"), F.sum(F.col("rows").cast(exact)).alias("rows"))
    moved = centroids.copy()
    for cluster, place, total, rows in totals.collect():
        moved[cluster, place] = int(total) // int(rows)
    return moved


def whole_points(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``point``, the scaled and floored components, of the vectors that take part."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) == dimensions) & finite
    return rows.where(usable).select(F.col(id_col).alias("id"), F.transform(scaled, lambda x: x.cast("int")).alias("point"))


def cluster(rows: DataFrame, count: int = 16, rounds: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
            dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Per vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and its ``centroid``.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. The inertia is the sum of all distances, that of a cluster the
    sum over its vectors.
    """
    points = stored(whole_points(rows, id_col, vector_col, dimensions, scale), "cluster-points")
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = points.select("point", draw.alias("draw")).orderBy("draw", "point").limit(count).collect()
    schema = f"{points.schema['id'].dataType.simpleString()}, cluster int, distance bigint"
    if not first:
        return rows.sparkSession.createDataFrame(
            [], f"{id_col} {schema}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = np.array([row["point"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    lists = SortedCentroids(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, _, number, distance in _assigned(batches, lists):
            yield pd.DataFrame({"id": found["id"], "cluster": number, "distance": distance})

    assigned = stored(points.mapInPandas(assign, f"id {schema}"), "cluster-members")
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("part")).collect()
    total = sum(int(row["part"]) for row in inertia)
    # One row for each centroid, at most ``count``.
    summary = rows.sparkSession.createDataFrame(
        [(row["cluster"], int(row["part"]), total, centroids[row["cluster"]].tolist()) for row in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components written as decimal numbers with commas between."""
    return F.sha2(F.concat_ws(",", centroid.cast("array<string>")), 256)

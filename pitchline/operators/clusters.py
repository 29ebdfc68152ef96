"""Entities that aliases tie together through chains of shared spellings.

Two ids that one spelling names may be one person, and so may all that a chain of such
spellings connects. Only spellings with two or more ids matter, so most aliases drop
out first. Clusters are found by passing on the smallest id: every round, ids take the
smallest one that their spellings have seen, hand it to the id they followed before
and follow it on to where that one leads, which halves long chains. Shortest chains are
then searched in one task per cluster; a cluster with more than ``LARGE`` links is
searched level by level by all tasks, as its chains are short and its levels wide.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.session import written

LARGE = 100_000
NAMED = ["entity_type", "raw_name"]
ENTITY = ["entity_type", "entity_id"]
RESULT = "entity_type string, entity_id string, cluster string, ids bigint, distance int, path array<string>"


def shared_spellings(aliases: DataFrame) -> DataFrame:
    """Distinct (entity_type, raw_name, entity_id) of spellings that name two or more ids."""
    links = aliases.select(*NAMED, F.col("canonical_id").alias("entity_id")).distinct()
    several = links.groupBy(*NAMED).agg(F.count("*").alias("ids")).where("ids > 1").drop("ids")
    return links.join(several, NAMED, "left_semi")


def connected(links: DataFrame) -> DataFrame:
    """(entity_type, entity_id, cluster): the smallest id that chains of links lead to."""
    labels = written(links.select(*ENTITY, F.col("entity_id").alias("cluster")).distinct(), "alias-labels")
    while True:
        spelled = links.join(labels, ENTITY).groupBy(*NAMED).agg(F.min("cluster").alias("least"))
        seen = links.join(spelled, NAMED).groupBy(*ENTITY).agg(F.min("least").alias("least"))
        moved = labels.join(seen, ENTITY)
        handed_on = moved.select("entity_type", F.col("cluster").alias("entity_id"), "least")
        moved = moved.select(*ENTITY, "least").union(handed_on).groupBy(*ENTITY).agg(F.min("least").alias("cluster"))
        moved = written(moved, "alias-moved")
        further = moved.select("entity_type", F.col("entity_id").alias("cluster"), F.col("cluster").alias("next"))
        following = written(moved.join(further, ["entity_type", "cluster"]).select(*ENTITY, F.col("next").alias("cluster")), "alias-labels")
        if following.join(labels, [*ENTITY, "cluster"], "left_anti").isEmpty():
            return following
        labels = following


def shortest_chains(links: pd.DataFrame) -> pd.DataFrame:
    """Shortest chain from a cluster's smallest id to each of its ids."""
    names, ids = defaultdict(list), defaultdict(list)
    for name, entity in zip(links["raw_name"], links["entity_id"], strict=True):
        names[entity].append(name)
        ids[name].append(entity)
    root = links["cluster"].iloc[0]
    paths = {root: [root]}
    level = [root]
    while level:
        reached = []
        for entity in level:
            for name in names[entity]:
                for other in ids.pop(name, []):
                    if other not in paths:
                        paths[other] = [*paths[entity], name, other]
                        reached.append(other)
        level = reached
    return pd.DataFrame({
        "entity_type": links["entity_type"].iloc[0], "entity_id": list(paths), "cluster": root, "ids": len(paths),
        "distance": pd.array([len(path) // 2 for path in paths.values()], dtype="int32"), "path": list(paths.values())})


def _by_level(links: DataFrame) -> DataFrame:
    """As ``shortest_chains``, all clusters at once and one level of ids in each round."""
    level = links.where("entity_id = cluster").select(*ENTITY, F.array("entity_id").alias("path")).distinct()
    found = level = written(level, "alias-level")
    while not level.isEmpty():
        spelled = links.join(level, ENTITY).groupBy(*NAMED).agg(F.min("path").alias("path"))
        reached = links.join(spelled, NAMED).select(*ENTITY, F.concat("path", F.array("raw_name", "entity_id")).alias("path"))
        level = written(reached.join(found, ENTITY, "left_anti").groupBy(*ENTITY).agg(F.min("path").alias("path")), "alias-level")
        found = written(found.union(level), "alias-found")
    sizes = found.groupBy("entity_type", F.get("path", F.lit(0)).alias("cluster")).agg(F.count("*").alias("ids"))
    placed = found.withColumn("cluster", F.get("path", F.lit(0))).join(sizes, ["entity_type", "cluster"])
    return placed.select(*ENTITY, "cluster", "ids", F.expr("cast(size(path) div 2 as int)").alias("distance"), "path")


def alias_clusters(aliases: DataFrame) -> DataFrame:
    """One row per id of every cluster with two or more ids, with a shortest chain from the cluster's smallest id.

    ``aliases`` has columns entity_type, raw_name and canonical_id. Spellings compare exactly.
    """
    links = written(shared_spellings(aliases), "shared-spellings")
    links = written(links.join(connected(links), ENTITY), "alias-links")
    large = links.groupBy("entity_type", "cluster").agg(F.count("*").alias("links")).where(F.col("links") > LARGE).drop("links")
    cluster = ["entity_type", "cluster"]
    small = links.join(large, cluster, "left_anti").groupBy(*cluster).applyInPandas(shortest_chains, RESULT)
    return small if large.isEmpty() else small.union(_by_level(links.join(large, cluster, "left_semi")))

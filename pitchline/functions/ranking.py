"""Ranks within groups of any size.

A window that ranks a group sorts all of it in one task. Here a group is
cut into ranges of its values, each ranked by a task of its own; the rows
in better ranges are added to every rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_descending(rows: DataFrame, group: str, value: str, into: str = "rank", ranges: int = 64) -> DataFrame:
    """``rows`` with the rank of ``value`` in its ``group``, from 1 for the greatest; ties share a rank.

    Neither column may be NULL. Each distinct value is ranked once, with
    its number of rows, so many equal values are no burden either. The
    ranges come from approximate quantiles: they decide how even the tasks
    are, never the ranks.
    """
    values = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = values.groupBy(group).agg(F.percentile_approx(value, shares).alias("_bounds"))
    better = F.size(F.filter("_bounds", lambda bound: bound > F.col(value)))
    placed = values.join(bounds, group).withColumn("_range", better).drop("_bounds")
    # One row per group and range: this window stays small.
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "_range").agg(F.sum("_n").alias("_rows")).select(
        group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(before, [group, "_range"])
    ranks = ranked.select(group, value, (F.col("_before") + F.col("_within") + 1).cast("int").alias(into))
    return rows.join(ranks, [group, value]).select(*rows.columns, into)

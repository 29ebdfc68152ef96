"""Approximate summaries with stated error bounds.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which aggregate partially on
each executor and merge small summaries in the shuffle, so no group is
ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct players and exact rows per competition, season and feed."""
    return rows.groupBy("competition", "season", "row_source").agg(
        F.approx_count_distinct("player_ref", rsd).alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_shot_xg_quantiles(shots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles 1 to 9 of shot xG per situation and season."""
    levels = [i / 10 for i in range(1, 10)]
    g = shots.filter(F.col("xg").isNotNull()).groupBy("situation", "season").agg(
        F.count(F.lit(1)).alias("shots"),
        F.percentile_approx("xg", levels, accuracy).alias("q"))
    return g.select("situation", "season", "shots", F.posexplode("q").alias("i", "xg_at")).select(
        "situation", "season", (F.col("i") + 1).cast("int").alias("decile"),
        F.col("shots").cast("bigint").alias("shots"), "xg_at")

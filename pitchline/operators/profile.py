"""Coverage profile of the staged results feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.results import ERA_COLUMNS

SPINE_FIELDS = ["hgoal", "vgoal"]
PRIMARY_FIELDS = ["home_goals", "away_goals", *ERA_COLUMNS]


def _profile(df: DataFrame, source: str, fields: list[str]) -> DataFrame:
    g = df.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.max("match_date").alias("last_match"),
        *[F.count(F.col(f)).alias(f"nn_{f}") for f in fields],
    )
    return g.select(
        F.lit(source).alias("source"), "competition", "season",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"nn_{f}").alias("non_null")) for f in fields])),
        "rows", "last_match",
    ).select("source", "competition", "season", "field", "rows", "non_null", "last_match")


def coverage_profile(spine: DataFrame, primary: DataFrame) -> DataFrame:
    """Per source, competition, season and field: rows, non-null rows, last match date.

    Each feed is aggregated once per competition-season; the per-field rows
    are expanded afterwards from the few aggregate rows.
    """
    return _profile(spine, "spine", SPINE_FIELDS).unionByName(_profile(primary, "primary", PRIMARY_FIELDS))

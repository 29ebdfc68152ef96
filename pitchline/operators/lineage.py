"""Where published metric values come from.

Every value is traced to the feed rows that its input columns were taken
from. The rows are counted while the marts are aggregated, so tracing reads
nothing twice and adds no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import marts, metrics, players

# Person-season columns by the feed they are taken from first; the other
# feed supplies an appearance that the first one lacks.
FANTASY_FIRST = {"appearances", "minutes", "goals", "assists"}
SHOTMAP_FIRST = {"xg", "xa"}
FANTASY_ONLY = {"defensive_contribution"}
SHOTMAP_ONLY = {"npxg", "xg_chain", "xg_buildup"}


def club_feed_rows(inputs: set[str]) -> dict[str, str]:
    """SQL for the rows of each feed behind club totals: one for each match, whatever the columns."""
    return {"primary": "_primary", "spine": "_spine"} if inputs else {}


def person_feed_rows(inputs: set[str]) -> dict[str, str]:
    """SQL for the rows of each feed behind person totals over the columns ``inputs``."""
    rows = {}
    if inputs & (FANTASY_FIRST | FANTASY_ONLY):
        rows["fantasy"] = "_fantasy"
    elif inputs & SHOTMAP_FIRST:
        rows["fantasy"] = "_fantasy - _both"
    if inputs & (SHOTMAP_FIRST | SHOTMAP_ONLY):
        rows["shotmap"] = "_shotmap"
    elif inputs & FANTASY_FIRST:
        rows["shotmap"] = "_shotmap - _both"
    return rows


def declared_sources(registry: DataFrame) -> dict[tuple[str, str], set[str]]:
    """The feeds that each registry entry (grain, id) names."""
    declared: dict[tuple[str, str], set[str]] = {}
    for grain, metric, sources in registry.select("grain", "id", "sources").distinct().collect():
        declared.setdefault((grain, metric), set()).update(sources or [])
    return declared


def trace_numbers(spark: SparkSession, detail: DataFrame, appearances: DataFrame, entries: list[metrics.Entry],
                  declared: dict[tuple[str, str], set[str]]) -> DataFrame:
    """Every metric value that is not NULL, with how it was made and from what.

    ``source_rows`` counts the feed rows behind it, a row used for two
    columns once; ``sources`` are their feeds and ``undeclared`` those that
    the registry entry leaves out.
    """
    both = F.col("in_fantasy") & F.col("in_shotmap")
    clubs = marts.club_season(detail, extra=[
        F.count_if(F.col("winner") == feed).alias(f"_{feed}") for feed in ("primary", "spine")])
    people = players.person_season(appearances, extra=[
        F.count_if("in_fantasy").alias("_fantasy"), F.count_if("in_shotmap").alias("_shotmap"), F.count_if(both).alias("_both")])
    parts = []
    for grain, mart, entity, feed_rows in (("club_season", clubs, "club_id", club_feed_rows),
                                           ("person_season", people, "person_id", person_feed_rows)):
        columns = {c for c in mart.columns if not c.startswith("_")}
        items = []
        for entry in entries:
            value = metrics.value_sql(entry, columns) if entry.grain == grain else None
            if value is None:
                continue
            copied = entry.id in columns
            rows = feed_rows({entry.id} if copied else metrics.expression_names(entry.expression))
            feeds = ", ".join(
                f"named_struct('feed', '{feed}', 'rows', {count}, 'declared', {feed in declared.get((grain, entry.id), ())})"
                for feed, count in sorted(rows.items()))
            items.append(f"named_struct('item', {metrics.item_sql(entry, value)}, "
                         f"'transformation', {metrics.sql_text(entry.id if copied else entry.expression)}, "
                         f"'feeds', CAST(array({feeds}) AS array<struct<feed:string,rows:bigint,declared:boolean>>))")
        if items:
            parts.append(mart.selectExpr(f"'{grain}' AS grain", "competition", "season", f"`{entity}` AS entity_id",
                                         f"inline(array({', '.join(items)}))"))
    if not parts:
        return spark.createDataFrame([], "grain string, competition string, season int, entity_id string, metric_id string, "
                                         "value double, transformation string, source_rows bigint, sources array<string>, "
                                         "undeclared array<string>")
    values = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    used = F.filter("feeds", lambda f: f["rows"] > 0)
    return values.filter("item.value IS NOT NULL").withColumn("used", used).select(
        "grain", "competition", "season", "entity_id", "item.metric_id", "item.value", "transformation",
        F.aggregate("used", F.lit(0).cast("bigint"), lambda n, f: n + f["rows"]).alias("source_rows"),
        F.col("used.feed").alias("sources"),
        F.filter("used", lambda f: ~f["declared"])["feed"].alias("undeclared"))

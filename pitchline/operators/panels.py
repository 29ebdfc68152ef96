"""Registry-driven panels of matches, competitions and club spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators import metrics, players
from pitchline.operators.reconcile import MATCH_KEY

VALUE_KEY = ["competition", "season", "grain", "metric_id"]


def match_panels(merged: DataFrame, entries: list[metrics.Entry]) -> DataFrame:
    """Every merged match with the metrics registered at match grain, ordered by metric id.

    A match has an empty panel when no entry applies; NULL values stay in it.
    """
    panel = metrics.panel_sql([e for e in entries if e.grain == "match"], set(merged.columns), metrics.expression_sql)
    return merged.selectExpr(*MATCH_KEY, "match_date", f"{panel} AS panel")


def match_values(panels: DataFrame) -> DataFrame:
    """Match panels in the layout of the long metric table."""
    match_id = F.concat_ws(":", "competition", "season", "home_club_id", "away_club_id")
    return panels.select(F.lit("match").alias("grain"), "competition", "season", match_id.alias("entity_id"), F.inline("panel"))


def competition_panels(values: DataFrame, registry: DataFrame) -> DataFrame:
    """Coverage, mean and best entities of each metric per competition and season.

    Rows with a NULL season cover all seasons of a competition; they are made
    from the seasons' rows, not from the values again.
    """
    direction = registry.groupBy("grain", F.col("id").alias("metric_id")).agg(F.max("higher_is_better").alias("up"))
    # The larger the merit, the better the value, whatever the metric's direction.
    merit = F.when(F.col("up"), F.col("value")).when(~F.col("up"), -F.col("value"))
    scored = values.join(direction, ["grain", "metric_id"], "left").withColumn("merit", merit)
    counts = scored.groupBy(*VALUE_KEY, "up").agg(
        F.count("value").alias("observed"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.sum("value").alias("total"), F.max("merit").alias("merit"))
    holders = scored.join(counts.select(*VALUE_KEY, "merit"), [*VALUE_KEY, "merit"]).groupBy(*VALUE_KEY).agg(
        F.sort_array(F.collect_set("entity_id")).alias("entities"))
    seasons = counts.join(holders, VALUE_KEY, "left")

    top = F.max("merit")
    overall = seasons.groupBy("competition", "grain", "metric_id", "up").agg(
        F.sum("observed").alias("observed"), F.sum("missing").alias("missing"), F.sum("total").alias("total"),
        top.alias("merit"), F.collect_list(F.struct("merit", "entities")).alias("bests"))
    holding = F.filter("bests", lambda b: b["merit"] == F.col("merit"))
    overall = overall.withColumn("entities", F.array_sort(F.array_distinct(F.flatten(F.transform(holding, lambda b: b["entities"])))))
    both = seasons.unionByName(overall.drop("bests").withColumn("season", F.lit(None).cast("int")))
    return both.select(
        "competition", "season", "grain", "metric_id", "observed", "missing",
        F.when(F.col("observed") > 0, F.col("total") / F.col("observed")).alias("mean"),
        F.when(F.col("up"), F.col("merit")).otherwise(-F.col("merit")).alias("best"),
        F.coalesce("entities", F.array().cast("array<string>")).alias("best_entities"))


def person_panels_by_club(appearances: DataFrame, entries: list[metrics.Entry]) -> DataFrame:
    """Each person's season split into spells, the longest runs of matches for one club and competition."""
    ordered = Window.partitionBy("person_id", "season").orderBy("kickoff_at", "competition", "club_id")
    club = F.struct("competition", "club_id")
    moved = (F.lag(club).over(ordered) == club).eqNullSafe(True)
    rows = appearances.withColumn("new", (~moved).cast("int")).withColumn("spell", F.sum("new").over(ordered).cast("int"))
    key = ["person_id", "season", "spell", "competition", "club_id"]
    totals = players.person_season(rows, key, [F.min("kickoff_at").alias("first_match"), F.max("kickoff_at").alias("last_match")])
    columns = {"appearances", *players.PERSON_SEASON_VALUES}
    panel = metrics.panel_sql([e for e in entries if e.grain == "person_season"], columns, metrics.value_sql)
    return totals.selectExpr(*key, "first_match", "last_match", f"{panel} AS panel")

"""Club marts built from merged matches.

Totals are honest about gaps: a club-season total is returned only when
every match of the club-season observed its inputs, so a half-observed
season never looks complete. Seasons before a column's era are NULL,
never 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.columns import complete_sum, complete_sum_if, points
from pitchline.functions.ranking import rank_descending
from pitchline.operators.reconcile import club_match_rows
from pitchline.sources.results import STAT_COLUMNS

CLUB_SEASON_KEY = ["competition", "season", "club_id"]
CLUB_SEASON_METRICS = [
    "played", "won", "drawn", "lost", "goals_for", "goals_against", "points",
    "ht_goals_for", *STAT_COLUMNS,
]


def _scored() -> F.Column:
    return F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()


def club_season(detail: DataFrame, win: int = 3, draw: int = 1, extra: Sequence[F.Column] = (),
                within: Sequence[str] = ()) -> DataFrame:
    """Team metrics per club, competition and season from merged matches.

    Half-time goals and statistics come from the primary row chosen for
    the match; they are NULL when the spine supplied the match. ``extra`` are
    further aggregates over ``club_match_rows`` to carry; ``within`` names further
    columns to group by.
    """
    rows = club_match_rows(detail, within)
    gf, ga, ok = F.col("goals_for"), F.col("goals_against"), _scored()
    out = rows.groupBy(*within, *CLUB_SEASON_KEY).agg(
        F.count(F.lit(1)).alias("played"),
        complete_sum_if((gf > ga).cast("int"), ok).alias("won"),
        complete_sum_if((gf == ga).cast("int"), ok).alias("drawn"),
        complete_sum_if((gf < ga).cast("int"), ok).alias("lost"),
        complete_sum_if(gf, ok).alias("goals_for"),
        complete_sum_if(ga, ok).alias("goals_against"),
        complete_sum_if(points(gf, ga, win, draw), ok).alias("points"),
        complete_sum(F.col("ht_goals_for")).alias("ht_goals_for"),
        *[complete_sum(F.col(s)).alias(s) for s in STAT_COLUMNS],
        *extra,
    )
    carried = [c for c in out.columns if c not in (*within, *CLUB_SEASON_KEY, *CLUB_SEASON_METRICS)]
    return out.select(
        *within, *CLUB_SEASON_KEY,
        *[F.col(c).cast("bigint").alias(c) for c in CLUB_SEASON_METRICS],
        *carried,
    )


def build_seasons(merged: DataFrame) -> DataFrame:
    """Competition-season dimension: clubs, matches and date span."""
    sides = merged.select(
        "competition", "season", "match_date",
        F.explode(F.array(
            F.struct(F.col("home_club_id").alias("club_id"), F.lit(1).alias("home")),
            F.struct(F.col("away_club_id").alias("club_id"), F.lit(0).alias("home")),
        )).alias("side"),
    )
    return sides.groupBy("competition", "season").agg(
        F.count_distinct("side.club_id").alias("clubs"),
        F.sum("side.home").cast("bigint").alias("matches"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
    )


def tier_of(competition: F.Column) -> F.Column:
    """Tier number: the last character of the competition code."""
    return F.substring(competition, -1, 1).try_cast("int")


def club_profile(merged: DataFrame, tier: int = 1, since: int = 1992) -> DataFrame:
    """Per club seen in ``tier`` from season ``since``: career over every tier."""
    sides = merged.select(
        "season", tier_of(F.col("competition")).alias("tier"),
        F.explode(F.array("home_club_id", "away_club_id")).alias("club_id"),
    )
    g = sides.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.min("tier").alias("best_tier"),
        F.bool_or((F.col("tier") == tier) & (F.col("season") >= since)).alias("_keep"),
    )
    return g.filter("_keep").drop("_keep")


def head_to_head(merged: DataFrame) -> DataFrame:
    """Record of every pair of clubs that met, the smaller id first."""
    m = merged.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    home_is_a = F.col("home_club_id") < F.col("away_club_id")
    a_goals = F.when(home_is_a, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(home_is_a, F.col("away_goals")).otherwise(F.col("home_goals"))
    m = m.select(
        F.least("home_club_id", "away_club_id").alias("club_a"),
        F.greatest("home_club_id", "away_club_id").alias("club_b"),
        "season", a_goals.alias("ag"), b_goals.alias("bg"),
    )
    return m.groupBy("club_a", "club_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ag") > F.col("bg")).alias("a_wins"),
        F.count_if(F.col("ag") < F.col("bg")).alias("b_wins"),
        F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
        F.sum("ag").cast("bigint").alias("a_goals"),
        F.sum("bg").cast("bigint").alias("b_goals"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def _scored_sides(detail_or_merged: DataFrame) -> DataFrame:
    rows = club_match_rows(detail_or_merged)
    return rows.filter(_scored()).withColumn("points", points(F.col("goals_for"), F.col("goals_against")))


def rolling_form(detail: DataFrame, length: int = 5) -> DataFrame:
    """Points from each club's last ``length`` matches after every match of a season."""
    rows = _scored_sides(detail)
    w = (Window.partitionBy(*CLUB_SEASON_KEY).orderBy("match_date", "opponent_id")
         .rowsBetween(-(length - 1), 0))
    return rows.select(
        *CLUB_SEASON_KEY, "match_date", "opponent_id", F.col("points").cast("int").alias("points"),
        F.sum("points").over(w).cast("int").alias("form_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_matches"),
    )


def league_table_as_of(detail: DataFrame) -> DataFrame:
    """Standings of every competition season after each of its match dates.

    Per-club daily deltas are spread over the season's match dates from the
    club's first match on (the output's own grid), accumulated with a
    running window, and ranked per table date.
    """
    rows = _scored_sides(detail)
    daily = rows.groupBy(*CLUB_SEASON_KEY, "match_date").agg(
        F.count(F.lit(1)).alias("d_played"),
        F.sum("points").alias("d_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("d_gd"),
        F.sum("goals_for").alias("d_gf"),
    )
    dates = rows.select("competition", "season", F.col("match_date").alias("as_of")).distinct()
    firsts = daily.groupBy(*CLUB_SEASON_KEY).agg(F.min("match_date").alias("first_date"))
    grid = firsts.join(dates, ["competition", "season"]).filter(F.col("as_of") >= F.col("first_date"))
    filled = grid.join(
        daily.withColumnRenamed("match_date", "as_of"), [*CLUB_SEASON_KEY, "as_of"], "left"
    ).na.fill(0, ["d_played", "d_points", "d_gd", "d_gf"])
    w = Window.partitionBy(*CLUB_SEASON_KEY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        "competition", "season", "as_of", "club_id",
        F.sum("d_played").over(w).cast("bigint").alias("played"),
        F.sum("d_points").over(w).cast("bigint").alias("points"),
        F.sum("d_gd").over(w).cast("bigint").alias("goal_difference"),
        F.sum("d_gf").over(w).cast("bigint").alias("goals_for"),
    )
    rank_w = Window.partitionBy("competition", "season", "as_of").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return cum.withColumn("position", F.rank().over(rank_w).cast("int"))


def season_improvement(club_seasons: DataFrame) -> DataFrame:
    """Clubs ranked by the change in points per match from one season to the next."""
    per = club_seasons.groupBy("club_id", "season").agg(
        complete_sum(F.col("points")).alias("points"), F.sum("played").alias("played"),
    ).select("club_id", "season", (F.col("points") / F.col("played")).cast("double").alias("ppm"))
    w = Window.partitionBy("club_id").orderBy("season")
    prev = per.select(
        "club_id", "season", "ppm",
        F.lag("season").over(w).alias("_prev_season"),
        F.lag("ppm").over(w).alias("previous_ppm"),
    ).filter(
        (F.col("_prev_season") == F.col("season") - 1)
        & F.col("ppm").isNotNull() & F.col("previous_ppm").isNotNull()
    )
    out = prev.select("club_id", "season", "ppm", "previous_ppm",
                      (F.col("ppm") - F.col("previous_ppm")).alias("delta"))
    return rank_descending(out, "season", "delta")


def club_form_table(detail: DataFrame, length: int = 5) -> DataFrame:
    """Table of each competition season over every club's last ``length``
    matches of the season: form points, goal difference and goals for, and
    the position they give (ties share a position)."""
    rows = _scored_sides(detail)
    latest = Window.partitionBy(*CLUB_SEASON_KEY).orderBy(F.desc("match_date"), F.desc("opponent_id"))
    last = rows.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= length)
    form = last.groupBy(*CLUB_SEASON_KEY).agg(
        F.count(F.lit(1)).alias("form_matches"),
        F.sum("points").cast("bigint").alias("form_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("bigint").alias("form_goal_difference"),
        F.sum("goals_for").cast("bigint").alias("form_goals_for"),
    )
    table = Window.partitionBy("competition", "season").orderBy(
        F.desc("form_points"), F.desc("form_goal_difference"), F.desc("form_goals_for"))
    return form.withColumn("position", F.rank().over(table).cast("int"))


FEED_MEASURES = ["xg_for", "npxg_for", "xg_against", "npxg_against", "ppda", "deep", "xpts", "rating_end"]


def club_season_all_feeds(detail: DataFrame, shots: DataFrame, xg: DataFrame, pages: DataFrame,
                          ratings: DataFrame) -> DataFrame:
    """Club-season totals with the measures of every other feed beside them.

    ``shots``: shots with both club ids; ``xg``: their roll-up, used only
    for club seasons in which every match has shots, so that no partial sum
    is returned. ``pages``: team rows of stats pages with ``club_id``; the
    latest page of a season counts. ``ratings``: ratings as of match dates;
    the one of the club's last match counts. Missing measures are NULL.
    """
    def pair(one: str, other: str) -> list[F.Column]:
        return [F.least(one, other).alias("_one"), F.greatest(one, other).alias("_other"), F.col("match_date")]

    covered = shots.select(*pair("club_id", "opponent_id")).distinct()
    matches = detail.select("competition", "season", "home_club_id", "away_club_id", *pair("home_club_id", "away_club_id"))
    partial = matches.join(covered, ["_one", "_other", "match_date"], "left_anti").select(
        "competition", "season", F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")).distinct()
    whole = xg.join(partial, CLUB_SEASON_KEY, "left_anti").select(
        *CLUB_SEASON_KEY, "xg_for", "npxg_for", "xg_against", "npxg_against")
    page = F.struct("received_at", "partition_key", "team_key", "ppda", "deep", "xpts")
    latest = pages.filter(F.col("club_id").isNotNull()).groupBy("season", "club_id").agg(F.max(page).alias("p")).select(
        "season", "club_id", "p.ppda", "p.deep", "p.xpts")
    closing = ratings.select("club_id", F.col("probe_date").alias("_last"), F.col("rating").alias("rating_end"))
    out = club_season(detail, extra=[F.max("match_date").alias("_last")])
    out = out.join(whole, CLUB_SEASON_KEY, "left").join(latest, ["season", "club_id"], "left")
    return out.join(closing, ["club_id", "_last"], "left").select(*CLUB_SEASON_KEY, *CLUB_SEASON_METRICS, *FEED_MEASURES)

"""Player and shot marts: staging of re-delivered rows, id resolution,
appearances, person-season totals and expected-goals roll-ups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.columns import complete_exact_sum, complete_sum
from pitchline.functions.dedupe import latest_by, row_hash
from pitchline.operators.reconcile import alias_lookup, attach_id

PLAYER_ROW_KEY = ["row_source", "fixture_id", "player_ref"]
PERSON_SEASON_KEY = ["person_id", "competition", "season"]
APPEARANCE_KEY = [*PERSON_SEASON_KEY, "club_id", "kickoff_at"]
PERSON_SEASON_VALUES = [
    "minutes", "goals", "assists", "xg", "npxg", "xa", "xg_chain", "xg_buildup",
    "defensive_contribution",
]


def stage_player_rows(rows: DataFrame) -> DataFrame:
    """Latest delivery of each feed row; then greatest minutes (NULL lowest)."""
    return latest_by(rows, PLAYER_ROW_KEY, ["loaded_at", "minutes"], "stage_player_rows")


def stage_player_rows_twice(rows: DataFrame, instant: dt.datetime) -> DataFrame:
    """What ``stage_player_rows`` keeps of all rows (``is_now``) and of those loaded by ``instant`` (``was_then``), in one shuffle."""
    late = F.coalesce(F.col("loaded_at") > F.lit(instant), F.lit(False))
    keyed = rows.withColumns({"_hash": row_hash(rows, PLAYER_ROW_KEY), "_late": late}).repartition(*PLAYER_ROW_KEY)
    keyed = keyed.withColumn("_replaced", F.max("_late").over(Window.partitionBy(*PLAYER_ROW_KEY)))
    # Rows without a delivery time were not known then, and only count now when nothing replaced them.
    kept = latest_by(keyed.where("loaded_at IS NOT NULL OR NOT _replaced"), [*PLAYER_ROW_KEY, "_late"], ["loaded_at", "minutes"],
                     "stage_player_rows", hashed="_hash")
    return kept.select(*rows.columns, (F.col("_late") == F.col("_replaced")).alias("is_now"),
                       (~F.col("_late") & F.col("loaded_at").isNotNull()).alias("was_then"))


def stage_shots(shots: DataFrame) -> DataFrame:
    """One row per shot id: the latest delivery."""
    return latest_by(shots, ["shot_id"], ["loaded_at"], "stage_shots")


def resolve_players(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Staged player rows with person, club and opponent ids (NULL when unresolved)."""
    lookup = alias_lookup(aliases)
    out = attach_id(staged, lookup, "person", "player_name", "person_id", "row_source")
    out = attach_id(out, lookup, "club", "club_name", "club_id", "row_source")
    out = attach_id(out, lookup, "club", "opponent_name", "opponent_id", "row_source")
    return out


# What appearances and their totals are made of.
APPEARANCE_INPUTS = ["row_source", "player_ref", "competition", "season", "kickoff_at", "person_id", "club_id", *PERSON_SEASON_VALUES]
RESOLVED_PLAYER_COLUMNS = [
    "row_source", "fixture_id", "player_ref", "competition", "season", "kickoff_at",
    "person_id", "club_id", "opponent_id",
]


def appearances(resolved: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = (),
                together: Sequence[str] = PERSON_SEASON_KEY) -> DataFrame:
    """One row per appearance (person, competition, season, club, kickoff).

    Rows of both feeds for one appearance merge: minutes, goals and
    assists from the fantasy feed when it has the appearance, else the
    shot map; xG values from the shot map, else xG and xA from fantasy;
    defensive contributions from fantasy. ``in_fantasy`` and ``in_shotmap``
    tell which feeds have the appearance. Columns named in ``carry`` are kept for
    both feeds, as ``f_<name>`` and ``s_<name>``; ``within`` names further columns of the key.
    Appearances with equal values of the columns in ``together``, all of the key, are in one partition.
    """
    rows = resolved.filter(F.col("person_id").isNotNull() & F.col("club_id").isNotNull())
    key = [*within, *APPEARANCE_KEY]
    fantasy = F.col("row_source") == "fantasy"
    shotmap = F.col("row_source") == "shotmap"
    values = F.struct(*[F.col(c) for c in PERSON_SEASON_VALUES], F.col("player_ref"), *carry)
    g = rows.repartition(*together).groupBy(*key).agg(
        F.max(F.when(fantasy, values)).alias("f"),
        F.max(F.when(shotmap, values)).alias("s"),
    )
    has_f = F.col("f").isNotNull()
    has_s = F.col("s").isNotNull()

    def first(field: str, first_side: str, second_side: str, has_first) -> F.Column:
        return F.when(has_first, F.col(f"{first_side}.{field}")).otherwise(F.col(f"{second_side}.{field}"))

    return g.select(
        *key,
        first("minutes", "f", "s", has_f).alias("minutes"),
        first("goals", "f", "s", has_f).alias("goals"),
        first("assists", "f", "s", has_f).alias("assists"),
        first("xg", "s", "f", has_s).alias("xg"),
        F.col("s.npxg").alias("npxg"),
        first("xa", "s", "f", has_s).alias("xa"),
        F.col("s.xg_chain").alias("xg_chain"),
        F.col("s.xg_buildup").alias("xg_buildup"),
        F.col("f.defensive_contribution").alias("defensive_contribution"),
        has_f.alias("in_fantasy"), has_s.alias("in_shotmap"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in carry for side in "fs"],
    )


def appearances_in_matches(resolved: DataFrame, merged: DataFrame) -> DataFrame:
    """The appearance table: values, feeds and clubs of every appearance, and whether the match is known.

    The opponent is the fantasy feed's, else the shot map's. Appearances without a
    match stay, with ``in_matches`` false.
    """
    club_season = ["competition", "season", "club_id"]
    apps = appearances(resolved, carry=["opponent_id", "was_home"], together=club_season)
    opponent, at_home = F.coalesce("f_opponent_id", "s_opponent_id"), F.coalesce("f_was_home", "s_was_home")
    feeds = F.array_compact(F.array(F.when(F.col("in_fantasy"), "fantasy"), F.when(F.col("in_shotmap"), "shotmap")))
    apps = apps.withColumns({
        "home_club_id": F.when(at_home, F.col("club_id")).otherwise(opponent),
        "away_club_id": F.when(at_home, opponent).otherwise(F.col("club_id")), "sources": feeds})
    # A club's opponents of a season fit one row, so the appearances needn't move to their matches.
    sides = merged.select("competition", "season", F.inline(F.array(
        F.struct(F.col("home_club_id").alias("club_id"), F.col("away_club_id").alias("visitor"), F.lit(None).cast("string").alias("host")),
        F.struct(F.col("away_club_id").alias("club_id"), F.lit(None).cast("string").alias("visitor"), F.col("home_club_id").alias("host")))))
    met = sides.groupBy(*club_season).agg(F.collect_set("visitor").alias("visitors"), F.collect_set("host").alias("hosts"))
    known = F.array_contains(F.when(at_home, F.col("visitors")).otherwise(F.col("hosts")), opponent)
    return apps.join(met, club_season, "left").select(
        "person_id", "competition", "season", "club_id", "kickoff_at", "home_club_id", "away_club_id",
        F.coalesce(known, F.lit(False)).alias("in_matches"), *PERSON_SEASON_VALUES, "sources")


def person_season(apps: DataFrame, key: Sequence[str] = PERSON_SEASON_KEY, extra: Sequence[F.Column] = ()) -> DataFrame:
    """Totals per person, competition and season, or per another ``key``; a total
    is NULL when any appearance of the group lacks that value. ``extra`` are
    further aggregates to carry."""
    ints = {"minutes", "goals", "assists", "defensive_contribution"}
    out = apps.groupBy(*key).agg(
        *extra,
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        *[(complete_sum if c in ints else complete_exact_sum)(F.col(c)).alias(c) for c in PERSON_SEASON_VALUES],
    )
    return out.select(
        *[c for c in out.columns if c not in PERSON_SEASON_VALUES],
        *[F.col(c).cast("bigint" if c in ints else "double").alias(c) for c in PERSON_SEASON_VALUES],
    )


def difference_makers(resolved_shotmap: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` players with the largest share of their club's xG per club season."""
    rows = resolved_shotmap.filter(
        (F.col("row_source") == "shotmap") & F.col("person_id").isNotNull() & F.col("club_id").isNotNull()
    )
    per_player = rows.groupBy("competition", "season", "club_id", "person_id").agg(
        complete_sum(F.col("xg")).alias("player_xg"))
    club_w = Window.partitionBy("competition", "season", "club_id")
    with_club = per_player.withColumn(
        "club_xg",
        F.when(F.count(F.lit(1)).over(club_w) == F.count("player_xg").over(club_w),
               F.sum("player_xg").over(club_w)),
    )
    share = F.when(F.col("club_xg") != 0, F.col("player_xg") / F.col("club_xg"))
    ranked = with_club.withColumn("share", share).withColumn(
        "rank",
        F.row_number().over(club_w.orderBy(F.desc_nulls_last("share"), F.asc("person_id"))).cast("int"),
    )
    return ranked.filter(F.col("rank") <= top).select(
        "competition", "season", "club_id", "person_id", "player_xg", "club_xg", "share", "rank")


def resolve_shots(staged_shots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Staged shots with club and opponent ids from approved shot-map aliases;
    shots with either name unresolved are left out."""
    lookup = alias_lookup(aliases)
    s = staged_shots.withColumn("_src", F.lit("shotmap"))
    s = attach_id(s, lookup, "club", "club_name", "club_id", "_src")
    s = attach_id(s, lookup, "club", "opponent_name", "opponent_id", "_src")
    return s.filter(F.col("club_id").isNotNull() & F.col("opponent_id").isNotNull()).drop("_src")


def xg_rollup_players(staged_shots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Shots, goals, xG and non-penalty xG per player, competition and season.

    Shots of players without a single approved shot-map alias are left out.
    A NULL xg makes every sum containing it NULL.
    """
    shots = staged_shots.withColumn("_src", F.lit("shotmap"))
    shots = attach_id(shots, alias_lookup(aliases), "person", "player_name", "person_id", "_src")
    open_play = ~F.col("situation").eqNullSafe("penalty")

    def total(counted: F.Column) -> F.Column:
        unknown = F.count_if(counted & F.col("xg").isNull())
        return F.when(unknown == 0, F.coalesce(F.sum(F.when(counted, F.col("xg"))), F.lit(0.0)))

    return shots.filter(F.col("person_id").isNotNull()).groupBy("competition", "season", "person_id").agg(
        F.count("*").alias("shots"), F.count_if(F.col("outcome") == "goal").alias("goals"),
        total(F.lit(True)).alias("xg"), total(open_play).alias("npxg"))


def xg_rollup(resolved_shots: DataFrame) -> DataFrame:
    """Team xG and non-penalty xG for and against per club, competition and season.

    Each shot counts once for the shooting club and once against its
    opponent; a NULL xg makes every sum containing it NULL, and a side
    with no shots is 0.
    """
    np = F.when(F.col("situation") == "penalty", F.lit(0.0)).otherwise(F.col("xg"))
    sides = resolved_shots.select(
        "competition", "season",
        F.inline(F.array(
            F.struct(F.col("club_id").alias("club_id"), F.lit(1).alias("is_for"),
                     F.col("xg").alias("xg"), np.alias("npxg")),
            F.struct(F.col("opponent_id").alias("club_id"), F.lit(0).alias("is_for"),
                     F.col("xg").alias("xg"), np.alias("npxg")),
        )),
    )

    def side_sum(value: str, is_for: int) -> F.Column:
        on_side = F.col("is_for") == is_for
        missing = F.count_if(on_side & F.col(value).isNull())
        total = F.coalesce(F.sum(F.when(on_side, F.col(value))), F.lit(0.0))
        return F.when(missing == 0, total)

    out = sides.groupBy("competition", "season", "club_id").agg(
        F.count_if(F.col("is_for") == 1).alias("shots"),
        side_sum("xg", 1).alias("xg_for"),
        side_sum("npxg", 1).alias("npxg_for"),
        side_sum("xg", 0).alias("xg_against"),
        side_sum("npxg", 0).alias("npxg_against"),
    )
    return out.withColumn("npxgd", F.col("npxg_for") - F.col("npxg_against"))

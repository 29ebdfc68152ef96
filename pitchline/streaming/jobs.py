"""Streaming jobs over the feed tables.

Each job reads its table as a file stream, keeps state across micro-batches
and restarts through a checkpoint, and returns the maintained table after
processing all available input. Checkpoints and state tables live in new
folders under the shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.functions.columns import complete_sum_if, points
from pitchline.operators import players
from pitchline.operators.reconcile import alias_lookup, attach_id
from pitchline.session import new_folder
from pitchline.sources.results import season_from_file
from pitchline.sources.tables import Tables
from pitchline.streaming.latest import current, read_stream, run_latest_stream
from pitchline.streaming.refresh import refresh

MATCH_KEY = ["competition", "season", "home_key", "away_key"]


def standings(matches: DataFrame) -> DataFrame:
    """Played, results, goals and points per club from resolved match rows;
    each total NULL when any match lacks a score."""
    sides = matches.select(
        "competition", "season",
        F.inline(F.array(
            F.struct(F.col("home_club_id").alias("club_id"), F.col("home_goals").alias("gf"),
                     F.col("away_goals").alias("ga")),
            F.struct(F.col("away_club_id").alias("club_id"), F.col("away_goals").alias("gf"),
                     F.col("home_goals").alias("ga")),
        )))
    gf, ga = F.col("gf"), F.col("ga")
    ok = gf.isNotNull() & ga.isNotNull()
    return sides.groupBy("competition", "season", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        complete_sum_if((gf > ga).cast("int"), ok).cast("bigint").alias("won"),
        complete_sum_if((gf == ga).cast("int"), ok).cast("bigint").alias("drawn"),
        complete_sum_if((gf < ga).cast("int"), ok).cast("bigint").alias("lost"),
        complete_sum_if(gf, ok).cast("bigint").alias("goals_for"),
        complete_sum_if(ga, ok).cast("bigint").alias("goals_against"),
        complete_sum_if(points(gf, ga), ok).cast("bigint").alias("points"),
    )


def club_season_stream_run(spark: SparkSession, folder: str, aliases: DataFrame, state: str,
                           max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the results stream into ``state``; returns (standings, unresolved rows).

    Names resolve by approved primary club aliases through a stream-static
    join. Unresolved rows are kept under their raw names so they are
    reported, never counted.
    """
    s = read_stream(spark, folder, "season_results*", schemas.SEASON_RESULTS, max_files_per_trigger)
    s = s.select("competition", season_from_file(F.col("source_file")).alias("season"),
                 F.col("home_team").alias("home_raw"), F.col("away_team").alias("away_raw"),
                 "home_goals", "away_goals", "loaded_at", F.lit("primary").alias("source"))
    lk = alias_lookup(aliases)
    s = attach_id(s, lk, "club", "home_raw", "home_club_id")
    s = attach_id(s, lk, "club", "away_raw", "away_club_id")
    s = s.withColumn("home_key", F.coalesce("home_club_id", F.concat(F.lit("?"), "home_raw"))) \
         .withColumn("away_key", F.coalesce("away_club_id", F.concat(F.lit("?"), "away_raw")))
    run_latest_stream(
        s, MATCH_KEY, ["loaded_at", "home_goals", "away_goals"],
        ["home_club_id", "away_club_id", "home_raw", "away_raw"],
        f"{state}/changes", f"{state}/checkpoint")
    latest = current(spark, f"{state}/changes", MATCH_KEY)
    resolved = latest.filter(F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull())
    unresolved = latest.filter(F.col("home_club_id").isNull() | F.col("away_club_id").isNull())
    return standings(resolved), unresolved


def club_season_stream(spark: SparkSession, root: str) -> DataFrame:
    """Club standings maintained from the per-season results read as a stream."""
    t = Tables(spark, root)
    state = new_folder(spark, "club-season-stream")
    table, unresolved = club_season_stream_run(spark, t.root, t.name_aliases, state)
    # Rows whose names did not resolve are kept as a report beside the state.
    unresolved.write.mode("overwrite").parquet(f"{state}/unresolved")
    return table


PLAYER_VALUES = ["goals", "assists", "xg"]


def player_rows_stream_run(spark: SparkSession, folder: str, state: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the player-row stream into ``state``; returns the latest delivery per feed row."""
    s = read_stream(spark, folder, "player_match_rows*", schemas.PLAYER_MATCH_ROWS, max_files_per_trigger)
    run_latest_stream(s, players.PLAYER_ROW_KEY, ["loaded_at", "minutes"], PLAYER_VALUES,
                      f"{state}/changes", f"{state}/checkpoint")
    return current(spark, f"{state}/changes", players.PLAYER_ROW_KEY).select(
        *players.PLAYER_ROW_KEY, "loaded_at", "minutes", *PLAYER_VALUES)


def player_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every player feed row, upserted from a stream."""
    t = Tables(spark, root)
    return player_rows_stream_run(spark, t.root, new_folder(spark, "player-rows-stream"))


SHOT_VALUES = ["competition", "season", "club_name", "opponent_name", "situation", "xg"]


def shot_xg_stream_run(spark: SparkSession, folder: str, aliases: DataFrame, state: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the shot stream into ``state``; returns team xG totals over the latest shots."""
    s = read_stream(spark, folder, "shot_rows*", schemas.SHOT_ROWS, max_files_per_trigger)
    run_latest_stream(s, ["shot_id"], ["loaded_at"], SHOT_VALUES, f"{state}/changes", f"{state}/checkpoint")
    shots = current(spark, f"{state}/changes", ["shot_id"])
    return players.xg_rollup(players.resolve_shots(shots, aliases))


def shot_xg_stream(spark: SparkSession, root: str) -> DataFrame:
    """Team xG totals kept up to date from shot rows read as a stream."""
    t = Tables(spark, root)
    return shot_xg_stream_run(spark, t.root, t.name_aliases, new_folder(spark, "shot-xg-stream"))


def ingest_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot table maintained from landing rows read as a stream."""
    t = Tables(spark, root)
    found = refresh(spark, t.root, new_folder(spark, "refresh-stream"))
    return found.select("source", "partition_key", "run_date", "content_sha256", "uncompressed_bytes")

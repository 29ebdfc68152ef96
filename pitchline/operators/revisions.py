"""Values of shared comparisons as they stood when the link was made, against today's.

Deliveries keep arriving after a comparison was shared. A club or player
season can only show another value when one of its rows was delivered,
or replaced, after that instant. Only those seasons are built again, from
the rows that were current at the instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.dedupe import latest_by, row_hash
from pitchline.operators import marts, metrics, players
from pitchline.operators.reconcile import merge_detail

CELL = ["as_of", "entity_id", "season"]


def requested_cells(requests: DataFrame) -> DataFrame:
    """One row per request, distinct entity, season and distinct metric; ``as_of`` is when it was made."""
    entities = requests.select(
        "comparison_id", "grain", F.col("requested_at").alias("as_of"), "metric_ids",
        F.explode("entity_ids").alias("entity_id"), "season_from", "season_to")
    seasons = entities.withColumn("season", F.explode(F.sequence("season_from", "season_to")))
    return seasons.select("comparison_id", "grain", *CELL, F.explode("metric_ids").alias("metric_id")).distinct()


def delivered_player_rows(rows: DataFrame) -> DataFrame:
    """Every delivery of each player row, current from ``known_from`` until ``known_until`` (NULL: still)."""
    key = [*players.PLAYER_ROW_KEY, "loaded_at"]
    # One shuffle by the row's key serves both windows.
    keyed = rows.withColumn("_hash", row_hash(rows, key)).repartition(*players.PLAYER_ROW_KEY)
    kept = latest_by(keyed, key, ["minutes"], "delivered_player_rows", hashed="_hash").drop("_hash")
    deliveries = Window.partitionBy(*players.PLAYER_ROW_KEY).orderBy("loaded_at")
    return kept.withColumns({"known_from": F.col("loaded_at"), "known_until": F.lead("loaded_at").over(deliveries)})


def rows_as_of(rows: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells (as_of, entity_id, season) whose rows changed after their instant, and their rows as of then.

    ``rows`` have ``entity_id``, ``season``, ``known_from`` and
    ``known_until``. A row without ``known_from`` was never known before.
    """
    last = rows.groupBy("entity_id", "season").agg(
        F.max(F.greatest("known_from", "known_until")).alias("last"), F.bool_or(F.col("known_from").isNull()).alias("undated"))
    changed = cells.join(last, ["entity_id", "season"]).where("undated OR last > as_of").select(*CELL)
    known = rows.join(changed, ["entity_id", "season"]).where(
        "known_from <= as_of AND (known_until IS NULL OR known_until > as_of)")
    return changed, known


def clubs_as_of(results: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changed cells of clubs, and their season totals as of then, from resolved results rows.

    The historical results file has no deliveries: its rows were always known.
    """
    always = F.lit("0001-01-01 00:00:00").cast("timestamp")
    rows = results.where("home_club_id IS NOT NULL AND away_club_id IS NOT NULL").withColumns({
        "entity_id": F.explode(F.array("home_club_id", "away_club_id")),
        "known_from": F.when(F.col("source") == "spine", always).otherwise(F.col("loaded_at")),
        # Merging takes the latest of the rows known at an instant by itself.
        "known_until": F.lit(None).cast("timestamp")})
    changed, known = rows_as_of(rows, cells)
    totals = marts.club_season(merge_detail(known, within=["as_of"]), within=["as_of"])
    # Opponents appear with the matches against the requested clubs only.
    return changed, totals.join(changed.withColumnRenamed("entity_id", "club_id"), ["as_of", "club_id", "season"], "left_semi")


def people_as_of(player_rows: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changed cells of people, and their season totals as of then, from ``delivered_player_rows`` with ids."""
    changed, known = rows_as_of(player_rows.withColumn("entity_id", F.col("person_id")), cells)
    return changed, players.person_season(players.appearances(known, within=["as_of"]), ["as_of", *players.PERSON_SEASON_KEY])


def comparison_revisions(requests: DataFrame, results: DataFrame, player_rows: DataFrame, values_now: DataFrame,
                         entries: list[metrics.Entry]) -> DataFrame:
    """Every value of the valid ``requests`` that is no longer the one shown when the link was made.

    ``results`` are resolved results rows, ``player_rows`` resolved
    deliveries and ``values_now`` the metric table of today. ``change`` is
    ``new`` for a value that was missing then, ``lost`` for one that is
    missing now, else ``revised``. Unchanged comparisons have no rows.
    """
    wanted = requested_cells(requests)
    sides = {"club_season": (clubs_as_of, results, "club_id"), "person_season": (people_as_of, player_rows, "person_id")}
    changed, totals = [], {}
    for grain, (as_of, rows, entity) in sides.items():
        cells, mart = as_of(rows, wanted.where(F.col("grain") == grain).select(*CELL).distinct())
        changed.append(cells.withColumn("grain", F.lit(grain)))
        totals[grain] = (mart, entity)
    values_then = metrics.metric_values(requests.sparkSession, totals, entries, carry=["as_of"])
    wanted = wanted.join(changed[0].unionByName(changed[1]), ["grain", *CELL], "left_semi")
    key = ["comparison_id", "entity_id", "season", "metric_id", "competition"]
    then = wanted.join(values_then, ["grain", *CELL, "metric_id"]).select(*key, F.col("value").alias("value_then"))
    now = wanted.join(values_now, ["grain", "entity_id", "season", "metric_id"]).select(*key, F.col("value").alias("value_now"))
    both = then.unionByName(now, allowMissingColumns=True).groupBy(*key).agg(
        F.max("value_then").alias("value_then"), F.max("value_now").alias("value_now"))
    change = F.when(F.col("value_then").isNull(), "new").when(F.col("value_now").isNull(), "lost").otherwise("revised")
    return both.where(~F.col("value_then").eqNullSafe(F.col("value_now"))).withColumn("change", change)

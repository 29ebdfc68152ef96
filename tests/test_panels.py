"""Panels of matches, competitions and spells, capture differences, disputed scores and milestones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchline.operators import ingest, metrics, panels, quality, workflow
from pitchline.plans import league
from pitchline.sources.results import ERA_COLUMNS

DAYS = [dt.date(2025, 9, d) for d in (1, 8, 15)]


def entry(id: str, grain: str, expression: str, since: str = "1992-93", up: bool | None = True) -> metrics.Entry:
    return metrics.Entry(id, grain, "constructed", "ratio", since, 1, expression, up)


def test_match_panels(spark):
    merged = spark.createDataFrame([("L1", 2000, "a", "b", DAYS[0], 3, 2), ("L1", 2000, "b", "a", DAYS[1], None, 0), ("L1", 1990, "a", "b", DAYS[2], 1, 0)],
                                   "competition string, season int, home_club_id string, away_club_id string, match_date date, home_goals int, away_goals int")
    entries = [entry("z", "match", "home_goals / away_goals"), entry("a", "match", "home_goals - away_goals", "bad"),
               entry("other", "match", "corners"), entry("club", "club_season", "home_goals")]
    found = {(r["season"], r["home_club_id"]): [tuple(p) for p in r["panel"]] for r in panels.match_panels(merged, entries).collect()}
    assert found == {(2000, "a"): [("a", None), ("z", 1.5)], (2000, "b"): [("a", None), ("z", None)], (1990, "a"): [("a", None), ("z", None)]}
    assert {tuple(r["panel"]) for r in panels.match_panels(merged, []).collect()} == {()}


def test_competition_panels(spark):
    values = spark.createDataFrame(
        [("g", "L1", 2000, "a", "up", 2.0), ("g", "L1", 2000, "b", "up", 2.0), ("g", "L1", 2000, "c", "up", None), ("g", "L1", 2001, "d", "up", 1.0),
         ("g", "L1", 2000, "a", "down", 0.0), ("g", "L1", 2001, "a", "down", 0.0), ("g", "L1", 2001, "b", "down", 5.0),
         ("g", "L1", 2000, "a", "flat", 4.0), ("g", "L1", 2000, "a", "none", None)],
        "grain string, competition string, season int, entity_id string, metric_id string, value double")
    registry = spark.createDataFrame([("up", "g", True), ("up", "g", True), ("down", "g", False), ("flat", "g", None), ("none", "g", True)],
                                     "id string, grain string, higher_is_better boolean")
    found = {(r["metric_id"], r["season"]): tuple(r)[4:] for r in panels.competition_panels(values, registry).collect()}
    assert found == {
        ("up", 2000): (2, 1, 2.0, 2.0, ["a", "b"]), ("up", 2001): (1, 0, 1.0, 1.0, ["d"]), ("up", None): (3, 1, 5 / 3, 2.0, ["a", "b"]),
        ("down", 2000): (1, 0, 0.0, 0.0, ["a"]), ("down", 2001): (2, 0, 2.5, 0.0, ["a"]), ("down", None): (3, 0, 5 / 3, 0.0, ["a"]),
        ("flat", 2000): (1, 0, 4.0, None, []), ("flat", None): (1, 0, 4.0, None, []),
        ("none", 2000): (0, 1, None, None, []), ("none", None): (0, 1, None, None, [])}


def test_spells_number_every_change_of_club(spark):
    days = [dt.datetime(2020, 9, d) for d in range(1, 6)]
    columns = "person_id string, competition string, season int, club_id string, kickoff_at timestamp, minutes int, goals int, assists int, xg double, " \
              "npxg double, xa double, xg_chain double, xg_buildup double, defensive_contribution int"
    rows = [("p", "L1", 2020, club, day, minutes, 1, 0, None, None, None, None, None, None)
            for club, day, minutes in zip("aabaa", days, (90, 0, 45, 90, 90), strict=True)]
    entries = [entry("goals", "person_season", "goals"), entry("rate", "person_season", "goals / minutes * 90")]
    found = panels.person_panels_by_club(spark.createDataFrame(rows, columns), entries).orderBy("spell").collect()
    assert [(r["spell"], r["club_id"], r["first_match"], r["last_match"], [p["value"] for p in r["panel"]]) for r in found] == [
        (1, "a", days[0], days[1], [2.0, 2.0]), (2, "b", days[2], days[2], [1.0, 2.0]), (3, "a", days[3], days[4], [2.0, 1.0])]


def test_spells_add_up_to_the_season(spark, sf0001):
    spells = league.person_panels_by_club(spark, sf0001).cache()
    assert spells.count() == spells.select("person_id", "season", "spell").distinct().count()
    assert spells.groupBy("person_id", "season").agg(F.count("*").alias("n")).where("n > 1").count() > 0
    played = F.filter("panel", lambda p: p["metric_id"] == "appearances")[0]["value"]
    split = spells.groupBy("person_id", "competition", "season").agg(F.sum(played).alias("played"), F.count_if(played.isNull()).alias("unknown"))
    whole = league.person_season(spark, sf0001).select("person_id", "competition", "season", F.col("appearances").alias("total"))
    both = split.join(whole, ["person_id", "competition", "season"]).where("unknown = 0")
    assert both.count() > 0 and both.where("played != total").count() == 0


def test_refresh_diff(spark):
    line = "source string, partition_key string, run_date date, match_date date, home_team string, away_team string, home_goals int, away_goals int"
    kept, old, new = (("a", "b", 1, 0), ("c", "d", 1, 1), ("c", "d", 2, 1))
    held = {DAYS[0]: [kept, kept, old], DAYS[1]: [kept, new], DAYS[2]: []}
    rows = spark.createDataFrame([("spine", "X", day, DAYS[0], *m) for day, matches in held.items() for m in matches], line)
    captures = spark.createDataFrame([("spine", "X", day) for day in DAYS], "source string, partition_key string, run_date date")
    found = {(tuple(r)[2], tuple(r)[3], tuple(r)[5:9]): tuple(r)[9:] for r in ingest.refresh_diff(rows, captures).collect()}
    assert found == {
        (DAYS[0], None, kept): (0, 2), (DAYS[0], None, old): (0, 1),
        (DAYS[1], DAYS[0], kept): (2, 1), (DAYS[1], DAYS[0], old): (1, 0), (DAYS[1], DAYS[0], new): (0, 1),
        (DAYS[2], DAYS[1], kept): (1, 0), (DAYS[2], DAYS[1], new): (1, 0)}


def test_disputed_scores(spark):
    era = {c: None for c in ERA_COLUMNS}
    types = ", ".join(f"{c} {'string' if c == 'referee' else 'int'}" for c in ERA_COLUMNS)
    key = "competition string, season int, home_club_id string, away_club_id string"
    at = [dt.datetime(2020, 1, d) for d in (1, 2)]

    def row(home, file, loaded, goals):
        return ("L1", 2000, home, "z", file, loaded, goals, 0, DAYS[0], *era.values())

    rows = spark.createDataFrame(
        [row("a", "f2", at[1], 2), row("a", "f1", at[1], 2), row("a", "f0", at[0], 1), row("b", "f1", at[1], 3), row("c", "f1", at[1], 1)],
        f"{key}, source_file string, loaded_at timestamp, home_goals int, away_goals int, match_date date, {types}")
    detail = rows.groupBy("competition", "season", "home_club_id", "away_club_id").agg(F.max(quality.primary_payload()).alias("primary"))
    detail = detail.withColumn("spine", F.struct(F.lit(1).alias("home_goals"), F.lit(0).alias("away_goals"), F.lit(DAYS[0]).alias("match_date")))
    found = quality.triage_disagreements(detail, rows).orderBy("home_club_id").collect()
    assert [(r["home_club_id"], r["primary_home_goals"], *tuple(r)[8:]) for r in found] == [
        ("a", 2, "revised", "f1", 3, 2), ("b", 3, "unexplained", "f1", 3, 2)]


def test_milestones(spark):
    at = [dt.datetime(2020, 1, 1, h) for h in range(6)]
    prs = spark.createDataFrame([("r", 1, "m", at[0], True), ("r", 2, "m", at[0], True), ("r", 3, None, at[0], True), ("r", 4, "m", at[0], False)],
                                "repo string, number long, milestone string, created_at timestamp, merged boolean")
    people = spark.createDataFrame([("r", 1, 0, 1, 2, 3), ("r", 2, 4, 0, 0, 4), ("r", 3, 0, 0, 0, 0)],
                                   "repo string, number long, human_commits long, reviews long, comments long, interventions long")
    events = spark.createDataFrame(
        [("r", 1, "merged", None, at[2]), ("r", 1, "deployed", None, at[1]), ("r", 1, "deployed", None, at[4]), ("r", 1, "gate_violation", "dash", at[1]),
         ("r", 2, "gate_violation", None, at[1]), ("r", 2, "gate_violation", "Dash", at[1]), ("r", 4, "gate_violation", "dash", at[1])],
        "repo string, number long, event string, rule string, created_at timestamp")
    blocks = spark.createDataFrame([("r", "dash", 9), ("s", "Dash", 1)], "repo string, rule string, blocks long")
    found = {r["milestone"]: tuple(r)[2:] for r in workflow.milestone_record(prs, people, events, blocks).collect()}
    assert found == {"m": (2, 0.5, 4, 1, 2, 3.5, 4.0, 3, 1), None: (1, 1.0, 0, 0, 0, 0.0, None, 0, 0)}


def test_arithmetic_gives_null_for_a_division_by_zero(spark):
    row = spark.createDataFrame([(6, 0, 4)], "a bigint, b bigint, c bigint")
    found = row.selectExpr(*map(metrics.forgiving_sql, ["a / b", "a - b - c", "3 * (a + c) / c", "-a / c", "a / (c - 4)"])).first()
    assert tuple(found) == (None, 2, 7.5, -1.5, None)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    with pytest.raises(ValueError, match="not an arithmetic expression"):
        metrics.forgiving_sql("exp(a)")

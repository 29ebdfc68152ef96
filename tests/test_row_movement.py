"""Wide feed rows stay where they are while names are looked up and matches are found."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pitchline.operators import players, quality, reconcile, revisions
from pitchline.plans import publish

ALIASES = "source string, entity_type string, raw_name string, canonical_id string, status string"


@pytest.fixture
def large_lookups(spark):
    """No lookup is small enough to be sent to every task by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def aliases(spark):
    """Made-up spellings: one person has two in a feed, another has one in each."""
    return spark.createDataFrame([
        ("fantasy", "person", "A. One", "one", "approved"), ("fantasy", "person", "Al One", "one", "approved"),
        ("fantasy", "person", "B. Two", "two", "approved"), ("shotmap", "person", "Bo Two", "two", "approved"),
        ("fantasy", "club", "Reds", "reds", "approved"), ("fantasy", "club", "Blues", "blues", "approved")], ALIASES)


def plan(frame, kind="executedPlan"):
    return getattr(frame._jdf.queryExecution(), kind)().toString()


def test_clubs_are_looked_up_without_a_shuffle(spark, aliases, large_lookups):
    rows = spark.createDataFrame([("fantasy", "Reds"), ("fantasy", "None"), (None, "Reds")], "source string, name string")
    found = reconcile.attach_id(rows, reconcile.alias_lookup(aliases), "club", "name", "id")
    assert "SortMergeJoin" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {("fantasy", "Reds", "reds"), ("fantasy", "None", None), (None, "Reds", None)}


def test_people_with_one_spelling_are_not_grouped(spark, aliases):
    entities = spark.createDataFrame([(i, "f") for i in ("one", "two", "reds", "blues")], "entity_id string, registry_file string")
    rows = spark.createDataFrame([
        ("fantasy", 1, "A. One"), ("fantasy", 1, "Al One"), ("fantasy", 2, "A. One"), ("fantasy", 2, "A. One"),
        ("fantasy", 3, "B. Two"), ("shotmap", 3, "Bo Two")], "row_source string, fixture_id bigint, player_name string")
    found = quality.check_entity_registry(entities, aliases, rows)
    assert [tuple(r) for r in found.collect()] == [("collapsed_people", "one", "1")]
    assert not re.search(r"Aggregate \[row_source#\d+, fixture_id#\d+L, player_name#\d+\]", plan(found, "optimizedPlan"))


def test_appearances_do_not_move_to_their_matches(spark, large_lookups):
    fields = ("person_id string, competition string, season int, club_id string, kickoff_at timestamp, row_source string, player_ref bigint, "
              "opponent_id string, was_home boolean, minutes int, goals int, assists int, xg double, npxg double, xa double, "
              "xg_chain double, xg_buildup double, defensive_contribution int")
    games = [("reds", "blues", True), ("blues", "reds", False), ("reds", "blues", False), ("reds", None, True), ("reds", "blues", None)]
    rows = spark.createDataFrame([(f"p{i}", "A1", 2020, club, None, "fantasy", i, opponent, home, *[None] * 9)
                                  for i, (club, opponent, home) in enumerate(games)], fields)
    merged = spark.createDataFrame([("A1", 2020, "reds", "blues")], "competition string, season int, home_club_id string, away_club_id string")
    found = players.appearances_in_matches(rows, merged)
    assert {r["person_id"]: r["in_matches"] for r in found.collect()} == {"p0": True, "p1": True, "p2": False, "p3": False, "p4": False}
    assert plan(players.appearances_in_matches(rows, merged)).count("Exchange") == 2


def test_published_marts_start_from_player_rows_staged_once(spark, sf0001):
    assert "player_match_rows" not in plan(publish.publish_marts(spark, sf0001))


DELIVERIES = "row_source string, fixture_id int, player_ref int, minutes int, threat double, loaded_at timestamp"


def made_up_deliveries(spark):
    """Rows delivered early, late, both, twice at once, or without a time."""
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    rows = [(1, 10, early), (1, 20, late), (2, 30, early), (2, 30, early), (3, 40, late), (4, 50, None), (4, 60, early), (5, 70, None),
            (6, 80, None), (6, 90, late), (7, 1, early), (7, 2, early), (7, None, early)]
    return spark.createDataFrame([("fantasy", fixture, 1, minutes, 0.5, at) for fixture, minutes, at in rows], DELIVERIES)


def test_columns_that_nothing_needs_are_not_moved_when_deliveries_are_staged(spark):
    rows = made_up_deliveries(spark)
    for staged in (players.stage_player_rows(rows), revisions.delivered_player_rows(rows)):
        above = plan(staged.select("minutes"), "optimizedPlan").split("xxhash64")[0]
        assert "threat" not in above


def test_two_states_staged_at_once_equal_each_staged_alone(spark):
    rows, instant = made_up_deliveries(spark), dt.datetime(2025, 6, 1)
    both = players.stage_player_rows_twice(rows, instant)
    for flag, alone in (("is_now", rows), ("was_then", rows.where(F.col("loaded_at") <= F.lit(instant)))):
        assert sorted(map(str, both.where(flag).select(*rows.columns).collect())) == sorted(map(str, players.stage_player_rows(alone).collect()))


def test_both_publications_start_from_player_rows_staged_once(spark, sf0001, monkeypatch):
    scans = []
    monkeypatch.setattr(players, "latest_by", lambda *a, latest=players.latest_by, **b: scans.append(a[3]) or latest(*a, **b))
    publish.republish_changes(spark, sf0001)
    assert scans == ["stage_player_rows"]

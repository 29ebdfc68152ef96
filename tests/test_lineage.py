"""Metric values traced to the feed rows behind them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pitchline.operators import lineage, metrics, players, reconcile
from pitchline.sources.results import ERA_COLUMNS

DAY = dt.date(2020, 8, 1)


def entry(id: str, grain: str, expression: str, kind: str = "constructed") -> metrics.Entry:
    return metrics.Entry(id, grain, kind, "count", "1992-93", 2, expression, True)


def test_values_are_traced_to_their_feed_rows(spark):
    era = ", ".join(f"{c} {'string' if c == 'referee' else 'int'}" for c in ERA_COLUMNS)
    none = [None] * len(ERA_COLUMNS)
    resolved = spark.createDataFrame(
        [("primary", "L1", 2020, "a", "b", DAY, 2, 1, dt.datetime(2020, 9, 1), *none), ("spine", "L1", 2020, "a", "b", DAY, 2, 1, None, *none),
         ("primary", "L1", 2020, "a", "b", DAY, 0, 1, dt.datetime(2020, 8, 2), *none), ("spine", "L1", 2020, "b", "a", DAY, 1, 1, None, *none)],
        "source string, competition string, season int, home_club_id string, away_club_id string, match_date date, home_goals int, "
        f"away_goals int, loaded_at timestamp, {era}")
    # One appearance in both feeds, one in each feed alone.
    seen = {1: ("fantasy", "shotmap"), 2: ("fantasy",), 3: ("shotmap",)}
    kinds = ", ".join(f"{c} {'double' if c.startswith(('x', 'n')) else 'int'}" for c in players.PERSON_SEASON_VALUES)
    values = [90, 1, 0, 0.5, 0.5, 0.1, 0.2, 0.3, 4]
    rows = [(feed, "p", "L1", 2020, "a", day, 7, *values) for day, feeds in seen.items() for feed in feeds]
    apps = players.appearances(spark.createDataFrame(
        rows + rows[:1], f"row_source string, person_id string, competition string, season int, club_id string, kickoff_at int, player_ref int, {kinds}"))
    entries = [entry("points", "club_season", "3 * won + drawn"), entry("per_match", "club_season", "points / played"),
               entry("corners", "club_season", "corners", "observed"), entry("minutes", "person_season", "minutes", "observed"),
               entry("xg", "person_season", "xg", "observed"), entry("xg_per_90", "person_season", "90 * xg / minutes")]
    declared = defaultdict(set, {("club_season", "points"): {"primary"}, ("person_season", "minutes"): {"fantasy", "shotmap"},
                                 ("person_season", "xg"): {"shotmap"}})
    traced = lineage.trace_numbers(spark, reconcile.merge_detail(resolved), apps, entries, declared).collect()
    found = {(r["entity_id"], r["metric_id"]): tuple(r)[5:] for r in traced}
    assert len(found) == len(traced)
    assert found == {
        ("a", "points"): (4.0, "points", 2, ["primary", "spine"], ["spine"]),
        ("b", "points"): (1.0, "points", 2, ["primary", "spine"], ["spine"]),
        ("a", "per_match"): (2.0, "points / played", 2, ["primary", "spine"], ["primary", "spine"]),
        ("b", "per_match"): (0.5, "points / played", 2, ["primary", "spine"], ["primary", "spine"]),
        ("p", "minutes"): (270.0, "minutes", 3, ["fantasy", "shotmap"], []),
        ("p", "xg"): (1.5, "xg", 3, ["fantasy", "shotmap"], ["fantasy"]),
        ("p", "xg_per_90"): (0.5, "90 * xg / minutes", 4, ["fantasy", "shotmap"], ["fantasy", "shotmap"]),
    }
    assert lineage.trace_numbers(spark, reconcile.merge_detail(resolved), apps, [], {}).count() == 0

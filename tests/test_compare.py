"""Registry-driven metrics and comparisons on small made-up marts."""

from __future__ import annotations
from pitchline.operators import metrics
from pitchline.schemas import  METRIC_REGISTRY

# A made-up registry and club-season mart for the tests.
REGISTRY = [
    ("points", "Points", "club_season", "points", "constructed", "1992-93", ["spine"], "u/points", True, 0, "3 * won + drawn"),
    ("won", "Won", "club_season", "matches", "observed", "1992-93", ["spine", "primary"], "u/won", True, 0, "won"),
    ("ppm", "PPM", "club_season", "ratio", "constructed", "1992-93", ["primary"], "u/ppm", True, 2, "points / played"),
    ("lost", "Lost", "club_season", "matches", "observed", "1992-93", ["spine"], "u/lost", False, 0, "lost"),
    ("shots", "Shots", "club_season", "shots", "observed", "2000-01", ["primary"], "u/shots", True, 0, "shots"),
    ("bad", "Bad", "club_season", "shots", "observed", "2000/01", ["primary"], "u/bad", True, 0, "shots"),
    ("diff", "Diff", "club_season", "matches", "constructed", "1999/00", ["spine"], "u/d", True, 0, "won - lost"),
    ("drawn", "Drawn", "club_season", "matches", "observed", "1992-93", ["spine"], None, None, 0, "drawn"),
    ("mins", "Minutes", "person_season", "minutes", "observed", "2016-17", ["fantasy"], "u/m", None, 0, "minutes"),
]
MART = ("competition string, season int, club_id string, played bigint, won bigint, drawn bigint, "
        "lost bigint, points bigint, shots bigint")
ROWS = [
    ("L1", 1999, "a", 2, 1, 0, 1, 3, None),
    ("L1", 1999, "b", 2, 1, 0, 1, 3, 9),
    ("L1", 1999, "c", 0, 0, 0, 0, 0, None),
    ("L1", 2000, "a", 2, 2, 0, 0, 6, 10),
    ("L1", 2000, "b", 2, 0, 1, 1, 1, None),
]


def test_mask_by_tier(spark):
    registry = spark.createDataFrame(REGISTRY, METRIC_REGISTRY)
    mart = spark.createDataFrame(ROWS, MART)
    masked = metrics.mask_by_tier(mart, metrics.load_entries(registry), ["competition", "season", "club_id"])
    got = {(r.season, r.club_id): r.shots for r in masked.collect()}
    assert got[(1999, "b")] is None and got[(2000, "a")] == 10
    honesty = metrics.tier_honesty(mart, metrics.load_entries(registry), ["competition", "season", "club_id"])
    assert [tuple(r) for r in honesty.collect()] == [("L1", 1999, "b", "shots", 9)]

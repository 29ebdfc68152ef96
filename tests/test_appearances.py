"""The appearance table agrees with the season totals and is laid out for them."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pitchline.operators import players
from pitchline.plans import league
from pitchline.plans.build import LeagueBuild


def test_appearances(spark, sf0001):
    found = league.appearances(spark, sf0001)
    rows = found.collect()
    b = LeagueBuild(spark, sf0001)
    matches = {tuple(r) for r in b.merged.select("competition", "season", "home_club_id", "away_club_id").collect()}
    staged = players.stage_player_rows(b.t.player_match_rows.unionByName(b.t.moved_player_rows))
    feeds = defaultdict(dict)
    for r in players.resolve_players(staged, b.aliases).where("person_id is not null and club_id is not null").collect():
        feeds[r["person_id"], r["competition"], r["season"], r["club_id"], r["kickoff_at"]][r["row_source"]] = r
    assert Counter(tuple(r)[:5] for r in rows) == Counter(list(feeds))
    for row in rows:
        sources = feeds[tuple(row)[:5]]
        assert row["sources"] == sorted(sources)
        opponent = next((r["opponent_id"] for _, r in sorted(sources.items()) if r["opponent_id"]), None)
        home = next(iter(sources.values()))["was_home"]
        assert (row["home_club_id"], row["away_club_id"]) == ((row["club_id"], opponent) if home else (opponent, row["club_id"]))
        assert row["in_matches"] == ((row["competition"], row["season"], row["home_club_id"], row["away_club_id"]) in matches)
        assert row["minutes"] == sources.get("fantasy", sources.get("shotmap"))["minutes"]
    assert any(r["in_matches"] for r in rows)


def test_totals_of_stored_appearances_need_no_shuffle(spark, sf0001):
    stored = league.appearances(spark, sf0001)
    totals = stored.groupBy(*players.PERSON_SEASON_KEY).agg(F.sum("minutes"))
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()

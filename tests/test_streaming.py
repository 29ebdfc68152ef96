"""Streams resumed from their checkpoint equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.plans import ingest as ingest_jobs
from pitchline.plans.build import LeagueBuild
from pitchline.streaming import jobs
from pitchline.streaming.refresh import refresh


def split_into_files(spark, folder, name, schema, out, parts=3, order="loaded_at"):
    """Write the table as ``parts`` files in ``out`` ordered by ``order``."""
    df = spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"stage{i}")
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def move_in(src, dst_folder, name, i):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst_folder, f"{name}-{i}.parquet"))


def test_player_rows_stream_restart(spark, sf001, tmp_path):
    parts = split_into_files(spark, sf001, "player_match_rows", schemas.PLAYER_MATCH_ROWS, str(tmp_path))
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    move_in(parts[0], str(feed), "player_match_rows", 0)
    jobs.player_rows_stream_run(spark, str(feed), state).count()
    move_in(parts[1], str(feed), "player_match_rows", 1)
    move_in(parts[2], str(feed), "player_match_rows", 2)
    got = jobs.player_rows_stream_run(spark, str(feed), state, max_files_per_trigger=1)
    want = LeagueBuild(spark, sf001).staged_players.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_club_season_stream_restart(spark, sf001, tmp_path):
    parts = split_into_files(spark, sf001, "season_results", schemas.SEASON_RESULTS, str(tmp_path))
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    aliases = spark.read.schema(schemas.NAME_ALIASES).parquet(os.path.join(sf001, "name_aliases.parquet"))
    move_in(parts[0], str(feed), "season_results", 0)
    jobs.club_season_stream_run(spark, str(feed), aliases, state)[0].count()
    for i in (1, 2):
        move_in(parts[i], str(feed), "season_results", i)
    got, unresolved = jobs.club_season_stream_run(spark, str(feed), aliases, state)
    # batch reference: latest primary row per resolved match key, standings by the same rules
    b = LeagueBuild(spark, sf001)
    prim = b.resolved.filter((F.col("source") == "primary") & F.col("home_club_id").isNotNull()
                             & F.col("away_club_id").isNotNull())
    latest = prim.groupBy("competition", "season", "home_club_id", "away_club_id").agg(
        F.max(F.struct("loaded_at", "home_goals", "away_goals")).alias("v")).select(
        "competition", "season", "home_club_id", "away_club_id", "v.home_goals", "v.away_goals")
    want = jobs.standings(latest)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert unresolved.count() >= 0


def test_refresh_stream_equals_replay(spark, sf001, tmp_path):
    parts = split_into_files(spark, sf001, "feed_landing", schemas.FEED_LANDING, str(tmp_path),
                             order="received_at")
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    move_in(parts[0], str(feed), "feed_landing", 0)
    refresh(spark, str(feed), state).count()
    move_in(parts[1], str(feed), "feed_landing", 1)
    move_in(parts[2], str(feed), "feed_landing", 2)
    got = refresh(spark, str(feed), state, max_files_per_trigger=1)
    again = refresh(spark, str(feed), state)  # idle: nothing new
    want = ingest_jobs.replay_captures(spark, sf001).select("source", "partition_key", "run_date", "content_sha256")
    g = got.select("source", "partition_key", "run_date", "content_sha256")
    assert g.count() == want.count() == again.count()
    assert g.exceptAll(want).count() == 0


@pytest.mark.parametrize("stops", [False, True])
def test_refresh_stream_takes_files_in_any_order(spark, sf0001, tmp_path, stops):
    parts = split_into_files(spark, sf0001, "feed_landing", schemas.FEED_LANDING, str(tmp_path), parts=5, order="received_at")
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    for number, part in enumerate((3, 0, 4, 2, 1)):
        move_in(parts[part], str(feed), "feed_landing", number)
        if stops:  # one file in each run, dates complete at the end only
            assert refresh(spark, str(feed), state, complete=False).isEmpty()
    got = refresh(spark, str(feed), state, max_files_per_trigger=1)
    want = ingest_jobs.replay_captures(spark, sf0001)
    columns = ["source", "partition_key", "run_date", "received_at", "content_sha256"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    assert got.where("sha2(body, 256) = content_sha256").count() == got.count()
    assert not os.path.exists(f"{state}/late")


def test_refresh_stream_reports_late_rows(spark, tmp_path):
    # Made-up landing rows: the second file brings an observation older
    # than the partition's last capture.
    import datetime as dt
    d1, d2 = dt.date(2025, 8, 11), dt.date(2025, 8, 4)
    first = [("spine", "X/results.csv", d1, 200, "e1", b"A", dt.datetime(2025, 8, 11, 5))]
    late = [("spine", "X/results.csv", d2, 200, "e0", b"Z", dt.datetime(2025, 8, 12, 5)),
            ("spine", "X/results.csv", dt.date(2025, 8, 18), 200, "e2", b"B", dt.datetime(2025, 8, 18, 5))]
    feed = tmp_path / "feed"
    state = str(tmp_path / "state")
    spark.createDataFrame(first, schemas.FEED_LANDING).coalesce(1).write.parquet(str(feed / "a"))
    move_in(str(feed / "a"), str(feed), "feed_landing", 0)
    refresh(spark, str(feed), state).count()
    spark.createDataFrame(late, schemas.FEED_LANDING).coalesce(1).write.parquet(str(feed / "b"))
    move_in(str(feed / "b"), str(feed), "feed_landing", 1)
    snaps = refresh(spark, str(feed), state)
    assert sorted(r.run_date for r in snaps.collect()) == [d1, dt.date(2025, 8, 18)]
    reported = spark.read.parquet(f"{state}/late").collect()
    assert [r.run_date for r in reported] == [d2]


def test_shot_xg_stream_restart(spark, sf001, tmp_path):
    parts = split_into_files(spark, sf001, "shot_rows", schemas.SHOT_ROWS, str(tmp_path))
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    aliases = spark.read.schema(schemas.NAME_ALIASES).parquet(os.path.join(sf001, "name_aliases.parquet"))
    move_in(parts[0], str(feed), "shot_rows", 0)
    jobs.shot_xg_stream_run(spark, str(feed), aliases, state).count()
    move_in(parts[1], str(feed), "shot_rows", 1)
    move_in(parts[2], str(feed), "shot_rows", 2)
    got = jobs.shot_xg_stream_run(spark, str(feed), aliases, state, max_files_per_trigger=1)
    want = LeagueBuild(spark, sf001).xg
    g = sorted(tuple(r) for r in got.collect())
    w = sorted(tuple(r) for r in want.select(*got.columns).collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:4] == b[:4]
        assert all((x is None and y is None) or abs(x - y) < 1e-9 for x, y in zip(a[4:], b[4:]))

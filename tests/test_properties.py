"""Properties of the marts and summaries over the test tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from pitchline.operators import approx, textrules
from pitchline.plans import ingest as ingest_jobs
from pitchline.plans import league, publish, quality, repos
from pitchline.plans.build import LeagueBuild
from pitchline.schemas import PLAYER_MATCH_ROWS, REPO_FILES
from tests.test_textrules import python_findings


def test_goals_for_equal_goals_against(spark, sf001):
    cs = league.club_season(spark, sf001)
    per = cs.groupBy("competition", "season").agg(
        F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"),
        F.count_if(F.col("goals_for").isNull()).alias("gaps"))
    for r in per.filter("gaps = 0").collect():
        assert r.gf == r.ga, r


def test_results_survive_repartitioning(spark, sf001):
    b = LeagueBuild(spark, sf001)
    shuffled = LeagueBuild(spark, sf001)
    shuffled.__dict__["staged"] = b.staged.repartition(7, "home_raw")
    a = b.club_season
    c = shuffled.club_season
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_distinct_players_within_bound(spark, sf001):
    rows = spark.read.schema(PLAYER_MATCH_ROWS).parquet(os.path.join(sf001, "player_match_rows.parquet"))
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows.groupBy("competition", "season", "row_source").agg(
        F.count_distinct("player_ref"), F.count(F.lit(1))).collect()}
    for r in approx.approx_distinct_players(rows).collect():
        n, total = exact[(r.competition, r.season, r.row_source)]
        assert r.rows == total
        assert abs(r.players - n) <= max(0.05 * n, 1)


def test_shot_deciles_within_rank_bound(spark, sf001):
    shots = LeagueBuild(spark, sf001).staged_shots.filter(F.col("xg").isNotNull())
    values = {}
    for r in shots.select("situation", "season", "xg").collect():
        values.setdefault((r.situation, r.season), []).append(r.xg)
    for r in approx.approx_shot_xg_quantiles(shots).collect():
        xs = sorted(values[(r.situation, r.season)])
        n = len(xs)
        assert r.shots == n
        exact = math.ceil(r.decile / 10 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.xg_at]
        assert any(abs(k - exact) <= 0.01 * n for k in ranks), (r, exact)


def test_state_is_latest_capture(spark, sf001):
    caps = ingest_jobs.replay_captures(spark, sf001).collect()
    last = {}
    for c in caps:
        k = (c.source, c.partition_key)
        if k not in last or c.run_date > last[k].run_date:
            last[k] = c
    state = {(r.source, r.partition_key): r for r in ingest_jobs.advance_state(spark, sf001).collect()}
    assert set(state) == set(last)
    for k, r in state.items():
        assert (r.content_sha256, r.last_capture_date) == (last[k].content_sha256, last[k].run_date)
        assert r.snapshot.endswith(f"run_date={r.last_capture_date}/{r.partition_key}")
        assert r.source_last_changed == max(c.run_date for kk, c in last.items() if kk[0] == r.source)


def test_house_style_counts(spark, sf001):
    files = spark.read.schema(REPO_FILES).parquet(os.path.join(sf001, "repo_files.parquet"))
    findings = python_findings([r.asDict() for r in files.collect()])
    got = {r.repo: r for r in repos.house_style_scan(spark, sf001).collect()}
    for repo, r in got.items():
        dash = sum(1 for f in findings if f[0] == repo and f[3] == "dash")
        banned = sum(1 for f in findings if f[0] == repo and f[3] == "banned_word")
        assert (r.dash_findings, r.banned_findings, r.findings, r.clean) == (dash, banned, dash + banned, dash + banned == 0)
    assert set(got) == {r.repo for r in files.select("repo").distinct().collect()}
    assert textrules.BANNED_WORDS[0] == "delve"


def test_panels_hold_every_metric_value(spark, sf001):
    values = league.metric_values(spark, sf001)
    panels = league.entity_panels(spark, sf001)
    total = panels.select(F.sum(F.size("panel"))).first()[0]
    assert total == values.count()
    sample = panels.first()
    assert [tuple(p)[:3] for p in sample.panel] == sorted(tuple(p)[:3] for p in sample.panel)


def test_gate_report_adds_up(spark, sf001):
    report = {r.gate: r for r in quality.gate_report(spark, sf001).collect()}
    assert report["source_agreement"].violations == quality.check_source_agreement(spark, sf001).count()
    assert report["all"].violations == sum(r.violations for g, r in report.items() if g != "all")
    failing = any(r.verdict == "fail" for g, r in report.items() if g != "all")
    assert report["all"].verdict == ("fail" if failing else "pass")


def test_failed_gate_writes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    summary = publish.publish_marts(spark, sf001, target=target)
    assert summary.count() > 0
    assert not os.path.exists(target)


def test_published_mart_reads_back(spark, sf001, tmp_path):
    mart = league.club_season(spark, sf001)
    path = str(tmp_path / "club_season")
    publish.write_mart(mart, path)
    back = spark.read.parquet(path).select(*mart.columns)
    assert back.exceptAll(mart).count() == 0 and mart.exceptAll(back).count() == 0
    assert sorted(os.listdir(path))[0].startswith("competition=") or "_SUCCESS" in os.listdir(path)


def test_drift_sides(spark, sf001):
    drift = publish.publish_drift(spark, sf001)
    sides = {r.side for r in drift.collect()}
    assert sides <= {"fresh_only", "published_only"}

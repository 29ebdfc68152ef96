"""Publications hold the latest build, and only seasons that differ are written again."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchline.operators import publication
from pitchline.plans import publish
from pitchline.plans.build import LeagueBuild

SCHEMA = "competition string, season int, club_id string, points int, xg double"


@pytest.fixture
def mart(spark):
    """A made-up mart: many seasons, one row repeated, some values missing."""
    rows = [(c, s, f"club{i}", None if i == 3 else i, i / 7) for c in ("AAA1", "BBB1", None) for s in range(2000, 2010) for i in range(4)]
    return spark.createDataFrame([*rows, ("AAA1", 2001, "club1", 1, 1 / 7)], SCHEMA)


def files_of(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder, "data").rglob("*.parquet")}


def actions(report):
    return {(r["competition"], r["season"]): r for r in report.where("action != 'unchanged'").collect()}


def test_only_the_season_that_differs_is_rewritten(spark, mart, tmp_path):
    folder = str(tmp_path)
    first = publication.bring_up_to_date({"mart": mart}, folder)
    assert {r["action"] for r in first.collect()} == {"added"}
    before = files_of(folder)
    repeated = mart.union(mart.where("competition = 'BBB1' and season = 2004 and club_id = 'club3'"))
    found = actions(publication.bring_up_to_date({"mart": repeated}, folder))
    assert list(found) == [("BBB1", 2004)]
    row = found["BBB1", 2004]
    assert (row["action"], row["rows_published"], row["rows_fresh"], row["rows_added"], row["rows_removed"]) == ("replaced", 4, 5, 1, 0)
    after = files_of(folder)
    assert before.items() <= after.items()
    assert all("competition=BBB1/season=2004" in path for path in after.keys() - before.keys())
    now = publication.read_published(spark, folder, "mart", mart.schema)
    assert sorted(map(str, now.collect())) == sorted(map(str, repeated.collect()))
    assert not actions(publication.bring_up_to_date({"mart": repeated.repartition(3)}, folder))


def test_changed_added_and_removed_seasons(spark, mart, tmp_path):
    folder = str(tmp_path)
    publication.bring_up_to_date({"mart": mart}, folder)
    changed = mart.where("season != 2000 or competition is not null").withColumn(
        "points", F.when((F.col("season") == 2009) & (F.col("club_id") == "club2"), 99).otherwise(F.col("points")))
    changed = changed.union(spark.createDataFrame([("CCC1", 2010, "x", 1, None)], SCHEMA))
    found = {k: (r["action"], r["rows_added"], r["rows_removed"]) for k, r in
             actions(publication.bring_up_to_date({"mart": changed}, folder)).items()}
    assert found == {(None, 2000): ("removed", 0, 4), ("CCC1", 2010): ("added", 1, 0),
                     **{(c, 2009): ("replaced", 1, 1) for c in ("AAA1", "BBB1", None)}}
    now = publication.read_published(spark, folder, "mart", mart.schema)
    assert sorted(map(str, now.collect())) == sorted(map(str, changed.collect()))
    publication.bring_up_to_date({"mart": mart.limit(0)}, folder)
    assert publication.read_published(spark, folder, "mart", mart.schema).isEmpty()


def test_other_columns_stop_before_anything_is_written(mart, tmp_path):
    folder = str(tmp_path)
    publication.bring_up_to_date({"mart": mart}, folder)
    before = files_of(folder)
    with pytest.raises(publication.SchemaDrift, match="points bigint"):
        publication.bring_up_to_date({"mart": mart.withColumn("points", F.col("points").cast("bigint"))}, folder)
    assert files_of(folder) == before and len(os.listdir(f"{folder}/manifest")) == 1


def test_republished_marts_equal_a_comparison_of_both_builds(spark, sf0001):
    import datetime as dt
    found = {tuple(r)[:3]: tuple(r)[3:] for r in publish.republish_changes(spark, sf0001).collect()}
    old = publish.marts_to_publish(LeagueBuild(spark, sf0001, loaded_until=dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))
    new = publish.marts_to_publish(LeagueBuild(spark, sf0001))
    wanted = {}
    for mart in new:
        sides = [[tuple(r) for r in side[mart].select("competition", "season", *sorted(set(new[mart].columns) - {"competition", "season"})).collect()]
                 for side in (old, new)]
        for key in {r[:2] for side in sides for r in side}:
            before, after = ([r for r in side if r[:2] == key] for side in sides)
            removed, added = len(set(before) - set(after)), len(set(after) - set(before))
            action = "added" if not before else "removed" if not after else "replaced" if added or removed else "unchanged"
            wanted[mart, *key] = (action, len(before), len(after), added, removed)
    assert found == wanted and "replaced" in {v[0] for v in found.values()}

"""Odd deliveries: repeated landings, absent teams, tied rows, renamed clubs, replayed batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitchline import schemas
from pitchline.functions.dedupe import latest_by
from pitchline.operators import proposals
from pitchline.operators.players import xg_rollup_players
from pitchline.streaming import jobs
from pitchline.streaming.refresh import refresh, snapshots

DAY = dt.date(2025, 9, 1)
AT = dt.datetime(2025, 9, 1, 6)


def test_ties_that_differ_only_in_where_null_stands(spark):
    rows = spark.createDataFrame([(1, 1, 0.1, None), (1, 1, None, 0.1)], "k int, o int, a double, b double")
    with pytest.raises(Exception, match="tied deliveries differ"):
        latest_by(rows, ["k"], ["o"], "rows").collect()


def test_a_renamed_club_is_proposed(spark):
    unresolved = spark.createDataFrame([("spine", "club", "Olympic Harwick"), ("ratings", "club", "Nowhere")],
                                       "source string, entity_type string, raw_name string")
    clubs = spark.createDataFrame([("spine", "Olympic Harwick", "L1", 2000, None), ("spine", "Harwick Olympic", "L1", 2000, "harwick"),
                                   ("spine", "Tam", "L1", 2000, "tam")],
                                  "source string, raw_name string, competition string, season int, club_id string")
    people = spark.createDataFrame([], "source string, raw_name string, club_id string, season int, person_id string")
    registry = spark.createDataFrame([("harwick", "club", "AFC Harwick"), ("tam", "club", "Tam")],
                                     "entity_id string, entity_type string, name string")
    found = proposals.propose_aliases(unresolved, clubs, people, registry).collect()
    assert {(r["raw_name"], r["canonical_id"], r["status"]) for r in found} == {
        ("Olympic Harwick", "harwick", "proposed"), ("Nowhere", None, "unmatched")}


def test_player_shot_totals(spark):
    aliases = spark.createDataFrame([("shotmap", "person", "Ann", "ann", "approved"), ("shotmap", "person", "Bo", "bo", "approved")],
                                    "source string, entity_type string, raw_name string, canonical_id string, status string")
    shots = spark.createDataFrame(
        [("L", 2020, "Ann", "penalty", 0.5, "goal"), ("L", 2020, "Ann", "corner", 0.25, "saved"), ("L", 2020, "Ann", None, 0.125, "saved"), ("L", 2020, "Bo", "penalty", None, "goal"),
         ("L", 2020, None, "corner", 0.1, "goal"), ("L", 2020, "ann", "corner", 0.1, "goal")],
        "competition string, season int, player_name string, situation string, xg double, outcome string")
    assert sorted(tuple(r) for r in xg_rollup_players(shots, aliases).collect()) == [
        ("L", 2020, "ann", 3, 1, 0.875, 0.375), ("L", 2020, "bo", 1, 1, None, 0.0)]


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    shots = spark.read.schema(schemas.SHOT_ROWS).parquet(f"{sf0001}/shot_rows.parquet")
    shots.repartition(2).write.parquet(str(tmp_path / "shot_rows.parquet"))
    aliases = spark.read.schema(schemas.NAME_ALIASES).parquet(f"{sf0001}/name_aliases.parquet")
    single = jobs.shot_xg_stream_run(spark, sf0001, aliases, str(tmp_path / "a")).count()
    assert single == jobs.shot_xg_stream_run(spark, str(tmp_path), aliases, str(tmp_path / "b")).count() > 0


def test_a_replayed_batch_adds_no_snapshot_and_no_late_row(spark, sf0001, tmp_path):
    before = refresh(spark, sf0001, str(tmp_path)).collect()
    # As if the run had stopped after writing its last batches, before noting that they were done.
    commits = sorted((p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    refresh(spark, sf0001, str(tmp_path))
    assert sorted(map(str, snapshots(spark, str(tmp_path)).collect())) == sorted(map(str, before))
    assert len(before) > 0 and not (tmp_path / "late").exists()

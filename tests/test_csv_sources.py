"""Raw CSV results files read back into the typed tables (exact round trip)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.sources import csv_files
from pitchline.sources.results import season_from_file

ERA_1995 = ["home_ht_goals", "away_ht_goals"]
ERA_2000 = ["referee", "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target",
            "home_fouls", "away_fouls", "home_corners", "away_corners", "home_cards", "away_cards"]
BASE = ["match_date", "home_team", "away_team", "home_goals", "away_goals", "result_code"]


def write_season_files(spark, folder, out):
    """Split the season results into one CSV per source file with its era's columns."""
    rows = spark.read.schema(schemas.SEASON_RESULTS).parquet(os.path.join(folder, "season_results.parquet"))
    rows = rows.withColumn("_season", season_from_file(F.col("source_file")))
    eras = [(None, 1994, BASE), (1995, 1999, BASE + ERA_1995), (2000, None, BASE + ERA_1995 + ERA_2000)]
    for lo, hi, cols in eras:
        part = rows
        if lo is not None:
            part = part.filter(F.col("_season") >= lo)
        if hi is not None:
            part = part.filter(F.col("_season") <= hi)
        for (name,) in part.select("source_file").distinct().collect():
            (part.filter(F.col("source_file") == name).select(*cols, "loaded_at").coalesce(1).write
             .option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(out, "tmp", name)))
            src = os.path.join(out, "tmp", name)
            part_file = [f for f in os.listdir(src) if f.endswith(".csv")][0]
            os.link(os.path.join(src, part_file), os.path.join(out, "files", name))


def test_season_files_round_trip(spark, sf0001, tmp_path):
    os.makedirs(tmp_path / "files")
    write_season_files(spark, sf0001, str(tmp_path))
    got = csv_files.read_season_files_csv(spark, str(tmp_path / "files"))
    want = spark.read.schema(schemas.SEASON_RESULTS).parquet(os.path.join(sf0001, "season_results.parquet"))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_results_history_round_trip(spark, sf0001, tmp_path):
    want = spark.read.schema(schemas.RESULTS_HISTORY).parquet(os.path.join(sf0001, "results_history.parquet"))
    path = str(tmp_path / "results")
    (want.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("compression", "gzip").csv(path))
    got = csv_files.read_results_history_csv(spark, path, partitions=4)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

"""Revised values of shared comparisons, against a full build of the rows loaded by each request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchline.operators import revisions


def values(build, grain, entities):
    rows = build.metric_values.where((F.col("grain") == grain) & F.col("entity_id").isin(entities))
    return {(r["entity_id"], r["season"], r["metric_id"], r["competition"]): r["value"] for r in rows.collect()}


def test_a_row_counts_from_its_delivery_until_the_next(spark):
    columns = "row_source string, fixture_id int, player_ref int, person_id string, season int, minutes int, day int"
    # One row delivered twice, first for another person; a repeat; a row without a delivery time.
    rows = spark.createDataFrame([
        ("fantasy", 1, 1, "p", 2025, 10, 1), ("fantasy", 1, 1, "p", 2025, 10, 1), ("fantasy", 1, 1, "q", 2025, 90, 5),
        ("fantasy", 2, 1, "r", 2025, 50, None), ("fantasy", 3, 1, "s", 2025, 20, 1)], columns)
    dated = rows.withColumn("loaded_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
    days = [(day, person, 2025) for day in (0, 1, 4, 5) for person in "pqrs"]
    cells = spark.createDataFrame(days, "day int, entity_id string, season int").select(
        F.timestamp_seconds(F.col("day") * 86400).alias("as_of"), "entity_id", "season")
    changed, known = revisions.rows_as_of(
        revisions.delivered_player_rows(dated).withColumn("entity_id", F.col("person_id")), cells)

    def listed(frame, *more):
        return sorted(tuple(r) for r in frame.select((F.unix_seconds("as_of") / 86400).cast("int"), "entity_id", *more).collect())

    assert listed(known, "minutes") == [(1, "p", 10), (4, "p", 10)]
    assert listed(changed) == [(0, "p"), (0, "q"), (0, "r"), (0, "s"), (1, "p"), (1, "q"), (1, "r"), (4, "p"), (4, "q"), (4, "r"), (5, "r")]

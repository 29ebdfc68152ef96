"""Ranks made range by range equal those of one sorted window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchline.functions.ranking import rank_descending


def test_ranks_equal_a_window_when_one_group_holds_nearly_all_rows(spark):
    # Group 1 has 5 % of the rows; a third of all values are equal, others tie now and then.
    spread = F.when(F.col("id") % 3 == 0, 0.25).otherwise((F.xxhash64("id") % 4000) / 1000.0)
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 20 == 7, 1).otherwise(2).alias("season"), spread.alias("delta"))
    rows = rows.union(spark.createDataFrame([(-1, 3, -0.0), (-2, 3, 0.0), (-3, 3, -5.0)], rows.schema))
    wanted = rows.withColumn("wanted", F.rank().over(Window.partitionBy("season").orderBy(F.desc("delta"))))
    found = rank_descending(wanted, "season", "delta")
    assert found.count() == rows.count() and found.where("rank <=> wanted").count() == rows.count()
    assert [r["rank"] for r in found.where("season = 3").orderBy(F.desc("id")).collect()] == [1, 1, 3]


def test_no_rows_have_no_ranks(spark):
    assert rank_descending(spark.createDataFrame([], "season int, delta double"), "season", "delta").isEmpty()

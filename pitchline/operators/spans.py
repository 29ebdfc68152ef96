"""How many players and clubs a feed covered, for any span of delivery months.

Every feed and month has one summary: its row count and mergeable HyperLogLog
sketches of its players and clubs. A player of several months counts once in a span,
which sums of monthly numbers could not tell. Summaries are stored by month and
never change; deliveries are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8 %. Small numbers are exact.
PRECISION = 14
SUMMARY = "row_source string, rows bigint, players binary, clubs binary, month date"


def month_summaries(deliveries: DataFrame) -> DataFrame:
    """One summary per feed and month in which it delivered rows."""
    month = F.trunc(F.to_date("loaded_at"), "month").alias("month")
    return deliveries.groupBy("row_source", month).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("player_ref", PRECISION).alias("players"),
        F.hll_sketch_agg("club_name", PRECISION).alias("clubs"))


def store_new_months(deliveries: DataFrame, table: str) -> DataFrame:
    """Add the summaries of months after the last one in ``table`` and return all stored summaries.

    To be run with the deliveries of whole months: a stored month is final.
    """
    spark = deliveries.sparkSession

    def stored() -> DataFrame:
        return spark.read.schema(SUMMARY).parquet(table)

    month = F.trunc(F.to_date("loaded_at"), "month")
    try:
        last = stored().agg(F.max("month")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        last = None
    new = deliveries if last is None else deliveries.where(month > F.lit(last))
    month_summaries(new).repartition("month").write.mode("append").partitionBy("month").parquet(table)
    return stored()


def delivery_spans(summaries: DataFrame) -> DataFrame:
    """``rows``, ``players`` and ``clubs`` for every feed and pair of months in which it delivered."""
    starts = summaries.select("row_source", F.col("month").alias("from_month"))
    spans = starts.join(summaries, "row_source").where("from_month <= month")
    # Each span is the one before it and one more month.
    so_far = Window.partitionBy("row_source", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def distinct(sketch: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch).over(so_far)).alias(sketch)

    return spans.select("row_source", "from_month", F.col("month").alias("to_month"), F.sum("rows").over(so_far).alias("rows"),
                        distinct("players"), distinct("clubs"))

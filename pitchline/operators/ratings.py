"""Club strength series and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.reconcile import alias_lookup, attach_id


def resolve_ratings(combined: DataFrame, aliases: DataFrame) -> DataFrame:
    """Combined ratings with club ids from approved ratings aliases; unresolved rows dropped."""
    r = combined.withColumn("_src", F.lit("ratings"))
    r = attach_id(r, alias_lookup(aliases), "club", "club_name", "club_id", "_src")
    return r.filter(F.col("club_id").isNotNull()).select("club_id", "rating_date", "rating")


def match_probes(merged: DataFrame, since: int = 2005) -> DataFrame:
    """Distinct (club_id, probe_date) of both clubs of merged matches from ``since``."""
    m = merged.filter((F.col("season") >= since) & F.col("match_date").isNotNull())
    return m.select(F.explode(F.array("home_club_id", "away_club_id")).alias("club_id"),
                    F.col("match_date").alias("probe_date")).distinct()


def ratings_as_of(ratings: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe's latest rating on or before its date (the largest on a tie).

    As-of join without a range join, in two levels so that no club's whole
    history has to sit in one task:

    1. within each (club, year), ratings and probes are unioned and ordered
       by date (a rating ahead of a probe on the same date), and a running
       ``last(..., ignorenulls)`` carries the latest rating forward;
    2. a probe with no earlier rating in its year takes the last rating of
       the club's most recent earlier year, found from a small per-year
       table (one row per club and year).
    """
    daily = ratings.groupBy("club_id", "rating_date").agg(F.max("rating").alias("rating"))
    rating_type = "struct<rating_date:date,rating:double>"
    events = daily.select(
        "club_id", F.col("rating_date").alias("d"), F.lit(0).alias("k"),
        F.struct("rating_date", "rating").alias("r"),
    ).unionByName(probes.select(
        "club_id", F.col("probe_date").alias("d"), F.lit(1).alias("k"),
        F.lit(None).cast(rating_type).alias("r"),
    )).withColumn("year", F.year("d"))
    w = Window.partitionBy("club_id", "year").orderBy("d", "k").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.withColumn("cur", F.last("r", ignorenulls=True).over(w))
    yearly = daily.groupBy("club_id", F.year("rating_date").alias("year")).agg(
        F.max_by(F.struct("rating_date", "rating"), "rating_date").alias("last_of_year"))
    # One row per club and year with ratings or probes; each year looks back
    # to the last rating of the club's earlier years.
    probe_years = carried.filter((F.col("k") == 1) & F.col("cur").isNull()).select(
        "club_id", "year", F.lit(None).cast(rating_type).alias("last_of_year"))
    years = yearly.unionByName(probe_years)
    wy = Window.partitionBy("club_id").orderBy("year", F.col("last_of_year").isNull().desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = years.select("club_id", "year", F.last("last_of_year", ignorenulls=True).over(wy).alias("prior")) \
        .groupBy("club_id", "year").agg(F.max_by("prior", F.col("prior.rating_date")).alias("prior"))
    out = carried.filter(F.col("k") == 1).join(prior, ["club_id", "year"], "left")
    cur = F.coalesce(F.col("cur"), F.col("prior"))
    return out.select(
        "club_id", F.col("d").alias("probe_date"), cur["rating_date"].alias("rating_date"),
        cur["rating"].alias("rating"))

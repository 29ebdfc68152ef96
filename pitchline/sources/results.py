"""Typed scans of the two results feeds.

* The historical results file (the spine) is one row per filed match;
  a competition is its country followed by the tier number.
* The per-season results files (the primary source) grow columns by era;
  their season comes from the file name and their dates are written
  ``dd/mm/yy`` in early seasons and ``dd/mm/yyyy`` later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ("shots", "shots_on_target", "fouls", "corners", "cards")
ERA_COLUMNS = (
    ["home_ht_goals", "away_ht_goals", "referee"]
    + [f"{side}_{stat}" for stat in STAT_COLUMNS for side in ("home", "away")]
)


def scan_results_history(results: DataFrame, tiers: Iterable[int] | None = None,
                         seasons: tuple[int, int] | None = None) -> DataFrame:
    """One row per distinct filed match in the selected tiers and seasons.

    ``ft_ok`` says whether the written full-time score agrees with the two
    goal columns (NULL when any of them is NULL). Scores stay NULL.
    """
    df = results
    if tiers is not None:
        df = df.filter(F.col("tier").isin(list(tiers)))
    if seasons is not None:
        df = df.filter(F.col("season").between(seasons[0], seasons[1]))
    df = df.distinct()
    return df.select(
        F.concat(F.col("country"), F.col("tier").cast("string")).alias("competition"),
        "match_date", "season", "home", "visitor", "hgoal", "vgoal", "division", "tier",
        (F.col("ft") == F.concat_ws("-", F.col("hgoal").cast("string"), F.col("vgoal").cast("string")))
        .alias("ft_ok"),
    ).withColumn(
        "ft_ok",
        F.when(F.col("hgoal").isNull() | F.col("vgoal").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("ft_ok")),
    )


def season_from_file(source_file) -> "F.Column":
    """Season start year from the four-digit code before '.csv' ('9394' is 1993)."""
    yy = F.regexp_extract(source_file, r"([0-9]{2})[0-9]{2}\.csv$", 1)
    yy = F.when(yy != "", yy.cast("int"))
    return F.when(yy >= 50, yy + 1900).otherwise(yy + 2000)


def parse_feed_date(written, season) -> "F.Column":
    """A ``dd/mm/yyyy`` or ``dd/mm/yy`` date; for two-digit years the century
    comes from the season (months 7 to 12 fall in the start year)."""
    parts = F.split(written, "/")
    day, month, year = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    month_n = month.cast("int")
    full_year = (
        F.when(F.length(year) == 4, year.cast("int"))
        .when(F.length(year) == 2, F.when(month_n >= 7, season).otherwise(season + 1))
    )
    shaped = written.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$")
    text = F.concat_ws("-", full_year.cast("string"), month, day)
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def scan_season_files(season_results: DataFrame) -> DataFrame:
    """The per-season files as one typed table; repeats are kept.

    A date that does not parse stops the job with the offending value.
    """
    season = season_from_file(F.col("source_file"))
    parsed = parse_feed_date(F.col("match_date"), season)
    # A filter is always evaluated, so the check holds for jobs that do not read the date.
    readable = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(
            F.lit("scan_season_files: unparseable match_date '"),
            F.coalesce(F.col("match_date"), F.lit("NULL")), F.lit("' in "),
            F.coalesce(F.col("source_file"), F.lit("NULL")),
        )),
    ).otherwise(F.lit(True)).cast("boolean")
    return season_results.filter(readable).select(
        "source_file", "competition", season.alias("season"), parsed.alias("match_date"),
        "home_team", "away_team", "home_goals", "away_goals", *ERA_COLUMNS, "loaded_at",
    )

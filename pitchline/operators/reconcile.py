"""Name reconciliation: feed spellings to canonical ids, and match merging.

Every lookup is an exact equi-join against approved aliases: no trimming,
no case folding and no fuzzy matching, so the same input always gives the
same ids. A raw name approved for two different ids is ambiguous and
stays unresolved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.results import ERA_COLUMNS, STAT_COLUMNS

MATCH_KEY = ["competition", "season", "home_club_id", "away_club_id"]
FIRST_PRIMARY_SEASON = 1993


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Approved aliases per (source, entity_type, raw_name).

    ``canonical_id`` is set only when exactly one distinct id is approved;
    ``ambiguous`` marks names approved for two or more ids.
    """
    g = (
        aliases.filter((F.col("status") == "approved") & F.col("canonical_id").isNotNull())
        .groupBy("source", "entity_type", "raw_name")
        .agg(F.min("canonical_id").alias("_lo"), F.max("canonical_id").alias("_hi"))
    )
    return g.select(
        "source", "entity_type", "raw_name",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("canonical_id"),
        (F.col("_lo") != F.col("_hi")).alias("ambiguous"),
    )


def attach_id(rows: DataFrame, lookup: DataFrame, entity_type: str, name_col: str,
              id_col: str, source_col: str = "source") -> DataFrame:
    """Left-join one name column of ``rows`` to its canonical id.

    Clubs are few, so their names go to every task and ``rows`` stay where they are.
    """
    lk = lookup.filter(F.col("entity_type") == entity_type).select(
        F.col("source").alias("_lk_source"), F.col("raw_name").alias("_lk_name"),
        F.col("canonical_id").alias(id_col),
    )
    if entity_type == "club":
        lk = F.broadcast(lk)
    joined = rows.join(
        lk, (F.col(source_col) == F.col("_lk_source")) & (F.col(name_col) == F.col("_lk_name")), "left"
    )
    return joined.drop("_lk_source", "_lk_name")


def stage_results(spine: DataFrame, primary: DataFrame) -> DataFrame:
    """Both results feeds in one layout, tagged with their source.

    ``spine`` is the output of ``scan_results_history``; ``primary`` that
    of ``scan_season_files``. Primary era columns are kept for the marts.
    """
    s = spine.select(
        F.lit("spine").alias("source"), "competition", "season", "match_date",
        F.col("home").alias("home_raw"), F.col("visitor").alias("away_raw"),
        F.col("hgoal").alias("home_goals"), F.col("vgoal").alias("away_goals"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        *[F.lit(None).cast("string" if c == "referee" else "int").alias(c) for c in ERA_COLUMNS],
    )
    p = primary.select(
        F.lit("primary").alias("source"), "competition", "season", "match_date",
        F.col("home_team").alias("home_raw"), F.col("away_team").alias("away_raw"),
        "home_goals", "away_goals", "loaded_at", *ERA_COLUMNS,
    )
    return s.unionByName(p)


RESOLVED_COLUMNS = [
    "source", "competition", "season", "match_date", "home_raw", "away_raw",
    "home_club_id", "away_club_id", "home_goals", "away_goals", "loaded_at",
]


def resolve_staged(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Staged results rows with home and away club ids (NULL when unresolved)."""
    lookup = alias_lookup(aliases)
    out = attach_id(staged, lookup, "club", "home_raw", "home_club_id")
    out = attach_id(out, lookup, "club", "away_raw", "away_club_id")
    return out


def resolve_names(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per results row of both feeds with its resolved club ids."""
    return resolve_staged(staged, aliases).select(*RESOLVED_COLUMNS)


def primary_payload() -> F.Column:
    """A per-season row's values, ordered so that the greatest is the one to keep."""
    return F.struct(
        F.col("loaded_at"), F.col("home_goals"), F.col("away_goals"), F.col("match_date"),
        *[F.col(c) for c in ERA_COLUMNS],
    )


def merge_detail(resolved: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per match key with the chosen row of each feed.

    One group-by on the match key keeps, per feed, its single row:
    the spine's repeats are equal; for the primary feed the latest
    ``loaded_at`` wins, then the greatest home and away goals (NULL
    lowest). ``spine`` and ``primary`` are those rows as structs (NULL
    when the feed lacks the match). Rows merge only within equal values
    of the columns named in ``within``, which are kept.
    """
    both = resolved.filter(F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull())
    is_spine = F.col("source") == "spine"
    is_primary = F.col("source") == "primary"
    spine_row = F.struct(F.col("home_goals"), F.col("away_goals"), F.col("match_date"))
    g = both.groupBy(*within, *MATCH_KEY).agg(
        F.max(F.when(is_spine, spine_row)).alias("spine"),
        F.max(F.when(is_primary, primary_payload())).alias("primary"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    primary_wins = F.col("primary").isNotNull() & (F.col("season") >= FIRST_PRIMARY_SEASON)
    win = F.when(primary_wins, F.lit("primary")).otherwise(F.lit("spine"))

    def pick(field: str) -> F.Column:
        return F.when(primary_wins, F.col(f"primary.{field}")).otherwise(F.col(f"spine.{field}"))

    return g.select(
        *within, *MATCH_KEY,
        pick("match_date").alias("match_date"),
        pick("home_goals").alias("home_goals"),
        pick("away_goals").alias("away_goals"),
        win.alias("winner"),
        "sources",
        *[F.when(primary_wins, F.col(f"primary.{c}")).alias(c) for c in ERA_COLUMNS],
        "spine", "primary",
    )


MERGED_COLUMNS = [*MATCH_KEY, "match_date", "home_goals", "away_goals", "winner", "sources"]


def merge_matches(detail: DataFrame) -> DataFrame:
    """One row per match: the primary feed wins from 1993, the spine fills the rest."""
    return detail.select(*MERGED_COLUMNS)


MATCH_FACT_COLUMNS = [*MATCH_KEY, "match_date", "home_goals", "away_goals", *ERA_COLUMNS, "winner", "sources"]


def match_facts(detail: DataFrame) -> DataFrame:
    """The match table of the core model: one row per merged match with the
    chosen feed's half-time score, referee and statistics (NULL when the
    spine supplied the match), the winning feed and the contributing feeds."""
    return detail.select(*MATCH_FACT_COLUMNS)


def per_source_matches(detail: DataFrame) -> DataFrame:
    """One row per feed and match key, with that feed's chosen score."""
    spine = detail.filter(F.col("spine").isNotNull()).select(
        F.lit("spine").alias("source"), *MATCH_KEY,
        F.col("spine.home_goals").alias("home_goals"), F.col("spine.away_goals").alias("away_goals"),
    )
    primary = detail.filter(F.col("primary").isNotNull()).select(
        F.lit("primary").alias("source"), *MATCH_KEY,
        F.col("primary.home_goals").alias("home_goals"), F.col("primary.away_goals").alias("away_goals"),
    )
    return spine.unionByName(primary)


def club_match_rows(detail: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each merged match twice, once from each club's side.

    Columns: competition, season, club_id, opponent_id, match_date,
    goals_for, goals_against, ht_goals_for and the club's statistics,
    after the columns named in ``carry``.
    """
    def side(us: str, them: str) -> F.Column:
        return F.struct(
            F.col(f"{us}_club_id").alias("club_id"), F.col(f"{them}_club_id").alias("opponent_id"),
            F.lit(us == "home").alias("is_home"),
            F.col(f"{us}_goals").alias("goals_for"), F.col(f"{them}_goals").alias("goals_against"),
            F.col(f"{us}_ht_goals").alias("ht_goals_for"),
            *[F.col(f"{us}_{s}").alias(s) for s in STAT_COLUMNS],
        )
    return detail.select(
        *carry, "competition", "season", "match_date", "winner",
        F.inline(F.array(side("home", "away"), side("away", "home"))),
    )

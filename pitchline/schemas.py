"""Declared schemas of the input tables.

Every table is read with its schema; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, DT, TS, B, BIN = (
    StringType(), IntegerType(), LongType(), DoubleType(), DateType(),
    TimestampType(), BooleanType(), BinaryType(),
)

RESULTS_HISTORY = _s(
    ("country", S), ("match_date", DT), ("season", I), ("home", S), ("visitor", S),
    ("ft", S), ("hgoal", I), ("vgoal", I), ("division", S), ("tier", I),
    ("totgoal", I), ("goaldif", I), ("result", S),
)

SEASON_RESULTS = _s(
    ("source_file", S), ("competition", S), ("match_date", S), ("home_team", S),
    ("away_team", S), ("home_goals", I), ("away_goals", I), ("result_code", S),
    ("home_ht_goals", I), ("away_ht_goals", I), ("referee", S),
    ("home_shots", I), ("away_shots", I), ("home_shots_on_target", I),
    ("away_shots_on_target", I), ("home_fouls", I), ("away_fouls", I),
    ("home_corners", I), ("away_corners", I), ("home_cards", I), ("away_cards", I),
    ("loaded_at", TS),
)

PLAYER_MATCH_ROWS = _s(
    ("row_source", S), ("fixture_id", L), ("competition", S), ("season", I),
    ("gameweek", I), ("kickoff_at", TS), ("club_name", S), ("opponent_name", S),
    ("was_home", B), ("player_ref", L), ("player_name", S), ("position", S),
    ("minutes", I), ("goals", I), ("assists", I), ("xg", D), ("npxg", D), ("xa", D),
    ("xg_chain", D), ("xg_buildup", D), ("defensive_contribution", I), ("shots", I),
    ("key_passes", I), ("yellow_cards", I), ("red_cards", I), ("influence", D),
    ("creativity", D), ("threat", D), ("loaded_at", TS),
)

SHOT_ROWS = _s(
    ("shot_id", L), ("match_ref", L), ("competition", S), ("season", I),
    ("match_date", DT), ("club_name", S), ("opponent_name", S), ("player_ref", L),
    ("player_name", S), ("minute", I), ("x", D), ("y", D), ("situation", S),
    ("xg", D), ("outcome", S), ("loaded_at", TS),
)

CLUB_RATINGS = _s(
    ("club_name", S), ("country", S), ("rating_date", DT), ("rating", D),
    ("file_kind", S), ("source_file", S),
)

ENTITY_REGISTRY = _s(
    ("entity_id", S), ("entity_type", S), ("name", S), ("nation", S), ("registry_file", S),
)

NAME_ALIASES = _s(
    ("source", S), ("entity_type", S), ("raw_name", S), ("canonical_id", S),
    ("status", S), ("confidence", D), ("evidence", S), ("decided_at", TS),
)

METRIC_REGISTRY = _s(
    ("id", S), ("label", S), ("grain", S), ("unit", S), ("kind", S),
    ("available_from", S), ("sources", ArrayType(S)), ("definition_url", S),
    ("higher_is_better", B), ("precision", I), ("expression", S),
)

COMPARISON_REQUESTS = _s(
    ("comparison_id", S), ("grain", S), ("entity_ids", ArrayType(S)),
    ("metric_ids", ArrayType(S)), ("season_from", I), ("season_to", I),
    ("chart_form", S), ("requested_at", TS),
)

API_PAGES = _s(
    ("repo", S), ("endpoint", S), ("page", I), ("fetched_at", TS), ("body", S),
)

REPO_FILES = _s(("repo", S), ("revision", S), ("path", S), ("content", BIN))

FEED_LANDING = _s(
    ("source", S), ("partition_key", S), ("run_date", DT), ("status", I),
    ("etag", S), ("body", BIN), ("received_at", TS),
)

ALIAS_FILES = _s(("alias_file", S), ("source", S), ("entity_type", S), ("raw_name", S), ("canonical_id", S))

RAW_FILES = _s(("path", S), ("content", BIN))

TABLES = {
    "results_history": RESULTS_HISTORY,
    "season_results": SEASON_RESULTS,
    "player_match_rows": PLAYER_MATCH_ROWS,
    "moved_player_rows": PLAYER_MATCH_ROWS,
    "shot_rows": SHOT_ROWS,
    "club_ratings": CLUB_RATINGS,
    "entity_registry": ENTITY_REGISTRY,
    "name_aliases": NAME_ALIASES,
    "metric_registry": METRIC_REGISTRY,
    "comparison_requests": COMPARISON_REQUESTS,
    "api_pages": API_PAGES,
    "repo_files": REPO_FILES,
    "feed_landing": FEED_LANDING,
    "shared_comparisons": COMPARISON_REQUESTS,
    "alias_files": ALIAS_FILES,
    "raw_files": RAW_FILES,
}

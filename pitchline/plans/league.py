"""League jobs: reconciliation, merged matches, marts and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import compare as cmp
from pitchline.operators import lineage, marts, metrics, panels, players, reconcile, revisions
from pitchline.plans.build import LeagueBuild
from pitchline.session import stored_by_key, written


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Both results feeds with canonical club ids by exact approved alias."""
    b = LeagueBuild(spark, root)
    return reconcile.resolve_names(b.staged, b.aliases)


def merge_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per match: primary feed from 1993, spine otherwise."""
    return LeagueBuild(spark, root).merged


def match_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per match with scores, half-time goals, referee and statistics."""
    return reconcile.match_facts(LeagueBuild(spark, root).detail)


def club_season(spark: SparkSession, root: str) -> DataFrame:
    """Team metrics per club, competition and season (points 3/1/0)."""
    return LeagueBuild(spark, root).club_season


def mask_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Club-season metrics NULLed before their registry entry is available."""
    return LeagueBuild(spark, root).club_season_masked


def build_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Competition-season dimension from merged matches."""
    return marts.build_seasons(LeagueBuild(spark, root).merged)


def club_profile(spark: SparkSession, root: str, tier: int = 1, since: int = 1992) -> DataFrame:
    """Career of every club seen in ``tier`` since ``since``."""
    return marts.club_profile(LeagueBuild(spark, root).merged, tier, since)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of clubs that met."""
    return marts.head_to_head(LeagueBuild(spark, root).merged)


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Points over each club's last five matches after every match."""
    return marts.rolling_form(LeagueBuild(spark, root).detail)


def club_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Each competition season ranked on every club's last five matches."""
    return marts.club_form_table(LeagueBuild(spark, root).detail)


def league_table_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Standings of every competition season after each match date."""
    return marts.league_table_as_of(LeagueBuild(spark, root).detail)


def season_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Clubs ranked by season-on-season change in points per match."""
    return marts.season_improvement(LeagueBuild(spark, root).club_season)


def stage_player_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every player feed row."""
    return LeagueBuild(spark, root).staged_players


def stage_shots(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every shot."""
    return LeagueBuild(spark, root).staged_shots


def resolve_players(spark: SparkSession, root: str) -> DataFrame:
    """Staged player rows with person, club and opponent ids."""
    return LeagueBuild(spark, root).resolved_players.select(*players.RESOLVED_PLAYER_COLUMNS)


def person_season(spark: SparkSession, root: str) -> DataFrame:
    """Appearances from both player feeds totalled per person and season."""
    return LeagueBuild(spark, root).person_season


def constructed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Registered constructed person-season metrics."""
    b = LeagueBuild(spark, root)
    return metrics.constructed_metrics(spark, b.person_season, b.entries)


def xg_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Team xG and npxG for and against per club season."""
    return LeagueBuild(spark, root).xg


def xg_rollup_players(spark: SparkSession, root: str) -> DataFrame:
    """Shots, goals and xG per player, competition and season."""
    b = LeagueBuild(spark, root)
    return players.xg_rollup_players(b.staged_shots, b.aliases)


def difference_makers(spark: SparkSession, root: str) -> DataFrame:
    """Top three players by share of their club's xG per club season."""
    return players.difference_makers(LeagueBuild(spark, root).resolved_players)


def metric_values(spark: SparkSession, root: str) -> DataFrame:
    """Registry-driven long table of metric values for clubs and people."""
    return LeagueBuild(spark, root).metric_values


def trace_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The feeds and the number of feed rows behind every metric value."""
    b = LeagueBuild(spark, root)
    return lineage.trace_numbers(spark, b.detail, b.appearances, b.entries, lineage.declared_sources(b.t.metric_registry))


def validate_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of each comparison request."""
    b = LeagueBuild(spark, root)
    return cmp.validate_comparisons(b.t.comparison_requests, b.t.entity_registry, b.t.metric_registry)


def compare(spark: SparkSession, root: str) -> DataFrame:
    """Answer every valid comparison request over the metric table.

    The marts are built only for the entities the requests name: their
    rows are the same as in the full marts, and the work follows the
    requests instead of the whole league.
    """
    requests = LeagueBuild(spark, root).t.comparison_requests
    named = requests.select("grain", F.explode("entity_ids").alias("entity_id")).distinct()
    b = LeagueBuild(spark, root, entities=named)
    problems = cmp.validate_comparisons(requests, b.t.entity_registry, b.t.metric_registry)
    return cmp.compare(requests, problems, b.metric_values, b.t.metric_registry)


def comparison_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every value of a shared comparison that has changed since the link was made.

    The stages that both sides start from are written once. Today's player
    rows are the deliveries that nothing has replaced.
    """
    t = LeagueBuild(spark, root).t
    problems = cmp.validate_comparisons(t.shared_comparisons, t.entity_registry, t.metric_registry)
    requests = written(cmp.valid_requests(t.shared_comparisons, problems), "valid-requests")
    named = requests.select("grain", F.explode("entity_ids").alias("entity_id")).distinct()
    b = LeagueBuild(spark, root, entities=named)
    b.materialize("resolved")
    deliveries = players.resolve_players(revisions.delivered_player_rows(t.player_match_rows), b.aliases)
    deliveries = written(deliveries.select(*players.APPEARANCE_INPUTS, "known_from", "known_until"), "deliveries")
    b.resolved_players = deliveries.where("known_until IS NULL")
    b.materialize("club_season", "person_season")
    return revisions.comparison_revisions(requests, b.resolved, deliveries, b.metric_values, b.entries)


def attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sources, labels and definition links behind each valid request."""
    b = LeagueBuild(spark, root)
    requests = b.t.comparison_requests
    problems = cmp.validate_comparisons(requests, b.t.entity_registry, b.t.metric_registry)
    return cmp.attribution(requests, problems, b.t.metric_registry)


def entity_panels(spark: SparkSession, root: str) -> DataFrame:
    """One metric-history panel per club and person."""
    return cmp.entity_panels(LeagueBuild(spark, root).metric_values)


def match_panels(spark: SparkSession, root: str) -> DataFrame:
    """The metrics registered for matches, evaluated for every match."""
    b = LeagueBuild(spark, root)
    return panels.match_panels(b.merged, b.entries)


def competition_panels(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, mean and best entities of every metric per competition and season."""
    b = LeagueBuild(spark, root)
    of_matches = panels.match_values(panels.match_panels(b.merged, b.entries))
    return panels.competition_panels(b.metric_values.unionByName(of_matches), b.t.metric_registry)


def person_panels_by_club(spark: SparkSession, root: str) -> DataFrame:
    """Every person's metrics per season and club spell, transfers and loans included."""
    b = LeagueBuild(spark, root)
    staged = players.stage_player_rows(b.t.player_match_rows.unionByName(b.t.moved_player_rows))
    appearances = players.appearances(players.resolve_players(staged, b.aliases))
    return panels.person_panels_by_club(appearances, b.entries)


def appearances(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and match from both player feeds, transferred players included.

    Stored by person, competition and season, so later totals need no shuffle.
    """
    b = LeagueBuild(spark, root)
    staged = players.stage_player_rows(b.t.player_match_rows.unionByName(b.t.moved_player_rows))
    found = players.appearances_in_matches(players.resolve_players(staged, b.aliases), b.merged)
    return stored_by_key(found, "appearances", players.PERSON_SEASON_KEY)


def scan_results_history(spark: SparkSession, root: str) -> DataFrame:
    """The historical results file, typed, one row per distinct filed match."""
    return LeagueBuild(spark, root).spine


def scan_season_files(spark: SparkSession, root: str) -> DataFrame:
    """The per-season results files as one typed table."""
    return LeagueBuild(spark, root).primary

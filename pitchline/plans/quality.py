"""Quality-gate jobs and the gated core build."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import approvals, clusters, marts, metrics, profile, proposals, quality
from pitchline.operators.reconcile import alias_lookup, attach_id
from pitchline.operators.marts import tier_of
from pitchline.plans.build import LeagueBuild
from pitchline.session import ship_package


def _occurrences(b: LeagueBuild) -> DataFrame:
    t = b.t
    pm, sh = t.player_match_rows, t.shot_rows
    feed = F.col("row_source")
    return quality.name_occurrences([
        (t.results_history, F.lit("spine"), "club", "home"),
        (t.results_history, F.lit("spine"), "club", "visitor"),
        (t.season_results, F.lit("primary"), "club", "home_team"),
        (t.season_results, F.lit("primary"), "club", "away_team"),
        (pm, feed, "club", "club_name"),
        (pm, feed, "club", "opponent_name"),
        (sh, F.lit("shotmap"), "club", "club_name"),
        (sh, F.lit("shotmap"), "club", "opponent_name"),
        (t.club_ratings, F.lit("ratings"), "club", "club_name"),
        (pm, feed, "person", "player_name"),
        (sh, F.lit("shotmap"), "person", "player_name"),
    ])


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Feed names without a single approved alias, with their row counts."""
    b = LeagueBuild(spark, root)
    return quality.unresolved_names(_occurrences(b), b.aliases)


def check_entity_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry and alias defects that would merge or split entities."""
    b = LeagueBuild(spark, root)
    return quality.check_entity_registry(b.t.entity_registry, b.aliases, b.t.player_match_rows)


def alias_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ids that approved aliases and those offered for import tie together, with a chain that links them."""
    t = LeagueBuild(spark, root).t
    ship_package(spark)
    columns = ["entity_type", "raw_name", "canonical_id"]
    approved = t.name_aliases.where("status = 'approved'").select(*columns)
    return clusters.alias_clusters(approved.union(t.alias_files.select(*columns)))


def proposal_impact(spark: SparkSession, root: str) -> DataFrame:
    """Matches and appearances that each pending alias proposal would add, lose or change if it alone were approved."""
    b = LeagueBuild(spark, root)
    # Both sides of every change start from the resolved rows.
    b.materialize("resolved", "resolved_players")
    proposals = approvals.pending_proposals(b.aliases, b.t.alias_files)
    return approvals.proposal_impact(proposals, b.aliases, b.t.entity_registry, b.resolved, b.resolved_players)


def accept_alias_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Alias proposals accepted or reported with a reason."""
    b = LeagueBuild(spark, root)
    return quality.accept_alias_proposals(b.aliases, b.t.entity_registry)


def check_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source competition-seasons with an unexpected match count."""
    b = LeagueBuild(spark, root)
    return quality.check_match_counts(b.per_source(), b.merged)


def apply_known_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Match-count findings with acknowledged gaps marked."""
    b = LeagueBuild(spark, root)
    return quality.apply_known_gaps(quality.check_match_counts(b.per_source(), b.merged))


def check_season_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Seasons missing inside each source's range."""
    return quality.check_season_continuity(LeagueBuild(spark, root).per_source())


def check_club_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Clubs that did not play every opponent home and away."""
    return quality.check_club_appearances(LeagueBuild(spark, root).merged)


def check_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Matches both results feeds score differently."""
    return quality.check_source_agreement(LeagueBuild(spark, root).detail)


def triage_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Whether a delivery revised each disputed score or its file looks wrong."""
    b = LeagueBuild(spark, root)
    lookup = alias_lookup(b.aliases)
    rows = attach_id(b.primary.withColumn("source", F.lit("primary")), lookup, "club", "home_team", "home_club_id")
    return quality.triage_disagreements(b.detail, attach_id(rows, lookup, "club", "away_team", "away_club_id"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Appearances and matches that point at unknown entities or matches."""
    b = LeagueBuild(spark, root)
    return quality.check_references(b.resolved_players, b.merged, b.t.entity_registry)


def check_registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries against the club-season mart columns."""
    b = LeagueBuild(spark, root)
    return metrics.registry_coverage(b.t.metric_registry, list(marts.CLUB_SEASON_METRICS))


def check_tier_honesty(spark: SparkSession, root: str) -> DataFrame:
    """Club-season values present before their metric is available."""
    b = LeagueBuild(spark, root)
    return metrics.tier_honesty(b.club_season, b.entries, marts.CLUB_SEASON_KEY)


def check_gap_honesty(spark: SparkSession, root: str) -> DataFrame:
    """Club-season values reported although a match lacked the observation."""
    b = LeagueBuild(spark, root)
    return quality.check_gap_honesty(b.club_season, b.detail)


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Generic column tests with failing rows per rule."""
    b = LeagueBuild(spark, root)
    return quality.check_columns(b.merged, b.primary, b.t.season_results)


def gate_violations(b: LeagueBuild) -> dict[str, tuple[DataFrame, F.Column | None]]:
    """Every gate's violation rows and, where gaps are acknowledged, the
    condition that marks a row as waived.

    The merged matches feed most gates, so they are materialised once first.
    """
    b.materialize_matches()
    per_source = b.per_source()
    counts = quality.check_match_counts(per_source, b.merged)
    tier = tier_of(F.col("competition"))
    cols = quality.check_columns(b.merged, b.primary, b.t.season_results)
    return {
        "unresolved_names": (quality.unresolved_names(_occurrences(b), b.aliases), None),
        "match_counts": (quality.apply_known_gaps(counts), F.col("known")),
        "season_continuity": (quality.check_season_continuity(per_source),
                              (F.col("source") == "spine") & (F.col("missing_season") == 2022)),
        "club_appearances": (quality.check_club_appearances(b.merged),
                             (F.col("season") == 2019) & tier.isin(3, 4)),
        "source_agreement": (quality.check_source_agreement(b.detail), None),
        "references": (quality.check_references(b.resolved_players, b.merged, b.t.entity_registry), None),
        "registry_coverage": (metrics.registry_coverage(b.t.metric_registry, list(marts.CLUB_SEASON_METRICS)),
                              None),
        "tier_honesty": (metrics.tier_honesty(b.club_season, b.entries, marts.CLUB_SEASON_KEY), None),
        "gap_honesty": (quality.check_gap_honesty(b.club_season, b.detail), None),
        "columns": (cols.filter(F.col("failing_rows") > 0), None),
    }


def gate_frames(b: LeagueBuild) -> list[DataFrame]:
    """Violation counts of every gate, as one-row frames evaluated together."""
    return [quality.gate_counts(name, rows, known) for name, (rows, known) in gate_violations(b).items()]


def gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations, waived rows and verdict per gate and overall."""
    return quality.gate_report(gate_frames(LeagueBuild(spark, root)))


def coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null counts and last match date per source, season and field."""
    b = LeagueBuild(spark, root)
    return profile.coverage_profile(b.spine, b.primary)


def propose_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Proposals with evidence and confidence for every unresolved feed name."""
    b = LeagueBuild(spark, root)
    unresolved = quality.unresolved_names(_occurrences(b), b.aliases)
    lk = alias_lookup(b.aliases)
    staged = b.staged.select("source", "competition", "season", "home_raw", "away_raw")
    sides = staged.select("source", "competition", "season",
                          F.explode(F.array("home_raw", "away_raw")).alias("raw_name"))
    pm = b.t.player_match_rows.select(
        F.col("row_source").alias("source"), "competition", "season", "club_name", "opponent_name", "player_name")
    club_rows = sides.unionByName(
        pm.select("source", "competition", "season", F.explode(F.array("club_name", "opponent_name"))
                  .alias("raw_name"))).distinct()
    club_ctx = attach_id(club_rows, lk, "club", "raw_name", "club_id")
    prow = pm.select("source", "season", "club_name", F.col("player_name").alias("raw_name")).distinct()
    prow = attach_id(prow, lk, "club", "club_name", "club_id")
    person_ctx = attach_id(prow, lk, "person", "raw_name", "person_id").select(
        "source", "raw_name", "club_id", "season", "person_id")
    return proposals.propose_aliases(unresolved, club_ctx, person_ctx, b.t.entity_registry)

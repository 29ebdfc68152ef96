"""Quality gates. Each gate returns its violations; no rows is a pass.

Gates never warn: the build stops on any violation that is not an
acknowledged gap, and the gap itself stays visible in the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.marts import tier_of
from pitchline.operators.reconcile import MATCH_KEY, alias_lookup, club_match_rows, primary_payload
from pitchline.sources.results import STAT_COLUMNS

IN_PROGRESS_SEASON = 2025


def name_occurrences(sources: list[tuple[DataFrame, F.Column, str, str]]) -> DataFrame:
    """(source, entity_type, raw_name, rows) counted over every named column.

    ``sources`` lists (table, source column, entity_type, name column); the
    source is a literal for single-feed tables or a column of the table.
    The union is grouped with partial aggregation, so only distinct names
    per task travel to the final shuffle.
    """
    parts = []
    for df, source, entity_type, name_col in sources:
        parts.append(df.select(
            source.alias("source"), F.lit(entity_type).alias("entity_type"), F.col(name_col).alias("raw_name"))
            .filter(F.col("raw_name").isNotNull()))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("source", "entity_type", "raw_name").agg(F.count(F.lit(1)).alias("rows"))


def unresolved_names(occurrences: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names without exactly one approved id, with their row counts."""
    lk = alias_lookup(aliases)
    j = occurrences.join(lk, ["source", "entity_type", "raw_name"], "left")
    return j.filter(F.col("canonical_id").isNull()).select(
        "source", "entity_type", "raw_name", "rows",
        F.coalesce(F.col("ambiguous"), F.lit(False)).alias("ambiguous"),
    )


def check_entity_registry(entities: DataFrame, aliases: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Registry and alias defects that would merge two entities or split one."""
    dup = entities.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        F.lit("duplicate_id").alias("check"), F.col("entity_id").alias("subject"),
        F.col("n").cast("string").alias("detail"))
    two = entities.groupBy("entity_id").agg(
        F.array_sort(F.collect_set("registry_file")).alias("files")).filter(F.size("files") > 1).select(
        F.lit("two_registries").alias("check"), F.col("entity_id").alias("subject"),
        F.array_join("files", ",").alias("detail"))
    approved = aliases.filter(F.col("status") == "approved").select(
        "source", "entity_type", "raw_name", "canonical_id").distinct()
    subject = F.concat_ws(":", "source", "raw_name")
    ids = entities.select(F.col("entity_id").alias("canonical_id")).distinct()
    unknown = approved.join(ids, "canonical_id", "left_anti").select(
        F.lit("unknown_target").alias("check"), subject.alias("subject"), F.col("canonical_id").alias("detail"))
    two_ids = approved.groupBy("source", "entity_type", "raw_name").agg(
        F.array_sort(F.collect_set("canonical_id")).alias("ids")).filter(F.size("ids") >= 2).select(
        F.lit("name_two_ids").alias("check"), subject.alias("subject"), F.array_join("ids", ",").alias("detail"))
    people = alias_lookup(aliases).filter("entity_type = 'person' AND canonical_id IS NOT NULL").select(
        F.col("source").alias("row_source"), F.col("raw_name").alias("player_name"), F.col("canonical_id").alias("person_id"))
    # Only people with several spellings in a feed can have two names in a fixture.
    several = people.groupBy("row_source", "person_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    spellings = people.join(several, ["row_source", "person_id"], "left_semi")
    resolved = player_rows.select("row_source", "fixture_id", "player_name").join(spellings, ["row_source", "player_name"])
    collapsed = resolved.groupBy("row_source", "fixture_id", "person_id").agg(
        F.count_distinct("player_name").alias("n")).filter("n >= 2").select(
        F.lit("collapsed_people").alias("check"), F.col("person_id").alias("subject"),
        F.col("fixture_id").cast("string").alias("detail"))
    out = dup
    for p in (two, unknown, two_ids, collapsed):
        out = out.unionByName(p)
    return out.distinct()


def accept_alias_proposals(aliases: DataFrame, entities: DataFrame) -> DataFrame:
    """Proposals (aliases with evidence) accepted or reported with a reason."""
    props = aliases.filter(F.col("evidence").isNotNull()).select(
        "source", "entity_type", "raw_name", "canonical_id", "status").distinct()
    known = entities.select(F.col("entity_id").alias("canonical_id"), "entity_type").distinct() \
        .withColumn("_known", F.lit(True))
    j = props.join(known, ["canonical_id", "entity_type"], "left")
    approved = F.col("status") == "approved"
    accepted = approved & F.col("_known").isNotNull()
    return j.select(
        "source", "entity_type", "raw_name", "canonical_id", "status",
        accepted.alias("accepted"),
        F.when(~approved, F.lit("not_approved")).when(~accepted, F.lit("unknown_id")).alias("reason"),
    )


def club_opponents(merged: DataFrame) -> DataFrame:
    """Each merged match from both clubs' sides: (competition, season, club_id, opponent_id)."""
    return merged.select(
        "competition", "season",
        F.inline(F.array(
            F.struct(F.col("home_club_id").alias("club_id"), F.col("away_club_id").alias("opponent_id")),
            F.struct(F.col("away_club_id").alias("club_id"), F.col("home_club_id").alias("opponent_id")),
        )))


def expected_match_counts(merged: DataFrame) -> DataFrame:
    """Expected matches per competition-season: the sum over clubs of the
    distinct opponents each met, n(n-1) for a full double round robin."""
    per_club = club_opponents(merged).groupBy("competition", "season", "club_id").agg(
        F.count_distinct("opponent_id").alias("opponents"))
    return per_club.groupBy("competition", "season").agg(F.sum("opponents").cast("bigint").alias("expected"))


def check_match_counts(per_source: DataFrame, merged: DataFrame,
                       in_progress: int = IN_PROGRESS_SEASON) -> DataFrame:
    """Source competition-seasons whose match count differs from the expected one.

    Every season from a source's first to its last season for a
    competition is checked, so a season with zero rows is caught.
    """
    observed = per_source.groupBy("source", "competition", "season").agg(
        F.count(F.lit(1)).alias("observed"))
    spans = observed.groupBy("source", "competition").agg(
        F.min("season").alias("lo"), F.max("season").alias("hi"))
    seasons = spans.select("source", "competition", F.explode(F.sequence("lo", "hi")).alias("season"))
    full = seasons.join(observed, ["source", "competition", "season"], "left").na.fill(0, ["observed"])
    exp = expected_match_counts(merged)
    j = full.join(exp, ["competition", "season"], "left").withColumn(
        "expected", F.coalesce(F.col("expected"), F.lit(0).cast("bigint")))
    bad = F.when(F.col("season") == in_progress, F.col("observed") > F.col("expected")) \
        .otherwise(F.col("observed") != F.col("expected"))
    return j.filter(bad).select("source", "competition", "season",
                                F.col("observed").cast("bigint"), "expected")


def check_season_continuity(per_source: DataFrame) -> DataFrame:
    """Seasons missing strictly inside a source's season range per competition."""
    present = per_source.select("source", "competition", "season").distinct()
    spans = present.groupBy("source", "competition").agg(F.min("season").alias("lo"), F.max("season").alias("hi"))
    inner = spans.filter(F.col("hi") - F.col("lo") >= 2).select(
        "source", "competition", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("season"))
    return inner.join(present, ["source", "competition", "season"], "left_anti").select(
        "source", "competition", F.col("season").alias("missing_season"))


def check_club_appearances(merged: DataFrame, in_progress: int = IN_PROGRESS_SEASON) -> DataFrame:
    """Clubs that did not play every opponent of their season home and away."""
    g = club_opponents(merged).groupBy("competition", "season", "club_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("opponent_id").alias("opponents"))
    g = g.withColumn("expected", (F.col("opponents") * 2).cast("bigint"))
    bad = F.when(F.col("season") == in_progress, F.col("matches") > F.col("expected")) \
        .otherwise(F.col("matches") != F.col("expected"))
    return g.filter(bad).select("competition", "season", "club_id", "matches", "expected")


def check_source_agreement(detail: DataFrame) -> DataFrame:
    """Both scorelines of every match the two feeds cover and score differently."""
    scores = {f"{feed}_{side}_goals": F.col(f"{feed}.{side}_goals") for feed in ("spine", "primary") for side in ("home", "away")}
    covered = detail.filter(F.col("spine").isNotNull() & F.col("primary").isNotNull())
    return covered.filter(~same_score()).select(*MATCH_KEY, *[c.alias(name) for name, c in scores.items()])


def same_score() -> F.Column:
    """Whether the two feeds' chosen rows of a match have the same score (NULL equals NULL)."""
    return F.col("spine.home_goals").eqNullSafe(F.col("primary.home_goals")) & \
        F.col("spine.away_goals").eqNullSafe(F.col("primary.away_goals"))


def triage_disagreements(detail: DataFrame, primary_rows: DataFrame) -> DataFrame:
    """Why the two feeds disagree on a score, and how often the same file does.

    ``primary_rows`` are the per-season rows with club ids and ``source_file``.
    A disagreement is ``revised`` when an earlier delivery had the other feed's
    score, else ``unexplained``. A file that disagrees on many of its matches
    points to a broken file or parser.
    """
    covered = detail.filter(F.col("spine").isNotNull() & F.col("primary").isNotNull()).select(*MATCH_KEY, "spine", "primary")
    chosen = primary_payload().eqNullSafe(F.col("primary"))
    agreed = (F.col("loaded_at") < F.col("primary.loaded_at")) & F.col("home_goals").eqNullSafe(F.col("spine.home_goals")) & \
        F.col("away_goals").eqNullSafe(F.col("spine.away_goals"))
    matches = primary_rows.join(covered, MATCH_KEY).groupBy(*MATCH_KEY, "spine", "primary").agg(
        F.min(F.when(chosen, F.col("source_file"))).alias("source_file"), F.max(agreed).alias("revised"))
    files = matches.groupBy("source_file").agg(
        F.count("*").alias("file_matches"), F.count_if(~same_score()).alias("file_disagreements"))
    return matches.filter(~same_score()).join(files, "source_file").select(
        *MATCH_KEY, *[F.col(f"{feed}.{side}_goals").alias(f"{feed}_{side}_goals") for feed in ("spine", "primary") for side in ("home", "away")],
        F.when(F.col("revised"), "revised").otherwise("unexplained").alias("cause"),
        "source_file", "file_matches", "file_disagreements")


def check_references(resolved_players: DataFrame, merged: DataFrame, entities: DataFrame) -> DataFrame:
    """Appearances without a known person or match; matches without two registered clubs."""
    people = entities.filter(F.col("entity_type") == "person").select(F.col("entity_id").alias("person_id")).distinct()
    clubs = entities.filter(F.col("entity_type") == "club").select(F.col("entity_id").alias("club_id")).distinct()
    subject = F.concat_ws(":", F.col("row_source"), F.col("fixture_id").cast("string"),
                          F.col("player_ref").cast("string"))
    rp = resolved_players.select("row_source", "fixture_id", "player_ref", "competition", "season",
                                 "kickoff_at", "person_id", "club_id")
    a_person = rp.filter(F.col("person_id").isNotNull()).join(people, "person_id", "left_anti").select(
        F.lit("appearance_person").alias("check"), subject.alias("subject"))
    played = merged.select("competition", "season", "match_date",
                           F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")).distinct()
    a_match = rp.filter(F.col("person_id").isNotNull() & F.col("club_id").isNotNull()).withColumn(
        "match_date", F.to_date(F.col("kickoff_at"))).join(
        played, ["competition", "season", "club_id", "match_date"], "left_anti").select(
        F.lit("appearance_match").alias("check"), subject.alias("subject"))
    m = merged.select(*MATCH_KEY)
    known = clubs.withColumn("_k", F.lit(True))
    mh = m.join(known.withColumnRenamed("club_id", "home_club_id").withColumnRenamed("_k", "_hk"),
                "home_club_id", "left")
    mh = mh.join(known.withColumnRenamed("club_id", "away_club_id").withColumnRenamed("_k", "_ak"),
                 "away_club_id", "left")
    m_club = mh.filter(F.col("_hk").isNull() | F.col("_ak").isNull()).select(
        F.lit("match_club").alias("check"),
        F.concat_ws(":", "competition", F.col("season").cast("string"), "home_club_id", "away_club_id")
        .alias("subject"))
    return a_person.unionByName(a_match).unionByName(m_club).distinct()


GOAL_METRICS = ["won", "drawn", "lost", "goals_for", "goals_against", "points"]


def check_gap_honesty(club_seasons: DataFrame, detail: DataFrame) -> DataFrame:
    """Club-season values, zero included, reported although a match lacked the observation."""
    rows = club_match_rows(detail)
    scored = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    observed = rows.groupBy("competition", "season", "club_id").agg(
        F.bool_and(scored).alias("goals_ok"),
        F.bool_and(F.col("ht_goals_for").isNotNull()).alias("ht_goals_for_ok"),
        *[F.bool_and(F.col(s).isNotNull()).alias(f"{s}_ok") for s in STAT_COLUMNS],
    )
    metrics = GOAL_METRICS + ["ht_goals_for", *STAT_COLUMNS]

    def ok_col(m: str) -> str:
        return "goals_ok" if m in GOAL_METRICS else f"{m}_ok"

    j = club_seasons.join(observed, ["competition", "season", "club_id"])
    long = j.select("competition", "season", "club_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).isNotNull().alias("has_value"), F.col(ok_col(m)).alias("ok"))
        for m in metrics])))
    return long.filter(F.col("has_value") & ~F.col("ok")).select("competition", "season", "club_id", "metric")


def check_columns(merged: DataFrame, primary: DataFrame, season_results: DataFrame) -> DataFrame:
    """Generic not-null, unique and accepted-value tests: failing rows per rule."""
    m = merged.agg(
        F.count_if(F.col("match_date").isNull()).alias("a"),
        F.count_if(F.col("home_goals").isNull()).alias("b"),
        F.count_if(F.col("away_goals").isNull()).alias("c"),
        F.count_if(~F.col("winner").isin("spine", "primary") | F.col("winner").isNull()).alias("d"),
    )
    def rule(columns: str, test: str, count: str) -> F.Column:
        return F.struct(F.lit("merge_matches").alias("table_name"), F.lit(columns).alias("columns"),
                        F.lit(test).alias("test"), F.col(count).alias("failing_rows"))

    m = m.select(F.inline(F.array(
        rule("match_date", "not_null", "a"), rule("home_goals", "not_null", "b"),
        rule("away_goals", "not_null", "c"), rule("winner", "accepted", "d"),
    )))
    ukey = ["competition", "season", "home_team", "away_team"]
    u = primary.groupBy(*ukey).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("failing_rows"))
    u = u.select(F.lit("scan_season_files").alias("table_name"), F.lit(",".join(ukey)).alias("columns"),
                 F.lit("unique").alias("test"), "failing_rows")
    a = season_results.agg(F.count_if(
        F.col("result_code").isNotNull() & ~F.col("result_code").isin("H", "D", "A")).alias("failing_rows"))
    a = a.select(F.lit("season_results").alias("table_name"), F.lit("result_code").alias("columns"),
                 F.lit("accepted").alias("test"), "failing_rows")
    return m.unionByName(u).unionByName(a).select(
        "table_name", "columns", "test", F.col("failing_rows").cast("bigint"))


def apply_known_gaps(match_counts: DataFrame) -> DataFrame:
    """Mark acknowledged absences in match-count findings; every row is kept."""
    tier = tier_of(F.col("competition"))
    reason = (
        F.when((F.col("source") == "spine") & (F.col("season") == 2022) & (F.col("observed") == 0),
               F.lit("source lacks season"))
        .when(tier.isin(3, 4) & (F.col("season") == 2019), F.lit("curtailed season"))
    )
    return match_counts.select("source", "competition", "season", "observed", "expected",
                               reason.isNotNull().alias("known"), reason.alias("reason"))


def gate_counts(gate: str, violations: DataFrame, known: F.Column | None = None) -> DataFrame:
    """One row (gate, violations, waived) for a gate's violation rows."""
    waived = F.count_if(known) if known is not None else F.lit(0)
    return violations.agg(F.count(F.lit(1)).alias("violations"), waived.cast("bigint").alias("waived")) \
        .select(F.lit(gate).alias("gate"), "violations", "waived")


def gate_report(counts: list[DataFrame]) -> DataFrame:
    """Verdict per gate and overall; a gate fails when violations exceed waived ones."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    out = out.withColumn("verdict", F.when(F.col("violations") > F.col("waived"), "fail").otherwise("pass"))
    total = out.agg(
        F.sum("violations").cast("bigint").alias("violations"),
        F.sum("waived").cast("bigint").alias("waived"),
        F.when(F.bool_or(F.col("verdict") == "fail"), "fail").otherwise("pass").alias("verdict"),
    ).select(F.lit("all").alias("gate"), "violations", "waived", "verdict")
    return out.unionByName(total)


class CheckFailure(RuntimeError):
    """Raised by a check that found offending rows."""


class GateFailure(CheckFailure):
    """Raised when a gate has violations that are not acknowledged gaps."""


def violation_rows(gates: dict[str, tuple[DataFrame, F.Column | None]]) -> DataFrame:
    """Every violation of every gate: ``gate``, whether it is ``waived``, and the offending ``values`` as JSON.

    ``gates`` maps a gate to its violations and the condition that marks waived ones.
    """
    parts = [rows.select(F.lit(gate).alias("gate"), F.coalesce(known if known is not None else F.lit(False), F.lit(False)).alias("waived"),
                         F.to_json(F.struct("*")).alias("values")) for gate, (rows, known) in gates.items()]
    return reduce(DataFrame.unionByName, parts)


def enforce(report_rows: list, listed: str) -> None:
    """Stop the build on any failing gate, naming the gates, their counts and where all offending values are ``listed``."""
    failing = [r for r in report_rows if r["verdict"] == "fail" and r["gate"] != "all"]
    if failing:
        detail = "; ".join(f"gate={r['gate']} violations={r['violations']} waived={r['waived']}" for r in failing)
        raise GateFailure(f"failing gates: {detail}; all values are listed in {listed}")


def fail_if_any(rows: DataFrame, label: str, columns: list[str], shown: int = 20) -> None:
    """Stop when ``rows`` is not empty, naming the first offending values.

    Only ``shown`` rows reach the driver, whatever the size of ``rows``.
    """
    first = rows.select(*columns).limit(shown).collect()
    if first:
        values = "; ".join(", ".join(f"{c}={r[c]}" for c in columns) for r in first)
        raise CheckFailure(f"{label}: {values}")

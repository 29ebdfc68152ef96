"""Gated builds and publishing.

Publishing is the side effect the quality gates control: marts are written
only when every gate passes, into a new versioned folder, as Parquet
partitioned by competition and sorted by season within files.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import ingest, players, publication, quality
from pitchline.plans.build import LeagueBuild
from pitchline.plans.ingest import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, captured_bodies, read_snapshots
from pitchline.plans.quality import gate_violations, _occurrences
from pitchline.session import new_folder, shared_root, written
from pitchline.sources.tables import Tables

log = logging.getLogger("pitchline")

DRIFT_COLUMNS = ["competition", "season", "club_id", "played", "won", "drawn", "lost",
                 "goals_for", "goals_against", "points"]


def write_mart(df: DataFrame, path: str) -> None:
    """Write one mart partitioned by competition, sorted by season in each file.

    Range partitioning on (competition, season) spreads a large
    competition over several tasks instead of one.
    """
    (df.repartitionByRange("competition", "season").sortWithinPartitions("competition", "season")
     .write.mode("errorifexists").partitionBy("competition").parquet(path))


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """Rows and season span per mart and competition."""
    parts = [df.groupBy("competition").agg(
        F.count(F.lit(1)).alias("rows"), F.min("season").alias("min_season"),
        F.max("season").alias("max_season")).select(F.lit(name).alias("mart"), "*")
        for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_gates(b: LeagueBuild) -> tuple[list, str]:
    """Every gate in one job: the report rows (one per gate) and the table that lists all violations."""
    gates = gate_violations(b)
    listed = new_folder(b.spark, "gate-violations")
    quality.violation_rows(gates).write.parquet(listed)
    rows = b.spark.read.parquet(listed)
    every = b.spark.createDataFrame([(name,) for name in gates], "gate string")
    counts = every.join(rows, "gate", "left").groupBy("gate").agg(
        F.count("values").alias("violations"), F.count_if("waived").cast("bigint").alias("waived"))
    return quality.gate_report([counts]).collect(), listed


def require_gates(b: LeagueBuild) -> None:
    """Stop with GateFailure when any gate has violations that are not waived."""
    quality.enforce(*evaluate_gates(b))


def publish_if_clean(b: LeagueBuild, marts: dict[str, DataFrame], target: str | None = None,
                     allowed: bool = True) -> str | None:
    """Write the marts when every gate passes and the caller allows it; otherwise write nothing.

    Returns the versioned folder written, or None when nothing was (failing
    gates and their counts are logged).
    """
    try:
        require_gates(b)
    except quality.GateFailure as failure:
        log.warning("nothing published: %s", failure)
        return None
    if not allowed:
        return None
    folder = target or new_folder(b.spark, "marts-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S"))
    for name, df in marts.items():
        write_mart(df, f"{folder}/{name}")
    return folder


def publish_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Content of the marts to publish, per mart and competition; written only when gates pass."""
    b = LeagueBuild(spark, root)
    # The gates and two of the marts start from the player rows.
    b.materialize("resolved_players", "person_season")
    marts = {"club_season": b.club_season_masked, "person_season": b.person_season,
             "metric_values": b.metric_values}
    publish_if_clean(b, marts, target)
    return mart_summary(marts)


def marts_to_publish(b: LeagueBuild) -> dict[str, DataFrame]:
    """The three published marts of a build, the season marts under them built once."""
    b.materialize("club_season", "person_season")
    return {"club_season": b.club_season_masked, "person_season": b.person_season, "metric_values": b.metric_values}


def republish_changes(spark: SparkSession, root: str, published_before: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Published marts brought up to date, only the competition seasons that differ written again.

    The first publication holds what had been delivered by ``published_before``. Player rows
    are staged and resolved once for both.
    """
    folder = new_folder(spark, "publication")
    cutoff = dt.datetime.fromisoformat(published_before.replace("Z", "+00:00"))
    before, now = LeagueBuild(spark, root, loaded_until=cutoff), LeagueBuild(spark, root)
    staged = players.stage_player_rows_twice(now.t.player_match_rows, cutoff)
    resolved = players.resolve_players(staged, now.aliases).select(*players.APPEARANCE_INPUTS, "is_now", "was_then")
    resolved = written(resolved, "resolved-players")
    before.resolved_players, now.resolved_players = resolved.where("was_then"), resolved.where("is_now")
    publication.bring_up_to_date(marts_to_publish(before), folder)
    return publication.bring_up_to_date(marts_to_publish(now), folder)


# The source register after the fantasy feed's terms changed, with a trial feed that was never cleared.
WITHDRAWN_REGISTER = (
    *(r for r in ingest.REGISTER if r.source != "fantasy"),
    ingest.RegisteredSource("fantasy", "excluded", False),
    ingest.RegisteredSource("scrape-beta", "excluded", False),
)


def withdraw_source(spark: SparkSession, root: str, register=WITHDRAWN_REGISTER) -> DataFrame:
    """Every published metric value that changes or disappears without the sources that may no longer be used.

    The new folder holds ``withdrawn`` (their names), ``snapshots`` (all captured payloads but
    theirs) and ``marts``, the publication of the build without them.
    """
    t = Tables(spark, root)
    known = ingest.register_frame(spark, register)
    used = spark.createDataFrame([(s,) for s in ("spine", "primary", "fantasy", "shotmap")], "source string")
    seen = used.union(t.feed_landing.select("source")).union(known.select("source")).distinct()
    withdrawn = seen.join(known, "source", "left").where("terms_status is null or terms_status = 'excluded'").select("source")
    folder = new_folder(spark, "withdrawal")
    withdrawn.coalesce(1).write.parquet(f"{folder}/withdrawn")
    names = [row["source"] for row in spark.read.parquet(f"{folder}/withdrawn").collect()]
    log.warning("withdrawn sources: %s", ", ".join(sorted(names)))
    landing = t.feed_landing.where(~F.col("source").isin(*names)) if names else t.feed_landing
    captured_bodies(landing, ingest.replay_captures(landing)).select(*SNAPSHOT_COLUMNS).write.partitionBy("source").parquet(f"{folder}/snapshots")

    marts = marts_to_publish(LeagueBuild(spark, root, without=names))
    publication.bring_up_to_date(marts, f"{folder}/marts")
    after = publication.read_published(spark, f"{folder}/marts", "metric_values", marts["metric_values"].schema)
    before = LeagueBuild(spark, root).metric_values
    key = ["grain", "competition", "season", "entity_id", "metric_id"]
    # The registry may hold an entry twice, never with two values.
    sides = [side.groupBy(*key).agg(F.max("value").alias(name), F.lit(True).alias(f"in_{name}"))
             for side, name in ((before, "value_before"), (after, "value_after"))]
    both = sides[0].join(sides[1], key, "full")
    return both.where(~F.col("value_before").eqNullSafe(F.col("value_after"))).select(
        *key, "value_before", "value_after", F.col("in_value_after").isNull().alias("gone"))


def core_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Resolve, merge, aggregate and gate; publish the club-season mart only
    when no name is unresolved and every gate passes. Returns the mart."""
    b = LeagueBuild(spark, root)
    unresolved = new_folder(spark, "unresolved-names")
    quality.unresolved_names(_occurrences(b), b.aliases).write.parquet(unresolved)
    names = spark.read.parquet(unresolved).count()
    if names:
        log.warning("nothing published: %d unresolved names, listed in %s", names, unresolved)
    publish_if_clean(b, {"club_season": b.club_season_masked}, target, allowed=not names)
    return b.club_season


def publish_drift(spark: SparkSession, root: str, published_before: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Rows that differ between a fresh club-season build and a copy built
    before the latest deliveries; any row is drift. Nothing is written."""
    cutoff = dt.datetime.fromisoformat(published_before.replace("Z", "+00:00"))
    fresh = LeagueBuild(spark, root).club_season.select(*DRIFT_COLUMNS)
    published = LeagueBuild(spark, root, loaded_until=cutoff).club_season.select(*DRIFT_COLUMNS)
    if fresh.schema != published.schema:
        raise ValueError(f"publish_drift: schemas differ: {fresh.schema} vs {published.schema}")
    return fresh.exceptAll(published).withColumn("side", F.lit("fresh_only")).unionByName(
        published.exceptAll(fresh).withColumn("side", F.lit("published_only")))


REFRESH_SNAPSHOT_SCHEMA = SNAPSHOT_SCHEMA + ", etag string"
REFRESH_COLUMNS = ["source", "partition_key", "received_at", "status", "content_sha256", "outcome"]


class RefreshFailure(RuntimeError):
    """A refresh run that must not write anything."""


def refresh_run(landing: DataFrame, run_date, store: str) -> DataFrame:
    """One scheduled change-gated refresh of ``run_date`` against ``store``.

    Classifies sources, gates missing seasons, captures changed payloads of
    runnable sources into ``store/snapshots`` (append only), then upserts
    ``store/state`` and writes ``store/summary``. Prior state is the
    snapshot log. Raises RefreshFailure before writing when a source is
    unknown or excluded, a non-newest season or whole file is absent, or
    an outcome is an error.
    """
    spark = landing.sparkSession
    d = ingest.parse_run_date(run_date)
    register = ingest.register_frame(spark)
    classes = ingest.classify_sources(landing, register, d).collect()
    bad = [r["source"] for r in classes if r["fails"]]
    if bad:
        raise RefreshFailure(f"unknown or excluded sources on {d}: {sorted(bad)}")
    runnable = [r["source"] for r in classes if r["status"] == "runnable"]
    missing = ingest.missing_partitions(landing, d).filter(F.col("source").isin(runnable)).limit(20).collect()
    if missing:
        raise RefreshFailure(f"absent partitions on {d}: {[r['partition_key'] for r in missing]}")
    today = landing.filter((F.col("run_date") == F.lit(d)) & F.col("source").isin(runnable))
    snapshots = read_snapshots(spark, f"{store}/snapshots", REFRESH_SNAPSHOT_SCHEMA)
    outcomes, _late = ingest.seeded_outcomes(ingest.digests(today), ingest.last_captures(snapshots))
    # Fix the outcomes before anything is appended: recomputing them later
    # would read the snapshots this run adds.
    shared_root(spark)
    outcomes = outcomes.checkpoint(eager=True)
    errors = outcomes.filter(F.col("outcome") == "error").limit(20).collect()
    if errors:
        raise RefreshFailure(f"error responses on {d}: {[r['partition_key'] for r in errors]}")
    caps = outcomes.filter(F.col("outcome") == "captured")
    new = captured_bodies(today, caps).select(*SNAPSHOT_COLUMNS, "etag").join(
        snapshots.select("source", "partition_key", "run_date"),
        ["source", "partition_key", "run_date"], "left_anti")
    new.write.mode("append").partitionBy("source", "run_date").parquet(f"{store}/snapshots")
    state = ingest.advance_state(read_snapshots(spark, f"{store}/snapshots", REFRESH_SNAPSHOT_SCHEMA))
    state.write.mode("overwrite").parquet(f"{store}/state/run_date={d.isoformat()}")
    summary = ingest.ingest_summary(outcomes, register, landing, d)
    summary.write.mode("overwrite").parquet(f"{store}/summary/run_date={d.isoformat()}")
    result = f"{store}/outcomes/run_date={d.isoformat()}"
    outcomes.select(*REFRESH_COLUMNS).write.mode("overwrite").parquet(result)
    return spark.read.parquet(result)


def ingest_refresh_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """A refresh of the latest run date against a store holding every earlier capture."""
    landing = Tables(spark, root).feed_landing
    d = ingest.parse_run_date(run_date) if run_date is not None else landing.agg(F.max("run_date")).first()[0]
    store = new_folder(spark, "refresh")
    runnable = [r.source for r in ingest.REGISTER if r.has_adapter and r.terms_status != "excluded"]
    earlier = landing.filter((F.col("run_date") < F.lit(d)) & F.col("source").isin(runnable))
    seed = captured_bodies(earlier, ingest.replay_captures(earlier)).select(*SNAPSHOT_COLUMNS, "etag")
    seed.write.mode("append").partitionBy("source", "run_date").parquet(f"{store}/snapshots")
    try:
        return refresh_run(landing, d, store)
    except RefreshFailure as failure:
        log.warning("refresh failed, nothing written: %s", failure)
        return spark.createDataFrame([], "source string, partition_key string, received_at timestamp, "
                                         "status int, content_sha256 string, outcome string")

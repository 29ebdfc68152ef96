"""Change-gated capture of feed payloads.

Landing rows are feed observations: (source, partition_key, run_date,
status, etag, body, received_at). A run keeps a payload only when it
changed since the partition's last capture. Rows are taken in
(run_date, received_at) order per partition; the first rule that holds
gives the outcome:

* status 304 ``not_modified``; 404 ``missing``; any other non-200 ``error``
* the body's SHA-256 equals the hash of the last capture: ``same_content``
  (a missing body has no digest, so it never equals one)
* the partition already has a capture on this run date: ``already_captured``
* otherwise ``captured``

Only the last capture's hash is compared, so bodies A, B, A are three
captures. The sequential rule is evaluated without moving bodies: digests
are computed where the rows are read, each (partition, run date) is
reduced to its first digest and the first digest that differs from it,
and a fold over the run dates of each partition (a JVM ``aggregate`` over
an array whose length is the number of run dates, not the data volume)
finds the captures. Every row's outcome then follows from the captures.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions.columns import current_season, season_code
from pitchline.session import written

PARTITION = ["source", "partition_key"]


@dataclass(frozen=True)
class RegisteredSource:
    source: str
    terms_status: str  # cleared, tolerated or excluded
    has_adapter: bool


# The source register: feed ids, their terms status and whether a
# capture adapter exists for them.
REGISTER = (
    RegisteredSource("spine", "cleared", True),
    RegisteredSource("primary", "tolerated", True),
    RegisteredSource("shotmap", "tolerated", False),
    RegisteredSource("fantasy", "tolerated", False),
    RegisteredSource("ratings", "cleared", False),
)

PER_SEASON_SOURCE = "primary"
WHOLE_FILE_SOURCES = ("spine", "ratings")
FIRST_PER_SEASON = 1993


def register_frame(spark: SparkSession, register=REGISTER) -> DataFrame:
    return spark.createDataFrame(
        [(r.source, r.terms_status, r.has_adapter) for r in register],
        "source string, terms_status string, has_adapter boolean",
    )


def parse_run_date(value: str | dt.date) -> dt.date:
    """A real calendar date; shape-only checks would let 2026-13-45 through."""
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(value)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"malformed run date: {value!r}") from exc


def fingerprint(landing: DataFrame) -> DataFrame:
    """Digest and length of each landed body exactly as stored."""
    return landing.withColumn("content_sha256", F.sha2(F.col("body"), 256)) \
        .withColumn("uncompressed_bytes", F.octet_length("body").cast("bigint"))


def digests(landing: DataFrame) -> DataFrame:
    """Landing rows with digest and size in place of the body."""
    return landing.select(
        *PARTITION, "run_date", "received_at", "status", "etag",
        F.sha2(F.col("body"), 256).alias("content_sha256"),
        F.octet_length("body").cast("bigint").alias("uncompressed_bytes"),
    )


def _ordered(rows: DataFrame) -> DataFrame:
    """Digested rows with a sequence number per partition and run date."""
    w = Window.partitionBy(*PARTITION, "run_date").orderBy(
        "received_at", "status", "content_sha256", "etag")
    return rows.withColumn("seq", F.row_number().over(w))


def _captures(ordered: DataFrame) -> DataFrame:
    """Captured rows: (source, partition_key, run_date, seq) of each capture.

    On one run date, with L the digest of the partition's last capture
    before it, the capture is the first 200 row whose digest is not L. If
    the date's first digest ``a`` differs from L, ``a`` is captured;
    otherwise the first digest ``b`` that differs from ``a`` is (if any).
    So each date only needs (a, b), and the fold over dates carries L.
    """
    ok = ordered.filter(F.col("status") == 200)
    firsts = ok.groupBy(*PARTITION, "run_date").agg(
        F.min_by(F.struct("seq", "content_sha256"), "seq").alias("a"))
    seconds = ok.join(firsts, [*PARTITION, "run_date"]).filter(
        ~F.coalesce(F.col("content_sha256") == F.col("a.content_sha256"), F.lit(False))
    ).groupBy(*PARTITION, "run_date").agg(F.min_by(F.struct("seq", "content_sha256"), "seq").alias("b"))
    per_date = firsts.join(seconds, [*PARTITION, "run_date"], "left")
    days = per_date.groupBy(*PARTITION).agg(
        F.array_sort(F.collect_list(F.struct("run_date", "a", "b"))).alias("days"))
    init = F.struct(
        F.lit(None).cast("string").alias("last"),
        F.array().cast("array<struct<run_date:date,seq:int>>").alias("caps"),
    )

    def step(acc, d):
        a_sha = d["a"]["content_sha256"]
        take_a = ~F.coalesce(acc["last"] == a_sha, F.lit(False))
        take_b = ~take_a & d["b"].isNotNull()
        new_last = F.when(take_a, a_sha).when(take_b, d["b"]["content_sha256"]).otherwise(acc["last"])
        cap_seq = F.when(take_a, d["a"]["seq"]).when(take_b, d["b"]["seq"])
        caps = F.when(
            cap_seq.isNotNull(),
            F.concat(acc["caps"], F.array(F.struct(d["run_date"].alias("run_date"), cap_seq.alias("seq")))),
        ).otherwise(acc["caps"])
        return F.struct(new_last.alias("last"), caps.alias("caps"))

    folded = days.select(*PARTITION, F.aggregate("days", init, step)["caps"].alias("caps"))
    return folded.select(*PARTITION, F.inline("caps"))


def outcomes(landing: DataFrame) -> DataFrame:
    """Every landing row (without body) with its outcome.

    The digests are written to shared storage first, so each body is read
    and hashed once however often the decision needs its digest.
    """
    return outcomes_of(written(digests(landing), "landing-digests"))


def outcomes_of(rows: DataFrame) -> DataFrame:
    """Outcomes of digested landing rows (see ``digests``)."""
    ordered = _ordered(rows)
    caps = _captures(ordered)
    cap_rows = ordered.join(caps, [*PARTITION, "run_date", "seq"], "left_semi")
    cap_info = cap_rows.select(
        *PARTITION, "run_date", F.col("seq").alias("cap_seq"), F.col("content_sha256").alias("cap_sha"))
    j = ordered.join(cap_info, [*PARTITION, "run_date"], "left")
    status = F.col("status")
    outcome = (
        F.when(status == 304, "not_modified")
        .when(status == 404, "missing")
        .when(status != 200, "error")
        .when(F.col("cap_seq").isNull() | (F.col("seq") < F.col("cap_seq")), "same_content")
        .when(F.col("seq") == F.col("cap_seq"), "captured")
        .when(F.coalesce(F.col("content_sha256") == F.col("cap_sha"), F.lit(False)), "same_content")
        .otherwise("already_captured")
    )
    return j.withColumn("outcome", outcome).drop("cap_seq", "cap_sha")


def replay_captures(landing: DataFrame) -> DataFrame:
    """Every capture repeated daily runs would have made, numbered per partition."""
    o = outcomes(landing).filter(F.col("outcome") == "captured")
    w = Window.partitionBy(*PARTITION).orderBy("run_date")
    return o.select(
        *PARTITION, "run_date", "received_at", "content_sha256", "uncompressed_bytes", "etag",
        F.row_number().over(w).cast("int").alias("capture_no"),
    )


def detect_changes(landing: DataFrame, run_date: dt.date) -> DataFrame:
    """Outcome of each landing row of ``run_date`` given all earlier runs."""
    upto = landing.filter(F.col("run_date") <= F.lit(run_date))
    o = outcomes(upto).filter(F.col("run_date") == F.lit(run_date))
    return o.select(*PARTITION, "run_date", "received_at", "status", "content_sha256", "outcome")


def snapshot_path(source, run_date, partition_key) -> F.Column:
    return F.concat(F.lit("snapshots/source="), source, F.lit("/run_date="),
                    run_date.cast("string"), F.lit("/"), partition_key)


def advance_state(captures: DataFrame) -> DataFrame:
    """Per-partition position after the given captures: the latest capture's
    ETag, hash, size, snapshot path and date, plus the source's last change."""
    latest = captures.groupBy(*PARTITION).agg(
        F.max_by(F.struct("etag", "content_sha256", "uncompressed_bytes", "run_date"), "run_date").alias("c"))
    out = latest.select(
        *PARTITION, "c.etag", "c.content_sha256", "c.uncompressed_bytes",
        snapshot_path(F.col("source"), F.col("c.run_date"), F.col("partition_key")).alias("snapshot"),
        F.col("c.run_date").alias("last_capture_date"),
    )
    per_source = out.groupBy("source").agg(F.max("last_capture_date").alias("source_last_changed"))
    return out.join(per_source, "source")


def classify_sources(landing: DataFrame, register: DataFrame, run_date: dt.date) -> DataFrame:
    """Runnable, skipped, unknown or excluded per source, and whether the run fails."""
    seen = landing.filter(F.col("run_date") == F.lit(run_date)).groupBy("source").agg(
        F.count(F.lit(1)).alias("observations"))
    j = register.join(seen, "source", "full")
    status = (
        F.when(F.col("terms_status").isNull(), "unknown")
        .when(F.col("terms_status") == "excluded", "excluded")
        .when(F.col("has_adapter"), "runnable")
        .otherwise("skipped")
    )
    out = j.select("source", status.alias("status"),
                   F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"))
    out = out.withColumn("fails", F.col("status").isin("unknown", "excluded"))
    # The whole-run flag is a scalar subquery over the per-source rows.
    return out.withColumn("fail_run", out.select(F.bool_or("fails")).scalar())


def expected_partitions(landing: DataFrame, run_date: dt.date, first_season: int = FIRST_PER_SEASON,
                        source: str = PER_SEASON_SOURCE) -> DataFrame:
    """Season partitions a per-season feed should hold on ``run_date``."""
    scopes = landing.filter(F.col("source") == source).select(
        F.substring_index("partition_key", "/", 1).alias("scope")).distinct()
    current = current_season(F.lit(run_date))
    seasons = scopes.filter(current >= first_season).select(
        "scope", F.explode(F.sequence(F.lit(first_season), current)).alias("season"))
    code = season_code(F.col("season"))
    return seasons.select(
        "scope", F.col("season").cast("int"), code.alias("code"),
        F.concat_ws("/", "scope", code).alias("partition_key"),
        (F.col("season") == current).alias("is_newest"),
    )


def missing_partitions(landing: DataFrame, run_date: dt.date) -> DataFrame:
    """Expected partitions absent on ``run_date``; only a per-season feed's newest
    season may be absent. Every row fails the run."""
    exp = expected_partitions(landing, run_date).select(
        F.lit(PER_SEASON_SOURCE).alias("source"), "partition_key", "season", "is_newest")
    whole = landing.filter(F.col("source").isin(*WHOLE_FILE_SOURCES)).select(
        "source", "partition_key").distinct().select(
        "source", "partition_key", F.lit(None).cast("int").alias("season"), F.lit(False).alias("is_newest"))
    expected = exp.unionByName(whole)
    today = landing.filter(F.col("run_date") == F.lit(run_date)).groupBy(*PARTITION).agg(
        F.bool_or(F.col("status").isin(200, 304)).alias("present"),
        F.min("status").alias("observed_status"))
    j = expected.join(today, PARTITION, "left")
    return j.filter(~F.coalesce(F.col("present"), F.lit(False)) & ~F.col("is_newest")).select(
        *PARTITION, "season", F.col("observed_status").cast("int"))


def ingest_summary(changes: DataFrame, register: DataFrame, landing: DataFrame,
                   run_date: dt.date) -> DataFrame:
    """Changed, unchanged, skipped or unknown per source, and the count of changed sources."""
    seen = landing.filter(F.col("run_date") == F.lit(run_date)).select("source").distinct()
    caps = changes.groupBy("source").agg(F.count_if(F.col("outcome") == "captured").alias("captured"))
    j = register.join(seen, "source", "full").join(caps, "source", "left")
    result = (
        F.when(F.col("terms_status").isNull(), "unknown")
        .when(~F.col("has_adapter"), "skipped")
        .when(F.coalesce(F.col("captured"), F.lit(0)) > 0, "changed")
        .otherwise("unchanged")
    )
    out = j.select("source", result.alias("result"),
                   F.when(result.isin("skipped", "unknown"), F.lit(0))
                   .otherwise(F.coalesce(F.col("captured"), F.lit(0))).cast("bigint").alias("captures"))
    # The total is a scalar subquery over the per-source rows.
    total = out.select(F.count_if(F.col("result") == "changed").cast("bigint")).scalar()
    return out.withColumn("changed_sources", total)


def snapshots_as_of(captures: DataFrame, probe_dates: list[dt.date]) -> DataFrame:
    """Newest capture on or before each probe date, per partition.

    Each capture is valid from its date until the partition's next capture;
    it is expanded to exactly the probe dates in that range by slicing the
    sorted probe list. Probe dates are run dates, so the list is bounded by
    the calendar, not by the data; no range join is needed.
    """
    probes = sorted(set(probe_dates))
    arr = F.array(*[F.lit(d) for d in probes]) if probes else F.array().cast("array<date>")
    n = len(probes)
    w = Window.partitionBy(*PARTITION).orderBy("run_date")
    c = captures.select(*PARTITION, "run_date", "content_sha256",
                        F.lead("run_date").over(w).alias("next_date"))
    first_idx = F.aggregate(arr, F.lit(0), lambda acc, p: acc + (p < F.col("run_date")).cast("int")) + 1
    last_idx = F.when(F.col("next_date").isNull(), F.lit(n)).otherwise(
        F.aggregate(arr, F.lit(0), lambda acc, p: acc + (p < F.col("next_date")).cast("int")))
    c = c.withColumn("_from", first_idx).withColumn("_to", last_idx).filter(F.col("_to") >= F.col("_from"))
    return c.select(
        F.explode(F.slice(arr, F.col("_from"), F.col("_to") - F.col("_from") + 1)).alias("probe_date"),
        *PARTITION, F.col("run_date").alias("captured_on"), "content_sha256",
    )


MATCH_LINE = ["match_date", "home_team", "away_team", "home_goals", "away_goals"]


def refresh_diff(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Match lines that each capture added, removed or repeated a different number of times.

    ``rows`` are the typed lines of all ``captures``. Every line counts for its
    own capture and, as the earlier state, for the partition's next one, so
    one grouping compares all neighbouring captures.
    """
    order = Window.partitionBy(*PARTITION).orderBy("run_date")
    turns = captures.select(*PARTITION, "run_date", F.lag("run_date").over(order).alias("previous_run_date"),
                            F.lead("run_date").over(order).alias("next_run_date"))
    counts = rows.groupBy(*PARTITION, "run_date", *MATCH_LINE).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    sides = counts.join(turns, [*PARTITION, "run_date"]).select(*PARTITION, *MATCH_LINE, F.inline(F.array(
        F.struct(F.col("run_date"), none.alias("before"), F.col("n").alias("after")),
        F.struct(F.col("next_run_date").alias("run_date"), F.col("n").alias("before"), none.alias("after")))))
    changed = sides.where("run_date is not null").groupBy(*PARTITION, "run_date", *MATCH_LINE).agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")).where("rows_before != rows_after")
    return changed.join(turns, [*PARTITION, "run_date"]).select(
        *PARTITION, "run_date", "previous_run_date", *MATCH_LINE, "rows_before", "rows_after")


EARLIEST = dt.datetime(1900, 1, 1)


def last_captures(snapshot_log: DataFrame) -> DataFrame:
    """Each partition's last capture (run_date, content_sha256) from the snapshot log."""
    return snapshot_log.groupBy(*PARTITION).agg(
        F.max_by(F.struct("run_date", "content_sha256"), "run_date").alias("last"))


def seeded_outcomes(rows: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of digested rows replayed after each partition's last capture.

    Returns (outcomes, late rows). A row older than its partition's last
    capture is late: it is reported and never captured. The last capture
    enters the replay as a seed row at the start of its run date.
    """
    r = rows.withColumn("_seed", F.lit(False)).join(last, PARTITION, "left")
    late = r.filter(F.col("run_date") < F.col("last.run_date")).drop("last", "_seed")
    fresh = r.filter(F.col("last").isNull() | (F.col("run_date") >= F.col("last.run_date"))).drop("last")
    seeds = last.select(
        *PARTITION, F.col("last.run_date").alias("run_date"),
        F.lit(EARLIEST).cast("timestamp").alias("received_at"), F.lit(200).alias("status"),
        F.lit(None).cast("string").alias("etag"), F.col("last.content_sha256").alias("content_sha256"),
        F.lit(None).cast("bigint").alias("uncompressed_bytes"), F.lit(True).alias("_seed"))
    o = outcomes_of(fresh.unionByName(seeds)).filter(~F.col("_seed")).drop("_seed", "seq")
    return o, late

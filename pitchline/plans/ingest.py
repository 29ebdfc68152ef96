"""Ingest jobs over the landing table.

Jobs that take a run date default to the latest run date in the landing
table; ``run_date`` may be given explicitly as a date or ISO text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import ingest
from pitchline.session import new_folder
from pitchline.sources.tables import Tables


SNAPSHOT_SCHEMA = (
    "partition_key string, content_sha256 string, uncompressed_bytes bigint, body binary, "
    "source string, run_date date"
)
SNAPSHOT_COLUMNS = ["source", "partition_key", "run_date", "content_sha256", "uncompressed_bytes", "body"]


def latest_run_date(landing: DataFrame) -> dt.date:
    """The newest run date in the landing table."""
    return landing.agg(F.max("run_date")).first()[0]


def _landing(spark: SparkSession, root: str, run_date) -> tuple[DataFrame, dt.date]:
    landing = Tables(spark, root).feed_landing
    d = ingest.parse_run_date(run_date) if run_date is not None else latest_run_date(landing)
    return landing, d


def payload_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 and byte length of every landed body."""
    landing = Tables(spark, root).feed_landing.filter(F.col("body").isNotNull())
    return ingest.fingerprint(landing).select(
        "source", "partition_key", "run_date", "received_at", "status", "content_sha256", "uncompressed_bytes")


def classify_sources(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Runnable, skipped, unknown or excluded per source on the run date, and whether the run must fail."""
    landing, d = _landing(spark, root, run_date)
    return ingest.classify_sources(landing, ingest.register_frame(spark), d)


def expected_partitions(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Season partitions the per-season feed should hold on the run date."""
    landing, d = _landing(spark, root, run_date)
    return ingest.expected_partitions(landing, d)


def missing_partitions(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Expected partitions absent on the run date (the newest season may be absent)."""
    landing, d = _landing(spark, root, run_date)
    return ingest.missing_partitions(landing, d)


def detect_changes(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Outcome of every landing row of the run date given all earlier runs."""
    landing, d = _landing(spark, root, run_date)
    return ingest.detect_changes(landing, d)


def replay_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every capture that daily runs over the whole landing history would have made."""
    landing = Tables(spark, root).feed_landing
    return ingest.replay_captures(landing).select(
        "source", "partition_key", "run_date", "received_at", "content_sha256", "capture_no")


def advance_state(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per-partition position (ETag, digest, snapshot, date) after the captures up to the run date."""
    landing, d = _landing(spark, root, run_date)
    caps = ingest.replay_captures(landing.filter(F.col("run_date") <= F.lit(d)))
    return ingest.advance_state(caps)


def ingest_summary(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Changed, unchanged, skipped or unknown per source on the run date, with the count of changed sources."""
    landing, d = _landing(spark, root, run_date)
    changes = ingest.detect_changes(landing, d)
    return ingest.ingest_summary(changes, ingest.register_frame(spark), landing, d)


def snapshots_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For each run date and partition, the newest capture on or before that date."""
    landing = Tables(spark, root).feed_landing
    probes = [r[0] for r in landing.select("run_date").distinct().collect()]
    return ingest.snapshots_as_of(ingest.replay_captures(landing), probes)


def captured_bodies(landing: DataFrame, captures: DataFrame) -> DataFrame:
    """The landing rows of the given captures, bodies included.

    A payload that landed twice at the same instant is one capture.
    """
    keys = captures.select("source", "partition_key", "run_date", "received_at", "content_sha256")
    rows = landing.filter(F.col("status") == 200).withColumn("content_sha256", F.sha2("body", 256))
    return rows.join(keys, ["source", "partition_key", "run_date", "received_at", "content_sha256"], "left_semi") \
        .dropDuplicates(["source", "partition_key", "run_date"]) \
        .withColumn("uncompressed_bytes", F.octet_length("body").cast("bigint"))


def append_snapshots_to(landing: DataFrame, run_date: dt.date, table: str) -> DataFrame:
    """Append the captures of ``run_date`` to the snapshot table at ``table``.

    The table is partitioned by source and run date. Keys already present
    are never written again, so running the same date twice adds nothing,
    and nothing is written when nothing was captured.
    """
    spark = landing.sparkSession
    changes = ingest.detect_changes(landing, run_date).filter(F.col("outcome") == "captured")
    new = captured_bodies(landing.filter(F.col("run_date") == F.lit(run_date)), changes) \
        .select(*SNAPSHOT_COLUMNS)
    existing = read_snapshots(spark, table).select("source", "partition_key", "run_date")
    new = new.join(existing, ["source", "partition_key", "run_date"], "left_anti").persist()
    try:
        if not new.isEmpty():
            new.write.mode("append").partitionBy("source", "run_date").parquet(table)
    finally:
        new.unpersist()
    return read_snapshots(spark, table).filter(F.col("run_date") == F.lit(run_date)).select(*SNAPSHOT_COLUMNS)


def read_snapshots(spark: SparkSession, table: str, schema: str = SNAPSHOT_SCHEMA) -> DataFrame:
    """The snapshot table; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def append_snapshots(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Captures of one run date, appended to a snapshot table seeded with all
    earlier captures; returns the rows appended for that date."""
    landing, d = _landing(spark, root, run_date)
    table = new_folder(spark, "snapshots")
    earlier = landing.filter(F.col("run_date") < F.lit(d))
    seed = captured_bodies(earlier, ingest.replay_captures(earlier)).select(*SNAPSHOT_COLUMNS)
    seed.write.mode("append").partitionBy("source", "run_date").parquet(table)
    return append_snapshots_to(landing, d, table)

"""Change-gated capture from a stream of landing rows that may come in any order.

Whether a payload is captured depends on the partition's capture before it, so
dates have to be decided in their order, while files arrive in whatever order.
Each partition (source and partition key) therefore keeps its last capture and the
digests of rows that wait. A timer holds a date's rows back until the date is
declared complete; then they are decided by the rule of ``operators.ingest`` and
leave the state. Bodies stay in the landing table until their capture is known.

Completion is data as well: a small table of marks beside the state is read by
the same query, and its dates are the query's watermark. Landing rows have no event
time, so none is dropped for being old.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pitchline import schemas
from pitchline.operators.ingest import PARTITION, digests
from pitchline.session import ship_package
from pitchline.streaming.latest import read_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OBSERVED = "run_date date, received_at timestamp, status int, etag string, content_sha256 string, uncompressed_bytes bigint"
DECIDED = f"source string, partition_key string, {OBSERVED}, captured boolean"
SNAPSHOTS = f"source string, partition_key string, {OBSERVED}, body binary, batch_id bigint"
Decision = Row(*(column.split()[0] for column in DECIDED.split(", ")))
DAY_MS = 86_400_000


def day_end(day: dt.date) -> int:
    """Milliseconds from 1970 to the end of a date."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS + DAY_MS


def arrival(row: tuple) -> tuple:
    """Order in which observations of a partition are decided; missing values first."""
    run_date, received_at, _, etag, digest, _ = row
    return run_date, received_at, digest is not None, digest or "", etag is not None, etag or ""


class DecideCompleteDates(StatefulProcessor):
    """Emits each partition's captures once their date is complete, and rows that come too late."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "run_date date, content_sha256 string")
        self.waiting = handle.getListState("waiting", OBSERVED)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last = self.last.get() if self.last.exists() else None
        dates = set()
        for row in rows:
            observed = tuple(row)[len(PARTITION):len(PARTITION) + 6]
            if last and row.run_date < last[0]:
                yield Decision(*key, *observed, False)
            elif row.status == 200:
                self.waiting.appendValue(observed)
                dates.add(row.run_date)
        for day in dates:
            self.handle.registerTimer(day_end(day))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        complete = timerValues.getCurrentWatermarkInMs()
        held = sorted(map(tuple, self.waiting.get()), key=arrival) if self.waiting.exists() else []
        last = self.last.get() if self.last.exists() else None
        later = []
        for row in held:
            run_date, digest = row[0], row[4]
            if day_end(run_date) > complete:
                later.append(row)
            elif last is None or (run_date > last[0] and (digest is None or digest != last[1])):
                last = (run_date, digest)
                self.last.update(last)
                yield Decision(*key, *row, True)
        self.waiting.clear()
        if later:
            self.waiting.put(later)


def _observations(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None) -> DataFrame:
    landing = digests(read_stream(spark, folder, "feed_landing*", schemas.FEED_LANDING, max_files_per_trigger))
    marks = spark.readStream.schema("complete_at timestamp").parquet(f"{state}/marks")
    both = landing.unionByName(marks, allowMissingColumns=True).withWatermark("complete_at", "0 seconds")
    return both.where("complete_at is null").select(*PARTITION, "run_date", "received_at", "status", "etag", "content_sha256",
                                                     "uncompressed_bytes", "complete_at")


def _with_bodies(captures: DataFrame, folder: str) -> DataFrame:
    """Captures with their bodies, read from the landing rows of the captured dates."""
    spark = captures.sparkSession
    first, last = captures.agg(F.min("run_date"), F.max("run_date")).first()
    landing = spark.read.schema(schemas.FEED_LANDING).parquet(f"{folder.rstrip('/')}/feed_landing*")
    landing = landing.where((F.col("status") == 200) & F.col("run_date").between(first, last))
    bodies = landing.select(*PARTITION, "run_date", "received_at", F.sha2("body", 256).alias("content_sha256"), "body")
    keys = [*PARTITION, "run_date", "received_at"]
    found = captures.alias("c").join(bodies.alias("b"), [F.col(f"c.{k}") == F.col(f"b.{k}") for k in keys]
                                     + [F.col("c.content_sha256").eqNullSafe(F.col("b.content_sha256"))])
    return found.select("c.*", "b.body").dropDuplicates([*PARTITION, "run_date"])


def _run(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None) -> None:
    """Process all files that are there, then stop."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # A batch that runs again after a stop replaces what it wrote before.
            for name, wanted in (("snapshots", "captured"), ("late", "not captured")):
                rows = batch.where(wanted).drop("captured")
                if rows.isEmpty():
                    continue
                rows = _with_bodies(rows, folder) if name == "snapshots" else rows
                (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/{name}"))
        finally:
            batch.unpersist()

    decided = _observations(spark, folder, state, max_files_per_trigger).groupBy(*PARTITION).transformWithState(
        DecideCompleteDates(), DECIDED, "Append", "EventTime")
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        decided.writeStream.foreachBatch(store).outputMode("append").option(
            "checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def mark_complete(spark: SparkSession, state: str, day: dt.date) -> bool:
    """Declare all dates up to ``day`` complete; False when they were before."""
    at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    marks = spark.createDataFrame([(at,)], "complete_at timestamp")
    try:
        known = spark.read.schema(marks.schema).parquet(f"{state}/marks").where(F.col("complete_at") >= F.lit(at))
        if not known.isEmpty():
            return False
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    marks.coalesce(1).write.mode("append").parquet(f"{state}/marks")
    return True


def refresh(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None = None, complete: bool = True) -> DataFrame:
    """Take up new landing files of ``folder`` and return the snapshot table kept under ``state``.

    With ``complete`` the dates delivered so far are decided; without, their rows
    are kept for a later run, which may bring earlier dates. Rows older than their
    partition's last capture are never captured; they are listed in ``state``/late.
    """
    ship_package(spark)
    mark_complete(spark, state, dt.date(1970, 1, 1))
    _run(spark, folder, state, max_files_per_trigger)
    if complete:
        newest = spark.read.schema(schemas.FEED_LANDING).parquet(f"{folder.rstrip('/')}/feed_landing*").agg(F.max("run_date")).first()[0]
        if newest is not None and mark_complete(spark, state, newest):
            _run(spark, folder, state, max_files_per_trigger)
    return snapshots(spark, state)


def snapshots(spark: SparkSession, state: str) -> DataFrame:
    """All captures so far, bodies included."""
    try:
        return spark.read.schema(SNAPSHOTS).parquet(f"{state}/snapshots")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], SNAPSHOTS)
        raise

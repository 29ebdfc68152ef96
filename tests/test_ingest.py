"""Change-gated capture: the one-pass replay equals running the rules
sequentially, run date by run date, in plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from pitchline.operators import ingest
from pitchline.plans import ingest as ingest_jobs
from pitchline.schemas import FEED_LANDING

D = dt.date


def sequential_outcomes(rows):
    """Reference: apply the outcome rules row by row in (run_date, received_at) order."""
    state = {}
    out = []
    order = sorted(rows, key=lambda r: (r["source"], r["partition_key"], r["run_date"], r["received_at"],
                                        r["status"], hashlib.sha256(r["body"]).hexdigest() if r["body"] is not None else "",
                                        r["etag"] or ""))
    for r in order:
        key = (r["source"], r["partition_key"])
        sha = hashlib.sha256(r["body"]).hexdigest() if r["body"] is not None else None
        last_sha, last_date = state.get(key, (None, None))
        if r["status"] == 304:
            o = "not_modified"
        elif r["status"] == 404:
            o = "missing"
        elif r["status"] != 200:
            o = "error"
        elif sha == last_sha and last_sha is not None:
            o = "same_content"
        elif last_date == r["run_date"]:
            o = "already_captured"
        else:
            o = "captured"
            state[key] = (sha, r["run_date"])
        out.append((r["source"], r["partition_key"], r["run_date"], r["received_at"], r["status"], sha, o))
    return out


def landing_rows(spark, folder):
    return [r.asDict() for r in spark.read.schema(FEED_LANDING).parquet(os.path.join(folder, "feed_landing.parquet")).collect()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_replay_equals_sequential_runs(spark, folder_name):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    rows = landing_rows(spark, folder)
    want = sorted(x for x in sequential_outcomes(rows) if x[6] == "captured")
    got = ingest_jobs.replay_captures(spark, folder).collect()
    got = sorted((r.source, r.partition_key, r.run_date, r.received_at, 200, r.content_sha256, "captured") for r in got)
    assert got == want
    nos = {}
    for r in sorted(ingest_jobs.replay_captures(spark, folder).collect(), key=lambda r: (r.source, r.partition_key, r.run_date)):
        nos.setdefault((r.source, r.partition_key), []).append(r.capture_no)
    assert all(v == list(range(1, len(v) + 1)) for v in nos.values())


def test_detect_changes_for_every_run_date(spark, sf001):
    rows = landing_rows(spark, sf001)
    seq = sequential_outcomes(rows)
    for d in sorted({r["run_date"] for r in rows})[-4:]:
        want = sorted((s, p, rd, ra, st, sha, o) for s, p, rd, ra, st, sha, o in seq if rd == d)
        got = sorted(tuple(r) for r in ingest_jobs.detect_changes(spark, sf001, d).select(
            "source", "partition_key", "run_date", "received_at", "status", "content_sha256", "outcome").collect())
        assert got == want, d


def _ts(h):
    return dt.datetime(2025, 8, 4, h)


# Made-up landing rows: bodies A, B, A on three dates, a second 200 on one
# date, an unchanged body under a new ETag, and non-200 statuses.
HANDMADE = [
    ("spine", "X/results.csv", D(2025, 8, 4), 200, "e1", b"A", _ts(1)),
    ("spine", "X/results.csv", D(2025, 8, 11), 200, "e2", b"B", _ts(2)),
    ("spine", "X/results.csv", D(2025, 8, 11), 200, "e3", b"C", _ts(3)),
    ("spine", "X/results.csv", D(2025, 8, 18), 200, "e4", b"A", _ts(4)),
    ("spine", "X/results.csv", D(2025, 8, 25), 200, "e5", b"A", _ts(5)),
    ("spine", "X/results.csv", D(2025, 9, 1), 304, None, None, _ts(6)),
    ("spine", "X/results.csv", D(2025, 9, 8), 404, None, None, _ts(7)),
    ("spine", "X/results.csv", D(2025, 9, 15), 500, None, None, _ts(8)),
    ("primary", "X1/9394", D(2025, 8, 4), 200, "p1", b"", _ts(1)),
    ("primary", "X1/9394", D(2025, 8, 11), 200, "p2", b"", _ts(2)),
]


def test_handmade_outcomes(spark):
    landing = spark.createDataFrame(HANDMADE, FEED_LANDING)
    got = {(r.partition_key, r.run_date, r.received_at.hour): r.outcome for r in ingest.outcomes(landing).collect()}
    assert got[("X/results.csv", D(2025, 8, 4), 1)] == "captured"
    assert got[("X/results.csv", D(2025, 8, 11), 2)] == "captured"
    assert got[("X/results.csv", D(2025, 8, 11), 3)] == "already_captured"
    assert got[("X/results.csv", D(2025, 8, 18), 4)] == "captured"  # A, B, A is three captures
    assert got[("X/results.csv", D(2025, 8, 25), 5)] == "same_content"
    assert got[("X/results.csv", D(2025, 9, 1), 6)] == "not_modified"
    assert got[("X/results.csv", D(2025, 9, 8), 7)] == "missing"
    assert got[("X/results.csv", D(2025, 9, 15), 8)] == "error"
    assert got[("X1/9394", D(2025, 8, 4), 1)] == "captured"  # an empty body is a payload
    assert got[("X1/9394", D(2025, 8, 11), 2)] == "same_content"


def test_fingerprint_of_empty_body(spark):
    landing = spark.createDataFrame(HANDMADE, FEED_LANDING)
    r = ingest.fingerprint(landing).filter(F.col("partition_key") == "X1/9394").first()
    assert r.content_sha256 == hashlib.sha256(b"").hexdigest() and r.uncompressed_bytes == 0


def test_snapshots_as_of_matches_brute_force(spark, sf001):
    caps = ingest_jobs.replay_captures(spark, sf001).collect()
    probes = sorted({r["run_date"] for r in landing_rows(spark, sf001)})
    want = set()
    for p in probes:
        best = {}
        for c in caps:
            if c.run_date <= p:
                k = (c.source, c.partition_key)
                if k not in best or c.run_date > best[k][0]:
                    best[k] = (c.run_date, c.content_sha256)
        for k, (d, sha) in best.items():
            want.add((p, k[0], k[1], d, sha))
    got = {tuple(r) for r in ingest_jobs.snapshots_as_of(spark, sf001).collect()}
    assert got == want


def test_expected_partitions_codes(spark):
    landing = spark.createDataFrame(HANDMADE, FEED_LANDING)
    rows = {r.season: (r.code, r.is_newest) for r in ingest.expected_partitions(landing, D(2026, 1, 5)).collect()}
    assert rows[1993] == ("9394", False) and rows[1999] == ("9900", False) and rows[2000] == ("0001", False)
    assert rows[2025] == ("2526", True) and max(rows) == 2025
    assert ingest.expected_partitions(landing, D(1993, 6, 30)).count() == 0


def test_malformed_run_date_is_rejected():
    with pytest.raises(ValueError):
        ingest.parse_run_date("2026-13-45")
    assert ingest.parse_run_date("2026-01-05") == D(2026, 1, 5)


def test_append_twice_adds_nothing(spark, tmp_path):
    landing = spark.createDataFrame(HANDMADE, FEED_LANDING)
    table = str(tmp_path / "snapshots")
    first = ingest_jobs.append_snapshots_to(landing, D(2025, 8, 4), table).count()
    again = ingest_jobs.append_snapshots_to(landing, D(2025, 8, 4), table)
    assert first == 2 and again.count() == 2
    assert spark.read.parquet(table).count() == 2
    none = ingest_jobs.append_snapshots_to(landing, D(2025, 8, 25), table)
    assert none.count() == 0 and spark.read.parquet(table).count() == 2


def test_ingest_summary_by_hand(spark, sf001):
    rows = landing_rows(spark, sf001)
    d = max(r["run_date"] for r in rows)
    seq = [x for x in sequential_outcomes(rows) if x[2] == d]
    register = {r.source: r for r in ingest.REGISTER}
    seen = {r["source"] for r in rows if r["run_date"] == d}
    want = {}
    for source in set(register) | seen:
        captured = sum(1 for x in seq if x[0] == source and x[6] == "captured")
        if source not in register:
            want[source] = ("unknown", 0)
        elif not register[source].has_adapter:
            want[source] = ("skipped", 0)
        else:
            want[source] = ("changed" if captured else "unchanged", captured)
    changed = sum(1 for v in want.values() if v[0] == "changed")
    got = {r.source: (r.result, r.captures, r.changed_sources) for r in ingest_jobs.ingest_summary(spark, sf001).collect()}
    assert got == {k: (*v, changed) for k, v in want.items()}


def test_classify_unknown_source_fails_the_run(spark):
    # Made-up landing rows from an unregistered feed.
    rows = HANDMADE + [("scrape-x", "all", D(2025, 8, 4), 200, None, b"x", _ts(9))]
    landing = spark.createDataFrame(rows, FEED_LANDING)
    got = {r.source: (r.status, r.fails, r.fail_run) for r in
           ingest.classify_sources(landing, ingest.register_frame(spark), D(2025, 8, 4)).collect()}
    assert got["scrape-x"] == ("unknown", True, True)
    assert got["spine"] == ("runnable", False, True)
    assert got["ratings"] == ("skipped", False, True)


def test_bodies_are_read_once(spark, sf0001):
    """The decision itself reads stored digests, not the landed bodies."""
    plan = ingest_jobs.replay_captures(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan and "content_sha256" in plan

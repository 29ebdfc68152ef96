"""The scheduled refresh: writes only after every check passes, appends,
and captures nothing when the same date runs twice."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchline.plans import publish
from pitchline.schemas import FEED_LANDING

D = dt.date


def _ts(d, h):
    return dt.datetime(d.year, d.month, d.day, h)


def code(season):
    return f"{season % 100:02d}{(season + 1) % 100:02d}"


# Made-up observations of two runnable feeds over two run dates: a whole
# file, and one file per season from 1993 (all fetched on the first date,
# unchanged on the second).
ROWS = [
    ("spine", "X/results.csv", D(2025, 8, 4), 200, "e1", b"A", _ts(D(2025, 8, 4), 1)),
    ("spine", "X/results.csv", D(2025, 8, 11), 200, "e2", b"B", _ts(D(2025, 8, 11), 1)),
] + [
    ("primary", f"X1/{code(s)}", D(2025, 8, 4), 200, f"p{s}", f"P{s}".encode(), _ts(D(2025, 8, 4), 2))
    for s in range(1993, 2026)
] + [
    ("primary", f"X1/{code(s)}", D(2025, 8, 11), 304, None, None, _ts(D(2025, 8, 11), 2))
    for s in range(1993, 2026)
]


def run(spark, rows, d, store):
    landing = spark.createDataFrame(rows, FEED_LANDING)
    return {(r.source, r.partition_key): r.outcome for r in publish.refresh_run(landing, d, store).collect()}


def test_refresh_twice_captures_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    first = run(spark, ROWS, D(2025, 8, 4), store)
    assert len(first) == 34 and set(first.values()) == {"captured"}
    second = run(spark, ROWS, D(2025, 8, 11), store)
    assert second[("spine", "X/results.csv")] == "captured"
    assert {v for k, v in second.items() if k[0] == "primary"} == {"not_modified"}
    again = run(spark, ROWS, D(2025, 8, 11), store)
    assert again[("spine", "X/results.csv")] in {"same_content", "already_captured"}
    assert spark.read.parquet(f"{store}/snapshots").count() == 35


def test_refresh_fails_before_writing(spark, tmp_path):
    store = str(tmp_path / "store")
    # the newest season may be absent, but a server error on it is an error outcome
    bad = ROWS + [("spine", "X/results.csv", D(2025, 8, 18), 304, None, None, _ts(D(2025, 8, 18), 1))] + [
        ("primary", f"X1/{code(s)}", D(2025, 8, 18), 500 if s == 2025 else 304, None, None, _ts(D(2025, 8, 18), 2))
        for s in range(1993, 2026)]
    with pytest.raises(publish.RefreshFailure, match="error responses"):
        run(spark, bad, D(2025, 8, 18), store)
    unknown = ROWS + [("scrape-x", "all", D(2025, 8, 4), 200, None, b"x", _ts(D(2025, 8, 4), 3))]
    with pytest.raises(publish.RefreshFailure, match="scrape-x"):
        run(spark, unknown, D(2025, 8, 4), store)
    import os
    assert not os.path.exists(f"{store}/snapshots")
    with pytest.raises(ValueError):
        run(spark, ROWS, "2026-13-45", store)


def test_refresh_fails_on_absent_season(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [r for r in ROWS if r[1] != "X1/2425"]
    with pytest.raises(publish.RefreshFailure, match="absent partitions"):
        run(spark, rows, D(2025, 8, 4), store)
    newest_missing = [r for r in ROWS if r[1] != "X1/2526"]
    assert len(run(spark, newest_missing, D(2025, 8, 4), store)) == 33


def test_refresh_job_equals_change_detection(spark, sf001):
    from pitchline.plans import ingest as ingest_jobs
    got = sorted(tuple(r) for r in publish.ingest_refresh_run(spark, sf001).collect())
    want = ingest_jobs.detect_changes(spark, sf001).filter("source in ('spine', 'primary')").select(
        "source", "partition_key", "received_at", "status", "content_sha256", "outcome")
    assert got == sorted(tuple(r) for r in want.collect())

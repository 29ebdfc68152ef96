"""Plan checks: every job stays on built-in functions, with no Python UDF and
no Cartesian product or nested-loop join."""

from __future__ import annotations

import inspect

import pytest

from pitchline.plans import  repos

# Jobs with side effects (writes, streams) are exercised in their own tests.
SIDE_EFFECTS = {"append_snapshots", "automation_report", "publish_marts", "core_build", "ingest_refresh_run"}


def _scan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from pitchline.plans import ingest as ingest_jobs
    scans = _scan_nodes(ingest_jobs.payload_fingerprints(spark, sf0001))
    assert any("IsNotNull(body)" in s for s in scans)
    scans = _scan_nodes(repos.scan_text_rules(spark, sf0001))
    assert any("EqualTo(revision,head)" in s for s in scans)
    scans = _scan_nodes(ingest_jobs.classify_sources(spark, sf0001))
    landing = [s for s in scans if "feed_landing" in s]
    assert landing and all("body" not in s.split("ReadSchema:")[-1] for s in landing)

"""Checks stop with the offending values named."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchline.operators.quality import CheckFailure, fail_if_any
from pitchline.plans import checks, publish, quality
from pitchline.plans.build import LeagueBuild


def test_checks_name_offending_values(spark, sf001):
    with pytest.raises(CheckFailure, match="failing gates: gate="):
        checks.require_gates(spark, sf001)
    with pytest.raises(CheckFailure, match="publish drift: side="):
        checks.require_no_drift(spark, sf001)
    with pytest.raises(CheckFailure, match="house style findings: repo="):
        checks.require_house_style(spark, sf001)


def test_a_failed_build_lists_every_violation(spark, sf0001):
    with pytest.raises(CheckFailure) as failure:
        checks.require_gates(spark, sf0001)
    listed = spark.read.parquet(str(failure.value).rsplit(" ", 1)[-1])
    counts = {r["gate"]: (r["violations"], r["waived"]) for r in listed.groupBy("gate").agg(
        F.count("values").alias("violations"), F.count_if("waived").alias("waived")).collect()}
    report = {r["gate"]: r for r in quality.gate_report(spark, sf0001).collect() if r["gate"] != "all"}
    assert counts == {gate: (r["violations"], r["waived"]) for gate, r in report.items() if r["violations"]}
    assert all(f"gate={gate} " in str(failure.value) for gate, r in report.items() if r["verdict"] == "fail")


def test_a_build_that_passes_is_published_and_reads_back_equal(spark, sf0001, tmp_path, monkeypatch):
    nothing = spark.createDataFrame([], "subject string")
    monkeypatch.setattr(publish, "gate_violations", lambda build: {"references": (nothing, None), "columns": (nothing, None)})
    publish.publish_marts(spark, sf0001, str(tmp_path / "marts"))
    build = LeagueBuild(spark, sf0001)
    for name, mart in (("club_season", build.club_season_masked), ("person_season", build.person_season), ("metric_values", build.metric_values)):
        found = spark.read.parquet(str(tmp_path / "marts" / name)).select(mart.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, mart.collect()))


def test_no_rows_passes(spark):
    fail_if_any(spark.createDataFrame([], "a string"), "nothing", ["a"])


def test_alias_proposals_are_constrained(spark, sf001):
    from pitchline.plans import quality
    props = quality.propose_aliases(spark, sf001).collect()
    unresolved = {(r.source, r.entity_type, r.raw_name) for r in quality.unresolved_names(spark, sf001).collect()}
    registry = {(r.entity_id, r.entity_type) for r in
                spark.read.parquet(f"{sf001}/entity_registry.parquet").collect()}
    assert props
    for p in props:
        assert (p.source, p.entity_type, p.raw_name) in unresolved
        assert p.evidence and p.status == ("proposed" if p.canonical_id else "unmatched")
        if p.canonical_id:
            assert (p.canonical_id, p.entity_type) in registry
            assert 0 < p.confidence <= 1
    assert {(p.source, p.entity_type, p.raw_name) for p in props} == unresolved
